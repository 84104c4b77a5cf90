"""A log-bilinear model trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context tokens' embeddings, each scaled by its position
weights. A class's score is the dot product of its embedding with the prediction, plus a bias.
"""

from typing import NamedTuple

import numpy as np

from cohortloom.functions.vectors import chunks

# Sentinel target for positions where nothing is predicted.
NO_TARGET = -1

# Each training step uses STRETCHES segments of the stream, each with its own noise samples.
STRETCHES = 32
STRETCH_LENGTH = 120
NOISE_SAMPLES = 12
TOKENS_PER_MATMUL = 512


class TokenStream(NamedTuple):
    """Concatenated texts, each left-padded so that no context window overlaps the previous text."""

    inputs: np.ndarray
    targets: np.ndarray


class ModelShape(NamedTuple):
    """The dimensions of a model whose parameters are stored in one flat vector."""

    n_inputs: int
    n_classes: int
    width: int
    context: int

    @property
    def size(self) -> int:
        """The number of parameters."""
        return (
            self.width * (self.n_inputs + self.n_classes + self.context)
            + self.n_classes
        )

    def views(self, parameters: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, class embeddings, position weights (one per column) and biases."""
        *matrices, biases = np.split(
            parameters,
            self.width * np.cumsum([self.n_inputs, self.n_classes, self.context]),
        )
        return *(matrix.reshape(self.width, -1) for matrix in matrices), biases

    def initial(self, noise_probs: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict approximately ``noise_probs`` in any context."""
        parameters = (
            np.random.default_rng(0).normal(0, 0.05, self.size).astype(np.float32)
        )
        *_, pos_weights, biases = self.views(parameters)
        pos_weights[:], biases[:] = 0.3, np.log(noise_probs)
        return parameters


def _predict_embeddings(embedded: np.ndarray, pos_weights: np.ndarray) -> np.ndarray:
    """Return predicted embeddings, where column i predicts the token after ``embedded[:, i : i + context]``."""
    length = embedded.shape[1] - pos_weights.shape[1]
    predicted = np.zeros((len(embedded), length), np.float32)
    for shift, weights in enumerate(pos_weights.T):
        predicted += weights[:, None] * embedded[:, shift : shift + length]
    return predicted


def log_probabilities(
    shape: ModelShape, parameters: np.ndarray, stream: TokenStream
) -> np.ndarray:
    """Return each target's natural log-probability, normalised over all classes, or zero for padding."""
    input_emb, class_emb, pos_weights, biases = shape.views(parameters)
    log_probs = np.zeros(len(stream.targets))
    for rows in chunks(len(log_probs) - shape.context, 16 * TOKENS_PER_MATMUL):
        predicted = _predict_embeddings(
            input_emb.take(
                stream.inputs[rows.start : rows.stop + shape.context], axis=1
            ),
            pos_weights,
        )
        targets = stream.targets[shape.context :][rows]
        out_view = log_probs[shape.context :][rows]
        for chunk in chunks(len(targets), TOKENS_PER_MATMUL):
            scores = class_emb.T @ predicted[:, chunk]
            scores += biases[:, None]
            scores -= scores.max(axis=0)
            target_scores = scores[targets[chunk], np.arange(scores.shape[1])]
            out_view[chunk] = target_scores - np.log(
                np.exp(scores, out=scores).sum(axis=0)
            )
    return np.where(stream.targets == NO_TARGET, 0, log_probs)


def _scatter_add_columns(
    out: np.ndarray, indices: np.ndarray, updates: np.ndarray
) -> None:
    for row, values in zip(out, updates):
        row += np.bincount(indices, values, len(row))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def contrastive_gradient(
    shape: ModelShape,
    parameters: np.ndarray,
    batch: TokenStream,
    noise_samples: np.ndarray,
    noise_probs: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the NCE loss, contrasting each target with its segment's noise samples.

    After the initial context window, ``batch`` holds equal-length segments, one per row of ``noise_samples``.
    """
    input_emb, class_emb, pos_weights, biases = shape.views(parameters)
    gradient = np.zeros_like(parameters)
    grad_inputs, grad_classes, grad_positions, grad_biases = shape.views(gradient)
    offsets = biases - np.log(noise_samples.shape[1] * noise_probs).astype(
        parameters.dtype
    )
    target_mask = batch.targets[shape.context :] != NO_TARGET
    targets = batch.targets[shape.context :] * target_mask
    embedded = input_emb.take(batch.inputs, axis=1)
    predicted = _predict_embeddings(embedded, pos_weights)
    segment_preds = predicted.reshape(shape.width, len(noise_samples), -1).transpose(
        1, 0, 2
    )

    target_emb = class_emb.take(targets, axis=1)
    noise_emb = class_emb.T[noise_samples]
    target_errors = (
        _sigmoid((target_emb * predicted).sum(axis=0) + offsets[targets]) - 1
    ) * target_mask
    noise_errors = _sigmoid(
        noise_emb @ segment_preds + offsets[noise_samples][:, :, None]
    )
    noise_errors *= target_mask.reshape(len(noise_samples), 1, -1)

    _scatter_add_columns(grad_classes, targets, predicted * target_errors)
    np.add.at(
        grad_classes.T, noise_samples, noise_errors @ segment_preds.transpose(0, 2, 1)
    )
    grad_biases += np.bincount(targets, target_errors, shape.n_classes)
    np.add.at(grad_biases, noise_samples, noise_errors.sum(axis=2))
    grad_predicted = target_emb * target_errors
    grad_predicted += (
        (noise_emb.transpose(0, 2, 1) @ noise_errors)
        .transpose(1, 0, 2)
        .reshape(predicted.shape)
    )
    grad_embedded = np.zeros_like(embedded)
    for shift, weights in enumerate(pos_weights.T):
        window = slice(shift, shift + len(targets))
        grad_embedded[:, window] += weights[:, None] * grad_predicted
        grad_positions[:, shift] = np.vecdot(grad_predicted, embedded[:, window])
    _scatter_add_columns(grad_inputs, batch.inputs, grad_embedded)
    return gradient


class AdaGradTrainer:
    """Train a copy of the given parameters with AdaGrad."""

    def __init__(
        self,
        shape: ModelShape,
        parameters: np.ndarray,
        noise_probs: np.ndarray,
        learning_rate: float,
        seed: int,
    ):
        self.shape = shape
        self.parameters = parameters.copy()
        self.noise = noise_probs
        self.rate = learning_rate
        # A large initial accumulator prevents oversized first updates to the embeddings of rare tokens.
        self.squares = np.full_like(parameters, 100)
        self.random = np.random.default_rng(seed)

    def learn(self, stream: TokenStream) -> None:
        """Run one training pass over every target in the stream, visiting segments in random order."""
        context = self.shape.context
        length = len(stream.targets)
        starts = self.random.permutation(np.arange(0, length - context, STRETCH_LENGTH))
        offsets = np.arange(context + STRETCH_LENGTH)
        noise_cdf = self.noise.cumsum()[:-1]
        for chunk in chunks(len(starts), STRETCHES):
            idx = starts[chunk, None] + offsets
            targets = np.where(
                (offsets >= context) & (idx < length),
                stream.targets.take(idx, mode="clip"),
                NO_TARGET,
            )
            inputs = stream.inputs.take(idx, mode="clip")
            batch = TokenStream(
                *(
                    np.concatenate([np.zeros(context, np.intp), arr.ravel()])
                    for arr in (inputs, targets)
                )
            )
            # Stratified sampling of the noise distribution: unbiased, with lower variance than independent draws.
            quantiles = (
                np.arange(NOISE_SAMPLES) + self.random.random((len(idx), NOISE_SAMPLES))
            ) / NOISE_SAMPLES
            noise_samples = np.searchsorted(noise_cdf, quantiles)
            gradient = contrastive_gradient(
                self.shape, self.parameters, batch, noise_samples, self.noise
            )
            self.squares += gradient**2
            self.parameters -= self.rate * gradient / np.sqrt(self.squares)
