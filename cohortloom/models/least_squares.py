"""Linear and RBF kernel models, fitted from cross-products aggregated by Spark.

The aggregates form a Gram matrix with one row per feature or landmark, so training takes a few scans
and memory use is independent of the row count. Cross-products between categorical features are sparse.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from cohortloom.functions.vectors import chunks, map_vectors, to_matrix
from cohortloom.models.base import Examples, Predictor, with_probabilities
from cohortloom.operators.array_sums import sum_arrays
from cohortloom.operators.input_layout import UNSEEN_CODE, FeatureLayout
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import write_table

log = logging.getLogger(__name__)

# The normal equations are solved directly up to this many features, and iteratively above it.
MAX_DIRECT_INPUTS = 1_000

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_RANK_CUTOFF = 1e-11

# Number of classes that share cross-product computations. Each extra class doubles the possible row groups.
_CLASSES_PER_BATCH = 5

# Sized so that each chunk's arrays fit in the CPU cache.
_KERNEL_VALUES_PER_STEP = 32_768


def _cross_products(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the Gram matrix of the columns, ordered as features, intercept, target."""
    augmented = np.column_stack([features, np.ones(len(features)), targets])
    return augmented.T @ augmented


def _cross_products_by_class(
    features: np.ndarray, signs: np.ndarray, counts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield :func:`_cross_products` for each column of ``signs``, over the rows selected by the mask ``counts``.

    Rows selected for the same set of classes are grouped, so their products are computed once and reused.
    """
    n_features = features.shape[1]
    for class_slice in chunks(signs.shape[1], _CLASSES_PER_BATCH):
        mask = counts[:, class_slice]
        grams = np.zeros((mask.shape[1], n_features, n_features))
        bitmasks = mask @ (1 << np.arange(mask.shape[1]))
        for bitmask in np.unique(bitmasks[bitmasks > 0]):
            row_indices = np.flatnonzero(bitmasks == bitmask)
            group_features = (
                features if len(row_indices) == len(features) else features[row_indices]
            )
            group_gram = group_features.T @ group_features
            for class_idx in np.flatnonzero(mask[row_indices[0]]):
                grams[class_idx] += group_gram
        extra_columns = np.stack([mask.T, (signs[:, class_slice] * mask).T], axis=1)
        cross_terms = (extra_columns.reshape(-1, len(features)) @ features).reshape(
            -1, 2, n_features
        )
        for gram, cross, extra in zip(grams, cross_terms, extra_columns):
            yield np.block([[gram, cross.T], [cross, extra @ extra.T]])


class RbfFeatures(NamedTuple):
    """RBF kernel features: exp(-gamma * squared distance) between a row and each landmark."""

    landmarks: np.ndarray
    gamma: float
    layout: FeatureLayout = FeatureLayout()

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        features = np.empty((len(inputs), len(self.landmarks)))
        chunk_size = max(_KERNEL_VALUES_PER_STEP // len(self.landmarks), 1)
        for chunk, exponents in self.layout.all_distances(
            inputs, self.landmarks, chunk_size
        ):
            exponents *= -self.gamma
            np.exp(exponents, out=features[chunk])
        return features


@dataclass(frozen=True, eq=False)
class LinearPredictor:
    """A linear model over the input features or their kernel features.

    The last row of ``coefficients`` holds the intercepts. There is a single column for regression,
    or one column per class for the one-vs-rest margins.
    """

    coefficients: np.ndarray
    kernel: RbfFeatures | None = None
    classifies: bool = False
    layout: FeatureLayout = FeatureLayout()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: FeatureLayout
    ) -> "LinearPredictor":
        """Load a model written by :meth:`save`."""
        coefficients, landmarks, gamma, is_classifier = spark.read.parquet(path).first()
        kernel = RbfFeatures(np.array(landmarks), gamma, layout) if gamma else None
        return cls(np.array(coefficients), kernel, is_classifier, layout)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        kernel_params = (
            (self.kernel.landmarks.tolist(), self.kernel.gamma)
            if self.kernel
            else (None, None)
        )
        schema = (
            "coefficients array<array<double>>, landmarks array<array<double>>, "
            "gamma double, classifies boolean"
        )
        row = (self.coefficients.tolist(), *kernel_params, self.classifies)
        write_table(create_local_dataframe(spark, [row], schema), path)

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        if self.kernel:
            return self.kernel(inputs) @ self.coefficients[:-1] + self.coefficients[-1]
        scaled, codes = self.layout.split(inputs)
        category_coefs = self.coefficients[
            self.layout.first_inputs(scaled.shape[1])[:-1] + codes
        ]
        categorical_term = (category_coefs * (codes != UNSEEN_CODE)[:, :, None]).sum(
            axis=1
        )
        return (
            scaled @ self.coefficients[: scaled.shape[1]]
            + categorical_term
            + self.coefficients[-1]
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of a packed feature matrix."""
        # Under the squared hinge loss the margin estimates 2p - 1; softplus keeps p above zero.
        scores = np.logaddexp(0, 10 * (self.outputs(inputs) + 1))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, for classification, ``probabilities``."""
        if not self.classifies:
            return rows.withColumn(
                "prediction", map_vectors(self.outputs, "inputs", "array<double>")[0]
            )
        return with_probabilities(
            rows, map_vectors(self.probabilities, "inputs", "array<double>")
        )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares regression, using the minimum-norm solution.

    One-hot features are collinear, so the prediction for an unseen category would otherwise be ambiguous.
    """

    randomized: ClassVar[bool] = False

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit with one scan for the cross-products and one for the category co-occurrence counts."""
        layout = train.layout
        n_scaled = train.n_scaled
        n_features = train.width
        offsets = layout.first_inputs(n_scaled)

        def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            """Yield the cross-products of [all features, intercept] with [scaled features, intercept, target]."""
            scaled, codes = layout.split(to_matrix(batch["inputs"]))
            augmented = np.column_stack(
                [scaled, np.ones(len(batch)), batch["label"].to_numpy()]
            )
            products = np.zeros((n_features + 1, n_scaled + 2))
            products[:n_scaled], products[-1] = scaled.T @ augmented, augmented.sum(
                axis=0
            )
            for offset, col_codes in zip(offsets, codes.T):
                np.add.at(
                    products,
                    offset + col_codes[col_codes != UNSEEN_CODE],
                    augmented[col_codes != UNSEEN_CODE],
                )
            yield products

        (products,) = sum_arrays(
            train.rows, train.partitions, compute_batch_stats, lambda _, total: total
        )
        xtx_scaled = products[:-1, :-2]
        feature_sums = products[:-1, -2]
        xty = products[:-1, -1]
        n_rows, target_sum = products[-1, -2:]
        left_idx, right_idx, pair_counts = _category_cooccurrences(train)

        def multiply_centred_gram(weights: np.ndarray) -> np.ndarray:
            result = xtx_scaled @ weights[:n_scaled] + np.bincount(
                left_idx, pair_counts * weights[right_idx], n_features
            )
            result[:n_scaled] += weights[n_scaled:] @ xtx_scaled[n_scaled:]
            result[n_scaled:] += (feature_sums * weights)[n_scaled:]
            return result - feature_sums * (feature_sums @ weights / n_rows)

        weights = _solve_min_norm(
            multiply_centred_gram, xty - feature_sums * target_sum / n_rows
        )
        return LinearPredictor(
            np.append(weights, (target_sum - feature_sums @ weights) / n_rows)[:, None],
            layout=layout,
        )


def _category_cooccurrences(
    train: Examples,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count co-occurring one-hot features, returning a symmetric matrix in COO form (row, column, count)."""
    offsets = train.layout.first_inputs(train.n_scaled)[:-1]
    index_exprs = [
        f"nullif(bigint(inputs[{train.n_scaled + i}]), {UNSEEN_CODE}) + {offset}"
        for i, offset in enumerate(offsets)
    ]
    if len(index_exprs) < 2:
        return (np.zeros(0, np.int64),) * 3
    pairs_sql = ", ".join(
        f"named_struct('one', {left}, 'other', {right})"
        for left, right in combinations(index_exprs, 2)
    )
    pair_counts = (
        train.rows.selectExpr(f"inline(array({pairs_sql}))")
        .dropna()
        .groupBy("one", "other")
        .count()
        .toArrow()
    )
    left_idx, right_idx, counts = (column.to_numpy() for column in pair_counts.columns)
    return (
        np.append(left_idx, right_idx),
        np.append(right_idx, left_idx),
        np.tile(counts, 2),
    )


def _solve_min_norm(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` for the minimum-norm x, which conjugate gradient reaches when started at zero."""
    if len(target) <= MAX_DIRECT_INPUTS:
        matrix = np.array(list(map(matvec, np.eye(len(target))))).reshape(
            len(target), len(target)
        )
        return np.linalg.pinv(matrix, _RANK_CUTOFF, hermitian=True) @ target
    solution = np.zeros(len(target))
    residual = target
    direction = target
    for _ in range(10 * len(target)):
        residual_sq = residual @ residual
        if residual_sq <= _RANK_CUTOFF**2 * (target @ target):
            return solution
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual) / residual_sq
    log.warning(
        "The least-squares fit had not converged after %d steps.", 10 * len(target)
    )
    return solution


@dataclass(frozen=True)
class RbfKernelMachine:
    """An RBF kernel machine trained on all rows, using the Nystroem approximation with random landmarks.

    Classification uses one-vs-rest support vector machines with the squared hinge loss; regression
    uses kernel ridge regression. ``gamma`` defaults to
    1 / (number of features * pooled variance of their training values).
    """

    gamma: float | None = None
    landmarks: int = 256
    cost: float = 1.0
    tolerance: float = 2e-3
    max_passes: int = 20
    randomized: ClassVar[bool] = True

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit with Newton's method, which takes one pass for regression and a few for classification."""
        landmarks = np.unique(
            to_matrix(train.sample(self.landmarks, seed)["inputs"]), axis=0
        )
        kernel = RbfFeatures(landmarks, self.gamma or _scale_gamma(train), train.layout)
        coefs = best_coefs = np.zeros((train.class_count or 1, len(landmarks) + 1))
        best_objective = np.inf
        for _ in range(self.max_passes):
            objective, expected_objective, next_coefs = self._newton_step(
                train, kernel, coefs
            )
            if objective > best_objective:
                coefs = (coefs + best_coefs) / 2
            elif not train.class_count or expected_objective >= objective * (
                1 - self.tolerance
            ):
                return LinearPredictor(next_coefs.T, kernel, train.class_count > 0)
            else:
                best_coefs = coefs
                best_objective = objective
                coefs = next_coefs
        log.warning(
            "The kernel machine had not converged after %d passes.", self.max_passes
        )
        return LinearPredictor(best_coefs.T, kernel, classifies=True)

    def _newton_step(
        self, train: Examples, kernel: RbfFeatures, coefs: np.ndarray
    ) -> tuple[float, float, np.ndarray]:
        """Solve a regularised least-squares problem on the active set: the rows that incur a loss under ``coefs``.

        Returns the objective on those rows before and after the step, and the updated coefficients.
        """
        is_classifier = train.class_count > 0
        reg_strength = 1 / (2 * self.cost)

        def compute_batch_stats(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            features = kernel(to_matrix(batch["inputs"]))
            labels = batch["label"].to_numpy()
            if not is_classifier:
                yield _cross_products(features, labels)
                return
            signs = np.where(labels[:, None] == np.arange(len(coefs)), 1.0, -1.0)
            inside_margin = signs * (features @ coefs[:, :-1].T + coefs[:, -1]) < 1
            yield from _cross_products_by_class(features, signs, inside_margin)

        def solve(output_idx: int, products: np.ndarray) -> np.ndarray:
            quad_form = products + np.pad(
                reg_strength * kernel(kernel.landmarks), (0, 2)
            )
            # A small proximal term keeps underdetermined directions at their current coefficients.
            damping = (
                _RANK_CUTOFF
                * quad_form.diagonal()[:-1].max()
                * np.eye(len(quad_form) - 1)
            )
            solution = np.linalg.solve(
                quad_form[:-1, :-1] + damping,
                quad_form[:-1, -1] + damping @ coefs[output_idx],
            )
            augmented_coefs = np.append(coefs[output_idx], -1.0), np.append(
                solution, -1.0
            )
            return np.append(
                [vector @ quad_form @ vector for vector in augmented_coefs], solution
            )

        results = np.array(
            sum_arrays(train.rows, train.tasks, compute_batch_stats, solve)
        )
        return results[:, 0].sum(), results[:, 1].sum(), results[:, 2:]


def _scale_gamma(train: Examples) -> float:
    value_sql = f"if(pos < {train.n_scaled}, col, double(col != {UNSEEN_CODE}))"
    sums = (
        train.rows.select(posexplode("inputs"))
        .selectExpr(f"sum({value_sql})", f"sum({value_sql} * {value_sql})")
        .first()
    )
    mean, mean_square = (total / (train.n_rows * train.width) for total in sums)
    variance = mean_square - mean**2
    return (
        1 / (train.width * variance) if variance > _RANK_CUTOFF * mean_square else 1.0
    )
