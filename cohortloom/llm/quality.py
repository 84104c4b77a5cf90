"""A weakly supervised quality classifier that needs no manual labels.

Overlapping labelling functions vote on every document. Expectation-maximisation over the votes of the
whole corpus estimates each function's accuracy, and the resulting posterior labels train a linear
scorer on hashed features, which also scores the documents on which the labelling functions abstain.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    col,
    count,
    lit,
    min_by,
    xxhash64,
)

from cohortloom.functions.literals import array_literal
from cohortloom.functions.vectors import to_arrow_array, to_matrix
from cohortloom.llm.batches import (
    Batches,
    Words,
    to_list_array,
    blocks,
    offsets_to_segment_ids,
)
from cohortloom.llm.documents import (
    select_id_and_text,
    unique_column_name,
    sanitize_text,
)
from cohortloom.llm.gathering import is_sampled
from cohortloom.llm.labellers import (
    LABELLING_FUNCTIONS,
    LabellingFunction,
    LabelModel,
    apply_labelling_functions,
    fit_label_model,
    compute_text_metrics,
    compute_word_traits,
    tokenize_texts,
)
from cohortloom.llm.model_files import read_model_params, write_model_params

WORD_SLOTS, MEASURE_SLOTS = 1 << 13, 1 << 13
NUM_FEATURES = WORD_SLOTS + MEASURE_SLOTS
BLOCK_BYTES = 2 << 20

# Documents sampled per distinct vote pattern, so that the training set also covers low-quality text
# that is too rare to appear in a uniform sample.
SAMPLES_PER_PATTERN = 4

# Each metric gets one hashed indicator per bin edge it crosses, so the scorer can fit non-linear effects.
_RATIO_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.8])
_COUNT_BIN_EDGES = np.array([1, 2, 3, 4, 6, 8, 10, 12, 16, 24, 32, 64])
_COUNT_METRICS = ("n_words", "n_distinct", "word_length")


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def _tokenize_and_measure(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    words = tokenize_texts(texts)
    return words, compute_text_metrics(words, compute_word_traits(words.distinct))


def _build_hashed_features(
    words: Words, metrics: dict[str, np.ndarray]
) -> _SparseFeatures:
    """Build hashed features: square-root frequencies of lower-cased words, and bin indicators for each metric."""
    terms = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_slots = np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % WORD_SLOTS
    flat_indices = [
        offsets_to_segment_ids(words.bounds) * NUM_FEATURES + word_slots[words.codes]
    ]
    for name, values in metrics.items():
        in_bin = (
            values[:, None] < _COUNT_BIN_EDGES
            if name in _COUNT_METRICS
            else values[:, None] >= _RATIO_BIN_EDGES
        )
        hashes = np.array(
            [
                zlib.crc32(f"{name}:{bin_id}".encode())
                for bin_id in range(in_bin.shape[1])
            ]
        )
        text_ids, bin_ids = np.nonzero(in_bin)
        flat_indices.append(
            text_ids * NUM_FEATURES + WORD_SLOTS + hashes[bin_ids] % MEASURE_SLOTS
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_ids, slots = np.divmod(unique_indices, NUM_FEATURES)
    values = np.where(
        slots < WORD_SLOTS,
        np.sqrt(counts / np.maximum(metrics["n_words"], 1)[text_ids]),
        1,
    )
    offsets = np.searchsorted(text_ids, np.arange(len(words.bounds)))
    return _SparseFeatures(offsets, slots.astype(np.int16), values.astype(np.float32))


class QualityModel(NamedTuple):
    """A label model and the linear scorer trained on its labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        params = read_model_params(spark, path)
        return cls(
            LabelModel(params.clean_share, np.array(params.vote_rates)),
            np.array(params.weights),
            params.bias,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so that later batches can be scored consistently."""
        write_model_params(
            spark, path, **self.labels._asdict(), weights=self.weights, bias=self.bias
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is clean, or zero if it has no words."""

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = [np.zeros(0)]
            for block in blocks([pa.record_batch({"text": texts})], BLOCK_BYTES):
                words, metrics = _tokenize_and_measure(block["text"])
                offsets, slots, values = _build_hashed_features(words, metrics)
                margins = np.bincount(
                    offsets_to_segment_ids(offsets),
                    self.weights[slots] * values,
                    len(block),
                )
                scores.append(
                    (metrics["n_words"] > 0) / (1 + np.exp(-margins - self.bias))
                )
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses it.
        return predict_quality.asNondeterministic()(text)


def _fit_scorer(
    features: _SparseFeatures,
    targets: np.ndarray,
    n_iter: int = 80,
    l2_penalty: float = 0.3,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels using full-batch AdaGrad with momentum."""
    rows = offsets_to_segment_ids(features.bounds)
    slots = features.slots.astype(np.intp)
    values = features.values
    weights = np.zeros(NUM_FEATURES + 1)
    velocity = np.zeros(NUM_FEATURES + 1)
    grad_sq_sum = np.ones(NUM_FEATURES + 1)
    for _ in range(n_iter):
        margins = np.bincount(rows, weights[slots] * values, len(targets)) + weights[-1]
        errors = 1 / (1 + np.exp(-margins)) - targets
        gradient = (
            np.append(
                np.bincount(slots, errors[rows] * values, NUM_FEATURES), errors.sum()
            )
            + l2_penalty * weights
        )
        grad_sq_sum += gradient**2
        velocity = 0.8 * velocity - 0.3 * gradient / np.sqrt(grad_sq_sum)
        weights += velocity
    return weights[:-1], float(weights[-1])


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    sample_rows: int = 6000,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on its labels.

    The driver collects only the counts of distinct vote patterns (at most ``3 ** len(labelling_functions)``)
    and the hashed features of at most ``sample_rows`` training documents. Up to a quarter of that
    sample is stratified by vote pattern; the rest is uniform.
    """

    def compute_votes(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            votes = apply_labelling_functions(
                _tokenize_and_measure(block["text"])[1], labelling_functions
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "votes": to_arrow_array(votes)}
            )

    docs = select_id_and_text(docs)
    sample_exprs = [
        min_by("doc_id", xxhash64("doc_id", lit(salt)))
        for salt in range(SAMPLES_PER_PATTERN)
    ]
    vote_patterns = (
        docs.mapInArrow(compute_votes, "doc_id long, votes array<tinyint>")
        .groupBy("votes")
        .agg(
            count("*").alias("count"),
            array_compact(array(*sample_exprs)).alias("drawn"),
        )
        .withColumn("tie", xxhash64("votes"))
        .toArrow()
        .sort_by([("count", "descending"), ("tie", "ascending")])
    )
    counts = vote_patterns["count"].to_numpy()
    label_model = fit_label_model(
        to_matrix(vote_patterns["votes"]).reshape(-1, len(labelling_functions)), counts
    )

    def build_examples(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            words, metrics = _tokenize_and_measure(block["text"])
            offsets, slots, values = _build_hashed_features(words, metrics)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "target": label_model.posterior(
                        apply_labelling_functions(metrics, labelling_functions),
                        count_abstentions=False,
                    ),
                    "slots": to_list_array(offsets, slots),
                    "values": to_list_array(offsets, values),
                }
            )

    stratified_ids = (
        pc.list_flatten(vote_patterns["drawn"]).unique()[: sample_rows // 4].to_pylist()
    )
    in_stratified_sample = array_contains(
        array_literal(stratified_ids, "array<bigint>"), col("doc_id")
    )
    examples = (
        docs.filter(
            in_stratified_sample | is_sampled(sample_rows, int(counts.sum()), "doc_id")
        )
        .mapInArrow(
            build_examples,
            "doc_id long, target double, slots array<smallint>, values array<float>",
        )
        .orderBy(in_stratified_sample.desc(), xxhash64("doc_id"))
        .limit(sample_rows)
        .toArrow()
    )
    slots, values = (examples[name].combine_chunks() for name in ("slots", "values"))
    features = _SparseFeatures(
        slots.offsets.to_numpy(),
        slots.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return QualityModel(
        label_model, *_fit_scorer(features, examples["target"].to_numpy())
    )


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``keep`` for every row, fitting a model if none is given.

    The threshold is inclusive. Null, empty and blank texts score zero, and long texts are not
    truncated. Null ids and duplicate rows are scored normally. Empty input gives empty output.
    """
    score = (model or fit_quality_model(docs)).score(col("text"))
    scored = select_id_and_text(docs).select("doc_id", score.alias("quality_score"))
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`classify_quality` keeps, with all columns unchanged."""
    score_col = unique_column_name(docs, "quality_score")
    scored = docs.withColumn(
        score_col, (model or fit_quality_model(docs)).score(sanitize_text())
    )
    return scored.filter(col(score_col) >= threshold).drop(score_col)
