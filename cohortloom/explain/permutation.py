"""Permutation importance: the drop in model accuracy when one raw column is permuted."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    xxhash64,
)

from cohortloom.functions.vectors import chunks, to_matrix
from cohortloom.models.classifiers import Forest
from cohortloom.models.registry import SavedModel
from cohortloom.operators.columns import require_columns
from cohortloom.operators.ranking import rank_top_n, with_position
from cohortloom.sources.scratch import materialize

# Score margins below this fraction of the maximum possible score may be floating-point error.
_TOLERANCE = 1e-9


def with_donor_inputs(df: DataFrame, n_repeats: int, seed: int) -> DataFrame:
    """Pair each row with the inputs of a random ``donor`` row, once per ``shuffle_no`` (1-based).

    Row ids are randomly ordered once per repeat, plus once as a baseline. Joining the orderings on
    position gives uniform permutations of the whole table without skew in the join keys.
    """
    exploded_df = df.select(
        "row_id", explode(sequence(lit(0), lit(n_repeats))).alias("shuffle_no")
    )
    row_hash = xxhash64(lit(seed), "shuffle_no", "row_id")
    # Spark sorts fastest when the first key decides the order, so pack shuffle_no and the hash's high bits into it.
    prefix_bits = n_repeats.bit_length() + 1
    sort_key = shiftleft(
        col("shuffle_no").cast("bigint"), 64 - prefix_bits
    ) + shiftright(row_hash, prefix_bits)
    ordered_df, n_ordered = with_position(exploded_df, sort_key, row_hash, "row_id")
    n_rows = max(n_ordered // (n_repeats + 1), 1)
    indexed_df = ordered_df.withColumn("position", col("position") % n_rows).join(
        df.hint("merge"), "row_id"
    )
    donors_df = indexed_df.filter("shuffle_no > 0").select(
        "position", "shuffle_no", col("inputs").alias("donor")
    )
    baseline_df = indexed_df.filter("shuffle_no = 0").drop("shuffle_no")
    return donors_df.join(baseline_df.hint("merge"), "position").drop("position")


def _may_change_class(
    forest: Forest, inputs: np.ndarray, donor: np.ndarray, input_masks: np.ndarray
) -> np.ndarray:
    """Return a (column, row) mask of where substituting the donor's value may change the predicted class.

    ``input_masks`` marks the model inputs derived from each column. A permuted row is re-evaluated only in
    trees where it diverges from the original decision path, starting at the point of divergence.
    """
    n_rows = len(inputs)
    row_offsets = np.arange(len(inputs)) * inputs.shape[1]
    flat = np.concatenate([inputs.ravel(), donor.ravel()])
    children = forest.children.ravel()
    node_columns = np.vstack([input_masks, ~input_masks.any(axis=0)]).argmax(axis=0)[
        forest.input_no
    ]
    class_values = np.ascontiguousarray(forest.values.T)
    scores = np.zeros((len(class_values), n_rows))
    deltas = np.zeros((len(class_values), len(input_masks) * n_rows))

    def descend(node: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return children.take(
            2 * node
            + (
                flat.take(offset + forest.input_no.take(node))
                > forest.threshold.take(node)
            )
        )

    for root in forest.roots:
        leaf, divergences = np.full(n_rows, root), []
        while forest.input_no.take(leaf).max(initial=-1) >= 0:
            node, leaf, donor_child = (
                leaf,
                descend(leaf, row_offsets),
                descend(leaf, row_offsets + inputs.size),
            )
            row = np.flatnonzero(donor_child != leaf)
            divergences.append(
                (
                    node_columns.take(node.take(row)) * n_rows + row,
                    donor_child.take(row),
                )
            )
        first_divergence = np.full((len(input_masks) + 1) * n_rows, -1, np.int32)
        for pair_idx, node in reversed(divergences):
            first_divergence[pair_idx] = node
        pair_idx = np.flatnonzero(first_divergence[: len(input_masks) * n_rows] >= 0)
        node, column = (
            first_divergence.take(pair_idx).astype(np.intp),
            pair_idx // n_rows,
        )
        row = pair_idx - column * n_rows
        offset = row_offsets.take(row)
        while len(active := np.flatnonzero(forest.input_no.take(node) >= 0)):
            cur = node.take(active)
            node[active] = descend(
                cur,
                offset.take(active)
                + (node_columns.take(cur) == column.take(active)) * inputs.size,
            )
        for score, delta, values in zip(scores, deltas, class_values):
            score += (base_values := values.take(leaf))
            np.add.at(delta, pair_idx, values.take(node) - base_values.take(row))

    permuted_scores = (
        deltas.reshape(len(class_values), len(input_masks), n_rows) + scores[:, None]
    )
    predicted_scores = np.take_along_axis(
        permuted_scores, scores.argmax(axis=0)[None, None], axis=0
    )
    epsilon = _TOLERANCE * len(forest.roots) * np.abs(class_values).max()
    is_dominated = (permuted_scores < predicted_scores - epsilon) & (
        scores < scores.max(axis=0) - epsilon
    )[:, None]
    return is_dominated.sum(axis=0) < len(class_values) - 1


def permutation_importance(
    df: DataFrame, model: SavedModel, columns: Sequence[str], n_repeats: int, seed: int
) -> DataFrame:
    """Compute ``importance_mean``, ``importance_std``, ``rank_no`` and ``base_accuracy`` for each column.

    ``df`` must have a unique ``row_id`` and a class index in ``label``. All model inputs derived from
    a column are permuted together. The same donor row is used for every column, so rows are shuffled
    once per repeat and the permuted copies exist only inside a task.
    """
    require_columns(df, model.encoder.source_columns)
    encoded_df = materialize(
        df.select("row_id", "label", model.encoder.vector(df).alias("inputs"))
    )
    classifier = model.classifier
    sources = [model_input.source_column for model_input in model.encoder.inputs]
    used_inputs = classifier.used_inputs()
    names = list(dict.fromkeys(columns))
    input_masks = np.array(
        [
            [i in used_inputs and source == name for i, source in enumerate(sources)]
            for name in names
        ]
    )
    is_forest = isinstance(classifier, Forest)

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_matrix(batch["inputs"])
            donor = to_matrix(batch["donor"])
            labels, repeat_idx = (
                batch["label"].to_numpy(),
                batch["shuffle_no"].to_numpy() - 1,
            )
            is_correct = classifier.probabilities(inputs).argmax(axis=1) == labels
            n_rows, n_correct = (
                np.bincount(idx, minlength=n_repeats)
                for idx in (repeat_idx, repeat_idx[is_correct])
            )
            differs = np.ascontiguousarray((inputs != donor).T)
            needs_rescoring = np.array(
                [differs[mask].any(axis=0) for mask in input_masks]
            )
            if is_forest:
                needs_rescoring &= _may_change_class(
                    classifier, inputs, donor, input_masks
                )
            pairs = np.argwhere(needs_rescoring)
            correct_drop = np.zeros((len(names), n_repeats), np.int64)
            for chunk in chunks(len(pairs), len(inputs)):
                column, row = pairs[chunk].T
                permuted = np.where(input_masks[column], donor[row], inputs[row])
                permuted_correct = (
                    classifier.probabilities(permuted).argmax(axis=1) == labels[row]
                )
                np.add.at(
                    correct_drop,
                    (column, repeat_idx[row]),
                    is_correct[row].astype(np.int64) - permuted_correct,
                )
            yield pa.record_batch(
                {
                    "feature": [name for name in names for _ in range(n_repeats)],
                    "shuffle_no": np.tile(np.arange(n_repeats), len(names)),
                    "seen": np.tile(n_rows, len(names)),
                    "hits": np.tile(n_correct, len(names)),
                    "lost": correct_drop.ravel(),
                }
            )

    importance_df = (
        with_donor_inputs(encoded_df, n_repeats, seed)
        .drop("row_id")
        .mapInArrow(
            count_correct,
            "feature string, shuffle_no bigint, seen bigint, hits bigint, lost bigint",
        )
        .groupBy("feature", "shuffle_no")
        .agg(*(F.sum(name).alias(name) for name in ("seen", "hits", "lost")))
        .groupBy("feature")
        .agg(
            expr("sum(hits) / sum(seen) AS base_accuracy"),
            expr("sum(lost) / sum(seen) AS importance_mean"),
            expr("stddev_pop(lost) / max(seen) AS importance_std"),
        )
    )
    # Ranking reads its input twice, so materialize it to avoid recomputing all permutations and predictions.
    return rank_top_n(
        materialize(importance_df), len(columns), desc("importance_mean"), "feature"
    )
