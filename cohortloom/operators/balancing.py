"""Correct class imbalance with class weights or random oversampling."""

from collections.abc import Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cohortloom.functions.literals import array_literal, map_lookup
from cohortloom.operators.ranking import with_position
from cohortloom.session import core_count
from cohortloom.sources.scratch import collect_at_most

# A column with more distinct values than this is not a valid classification target.
MAX_CLASSES = 10_000

COPIES_PER_BUNDLE = 10_000


def get_class_counts(rows: DataFrame, label: str) -> dict[Any, int]:
    """Return the row count per class, in ascending label order. Labels must not be null."""
    counts_df = rows.groupBy(label).count()
    return dict(
        sorted(collect_at_most(counts_df, MAX_CLASSES, f"classes in column {label}"))
    )


def compute_balanced_weights(class_counts: Mapping[Any, int]) -> dict[Any, float]:
    """Return n_rows / (n_classes * class size) for each class, so all classes have equal total weight."""
    n_rows = sum(class_counts.values())
    return {
        value: n_rows / (len(class_counts) * count)
        for value, count in class_counts.items()
    }


def balanced_weight_expr(rows: DataFrame, label: str) -> Column:
    """Return a column with each row's class weight from :func:`compute_balanced_weights`."""
    weights = compute_balanced_weights(get_class_counts(rows, label))
    return map_lookup(
        col(label), weights, rows.schema[label].dataType.simpleString(), "double"
    )


def with_copies(
    rows: DataFrame, key: str, label: str, class_counts: Mapping[Any, int], seed: int
) -> DataFrame:
    """Add ``copies``: 1 plus the number of times the row is sampled to match the majority class size.

    Each sample's ID is hashed to a position within its class. Samples are pre-aggregated map-side,
    so a single-row class that is sampled a billion times shuffles only one count per task.
    """
    counts = list(class_counts.values())
    deficits = [max(counts) - count for count in counts]
    cumulative_deficits = array_literal(list(accumulate(deficits)), "array<bigint>")
    class_index = size(F.filter(cumulative_deficits, lambda end: end <= col("id")))
    class_offset = array_literal([0, *accumulate(counts)], "array<bigint>")[
        col("class_no")
    ]
    class_size = array_literal(counts, "array<bigint>")[col("class_no")]
    sample_counts_df = (
        rows.sparkSession.range(sum(deficits))
        .withColumn("class_no", class_index)
        .groupBy(
            (class_offset + pmod(xxhash64(lit(seed), "id"), class_size)).alias(
                "position"
            )
        )
        .agg(F.count("*").alias("copies"))
    )
    joined_df = with_position(rows, label, key).rows.join(
        sample_counts_df, "position", "left"
    )
    return joined_df.withColumn("copies", coalesce("copies", lit(0)) + 1).drop(
        "position"
    )


def replicate_rows(rows: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, replacing that column with a 1-based ``copy_no``.

    Rows with very many copies are first split into chunks and repartitioned to avoid skew.
    """
    copies = col("copies")
    chunk_start = col("copy_no")
    chunk_starts = sequence(lit(1), copies, lit(COPIES_PER_BUNDLE))
    chunks_df = rows.withColumn("copy_no", explode(chunk_starts))
    is_skewed = copies > COPIES_PER_BUNDLE
    repartitioned_df = chunks_df.filter(is_skewed).repartition(
        core_count(rows.sparkSession)
    )
    copy_numbers = sequence(
        chunk_start, least(copies, chunk_start + COPIES_PER_BUNDLE - 1)
    )
    return (
        chunks_df.filter(~is_skewed)
        .union(repartitioned_df)
        .withColumn("copy_no", explode(copy_numbers))
        .drop("copies")
    )


def oversample(
    rows: DataFrame, key: str, label: str, seed: int
) -> tuple[DataFrame, int]:
    """Oversample each class with replacement to the majority class size, keeping all original rows.

    Return the balanced DataFrame and its row count.
    """
    class_counts = get_class_counts(rows, label)
    balanced_df = replicate_rows(with_copies(rows, key, label, class_counts, seed))
    return balanced_df, len(class_counts) * max(class_counts.values(), default=0)
