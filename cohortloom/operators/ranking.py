"""Row numbering, running totals and top-N without moving a whole table or group to one partition."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cohortloom.functions.literals import array_literal
from cohortloom.sources.scratch import materialize

# Approximate limit on the per-partition top rows that a single task merges.
MAX_ROWS_TO_MERGE = 1_000_000
HISTOGRAM_BUCKETS = 4096

# monotonically_increasing_id() stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33


class PositionedRows(NamedTuple):
    """A DataFrame with a ``position`` column, and its row count."""

    rows: DataFrame
    n_rows: int


def with_position(df: DataFrame, *order_by: Column | str) -> PositionedRows:
    """Add a zero-based global row number, ``position``, given a total order.

    Rows are range-partitioned and numbered within each partition. Only each partition's size and
    first id are collected, to compute its offset. Spark re-evaluates a sort expression for every
    comparison, so an expensive one should be added as a column first.
    """
    partitioned_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_rows = 0
    for partition_id, first_row_id, size in partition_stats:
        offsets[partition_id] = n_rows - first_row_id
        n_rows += size
    position = col("_serial") + get(
        array_literal(offsets, "array<bigint>"), col("_range")
    )
    return PositionedRows(
        partitioned_df.withColumn("position", position).drop("_range", "_serial"),
        n_rows,
    )


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight_col: str
) -> DataFrame:
    """Add ``weight_before``, the sum over a group's preceding rows, and ``weight_total``, the group sum.

    ``order_col`` must be unique within a group, and group keys must not be null. Large groups are
    range-partitioned and summed per partition, so this scales to any group size.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.sum(weight_col).alias("_weight"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - col("_weight")
            ).alias("_start"),
            F.sum("_weight").over(group_window).alias("weight_total"),
        )
    )
    running_sum = F.sum(weight_col).over(
        Window.partitionBy(*group_cols, "_range").orderBy(order_col)
    )
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_range"])
        .withColumn("weight_before", col("_start") + running_sum - col(weight_col))
        .drop("_range", "_start")
    )


def find_key_at_position(
    df: DataFrame, key_col: str, position: int, low: int, high: int
) -> int:
    """Return the integer key at a zero-based position in ascending order, given the min and max keys.

    Avoids a sort: each pass builds an equal-width histogram and narrows the search to one bucket.
    """
    while low < high:
        bucket_width = (high - low) // HISTOGRAM_BUCKETS + 1
        bucket = expr(f"(CAST({key_col} AS DECIMAL(20, 0)) - {low}) div {bucket_width}")
        histogram_df = (
            df.filter(col(key_col).between(low, high))
            .groupBy(bucket)
            .agg(count("*"), F.min(key_col), F.max(key_col))
        )
        for _, size, low, high in sorted(histogram_df.collect()):
            if position < size:
                break
            position -= size
    return low


def get_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in the given order.

    A single task merges the top rows of every partition. If there are too many, they are merged
    in two stages.
    """
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions * n > MAX_ROWS_TO_MERGE:
        row_offset = monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
        local_top_df = (
            df.sortWithinPartitions(*order_by)
            .withColumn("_place", row_offset)
            .filter(col("_place") < n)
        )
        df = local_top_df.drop("_place").repartition(math.isqrt(n_partitions))
    return df.orderBy(*order_by).limit(n)


def rank_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the rows of :func:`get_top_n` with a one-based ``rank_no``, given a total order."""
    return get_top_n(df, n, *order_by).withColumn(
        "rank_no", row_number().over(Window.orderBy(*order_by))
    )
