"""Reproducible holdouts, folds and samples with exact sizes.

Rows are selected in hash order: ascending by the MD5 of ``<seed>:<key>``, where the key is unique.
Results do not depend on row order, partitioning or task retries.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    get,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
)

from cohortloom.functions.literals import array_literal
from cohortloom.operators.lookups import (
    join_lookup,
    estimate_broadcast_size,
    may_broadcast,
)
from cohortloom.operators.ranking import rank_top_n, with_position
from cohortloom.sources.scratch import materialize


def shuffle_key(key_col: str, seed: int | Column) -> Column:
    """Return the hash that defines the pseudo-random row order for a seed."""
    return md5(concat_ws(":", lit(seed).cast("string"), col(key_col).cast("string")))


class StratifyMode(Enum):
    """When to stratify a holdout by class; otherwise rows are sampled uniformly."""

    ALWAYS = auto()
    UNLESS_SINGLETON = auto()
    IF_FEASIBLE = auto()

    def applies(self, min_class_size: int, n_classes: int, min_split_size: int) -> bool:
        """Return whether to stratify; ``min_split_size`` is the smaller of the train and test sizes."""
        if self is StratifyMode.ALWAYS:
            return True
        return min_class_size > 1 and (
            self is StratifyMode.UNLESS_SINGLETON or n_classes <= min_split_size
        )


@dataclass(frozen=True)
class Splits:
    """One or more train/test splits of the same rows.

    ``rows`` has a ``held_out`` array column with one flag per run, so the row count does not grow
    with the number of runs.
    """

    rows: DataFrame
    n_rows: int
    test_sizes: tuple[int, ...]
    stratified: bool

    @classmethod
    def all_training(cls, df: DataFrame) -> "Splits":
        """Create a single run with an empty test set, for a final fit."""
        return cls(
            df.withColumn("held_out", array(lit(False))), df.count(), (0,), False
        )

    @property
    def runs(self) -> int:
        """The number of splits."""
        return len(self.test_sizes)

    def stored(self) -> "Splits":
        """Return a copy with the rows materialized for reuse."""
        return replace(self, rows=materialize(self.rows))

    def marked(self, run_no: int = 1) -> DataFrame:
        """Return all rows with an ``is_test`` flag for the given one-based run."""
        return self.rows.withColumn("is_test", col("held_out")[run_no - 1]).drop(
            "held_out"
        )

    def test_rows(self) -> DataFrame:
        """Return the test rows of all runs, with ``run_no``."""
        # With a non-outer explode, Spark first filters out empty arrays, which computes every hash twice.
        exploded_df = self.rows.select(
            "*", posexplode_outer("held_out").alias("_run", "_is_test")
        )
        test_df = exploded_df.filter("_is_test").withColumn("run_no", col("_run") + 1)
        return test_df.drop("held_out", "_run", "_is_test")


def _allocate_test_counts(
    class_sizes_df: DataFrame, label_col: str, n_rows: int, n_test: int, few: bool
) -> DataFrame:
    """Allocate test rows to classes by the largest remainder method; ties go to the lower label."""
    numerator = f"CAST(_size AS DECIMAL(19, 0)) * {n_test}"
    quotas_df = class_sizes_df.withColumns(
        {
            "_places": expr(f"{numerator} div {n_rows}"),
            "_remainder": expr(f"{numerator} % {n_rows}"),
        }
    )
    order_by = (desc("_remainder"), label_col)
    if few:
        position = row_number().over(Window.orderBy(*order_by)) - 1
        n_unallocated = n_test - F.sum("_places").over(Window.partitionBy())
    else:
        n_unallocated = n_test - quotas_df.agg(F.sum("_places")).first()[0]
        quotas_df = with_position(quotas_df, *order_by).rows
        position = col("position")
    test_count = col("_places") + (position < n_unallocated).cast("int")
    return quotas_df.select(label_col, test_count.alias("_places"))


def _bucket_shuffle_keys(
    df: DataFrame,
    key_col: str,
    strata_cols: Sequence[str],
    seeds: Sequence[int],
    max_stratum_size: int,
) -> DataFrame:
    """Hash each row once per run and bucket by hash prefix into about sqrt(max_stratum_size) buckets."""
    prefix_length = max(1, round(math.log(max(max_stratum_size, 1), 16) / 2))
    runs = posexplode(array_literal(list(seeds), "array<bigint>")).alias(
        "_run", "_seed"
    )
    hashes_df = df.select(key_col, *strata_cols, runs).withColumn(
        "_draw", shuffle_key(key_col, col("_seed"))
    )
    return hashes_df.select(
        "_run",
        *strata_cols,
        "_draw",
        substring("_draw", 1, prefix_length).alias("_bucket"),
    )


def _cutoffs(
    hashes_df: DataFrame, buckets_df: DataFrame, strata_cols: Sequence[str], few: bool
) -> DataFrame:
    """Return the largest hash in each stratum's test set, as an array with one element per run.

    ``buckets_df`` has each bucket's ``count`` and its stratum's test quota, ``_places``. Cumulative
    counts identify the bucket containing the cutoff, and only that bucket is shuffled and sorted.
    """
    group_cols = ["_run", *strata_cols]
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    cutoff_buckets_df = (
        buckets_df.withColumn("_open", col("_places") - cumulative_count + col("count"))
        .filter(col("_open").between(1, col("count")))
        .select(*group_cols, "_bucket", "_open")
    )
    return (
        join_lookup(
            hashes_df, cutoff_buckets_df, [*group_cols, "_bucket"], "inner", small=few
        )
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*group_cols).orderBy("_draw"))
        )
        .filter(col("_rank") == col("_open"))
        .groupBy(*strata_cols)
        .agg(
            sort_array(collect_list(struct("_run", "_draw")))["_draw"].alias("_cutoffs")
        )
    )


def _build_test_flags(key_col: str, seeds: Sequence[int], cutoffs: Column) -> Column:
    return transform(
        array_literal(list(seeds), "array<bigint>"),
        lambda seed, run_idx: coalesce(
            shuffle_key(key_col, seed) <= get(cutoffs, run_idx), lit(False)
        ),
    )


def _test_size(test_fraction: float, n_rows: int) -> int:
    return math.ceil(Fraction(str(test_fraction)) * n_rows)


def make_random_holdouts(
    df: DataFrame,
    key_col: str,
    test_fraction: float,
    seeds: Sequence[int],
    n_rows: int | None = None,
) -> Splits:
    """For each seed, hold out the first ceil(test_fraction * n) rows in hash order."""
    n_rows = df.count() if n_rows is None else n_rows
    n_test = _test_size(test_fraction, n_rows)
    hashes_df = _bucket_shuffle_keys(df, key_col, [], seeds, n_rows)
    buckets_df = (
        hashes_df.groupBy("_run", "_bucket").count().withColumn("_places", lit(n_test))
    )
    cutoffs = _cutoffs(hashes_df, buckets_df, [], few=True).first()[0]
    held_out = _build_test_flags(
        key_col, seeds, array_literal(cutoffs, "array<string>")
    )
    return Splits(
        df.withColumn("held_out", held_out), n_rows, (n_test,) * len(seeds), False
    )


def make_stratified_holdouts(
    df: DataFrame,
    key_col: str,
    label_col: str,
    test_fraction: float,
    seeds: Sequence[int],
    stratify_mode: StratifyMode = StratifyMode.ALWAYS,
) -> Splits:
    """For each seed, hold out ceil(test_fraction * n) rows, preserving class proportions.

    Test quotas are allocated to classes by largest remainder and filled in hash order. The rows
    themselves are never shuffled: each row's hash is compared with the cutoff for its class.
    """
    class_sizes_df = materialize(df.groupBy(label_col).agg(F.count("*").alias("_size")))
    n_classes, n_rows, min_class_size, max_class_size, n_bytes = class_sizes_df.agg(
        F.count("*"),
        F.sum("_size"),
        F.min("_size"),
        F.max("_size"),
        estimate_broadcast_size(),
    ).first()
    if not n_classes:
        return make_random_holdouts(df, key_col, test_fraction, seeds, 0)
    n_test = _test_size(test_fraction, n_rows)
    if not stratify_mode.applies(
        min_class_size, n_classes, min(n_test, n_rows - n_test)
    ):
        return make_random_holdouts(df, key_col, test_fraction, seeds, n_rows)

    few = may_broadcast(n_bytes * len(seeds))
    quotas_df = _allocate_test_counts(class_sizes_df, label_col, n_rows, n_test, few)
    hashes_df = _bucket_shuffle_keys(df, key_col, [label_col], seeds, max_class_size)
    buckets_df = join_lookup(
        hashes_df.groupBy("_run", label_col, "_bucket").count(),
        quotas_df,
        [label_col],
        small=few,
    )
    cutoffs_df = materialize(_cutoffs(hashes_df, buckets_df, [label_col], few))
    flagged_df = join_lookup(df, cutoffs_df, [label_col], small=few).withColumn(
        "held_out", _build_test_flags(key_col, seeds, col("_cutoffs"))
    )
    return Splits(flagged_df.drop("_cutoffs"), n_rows, (n_test,) * len(seeds), True)


@dataclass(frozen=True)
class Folds:
    """Rows with a one-based ``fold_no``. Fold sizes differ by at most one, with the larger folds first."""

    rows: DataFrame
    n_rows: int
    count: int
    stratified: bool

    def as_splits(self) -> Splits:
        """Return one run per non-empty fold, using that fold as the test set."""
        base_size, remainder = divmod(self.n_rows, self.count)
        test_sizes = tuple(
            base_size + (i < remainder) for i in range(min(self.count, self.n_rows))
        )
        held_out = expr(f"transform(sequence(1, {self.count}), no -> no = fold_no)")
        flagged_df = self.rows.withColumn("held_out", held_out).drop("fold_no")
        return Splits(flagged_df, self.n_rows, test_sizes, self.stratified)


def _with_fold_number(positioned_df: DataFrame, fold_idx: Column) -> DataFrame:
    return positioned_df.withColumn("fold_no", (fold_idx + 1).cast("int")).drop(
        "position", "_draw"
    )


def assign_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int, seed: int
) -> Folds:
    """Sort by class and hash, then assign rows to folds round-robin."""
    positioned_df, n_rows = with_position(
        df.withColumn("_draw", shuffle_key(key_col, seed)), label_col, "_draw"
    )
    return Folds(
        _with_fold_number(positioned_df, col("position") % n_folds),
        n_rows,
        n_folds,
        True,
    )


def assign_random_folds(df: DataFrame, key_col: str, n_folds: int, seed: int) -> Folds:
    """Sort by hash, then split the rows into consecutive folds."""
    positioned_df, n_rows = with_position(
        df.withColumn("_draw", shuffle_key(key_col, seed)), "_draw"
    )
    base_size, remainder = divmod(n_rows, n_folds)
    fold_idx = expr(
        f"greatest(position div {base_size + 1}, (position - {remainder}) div {max(base_size, 1)})"
    )
    return Folds(_with_fold_number(positioned_df, fold_idx), n_rows, n_folds, False)


def assign_contiguous_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int
) -> Folds:
    """Assign unshuffled stratified folds by splitting each class into contiguous blocks in key order.

    Each class has as many rows in a fold as it would under round-robin assignment.
    """
    positioned_df, n_rows = with_position(df, label_col, key_col)

    def round_robin_count_sql(row_count: str) -> str:
        return f"(({row_count}) div {n_folds} * folds + least(({row_count}) % {n_folds}, folds))"

    cumulative_count_sql = f"{round_robin_count_sql('max(position) + 1')} - {round_robin_count_sql('min(position)')}"
    fold_ends = expr(
        f"transform(sequence(1, {n_folds}), folds -> min(position) + {cumulative_count_sql})"
    )
    joined_df = join_lookup(
        positioned_df,
        positioned_df.groupBy(label_col).agg(fold_ends.alias("_ends")),
        [label_col],
    )
    fold_idx = size(F.filter("_ends", lambda end: end <= col("position")))
    return Folds(
        _with_fold_number(joined_df, fold_idx).drop("_ends"), n_rows, n_folds, True
    )


def sample_rows(df: DataFrame, key_col: str, sample_size: int, seed: int) -> DataFrame:
    """Return the first ``sample_size`` rows in hash order, with a one-based ``draw_no``."""
    sample_df = rank_top_n(
        df.withColumn("_draw", shuffle_key(key_col, seed)), sample_size, "_draw"
    )
    return sample_df.withColumnRenamed("rank_no", "draw_no").drop("_draw")
