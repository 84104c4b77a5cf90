"""Skew-safe many-to-one joins against a lookup table."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    struct,
    to_json,
)

from cohortloom.functions.literals import quoted
from cohortloom.operators.ranking import get_top_n
from cohortloom.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20

# Number of most frequent keys treated as hot. Any other key accounts for less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 10_000

_BYTES_PER_ENTRY = 48


def estimate_broadcast_size() -> Column:
    """Return an aggregate expression that estimates a table's broadcast size in bytes."""
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_ENTRY
    return coalesce(F.sum(row_bytes), lit(0))


def may_broadcast(n_bytes: int) -> bool:
    """Return whether ``n_bytes`` is within the broadcast threshold."""
    return n_bytes <= BROADCAST_BYTES


def is_broadcastable(table: DataFrame) -> bool:
    """Scan a materialized table to check whether it is small enough to broadcast."""
    return may_broadcast(table.agg(estimate_broadcast_size()).first()[0])


def _join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, broadcast: bool
) -> DataFrame:
    key_aliases = {name: f"_key{i}" for i, name in enumerate(on)}
    table = table.withColumnsRenamed(key_aliases)
    conditions = [
        col(quoted(name)).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined_df = rows.join(
        F.broadcast(table) if broadcast else table,
        reduce(operator.and_, conditions),
        how,
    )
    return joined_df.drop(*key_aliases.values())


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``, which must have one row per join key, using null-safe equality.

    A small table is broadcast. For a large table, only the entries for the hot keys are broadcast,
    so their rows avoid the shuffle and the remaining shuffle join is not skewed. Pass ``small`` to
    skip the size check if the result is already known. ``how`` is ``"left"`` or ``"inner"``.
    """
    if not small:
        table = materialize(table)
    if small or (small is None and is_broadcastable(table)):
        return _join(rows, table, on, how, broadcast=True)

    key_counts_df = rows.groupBy(*map(quoted, on)).agg(count("*").alias("_rows"))
    hot_keys_df = materialize(
        get_top_n(key_counts_df, HOT_KEYS, desc("_rows")).drop("_rows")
    )
    hot_lookup_df = _join(table, hot_keys_df, on, "left_semi", broadcast=True)
    hot_rows_df = _join(rows, hot_keys_df, on, "left_semi", broadcast=True)
    other_rows_df = _join(rows, hot_keys_df, on, "left_anti", broadcast=True)
    return _join(hot_rows_df, hot_lookup_df, on, how, broadcast=True).unionByName(
        _join(other_rows_df, table, on, how, broadcast=False)
    )
