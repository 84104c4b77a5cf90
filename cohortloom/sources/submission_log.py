"""Idempotent writes to append-only tables, deduplicated by submission ID."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from cohortloom.functions.cells import to_utc_date
from cohortloom.sources.tables import read_if_exists

PARTITION_COLUMN = "received_on"


def get_received_dates(df: DataFrame) -> list[date]:
    """Return the distinct UTC dates on which the submissions were first received."""
    return [
        day for (day,) in df.select(to_utc_date("received_at")).distinct().collect()
    ]


def append_new_records(
    df: DataFrame, path: str, partition_dates: Sequence[date]
) -> None:
    """Append the records whose ``submission_id`` is not already in the table.

    Existing data is never rewritten, so rerunning a load, even after a partial commit, adds only the
    missing records. Loads must not run concurrently. Duplicates share the same first-received timestamp,
    so only the partitions for the records' ``partition_dates`` are listed and scanned.
    """
    partition_glob = (
        f"{path}/{PARTITION_COLUMN}={{{','.join(map(str, partition_dates))}}}"
    )
    existing_df = (
        read_if_exists(df.sparkSession, partition_glob, "submission_id bigint")
        if partition_dates
        else None
    )
    new_df = (
        df
        if existing_df is None
        else df.join(existing_df, "submission_id", "left_anti")
    )
    # Rebalance so that low-volume dates get a single file and skewed dates are split across tasks.
    new_df.withColumn(PARTITION_COLUMN, to_utc_date("received_at")).hint(
        "rebalance", PARTITION_COLUMN
    ).write.parquet(path, "append", PARTITION_COLUMN)
