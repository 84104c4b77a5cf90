"""Parquet datasets that are hash-bucketed and sorted by a key, so they can be joined without a shuffle.

Spark only gets bucketing metadata from the catalog, so these helpers register a short-lived external
table. Dropping the table does not delete its files.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark's default limit.
MAX_BUCKETS = 100_000


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write bucketed Parquet to a new directory; each task writes one file per bucket it has rows for."""
    table = f"bucketed_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, key).sortBy(key).saveAsTable(
        table, format="parquet", path=path
    )
    df.sparkSession.sql(f"DROP TABLE {table}")


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a dataset written by :func:`write_bucketed`, with one partition per bucket."""
    table = f"bucketed_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({schema}) USING parquet"
        f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
