"""Helpers for reading Parquet file streams and running them with the available-now trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

MAX_BYTES_PER_BATCH = 64 << 30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or under ``path``, splitting any backlog into size-limited micro-batches."""
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=bytes_per_batch, recursiveFileLookup=True
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
