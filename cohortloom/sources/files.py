"""List files as DataFrames and select files from those listings."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list ``file_path``, ``modified_at`` and ``n_bytes`` without reading file contents."""
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return listing_df.select(
        col("path").alias("file_path"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("n_bytes"),
    )


def get_latest_file(files_df: DataFrame, suffix: str) -> Row:
    """Return the most recently modified file with ``suffix``, breaking ties by path, then other columns."""
    candidates_df = files_df.filter(col("file_path").endswith(suffix))
    latest_file = candidates_df.orderBy(
        desc("modified_at"), "file_path", *files_df.columns
    ).first()
    if latest_file is None:
        raise FileNotFoundError(f"No file ending in '{suffix}' has been delivered.")
    return latest_file
