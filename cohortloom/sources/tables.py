"""Read Parquet input tables and write job outputs."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortloom.session import concurrently
from cohortloom.sources.scratch import get_scratch_dir


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_if_exists(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """Read the Parquet table at ``path``, or return None if the path does not exist."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_first_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the Parquet table at the first path that exists."""
    for path in paths:
        df = read_if_exists(spark, path)
        if df is not None:
            return df
    raise FileNotFoundError(f"No input found at {' or '.join(paths)}.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return read_first_existing(spark, [get_table_path(data_dir, name)])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table in overwrite mode and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Outputs:
    """The output directory for a job's named results.

    Defaults to a new subdirectory of the shared scratch directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            output_dir or f"{get_scratch_dir(spark)}/outputs-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write the named output in overwrite mode and read it back."""
        return write_table(df, self.path(name))

    def write_all(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write independent outputs concurrently and read them back."""
        return concurrently(
            self.spark, lambda name: self.write(name, dfs[name]), dfs, len(dfs)
        )
