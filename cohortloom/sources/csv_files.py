"""CSV reader and writer with lossless round trips.

Nulls are written as empty fields and empty strings as ``""``. Whitespace, quotes, backslashes and
line breaks within a field are preserved. Multiline fields make a file unsplittable, so exports are
read with one task per part file.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV part files, each with a header."""
    writer = df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.mode(mode).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    line_end: str | None = "\n",
    splittable: bool = False,
) -> DataFrame:
    """Read CSV files with a header; without a schema, all columns are strings.

    Pass ``line_end=None`` to auto-detect line endings in files written by other programs. Set
    ``splittable`` if no field contains a line break, so that large files can be split across tasks.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=not splittable,
        mode="FAILFAST",
        positiveInf="Infinity",
        negativeInf="-Infinity",
        # Spark reads fields equal to nullValue ("" by default) as null; a random sentinel preserves empty strings.
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv(path, schema=schema, lineSep=line_end)
