"""Replace coded values with their labels from a code book."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, when
from pyspark.sql.types import FractionalType

from cohortloom.functions.cells import parse_number, trim_white_space
from cohortloom.functions.literals import map_lookup, quoted
from cohortloom.operators.lookups import join_lookup, is_broadcastable
from cohortloom.sources.scratch import materialize

# Maximum number of labels to inline as literals in a single projection; larger code books are joined.
INLINE_LABELS = 5_000


def _cast_to_string(rows: DataFrame, name: str) -> Column:
    value = col(quoted(name))
    if not isinstance(rows.schema[name].dataType, FractionalType):
        return value.cast("string")
    int_value = value.try_cast("bigint")
    return when(int_value == value, int_value.cast("string")).otherwise(
        value.cast("string")
    )


def apply_value_labels(rows: DataFrame, code_book: DataFrame) -> DataFrame:
    """Cast every column listed in the code book to string, replacing codes with labels.

    The code book has ``column_name``, ``code`` and ``value_label`` columns. Its column names are
    trimmed and lower-cased, and if a code has several labels the smallest is used. Values without
    a label are preserved.
    """
    labels_df = (
        code_book.withColumn("column_name", lower(trim_white_space(col("column_name"))))
        .filter(col("column_name").isin(rows.columns))
        .groupBy("column_name", col("code").alias("_code"))
        .agg(F.min("value_label").alias("_label"))
    )
    entries = labels_df.take(INLINE_LABELS + 1)
    if len(entries) > INLINE_LABELS:
        return _join_labels(rows, labels_df)

    labels_by_column = defaultdict(dict)
    for name, code, label in entries:
        labels_by_column[name][code] = label
    return rows.withColumns(
        {
            name: coalesce(
                map_lookup(parse_number(rows, name), mapping, "double", "string"),
                _cast_to_string(rows, name),
            )
            for name, mapping in labels_by_column.items()
        }
    )


def _join_labels(rows: DataFrame, labels_df: DataFrame) -> DataFrame:
    labels_df = materialize(labels_df)
    can_broadcast = is_broadcastable(labels_df)
    for (name,) in labels_df.select("column_name").distinct().collect():
        lookup_df = labels_df.filter(col("column_name") == name).drop("column_name")
        joined_df = join_lookup(
            rows.withColumn("_code", parse_number(rows, name)),
            lookup_df,
            ["_code"],
            small=can_broadcast,
        )
        decoded = coalesce("_label", _cast_to_string(rows, name))
        rows = joined_df.withColumn(name, decoded).drop("_code", "_label")
        # The shuffle join scans its input several times; materialize so this doesn't compound across columns.
        rows = rows if can_broadcast else materialize(rows)
    return rows
