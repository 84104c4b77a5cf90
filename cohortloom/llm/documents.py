"""Column expressions and helpers for document DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the ``text`` column cleaned by :func:`sanitize_text`."""
    return docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def row_join_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while name in existing_columns:
        name += "_"
    return name


def with_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column is present."""
    docs_df = docs_df.withColumn("text", text)
    if "n_chars" not in docs_df.columns:
        return docs_df
    return docs_df.withColumn("n_chars", coalesce(length("text"), lit(0)).cast("long"))
