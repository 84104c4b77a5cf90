"""Schema-only operators on column names and types. None of them scans any data."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructType

from cohortloom.functions.literals import quoted

# Patterns for inferring a column's role from its lower-case name.
TARGET_PATTERN = "illness|diagnosis|disease|condition|target|label"
SEX_PATTERN = "gender|sex"
ILLNESS_PATTERN = "diag|illness|disease|condition"
LEAK_PATTERN = "^(diag|prdiag)"
FALLBACK_TARGET = "physwt"


class TargetColumn(NamedTuple):
    """The column to predict and why it was chosen: ``keyword``, ``fallback`` or ``last``."""

    column: str
    reason: str


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case all column names, raising ``ValueError`` if this creates duplicates."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names clash after trimming and lower-casing: {duplicates}."
        )
    return df.toDF(*names)


def find_matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the columns whose lower-case name contains a regex match, in schema order."""
    return [name for name in df.columns if re.search(pattern, name.lower())]


def find_first_matching_column(df: DataFrame, pattern: str) -> str:
    """Return the first result of :func:`find_matching_columns`, raising ``ValueError`` if there is none."""
    matches = find_matching_columns(df, pattern)
    if not matches:
        raise ValueError(f"No column name matches '{pattern}'.")
    return matches[0]


def detect_target(
    df: DataFrame, fallback: str | None = FALLBACK_TARGET
) -> TargetColumn:
    """Infer the target column: the first keyword match, else the fallback, else the last column."""
    if matches := find_matching_columns(df, TARGET_PATTERN):
        return TargetColumn(matches[0], "keyword")
    if fallback in df.columns:
        return TargetColumn(fallback, "fallback")
    return TargetColumn(df.columns[-1], "last")


def drop_leakage_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop the diagnosis columns, which leak the label, along with any ``extra_columns``."""
    return df.drop(*find_matching_columns(df, LEAK_PATTERN), *extra_columns)


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric and non-numeric column names, each in schema order."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return numeric, [name for name in df.columns if name not in numeric]


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, raising ``ValueError`` if any of the named columns is missing."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}.")
    return df


def align_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, ignoring duplicate names and filling missing columns with null."""
    existing = set(df.columns)
    return df.selectExpr(
        *(
            (
                quoted(name)
                if name in existing
                else f"CAST(NULL AS STRING) AS {quoted(name)}"
            )
            for name in dict.fromkeys(names)
        )
    )


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``. All schema columns are required, and extra columns are dropped."""
    return require_columns(df, schema.names).to(schema)
