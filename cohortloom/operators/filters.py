"""Row filters and validation checks."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower

from cohortloom.functions.cells import equals_digit
from cohortloom.functions.literals import quoted, string_literal_sql
from cohortloom.operators.lookups import join_lookup
from cohortloom.sources.scratch import materialize

Ranges = Mapping[str, tuple[int, int]]

FEMALE_CODE = 2
FEMALE_WORDS = ("female", "f")


def is_one_of(name: str, values: Sequence[str]) -> Column:
    """True if the column, cast to a lower-case string, is in ``values``."""
    return lower(col(quoted(name)).cast("string")).isin(*values)


def has_female_code(visits_df: DataFrame) -> Column:
    """True if the ``sex`` column holds the numeric code for female."""
    return equals_digit(visits_df, "sex", FEMALE_CODE)


def is_female(visits_df: DataFrame) -> Column:
    """True if the ``sex`` column holds the numeric code or a text label for female."""
    return has_female_code(visits_df) | is_one_of("sex", FEMALE_WORDS)


def in_range(ranges: Ranges) -> Column:
    """True if every listed column is non-null and within its inclusive range. Never evaluates to null."""
    checks = (
        f"{quoted(name)} IS NOT NULL AND {quoted(name)} >= {low} AND {quoted(name)} <= {high}"
        for name, (low, high) in ranges.items()
    )
    return expr(" AND ".join(checks))


def broken_rules(ranges: Ranges) -> Column:
    """Return an array with the ``column_name``, ``answer`` and ``problem`` of each null or out-of-range value."""
    checks = (
        f"""named_struct('column_name', {string_literal_sql(name)}, 'answer', {quoted(name)}, 'problem',
            CASE WHEN {quoted(name)} IS NULL THEN 'missing'
                 WHEN {quoted(name)} < {low} THEN 'too_low'
                 WHEN {quoted(name)} > {high} THEN 'too_high' END)"""
        for name, (low, high) in ranges.items()
    )
    return F.filter(
        expr(f"array({', '.join(checks)})"), lambda rule: rule.problem.isNotNull()
    )


class ValidationResult(NamedTuple):
    """Rows that pass all range checks, and quarantined rows with their ``broken_rules``."""

    valid: DataFrame
    quarantine: DataFrame


def validate_ranges(df: DataFrame, ranges: Ranges) -> ValidationResult:
    """Split ``df`` into valid and quarantined rows."""
    is_valid = in_range(ranges)
    quarantine_df = df.filter(~is_valid).withColumn(
        "broken_rules", broken_rules(ranges)
    )
    return ValidationResult(df.filter(is_valid), quarantine_df)


class ClassFilterResult(NamedTuple):
    """The rows of the retained classes, and one row per removed class. Both include ``class_size``."""

    kept: DataFrame
    removed: DataFrame


def drop_rare_classes(
    df: DataFrame, label_col: str, min_class_size: int
) -> ClassFilterResult:
    """Drop rows whose label is null or whose class has fewer than ``min_class_size`` rows."""
    labelled_df = df.filter(col(label_col).isNotNull())
    sizes_df = materialize(
        labelled_df.groupBy(label_col).agg(count("*").alias("class_size"))
    )
    is_frequent = col("class_size") >= min_class_size
    return ClassFilterResult(
        join_lookup(labelled_df, sizes_df.filter(is_frequent), [label_col], "inner"),
        sizes_df.filter(~is_frequent),
    )


def require_non_empty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, raising ``ValueError`` with ``message`` if it is empty."""
    if df.isEmpty():
        raise ValueError(message)
    return df
