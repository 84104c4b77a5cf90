"""Cleaning of raw values: whitespace trimming, numeric parsing and sentinel handling.

*Parsing* keeps finite numeric values and accepts strings that hold a decimal number with optional
surrounding whitespace. *Cleaning* also replaces sentinel codes with null. The rules are built as SQL
strings because they are applied to hundreds of columns at a time, and a string needs only one JVM call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, expr, lit, when
from pyspark.sql.types import IntegralType, StringType

from cohortloom.functions.literals import quoted, string_literal_sql

# Codes that the survey uses for "not applicable", "unknown" and "left blank".
SENTINELS = (-7, -8, -9, -900, -999)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_PATTERN = r"\p{IsWhite_Space}*+"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

_MICROSECONDS_PER_DAY = 86_400_000_000


def padded(pattern: str) -> str:
    """Build an anchored regex that captures ``pattern`` as group 1 and allows surrounding whitespace."""
    return rf"\A{WHITE_SPACE_PATTERN}({pattern}){WHITE_SPACE_PATTERN}\z"


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; the built-in ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_finite(value: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(value), value).otherwise(0.0)


def _valid_number_sql(
    df: DataFrame, col_name: str, excluded_values: Sequence[int]
) -> str:
    data_type = df.schema[col_name].dataType
    col_sql = quoted(col_name)
    if isinstance(data_type, StringType):
        col_sql = (
            f"nullif(regexp_extract({col_sql}, r'{padded(NUMBER_PATTERN)}', 1), '')"
        )
    value = f"CAST({col_sql} AS DOUBLE)"
    is_integral = isinstance(data_type, IntegralType)
    conditions = [] if is_integral else [f"abs({value}) < double('inf')"]
    if excluded_values:
        conditions.append(
            f"{col_sql if is_integral else value} NOT IN ({', '.join(map(str, excluded_values))})"
        )
    return f"if({' AND '.join(conditions)}, {value}, NULL)" if conditions else value


def parse_number(df: DataFrame, col_name: str) -> Column:
    """Parse a column of any type as a finite double, returning null for invalid values."""
    return expr(_valid_number_sql(df, col_name, ()))


def equals_digit(df: DataFrame, col_name: str, digit: int) -> Column:
    """Check whether the :func:`parse_number` value equals ``digit``; single-byte strings skip parsing."""
    col_sql = quoted(col_name)
    if not isinstance(df.schema[col_name].dataType, StringType):
        return expr(f"CAST({col_sql} AS DOUBLE) = {digit}")
    return expr(
        f"""
        CASE WHEN octet_length({col_sql}) = 1 THEN {col_sql} = '{digit}'
             WHEN {col_sql} RLIKE r'{padded(NUMBER_PATTERN)}'
             THEN CAST(btrim({col_sql}, {string_literal_sql(WHITE_SPACE)}) AS DOUBLE) = {digit} END"""
    )


def clean_numeric_sql(df: DataFrame, col_name: str) -> str:
    """Return the :func:`clean_numeric` expression as a SQL string."""
    return _valid_number_sql(df, col_name, SENTINELS)


def clean_numeric(df: DataFrame, col_name: str) -> Column:
    """Parse a column of any type as a finite double, returning null for invalid values and sentinels."""
    return expr(clean_numeric_sql(df, col_name))


def clean_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`clean_numeric` to the given columns in a single projection."""
    return df.selectExpr(
        *(
            (
                f"{clean_numeric_sql(df, col_name)} AS {quoted(col_name)}"
                if col_name in columns
                else quoted(col_name)
            )
            for col_name in df.columns
        )
    )


def to_utc_date(col_name: str) -> Column:
    """Convert a timestamp column to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({quoted(col_name)})"
    days = f"({micros} - pmod({micros}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")
