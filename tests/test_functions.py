import csv
import io
import math
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit, timestamp_micros

from cohortloom.functions import cells, probabilities
from cohortloom.functions.literals import array_literal, map_lookup, string_literal_sql
from cohortloom.sources.scratch import create_local_dataframe


def evaluate_expression(spark, values, data_type, build_expr):
    df = create_local_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(build_expr(df)).collect()]


def test_clean_numeric_parses_strings(spark):
    expected = {
        " 6.1 ": 6.1,
        "+4": 4.0,
        "5.5e0": 5.5,
        ".5": 0.5,
        "5.": 5.0,
        "01": 1.0,
        "\xa07\t\n": 7.0,
        "-9.0": None,
        "-9e2": None,
        "5,4": None,
        "7d": None,
        "1f": None,
        "0x1": None,
        "<0.1": None,
        "inf": None,
        "NaN": None,
        "1e999": None,
        "": None,
        ".": None,
        "1 2": None,
        "７": None,
        None: None,
    }
    actual = evaluate_expression(
        spark, expected, "string", lambda df: cells.clean_numeric(df, "x")
    )
    assert actual == list(expected.values())


def test_parse_number_keeps_sentinels_and_clean_numeric_nulls_them(spark):
    values = [1.5, -9.0, -999.0, math.nan, math.inf, -math.inf, None]
    parsed = evaluate_expression(
        spark, values, "double", lambda df: cells.parse_number(df, "x")
    )
    assert parsed == [1.5, -9.0, -999.0, None, None, None, None]
    assert (
        evaluate_expression(
            spark, values, "double", lambda df: cells.clean_numeric(df, "x")
        )
        == [1.5] + [None] * 6
    )
    assert evaluate_expression(
        spark, [-7, -6], "int", lambda df: cells.clean_numeric(df, "x")
    ) == [None, -6.0]
    assert evaluate_expression(
        spark, values, "double", lambda df: cells.finite_or_zero(df.x)
    )[2:] == [-999, 0, 0, 0, 0]


def test_cleaning_is_idempotent_and_handles_special_characters_in_column_names(spark):
    df = create_local_dataframe(
        spark, [(" 3", "x"), ("-8", "y")], "a string, b string"
    ).toDF("a.`1 ", "b")
    cleaned_df = cells.clean_numeric_columns(df, ["a.`1 "])
    assert (
        cleaned_df.collect()
        == cells.clean_numeric_columns(cleaned_df, ["a.`1 "]).collect()
        == [(3.0, "x"), (None, "y")]
    )


def test_trims_all_unicode_whitespace(spark):
    padding = "".join(
        c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
    )
    assert evaluate_expression(
        spark,
        [f"{padding}a b{padding}"],
        "string",
        lambda df: cells.trim_white_space(df.x),
    ) == ["a b"]


def test_converts_timestamps_to_utc_dates(spark):
    micros_df = create_local_dataframe(
        spark, [(-1,), (0,), (86_399_999_999,)], "micros bigint"
    )
    dates_df = micros_df.select(timestamp_micros("micros").alias("at")).select(
        cells.to_utc_date("at")
    )
    assert [day for (day,) in dates_df.collect()] == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
    ]


def test_literals_are_exact_and_escaped(spark):
    text = "it's \\ ${env:HOME} é\n"
    numbers = [0.1 + 0.2, 5e-324, -1.7e308]
    df = spark.range(1).select(
        expr(string_literal_sql(text)),
        array_literal(numbers, "array<double>"),
        map_lookup(lit(text), {text: 2**62 + 1}, "string", "bigint"),
        map_lookup(lit("other"), {}, "string", "bigint"),
    )
    assert df.first() == (text, numbers, 2**62 + 1, None)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (probabilities.most_probable, [1, 0, 2, 0]),
        (probabilities.confidence, [40.0, 60.0, 78.12, 100.0]),
        (probabilities.has_low_confidence, [True, False, False, False]),
        (probabilities.is_too_close, [True, False, False, False]),
        (probabilities.classes_by_probability, [[1, 2, 0], [0, 1, 2], [2, 1, 0], [0]]),
        (
            lambda p: probabilities.resize_array(p, 2),
            [[0.2, 0.4], [0.6, 0.3], [0.0, 0.21875], [1.0, 0.0]],
        ),
    ],
)
def test_class_probability_functions(spark, function, expected):
    rows = [[0.2, 0.4, 0.4], [0.6, 0.3, 0.1], [0.0, 0.21875, 0.78125], [1.0]]
    assert (
        evaluate_expression(spark, rows, "array<double>", lambda df: function(df.x))
        == expected
    )


CELL_STRATEGY = st.text(alphabet='a ,"\n\r\\é', max_size=5)
TABLE_STRATEGY = st.integers(1, 4).flatmap(
    lambda n_columns: st.lists(
        st.lists(CELL_STRATEGY, min_size=n_columns, max_size=n_columns),
        min_size=1,
        max_size=4,
    )
)
