import math
from decimal import Decimal

import pytest

from cohortloom.operators import code_book, columns, filters
from cohortloom.operators.type_inference import (
    infer_column_types,
    cast_to_inferred_types,
)
from cohortloom.plans.features import weight_quantile_edges_approx
from cohortloom.plans.profiling import measure_profile_approx
from cohortloom.plans.sql_terms import WEIGHT_COHORT, parse_measure
from cohortloom.sources.scratch import create_local_dataframe
from tests.support import connect_duckdb

DEPRESSION = "Depression"
LUPUS = "Lupus"
FIBROMYALGIA = "Fibromyalgia"


@pytest.mark.parametrize("inline_labels", [0, 100])
def test_applies_value_labels(spark, either_size, monkeypatch, inline_labels):
    monkeypatch.setattr(code_book, "INLINE_LABELS", inline_labels)
    rows = [(1, " 2.0", 0, 1.0), (2, "Female ", 5, 2.0), (3, None, None, 2.5)]
    code_book_rows = [
        (" SEX", 2.0, "Woman"),
        ("sex", 2.0, "F"),
        ("Age", 0.0, "Infant"),
        ("dose", 1.0, "Low"),
        ("gone", 1.0, "x"),
    ]
    decoded_df = code_book.apply_value_labels(
        create_local_dataframe(spark, rows, "id int, sex string, age int, dose double"),
        create_local_dataframe(
            spark, code_book_rows, "column_name string, code double, value_label string"
        ),
    )
    assert decoded_df.orderBy("id").collect() == [
        (1, "F", "Infant", "Low"),
        (2, "Female ", "5", "2"),
        (3, None, None, "2.5"),
    ]


def test_normalizes_and_selects_columns_by_name(spark):
    df = create_local_dataframe(
        spark,
        [(1, "a", 2.0, "b")],
        "` Age` int, DIAG1 string, physwt double, note string",
    )
    normalized_df = columns.normalize_column_names(df)
    assert columns.detect_target(normalized_df) == ("physwt", "fallback")
    assert columns.detect_target(normalized_df, fallback=None) == ("note", "last")
    assert columns.detect_target(
        normalized_df.withColumnRenamed("age", "My Label")
    ) == ("My Label", "keyword")
    assert columns.split_columns_by_type(
        columns.drop_leakage_columns(normalized_df, "physwt")
    ) == (["age"], ["note"])
    assert columns.align_columns(
        normalized_df, ["note", "new", "note", "age"]
    ).collect() == [("b", None, 1)]
    with pytest.raises(ValueError, match="clash"):
        columns.normalize_column_names(df.withColumnRenamed("note", "AGE"))
    with pytest.raises(ValueError, match="sex"):
        columns.find_first_matching_column(normalized_df, columns.SEX_PATTERN)


def test_range_validation_splits_valid_and_quarantined_rows(spark):
    df = create_local_dataframe(
        spark, [(0, 10), (None, 11), (-9, 5), (3, 1)], "a int, b int"
    )
    valid_df, quarantine_df = filters.validate_ranges(df, {"a": (0, 3), "b": (1, 10)})
    assert valid_df.collect() == [(0, 10), (3, 1)]
    assert [row.broken_rules for row in quarantine_df.collect()] == [
        [("a", None, "missing"), ("b", 11, "too_high")],
        [("a", -9, "too_low")],
    ]


def test_drops_all_rows_of_rare_classes(spark, either_size):
    df = create_local_dataframe(
        spark, zip(["", "", "a", "a", "a", "A", None, None]), "label string"
    )
    filtered_df, rare_classes_df = filters.drop_rare_classes(df, "label", 2)
    assert sorted(filtered_df.collect()) == [("", 2)] * 2 + [("a", 3)] * 3
    assert rare_classes_df.collect() == [("A", 1)]


def test_single_value_can_widen_inferred_type(spark):
    cases = {
        "nothing": (["", "nan", None], "empty", [None, None, None]),
        "whole": (["+1", "\xa0-9 ", "007"], "integer", [1, -9, 7]),
        "huge": (["1", "NaN", "9" * 25], "integer", [1, None, Decimal("9" * 25)]),
        "mixed": (["1", "2.e1", "-INF"], "decimal", [1.0, 20.0, -math.inf]),
        "blank": (["1", " ", ""], "text", ["1", " ", None]),
        "overflow": (["1", "2", "1e999"], "text", ["1", "2", "1e999"]),
    }
    raw_values, expected_types, expected_values = zip(*cases.values())
    df = create_local_dataframe(
        spark, zip(*raw_values), ", ".join(f"{name} string" for name in cases)
    )
    inferred_types = infer_column_types(df)
    assert tuple(column.kind for column in inferred_types) == expected_types
    assert cast_to_inferred_types(df, inferred_types).collect() == list(
        zip(*expected_values)
    )


def test_approx_profile_is_within_error_bounds(spark, small):
    conn = connect_duckdb(small)
    profile = measure_profile_approx(spark, small).collect()
    assert len(profile) == 40
    for name, n_readings, n_distinct, median in profile:
        values = (
            conn.sql(f"SELECT {parse_measure(name)} AS x FROM survey_visits")
            .df()
            .x.dropna()
        )
        assert n_readings == len(values)
        assert n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if n_readings:
            assert max((values < median).mean(), (values > median).mean()) <= 0.51
        else:
            assert (n_distinct, median) == (0, None)


def test_approx_quantile_edges_are_within_error_bounds(spark, small):
    weights = (
        connect_duckdb(small).sql(f"SELECT physwt FROM {WEIGHT_COHORT}").df().physwt
    )
    edges = weight_quantile_edges_approx(spark, small).collect()
    assert [row.edge_no for row in edges] == [1, 2, 3, 4]
    for edge_no, n_visits, edge, cumulative_count in edges:
        assert (n_visits, cumulative_count) == (len(weights), (weights <= edge).sum())
        assert (weights < edge).sum() <= (edge_no / 5 + 0.001) * n_visits + 1
        assert cumulative_count >= (edge_no / 5 - 0.001) * n_visits - 1
