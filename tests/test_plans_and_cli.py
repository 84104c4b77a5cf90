"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pyarrow.parquet as pq
import pytest

from cohortloom.__main__ import discover_jobs

JOBS = discover_jobs()


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    ["measure_cleaning"],
)
def test_row_wise_jobs_have_no_shuffle_or_python_udf(spark, tiny, capsys, name):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(JOBS[name](spark, tiny), capsys)
    )


def test_scoring_pushes_down_filters_and_calls_model_once(spark, tiny, capsys):
    plan = get_query_plan(JOBS["submission_network_scoring"](spark, tiny), capsys)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(age,18\)", plan)
    assert plan.count("on_batch(") == 1


def test_holdout_assignment_does_not_shuffle(spark, tiny, capsys):
    assert "hashpartitioning" not in get_query_plan(
        JOBS["stratified_holdout"](spark, tiny), capsys
    )
