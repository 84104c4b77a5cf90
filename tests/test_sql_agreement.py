"""Compare each job that has a SQL equivalent with that query, on shuffled tables with nulls, duplicates and skew."""

import importlib
import pkgutil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import cohortloom
from cohortloom.__main__ import discover_jobs
from tests.support import assert_same_rows, run_sql, create_data_dir_with_overrides

JOBS = discover_jobs()
SQL_STATEMENTS = {
    name.lower(): query
    for module in pkgutil.walk_packages(cohortloom.__path__, "cohortloom.")
    if module.name.endswith("_sql")
    for name, query in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


def inject_nulls_and_shuffle(table: pa.Table, first_nullable_index: int) -> pa.Table:
    rng = np.random.default_rng(7)
    for i in range(first_nullable_index, table.num_columns):
        null_mask = rng.random(len(table)) < 0.01
        table = table.set_column(
            i, table.field(i), pc.if_else(null_mask, None, table.column(i))
        )
    return table.take(rng.permutation(len(table)))


@pytest.fixture(scope="module")
def odd_tables(tiny, tmp_path_factory):
    first_nullable_by_table = {
        "survey_visits": 2,
        "questionnaires": 1,
        "uploads": 2,
        "result_files": 3,
        "submissions": 3,
        "study_predictions": 4,
    }
    tables = {}
    for name, first_nullable_index in first_nullable_by_table.items():
        table = pq.read_table(f"{tiny}/{name}.parquet")
        deduplicated = table.group_by(table.column_names, use_threads=False).aggregate(
            []
        )
        tables[name] = inject_nulls_and_shuffle(deduplicated, first_nullable_index)
    for name in ("submissions", "study_predictions"):
        n_rows = len(tables[name])
        tables[name] = tables[name].take(
            [*range(n_rows), *range(20), *[3] * (n_rows // 2)]
        )
    return create_data_dir_with_overrides(
        tiny, tmp_path_factory.mktemp("odd"), **tables
    )


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_job_matches_reference_sql(spark, odd_tables, name):
    expected = run_sql(odd_tables, SQL_STATEMENTS[name])
    assert_same_rows(JOBS[name](spark, odd_tables).toArrow(), expected)
