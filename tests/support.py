"""Shared test helpers."""

import hashlib
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return conn


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None or isinstance(value, float) else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and float rounding."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual_rows, expected_rows = (
        sorted(zip(*t.to_pydict().values()), key=_sort_key) for t in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[0]}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples. The key must be the first column."""
    return sorted(map(tuple, df.collect()))


def create_data_dir_with_overrides(
    data_dir: str | Path, target_dir: Path, **overrides: pa.Table
) -> str:
    """Write the override tables to `target_dir` and symlink the remaining tables from `data_dir`."""
    target_dir.mkdir(parents=True, exist_ok=True)
    for name, table in overrides.items():
        pq.write_table(table, target_dir / f"{name}.parquet")
    for path in Path(data_dir).glob("*.parquet"):
        if not (target_dir / path.name).exists():
            (target_dir / path.name).symlink_to(path)
    return str(target_dir)


def draw(seed: int, key: int) -> str:
    """Return the seeded hash that determines a row's sampling order."""
    return hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
