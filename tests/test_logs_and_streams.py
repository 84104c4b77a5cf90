"""Tests that stored output is unaffected by duplicates, replays, restarts and late-arriving data."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortloom.plans import submissions
from cohortloom.plans.submissions_sql import SUBMISSION_LOG_LOADS
from cohortloom.streaming import streams_sql, submission_streams
from cohortloom.streaming.upload_streams import upload_scoring_stream
from tests.support import assert_same_rows, run_sql, create_data_dir_with_overrides


class IncrementalSource:
    """A file source that writes a table as three files, one per iteration, out of event-time order."""

    def __init__(self, data_dir, source_dir, table_name, copies=0):
        self.table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        self.inbox = source_dir / f"{table_name}.parquet"
        self.inbox.mkdir(parents=True)
        self.data_dir = create_data_dir_with_overrides(data_dir, source_dir)
        shuffled_indices = np.random.default_rng(1).permutation(len(self.table))
        self.parts = np.array_split([*shuffled_indices, *shuffled_indices[:copies]], 3)

    def __iter__(self):
        for file_idx, row_indices in enumerate(self.parts):
            pq.write_table(
                self.table.take(row_indices), self.inbox / f"{file_idx}.parquet"
            )
            yield file_idx


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(path.name for path in (checkpoint_dir / "commits").glob("[0-9]*"))
    for name in (last_commit, f".{last_commit}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_log_and_counts_are_exactly_once_across_restarts_and_replays(
    spark, tiny, tmp_path
):
    source = IncrementalSource(tiny, tmp_path / "in", "submissions", copies=40)
    output_dir = tmp_path / "out"
    assert (
        submission_streams.submission_counts_stream(
            spark, source.data_dir, str(output_dir)
        ).collect()
        == []
    )
    for file_idx in source:
        counts_df = submission_streams.submission_counts_stream(
            spark, source.data_dir, str(output_dir)
        )
        if file_idx == 1:
            delete_last_commit(output_dir / "progress/log")
            delete_last_commit(output_dir / "progress/counts")
    logged = submission_streams.submission_scoring_stream(
        spark, source.data_dir, str(output_dir)
    ).toArrow()
    assert_same_rows(logged, run_sql(tiny, streams_sql.SUBMISSION_SCORING_STREAM))
    assert_same_rows(
        counts_df.toArrow(), run_sql(tiny, streams_sql.SUBMISSION_COUNTS_STREAM)
    )
    quarantined = pq.read_table(output_dir / "quarantine")
    stored_ids = (
        logged["submission_id"].to_pylist() + quarantined["submission_id"].to_pylist()
    )
    assert sorted(stored_ids) == sorted(set(source.table["submission_id"].to_pylist()))


def test_restart_completes_partially_written_batch(spark, tiny, tmp_path, monkeypatch):
    def load_half_then_fail(batch_df, *args):
        submissions.load_deliveries(batch_df.filter("submission_id % 2 = 0"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(submission_streams, "load_deliveries", load_half_then_fail)
        submission_streams.submission_scoring_stream(spark, tiny, str(tmp_path))
    logged_df = submission_streams.submission_scoring_stream(spark, tiny, str(tmp_path))
    assert_same_rows(
        logged_df.toArrow(), run_sql(tiny, streams_sql.SUBMISSION_SCORING_STREAM)
    )


def test_one_outcome_per_upload_across_restarts_and_replays(spark, tiny, tmp_path):
    source = IncrementalSource(tiny, tmp_path / "in", "uploads")
    output_dir = tmp_path / "out"
    for file_idx in source:
        outcomes_df = upload_scoring_stream(spark, source.data_dir, str(output_dir))
        if file_idx == 1:
            delete_last_commit(output_dir / "progress/uploads")
    assert_same_rows(
        outcomes_df.toArrow(), run_sql(tiny, streams_sql.UPLOAD_SCORING_STREAM)
    )


def test_repeated_loads_append_only_new_rows(spark, tiny, tmp_path):
    expected = run_sql(tiny, SUBMISSION_LOG_LOADS)
    subset_dir = create_data_dir_with_overrides(
        tiny,
        tmp_path / "some",
        submissions=pq.read_table(f"{tiny}/submissions.parquet")[::3],
    )
    output_dir = tmp_path / "out"
    log_dir = tmp_path / "out" / submissions.LOG_TABLE
    submissions.submission_scoring(spark, subset_dir, str(output_dir))
    initial_files = {path: path.read_bytes() for path in log_dir.rglob("*.parquet")}
    for _ in range(2):
        assert_same_rows(
            submissions.submission_log_loads(spark, tiny, str(output_dir)).toArrow(),
            expected,
        )
    logged_ids = pq.read_table(log_dir)["submission_id"].to_pylist()
    assert (
        len(logged_ids) == len(set(logged_ids)) == max(expected["log_rows"].to_pylist())
    )
    assert initial_files and all(
        path.read_bytes() == content for path, content in initial_files.items()
    )
