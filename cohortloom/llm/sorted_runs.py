"""A persistent LSM-style index of line hashes, stored as levelled sorted runs in bucketed Parquet tables."""

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct

from cohortloom.llm.buckets import read_bucketed, write_bucketed
from cohortloom.sources.scratch import create_local_dataframe, materialize
from cohortloom.sources.tables import Outputs, read_if_exists

_ENTRY_SCHEMA = "line_hash binary, n_docs long, last_doc long"
_LOG_SCHEMA = "version long, batch string, buckets int, runs array<struct<name: string, level: int>>"


class Run(NamedTuple):
    """A sorted run, stored as one directory. A run at level n holds the lines of ``fan_in ** n`` batches."""

    name: str
    level: int


def _aggregate_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("line_hash").agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
    )


class LineIndex:
    """An index of the document count and the largest document id for each line hash.

    Each hash is stored under ``lines`` in exactly one run, with the counts from the batch that first
    contained it. Later occurrences are stored under ``repeats``. All runs share the same bucketing and
    are sorted within buckets, so a batch is merge-joined against them without shuffling any run. Once a
    level has ``fan_in`` runs, they are compacted into one run at the next level, which keeps the number
    of runs logarithmic in the number of batches.

    A batch is committed by appending one row to the log; an interrupted batch does not affect results.
    Concurrent writers are not supported. Nothing is deleted: directories under ``runs/`` that are no
    longer listed in :attr:`runs` can be removed once no job is reading them.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str | None = None,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        """Open the index in a directory. A new index has ``buckets`` buckets, or one per shuffle partition."""
        if fan_in < 2:
            raise ValueError("A compaction must merge at least two runs.")
        self.spark = spark
        self.outputs = Outputs(spark, directory)
        self.fan_in = fan_in
        commit_log = (
            read_if_exists(spark, self.outputs.path("log"), _LOG_SCHEMA)
            if directory
            else None
        )
        commits = [] if commit_log is None else sorted(commit_log.collect())
        self.batches = [commit.batch for commit in commits]
        self.runs = [Run(*run) for run in commits[-1].runs] if commits else []
        self.buckets = (
            commits[-1].buckets
            if commits
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Index the ``line_hash`` and ``doc_id`` rows of new documents, unless the batch is already committed."""
        if batch_id in self.batches:
            return
        n_docs = count_distinct(struct("doc_id"))
        line_counts = lines.groupBy("line_hash").agg(
            n_docs.alias("n_docs"), F.max("doc_id").alias("last_doc")
        )
        entries = self._bucketed(materialize(line_counts))
        new_run = Run(uuid.uuid4().hex, 0)
        self._write_lines(new_run, reduce(self._without, self.runs, entries))
        self._write_repeats(
            new_run, self._without(entries, new_run) if self.runs else entries.limit(0)
        )
        runs = self._compacted([*self.runs, new_run])
        commit = [(len(self.batches), batch_id, self.buckets, runs)]
        create_local_dataframe(self.spark, commit, _LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.outputs.path("log"))
        self.batches, self.runs = [*self.batches, batch_id], runs

    def frequent(self, min_docs: int) -> DataFrame:
        """Return ``line_hash``, ``n_docs`` and ``last_doc`` for lines found in at least ``min_docs`` documents."""
        if not self.runs:
            return create_local_dataframe(self.spark, [], _ENTRY_SCHEMA)
        repeats = _aggregate_entries(self._bucketed(self._repeats(self.runs))).toDF(
            "line_hash", "later_docs", "later_last"
        )
        totals = [
            self.lines(run)
            .join(repeats.hint("merge"), "line_hash", "left")
            .selectExpr(
                "line_hash",
                "n_docs + ifnull(later_docs, 0) AS n_docs",
                "greatest(last_doc, later_last) AS last_doc",
            )
            for run in self.runs
        ]
        return reduce(DataFrame.union, totals).filter(col("n_docs") >= min_docs)

    def lines(self, run: Run) -> DataFrame:
        """Read a run's entries as a bucketed table."""
        return read_bucketed(
            self.spark,
            self._path(run, "lines"),
            _ENTRY_SCHEMA,
            "line_hash",
            self.buckets,
        )

    def _path(self, run: Run, subdir: str) -> str:
        return self.outputs.path(f"runs/{run.name}/{subdir}")

    def _bucketed(self, entries: DataFrame) -> DataFrame:
        return entries.repartition(self.buckets, "line_hash")

    def _without(self, entries: DataFrame, run: Run) -> DataFrame:
        return entries.join(self.lines(run).hint("merge"), "line_hash", "left_anti")

    def _repeats(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(self._path(run, "repeats") for run in runs)
        )

    def _write_lines(self, run: Run, entries: DataFrame) -> None:
        write_bucketed(entries, self._path(run, "lines"), "line_hash", self.buckets)

    def _write_repeats(self, run: Run, entries: DataFrame) -> None:
        entries.write.parquet(self._path(run, "repeats"))

    def _compacted(self, runs: list[Run]) -> list[Run]:
        while len(runs) >= self.fan_in and runs[-self.fan_in].level == runs[-1].level:
            older_runs = runs[: -self.fan_in]
            runs_to_merge = runs[-self.fan_in :]
            merged_run = Run(uuid.uuid4().hex, runs_to_merge[0].level + 1)
            self._write_lines(
                merged_run,
                self._bucketed(reduce(DataFrame.union, map(self.lines, runs_to_merge))),
            )
            self._write_repeats(
                merged_run, _aggregate_entries(self._repeats(runs_to_merge))
            )
            runs = [*older_runs, merged_run]
        return runs
