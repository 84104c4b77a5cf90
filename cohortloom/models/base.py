"""Interfaces and utilities shared by all learners."""

import math
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from cohortloom.functions.probabilities import most_probable
from cohortloom.operators.balancing import get_class_counts, oversample, with_copies
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.session import core_count
from cohortloom.sources.scratch import materialize


@dataclass(frozen=True)
class Examples:
    """Training rows with a unique ``row_id``, a ``label`` and packed ``inputs``.

    The packed inputs represent ``width`` dense features. Labels are class indices below ``class_count``,
    or continuous values if ``class_count`` is 0. ``fits_at_once`` is the number of concurrent fits
    sharing the cluster, including this one.
    """

    rows: DataFrame
    n_rows: int
    width: int
    class_count: int
    partitions: int
    layout: FeatureLayout = FeatureLayout()
    fits_at_once: int = 1

    @property
    def n_scaled(self) -> int:
        """The number of numeric (non-categorical) features."""
        return self.width - sum(self.layout.category_sizes)

    @property
    def tasks(self) -> int:
        """The number of tasks per pass needed to saturate the cluster, allowing for concurrent fits."""
        if self.fits_at_once == 1:
            return self.partitions
        return min(
            self.partitions,
            math.ceil(2 * core_count(self.rows.sparkSession) / self.fits_at_once),
        )

    def with_copies(self, seed: int) -> "Examples":
        """Add ``copies``, the number of times each row occurs in :meth:`oversampled`. Only ids are materialized."""
        labels = self.rows.select("row_id", "label")
        copies = with_copies(
            labels, "row_id", "label", get_class_counts(labels, "label"), seed
        ).drop("label")
        # Force a merge join: Spark underestimates the size of the materialized ids and would broadcast them all.
        joined = self.rows.repartition(self.partitions, "row_id").join(
            copies.hint("merge"), "row_id"
        )
        # The join output has the session's shuffle partition count, even for small inputs.
        return replace(self, rows=joined.coalesce(self.partitions))

    def oversampled(self, seed: int) -> "Examples":
        """Oversample with replacement until every class is as large as the majority class."""
        rows, n_rows = oversample(self.rows, "row_id", "label", seed)
        rekeyed = rows.withColumn("row_id", xxhash64("row_id", "copy_no")).drop(
            "copy_no"
        )
        return replace(
            self,
            rows=repartition_deterministically(rekeyed, self.partitions),
            n_rows=n_rows,
        )

    def sample(self, size: int, seed: int) -> pa.Table:
        """Collect up to ``size`` random rows, independent of partitioning. Rows are prefiltered to limit the sort."""
        random_key = shiftrightunsigned(xxhash64(lit(seed), "row_id"), 1)
        candidates = self.rows.filter(
            random_key < 2.0**63 * (2 * size + 64) / max(self.n_rows, 1)
        )
        return candidates.orderBy(random_key).limit(size).toArrow()

    def coarser(self, rows_per_task: int) -> "Examples":
        """Coalesce to at least ``rows_per_task`` rows per partition, for learners that make many cheap passes."""
        partitions = max(min(self.partitions, self.n_rows // rows_per_task), 1)
        return replace(self, rows=self.rows.coalesce(partitions), partitions=partitions)


def repartition_deterministically(df: DataFrame, partitions: int) -> DataFrame:
    """Materialize rows partitioned and sorted by ``row_id``, so that seeded fits are reproducible."""
    return materialize(
        df.repartition(partitions, "row_id").sortWithinPartitions("row_id")
    )


class Predictor(Protocol):
    """A fitted model that predicts from encoded inputs."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and, for classification, ``probabilities`` to a DataFrame with ``inputs``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""


class Learner(Protocol):
    """A training algorithm. The seed has no effect unless ``randomized`` is true."""

    randomized: bool

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit a model on all examples, distributed across the cluster."""


@dataclass(frozen=True)
class OversampledLearner:
    """A wrapper that oversamples every class to the majority size, for learners that weight rows by ``copies``."""

    learner: Learner
    randomized: ClassVar[bool] = True

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Fit the wrapped learner, oversampling only from the given training rows."""
        return self.learner.fit(train.with_copies(seed), seed)


def with_probabilities(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add ``probabilities`` and a ``prediction`` column with the most probable class."""
    scored = df.withColumn("probabilities", probabilities)
    return scored.withColumn("prediction", most_probable(col("probabilities")))
