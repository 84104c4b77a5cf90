"""Fit and evaluate learners on a single train/test split, across splits, or across seeds.

Input rows have a unique ``row_id``, a ``label`` and the raw feature columns. Every fit is a distributed
job over all its training rows. Fits run concurrently when a single fit cannot saturate the cluster.
"""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, bround, col

from cohortloom.models.base import (
    Examples,
    Learner,
    Predictor,
    repartition_deterministically,
)
from cohortloom.models.mllib import LogisticLearner
from cohortloom.models.nearest import NearestNeighbours
from cohortloom.operators import metrics
from cohortloom.operators.encoding import Encoder
from cohortloom.operators.split_blocks import SplitBlocks
from cohortloom.operators.splits import Splits
from cohortloom.session import concurrently, core_count, spread
from cohortloom.sources.scratch import create_local_dataframe, materialize

log = logging.getLogger(__name__)

# Each task of a fit emits a full set of statistics per pass. Tasks therefore shrink below the target size
# only when cores would otherwise be idle, and exceed it only once a single fit saturates the cluster.
MIN_ROWS_PER_TASK = 750
TARGET_ROWS_PER_TASK = 40_000
MAX_VALUES_PER_TASK = 10_000_000
MAX_CONCURRENT_FITS = 16

# Cores sit idle between passes, so run several fits concurrently even if each has one partition per core.
DEFAULT_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class Trial:
    """The result of fitting and evaluating one model in one run.

    On failure, ``error_text`` is the only optional field set. Predictions are not stored: ``tally``
    holds the confusion counts, or a single row of regression metrics.
    """

    run_no: int
    model_name: str
    n_train: int
    n_test: int
    fit_seconds: float | None = None
    score_seconds: float | None = None
    error_text: str | None = None
    predictor: Predictor | None = None
    tally: Sequence[Row] = ()


class _SharedFit(NamedTuple):
    """The result of a fit batched across runs: a predict function for each run and the amortized time per run."""

    predict: Mapping[int, Callable[[DataFrame], DataFrame]]
    fit_seconds: float = 0.0
    score_seconds: float = 0.0


def _choose_parallelism(splits: Splits, encoder: Encoder, fits: int) -> tuple[int, int]:
    """Return the number of partitions per fit and the number of concurrent fits."""
    cores = core_count(splits.rows.sparkSession)
    max_concurrency = max(min(fits, MAX_CONCURRENT_FITS), 1)
    partitions = max(
        min(cores // max_concurrency, splits.n_rows // MIN_ROWS_PER_TASK),
        min(cores, math.ceil(splits.n_rows / TARGET_ROWS_PER_TASK)),
        math.ceil(splits.n_rows * len(encoder.source_columns) / MAX_VALUES_PER_TASK),
    )
    # Round up to a multiple of the core count: each pass runs one task per core and waits for the slowest.
    if partitions > cores:
        partitions += -partitions % cores
    concurrency = max(
        math.ceil(2 * cores / partitions),
        DEFAULT_CONCURRENT_FITS if partitions <= cores else 1,
    )
    return partitions, min(concurrency, max_concurrency)


def _encode_rows(split_df: DataFrame, encoder: Encoder) -> DataFrame:
    return split_df.select(
        "row_id", "label", "is_test", encoder.packed(split_df).alias("inputs")
    )


def build_training_examples(
    splits: Splits, encoder: Encoder, class_count: int
) -> Examples:
    """Encode the training rows of a single split and repartition them for one fit."""
    n_train = splits.n_rows - splits.test_sizes[0]
    n_features = len(encoder.inputs)
    if not n_train:
        raise ValueError("There are no rows to train on.")
    partitions, _ = _choose_parallelism(splits, encoder, fits=1)
    train_df = _encode_rows(splits.marked().filter("NOT is_test"), encoder).drop(
        "is_test"
    )
    return Examples(
        repartition_deterministically(train_df, partitions),
        n_train,
        n_features,
        class_count,
        partitions,
        encoder.layout,
    )


def predict_held_out(
    splits: Splits, encoder: Encoder, learner: Learner, class_count: int, seed: int
) -> DataFrame:
    """Fit on the training rows of a single split and predict its test rows."""
    predictor = learner.fit(build_training_examples(splits, encoder, class_count), seed)
    return predictor.predict(
        _encode_rows(spread(splits.marked().filter("is_test")), encoder)
    )


def _trial_stats_to_df(
    spark: SparkSession, trials: Sequence[Trial], schema: str
) -> DataFrame:
    rows = [
        (trial.run_no, trial.model_name, *row)
        for trial in trials
        for row in trial.tally
    ]
    return create_local_dataframe(
        spark, rows, f"run_no int, model_name string, {schema}"
    )


def combine_confusion_counts(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return classifier confusion counts (``cases``) by ``run_no``, ``model_name``, ``truth`` and ``prediction``."""
    return _trial_stats_to_df(spark, trials, "truth int, prediction int, cases bigint")


@dataclass(frozen=True)
class Study:
    """A comparison of learners. If ``keep_going`` is set, fit errors are recorded instead of raised."""

    learners: Mapping[str, Learner]
    class_count: int
    keep_going: bool = False

    def on_splits(
        self, splits: Splits, encoders: Sequence[Encoder], seeds: Sequence[int]
    ) -> list[Trial]:
        """Refit every learner on every split, using that split's encoder and seed."""
        if not splits.n_rows:
            return []
        partitions, concurrency = _choose_parallelism(splits, encoders[0], splits.runs)
        splits = replace(
            splits, rows=repartition_deterministically(splits.rows, partitions)
        )
        blocks, shared_fits = None, {}

        def evaluate_split(run_no: int) -> list[Trial]:
            with self._sides(
                splits, run_no, encoders[run_no - 1], partitions, blocks
            ) as (train, test):
                train_test = replace(train, fits_at_once=concurrency), test
                return [
                    replace(
                        self._trial(
                            run_no,
                            name,
                            seeds[run_no - 1],
                            *train_test,
                            shared_fits.get(name),
                        ),
                        predictor=None,
                    )
                    for name in self.learners
                ]

        with ExitStack() as exit_stack:
            if all(
                math.isfinite(feature.spread or 0)
                for encoder in encoders
                for feature in encoder.inputs
            ):
                blocks = SplitBlocks.of(splits, encoders, partitions)
                exit_stack.callback(blocks.blocks.persist().unpersist)
                shared_fits = {
                    name: self._shared(name, blocks, exit_stack)
                    for name in self.learners
                }
            trials_by_run = concurrently(
                splits.rows.sparkSession,
                evaluate_split,
                range(1, splits.runs + 1),
                concurrency,
            )
        return [trial for trials in trials_by_run for trial in trials]

    def on_seeds(
        self, splits: Splits, encoder: Encoder, seeds: Sequence[int]
    ) -> list[Trial]:
        """Fit every learner with every seed on one split. Deterministic learners are fitted only once."""
        if not splits.n_rows:
            return []
        run_numbers = range(1, len(seeds) + 1)
        randomized_names = [
            name for name, learner in self.learners.items() if learner.randomized
        ]
        fits = [
            (run_no, name)
            for run_no in run_numbers
            for name in (randomized_names if run_no > 1 else self.learners)
        ]
        partitions, concurrency = _choose_parallelism(splits, encoder, len(fits))
        splits = replace(
            splits, rows=repartition_deterministically(splits.rows, partitions)
        )
        with self._sides(splits, 1, encoder, partitions) as train_test:

            def run_trial(fit: tuple[int, str]) -> Trial:
                run_no, name = fit
                return self._trial(run_no, name, seeds[run_no - 1], *train_test)

            trials_by_fit = dict(
                zip(
                    fits,
                    concurrently(
                        splits.rows.sparkSession, run_trial, fits, concurrency
                    ),
                )
            )
        return [
            trials_by_fit.get((run_no, name))
            or replace(trials_by_fit[1, name], run_no=run_no)
            for name in self.learners
            for run_no in run_numbers
        ]

    def scores(self, spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
        """Return one row per trial with row counts, timings, ``error_text`` and all evaluation metrics."""
        trials_df = create_local_dataframe(
            spark,
            [
                (
                    t.run_no,
                    t.model_name,
                    t.n_train,
                    t.n_test,
                    t.fit_seconds,
                    t.score_seconds,
                    t.error_text,
                )
                for t in trials
            ],
            "run_no int, model_name string, n_train bigint, n_test bigint, "
            "fit_seconds double, score_seconds double, error_text string",
        )
        key_cols = ["run_no", "model_name"]
        if self.class_count:
            # Round off floating-point noise from summation order so that identical fits get identical scores.
            rounded_metrics = {
                name: bround(name, 12) for name in metrics.CLASSIFICATION_METRICS
            }
            per_class_df = metrics.compute_class_metrics(
                combine_confusion_counts(spark, trials), key_cols
            )
            scores_df = metrics.average_class_metrics(
                per_class_df, key_cols
            ).withColumns(rounded_metrics)
        else:
            scores_df = _trial_stats_to_df(
                spark,
                trials,
                "cases bigint, mae double, mse double, rmse double, r2 double",
            )
        return materialize(
            trials_df.join(broadcast(scores_df), key_cols, "left").coalesce(1)
        )

    @contextmanager
    def _sides(
        self,
        splits: Splits,
        run_no: int,
        encoder: Encoder,
        partitions: int,
        blocks: SplitBlocks | None = None,
    ) -> Iterator[tuple[Examples, Examples]]:
        """Yield the training and test examples of a run, cached until the context exits."""
        encoded_df = (
            blocks.encoded(run_no)
            if blocks
            else _encode_rows(splits.marked(run_no), encoder)
        ).persist()
        n_test = splits.test_sizes[run_no - 1]
        n_features = len(encoder.inputs)
        test = Examples(
            encoded_df.filter("is_test"),
            n_test,
            n_features,
            self.class_count,
            partitions,
            encoder.layout,
        )
        try:
            yield replace(
                test,
                rows=encoded_df.filter("NOT is_test"),
                n_rows=splits.n_rows - n_test,
            ), test
        finally:
            encoded_df.unpersist()

    def _shared(
        self, name: str, blocks: SplitBlocks, exit_stack: ExitStack
    ) -> _SharedFit | None:
        """Batch the fit or neighbour search across all runs, or return None to fall back to per-run fits."""
        learner = self.learners[name]
        splits = blocks.splits
        start_time = time.perf_counter()
        if (
            not isinstance(learner, LogisticLearner | NearestNeighbours)
            or max(splits.test_sizes) == splits.n_rows
        ):
            return None
        try:
            if isinstance(learner, LogisticLearner):
                predict_fns = {
                    run_no: model.predict
                    for run_no, model in learner.fit_splits(
                        blocks, self.class_count
                    ).items()
                }
                return _SharedFit(
                    predict_fns,
                    fit_seconds=(time.perf_counter() - start_time) / splits.runs,
                )
            predictions_df = learner.predict_splits(
                splits, blocks.encoders, self.class_count
            )
            predictions_df = predictions_df.select(
                "run_no", "label", "prediction"
            ).persist()
            exit_stack.callback(predictions_df.unpersist)
            predictions_df.count()
        except Exception:
            if not self.keep_going:
                raise
            log.warning(
                "%s failed for all runs at once, and is tried run by run.",
                name,
                exc_info=True,
            )
            return None
        predict_fns = {
            run_no: lambda _, run_no=run_no: predictions_df.filter(
                col("run_no") == run_no
            )
            for run_no in range(1, splits.runs + 1)
        }
        return _SharedFit(
            predict_fns, score_seconds=(time.perf_counter() - start_time) / splits.runs
        )

    def _tally(self, scored_df: DataFrame, test: Examples) -> DataFrame:
        predictions_df = scored_df.selectExpr("label AS truth", "prediction")
        if self.class_count:
            return metrics.compute_confusion_counts(predictions_df)
        return metrics.score_regression(
            predictions_df, origin=test.rows.agg(F.min("label")).first()[0]
        )

    def _trial(
        self,
        run_no: int,
        name: str,
        seed: int,
        train: Examples,
        test: Examples,
        shared_fit: _SharedFit | None = None,
    ) -> Trial:
        trial = Trial(run_no, name, train.n_rows, test.n_rows)
        shared_fit = (
            shared_fit
            if shared_fit and run_no in shared_fit.predict
            else _SharedFit({})
        )
        try:
            start_time = time.perf_counter()
            predictor = (
                None if shared_fit.predict else self.learners[name].fit(train, seed)
            )
            fit_end_time = time.perf_counter()
            predict_fn = (
                shared_fit.predict[run_no] if shared_fit.predict else predictor.predict
            )
            metric_rows = self._tally(predict_fn(test.rows), test).collect()
        except Exception as error:
            if not self.keep_going:
                raise
            log.warning("Run %d: %s failed.", run_no, name, exc_info=True)
            error_summary = " ".join(str(error).splitlines()[:2])
            return replace(trial, error_text=f"{type(error).__name__}: {error_summary}")
        score_seconds = time.perf_counter() - fit_end_time + shared_fit.score_seconds
        timings = {
            "fit_seconds": fit_end_time - start_time + shared_fit.fit_seconds,
            "score_seconds": score_seconds,
        }
        log.info(
            "Run %d: %s fitted in %.1f s and tested in %.1f s.",
            run_no,
            name,
            *timings.values(),
        )
        return replace(trial, predictor=predictor, tally=metric_rows, **timings)
