"""Results must not change when a task fails partway through and is retried."""

import numpy as np
from pyspark import TaskContext

from cohortloom.models.base import Examples
from cohortloom.models.forests import RandomForest
from cohortloom.operators.balancing import oversample
from cohortloom.operators.splits import (
    assign_stratified_folds,
    make_stratified_holdouts,
)


def make_stable_and_flaky_dfs(spark):
    def fail_once(batches):
        context = TaskContext.get()
        for batch in batches:
            if context.attemptNumber() == 0 and context.partitionId() == 0:
                yield batch[: len(batch) // 2]
                raise ConnectionError("a made-up loss of the executor")
            yield batch[::-1]

    df = spark.range(0, 600, numPartitions=3).selectExpr(
        "id AS row_id",
        "int(id % 7 % 3) AS label",
        "array(double(id % 7), sin(id)) AS inputs",
    )
    return df, df.mapInArrow(fail_once, df.schema)


def test_splits_and_oversampling_are_deterministic_under_task_retry(spark):
    def collect_results(df):
        result_dfs = (
            make_stratified_holdouts(df, "row_id", "label", 0.3, [1, 2]).rows,
            assign_stratified_folds(df, "row_id", "label", 5, 1).rows,
            oversample(df, "row_id", "label", 1)[0],
        )
        return [sorted(result_df.collect()) for result_df in result_dfs]

    stable_df, flaky_df = make_stable_and_flaky_dfs(spark)
    assert collect_results(flaky_df) == collect_results(stable_df)


def test_random_forest_is_deterministic_under_task_retry(spark):
    expected, actual = (
        RandomForest(trees=10, depth=3).fit(Examples(df, 600, 2, 3, 3), 1).forest
        for df in make_stable_and_flaky_dfs(spark)
    )
    assert np.array_equal(actual.threshold, expected.threshold) and np.array_equal(
        actual.cover, expected.cover
    )
