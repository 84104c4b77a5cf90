"""Tests for random forest overhead beyond the histogram counting itself. All data is synthetic."""

import numpy as np
import pytest

from cohortloom.models import forests
from tests.test_models import FEATURES, RING_LABELS, make_examples


@pytest.fixture
def passes(monkeypatch) -> list[tuple[int, int]]:
    """Record, for each training pass, the number of records sent to Python and of tasks emitting histograms."""
    original_sum_arrays = forests.sum_arrays
    pass_stats = []

    def sum_arrays_spy(df, partitions, *args):
        pass_stats.append((df.count(), partitions))
        return original_sum_arrays(df, partitions, *args)

    monkeypatch.setattr(forests, "sum_arrays", sum_arrays_spy)
    return pass_stats


def test_training_passes_read_blocks_instead_of_single_rows(spark, passes):
    forests.RandomForest(trees=2, depth=2).fit(
        make_examples(spark, FEATURES, RING_LABELS, 3), 1
    )
    assert [n_records for n_records, _ in passes] == [2, 2]


def test_training_parallelizes_over_trees_before_rows(spark, passes):
    features = np.random.default_rng(1).normal(size=(60_000, 2))
    forests.RandomForest(trees=40, depth=1).fit(
        make_examples(spark, features, (features[:, 0] > 0).astype(int), 2, 4), 1
    )
    assert [n_tasks for _, n_tasks in passes] == [1] * 4


def test_oversampling_preserves_partition_count(spark, many_partitions):
    train = make_examples(spark, FEATURES, RING_LABELS, 3).with_copies(1)
    assert train.rows.rdd.getNumPartitions() == train.partitions
    assert (
        train.rows.selectExpr("sum(copies)").first()[0]
        == 3 * np.bincount(RING_LABELS).max()
    )


def test_packed_row_tree_rewrite_is_cached_across_batches(spark, monkeypatch):
    layout = forests.FeatureLayout((3,))
    packed_rows = np.column_stack([FEATURES, RING_LABELS])
    forest = (
        forests.RandomForest(trees=3, depth=2)
        .fit(make_examples(spark, layout.dense(packed_rows), RING_LABELS, 3), 1)
        .forest
    )
    original_rewrite = forests.Forest.on_packed_rows
    calls = []

    def rewrite_spy(*args):
        calls.append(args)
        return original_rewrite(*args)

    monkeypatch.setattr(forests.Forest, "on_packed_rows", rewrite_spy)
    predictor = forests.ForestPredictor(forest, True, layout)
    outputs = np.vstack(
        [predictor._outputs(batch) for batch in np.split(packed_rows, 3)]
    )
    assert (
        np.array_equal(outputs, forest.probabilities(layout.dense(packed_rows)))
        and len(calls) == 1
    )
