"""Test the serialization, memory and scheduling costs of a study's model fits. All data is synthetic."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from cohortloom.models import forests
from cohortloom.models.base import Examples
from cohortloom.models.least_squares import RbfFeatures
from cohortloom.operators import array_sums
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.session import concurrently, core_count
from cohortloom.sources.scratch import create_local_dataframe


@pytest.mark.parametrize(
    "last", [255.0, 256.0, 65_536.0, 2.0**32, 0.5, -1.0, np.nan, np.inf]
)
def test_array_serialization_round_trip(last):
    original = np.array([[0.0, 1.0], [2.0, last]])
    np.testing.assert_array_equal(
        array_sums._deserialize_array(array_sums._serialize_array(original)),
        original,
        strict=True,
    )


def test_small_counts_serialize_compactly():
    counts = np.arange(10_000.0)
    assert len(array_sums._serialize_array(counts)) < counts.nbytes / 3


def test_rbf_features_have_low_memory_overhead():
    rng = np.random.default_rng(0)
    layout = FeatureLayout((4, 4))
    rows = np.hstack([rng.normal(size=(8_000, 3)), rng.integers(-1, 4, (8_000, 2))])
    tracemalloc.start()
    try:
        features = RbfFeatures(rows[:256], 0.1, layout)(rows)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    dense = layout.dense(rows)
    np.testing.assert_allclose(
        features[::97],
        np.exp(-0.1 * np.square(dense[::97, None] - dense[:256]).sum(axis=2)),
    )
    assert peak_bytes < 1.25 * features.nbytes


def test_forest_grows_same_trees_in_fewer_jobs_with_concurrent_fits(spark, monkeypatch):
    inputs = np.random.default_rng(1).normal(size=(300, 4))
    batch_counts = []
    rows = [
        (row_id, int(x[0] + x[1] > 0), x) for row_id, x in enumerate(inputs.tolist())
    ]
    train = Examples(
        create_local_dataframe(
            spark, rows, "row_id bigint, label int, inputs array<double>"
        ),
        300,
        4,
        2,
        2,
    )

    def concurrently_spy(session, grow, tree_batches, at_once):
        batch_counts.append(len(tree_batches))
        return concurrently(session, grow, tree_batches, at_once)

    monkeypatch.setattr(forests, "concurrently", concurrently_spy)
    single_fit_probs, concurrent_fit_probs = (
        forests.RandomForest(20, 3)
        .fit(replace(train, fits_at_once=n_fits), 1)
        .forest.probabilities(inputs)
        for n_fits in (1, 2 * core_count(spark))
    )
    assert batch_counts == [2, 1] and (single_fit_probs == concurrent_fit_probs).all()
