"""Large forest fits compute histograms for one child per split and grow identical trees. All data is synthetic."""

import pickle

import numpy as np
import pytest

from cohortloom.models import studies
from cohortloom.operators.encoding import Encoder
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.splits import Splits


@pytest.mark.parametrize("n_rows", [7_000_000, 30_000_000])
def test_large_fit_partition_count_is_multiple_of_core_count(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(studies, "core_count", lambda _: 12)
    encoder = Encoder.unscaled([f"answer{i}" for i in range(19)])
    n_partitions, _ = studies._choose_parallelism(
        Splits(spark.range(0), n_rows, (0,), False), encoder, 1
    )
    assert (
        n_partitions % 12 == 0
        and 19 * n_rows / n_partitions <= studies.MAX_VALUES_PER_TASK
    )
