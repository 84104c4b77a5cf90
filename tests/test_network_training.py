"""Networks train on cached row blocks using the same optimisation steps as MLlib. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier

from cohortloom.models import mllib
from cohortloom.operators import array_sums
from tests.test_growth import setting
from tests.test_models import FEATURES, RING_LABELS, make_examples


@pytest.mark.parametrize("balanced", [False, True])
def test_network_weights_match_mllib_without_full_mllib_fit(
    spark, monkeypatch, balanced
):
    train = make_examples(spark, FEATURES, RING_LABELS, 3)
    train_subset = replace(
        train, rows=train.rows.filter("pmod(xxhash64(7, row_id), 5) != 0")
    )
    train_df = mllib._build_training_df(
        train_subset.oversampled(7) if balanced else train_subset
    )
    expected = MultilayerPerceptronClassifier(
        layers=[3, 6, 4, 3], maxIter=6, seed=7
    ).fit(train_df)
    original_fit = MultilayerPerceptronClassifier.fit
    row_counts = []

    def spy_fit(estimator, df):
        row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 100):
        (model,) = (
            mllib.FeedForwardLearner(
                (6, 4), balanced, iterations_per_stage=6, max_stages=1
            )
            .fit(train, 7)
            .models
        )
    assert model.weights.toArray() == pytest.approx(
        expected.weights.toArray(), abs=1e-9
    )
    assert max(row_counts) == 1


@pytest.mark.parametrize("fan_in", [2, 64])
def test_sum_small_array_with_and_without_shuffle(spark, monkeypatch, fan_in):
    monkeypatch.setattr(array_sums, "FAN_IN", fan_in)
    df = spark.range(0, 100, numPartitions=4)
    assert array_sums.sum_small_array(
        df, 4, lambda batch: np.array([batch["id"].to_numpy().sum()])
    ) == [4950]
