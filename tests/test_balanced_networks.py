"""Tests for training class-balanced networks on low-cardinality features at any row count. All data is synthetic."""

import pytest

from cohortloom.models import network_loss
from cohortloom.models.mllib import FeedForwardLearner
from tests.test_models import make_examples
from tests.test_network_blocks import SURVEY_RESPONSES, IMBALANCED_LABELS


def test_oversampled_fit_gives_same_weights_with_and_without_encoding(
    spark, monkeypatch
):
    train = make_examples(spark, SURVEY_RESPONSES, IMBALANCED_LABELS, 3)
    learner = FeedForwardLearner(
        (6, 4), balanced=True, iterations_per_stage=3, max_stages=1
    )
    (encoded_model,) = learner.fit(train, 7).models
    monkeypatch.setattr(network_loss, "_MAX_TABLES", 0)
    (unencoded_model,) = learner.fit(train, 7).models
    assert encoded_model.weights.toArray() == pytest.approx(
        unencoded_model.weights.toArray(), abs=1e-9
    )
