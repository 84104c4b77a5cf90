"""Blocks dictionary-encode low-cardinality features without changing the loss or gradient. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from cohortloom.models import network_loss
from tests.test_models import make_examples

SURVEY_RESPONSES = (
    np.random.default_rng(2).integers(-3, 4, size=(3_000, 4)).astype(float)
)
IMBALANCED_LABELS = np.digitize(SURVEY_RESPONSES[:, 0] + SURVEY_RESPONSES[:, 3], [1, 4])


@pytest.mark.parametrize("scale", [0.5, 200])
def test_encoded_blocks_are_smaller_and_preserve_loss_and_gradient(
    spark, monkeypatch, scale
):
    train = make_examples(spark, SURVEY_RESPONSES, IMBALANCED_LABELS, 3)
    weights = np.random.default_rng(0).normal(size=64)
    weights[:25] *= scale

    def pack_and_evaluate():
        blocks_df = network_loss.pack_into_blocks(train.rows)
        loss, gradient = network_loss.loss_and_gradient(
            replace(train, rows=blocks_df), [4, 5, 4, 3], weights
        )
        return blocks_df.selectExpr("sum(length(content))").first()[0], np.append(
            loss, gradient
        )

    encoded_bytes, encoded_result = pack_and_evaluate()
    monkeypatch.setattr(network_loss, "_MAX_TABLES", 0)
    plain_bytes, plain_result = pack_and_evaluate()
    assert encoded_result == pytest.approx(plain_result, abs=1e-12)
    assert encoded_bytes < plain_bytes / 3
