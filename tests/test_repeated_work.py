"""Expensive steps are computed once and reused by every result that needs them. All data is synthetic."""

import numpy as np
import pytest

from cohortloom.models import least_squares
from cohortloom.plans.inputs import materialize_questionnaire_holdout


@pytest.mark.parametrize("class_count", [3, 7])
def test_shared_cross_products_match_per_class_computation(class_count):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 4))
    signs = rng.choice([-1.0, 1.0], (200, class_count))
    masks = rng.random(signs.shape) < np.linspace(0, 1, class_count)
    expected = [
        least_squares._cross_products(features[mask], sign[mask])
        for sign, mask in zip(signs.T, masks.T)
    ]
    actual = list(least_squares._cross_products_by_class(features, signs, masks))
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-10)


def test_materialized_holdout_reads_questionnaires_once(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr("id AS row_id", "int(id % 3) AS label")
    instrumented_df = df.mapInArrow(count_rows, df.schema)
    monkeypatch.setattr(
        "cohortloom.plans.inputs.questionnaire_examples", lambda *_: instrumented_df
    )
    assert materialize_questionnaire_holdout(spark, "unused").test_rows().count() == 20
    assert rows_read.value == 100
