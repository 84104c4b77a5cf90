"""Learners must treat a category index exactly like its one-hot encoding, regardless of cardinality."""

from dataclasses import replace

import numpy as np
import pytest

from cohortloom.functions.vectors import to_matrix
from cohortloom.models import least_squares
from cohortloom.models.forests import RandomForest
from cohortloom.models.least_squares import LeastSquares, RbfKernelMachine
from cohortloom.models.mllib import LogisticLearner
from cohortloom.models.nearest import NearestNeighbours
from cohortloom.models.store import TrainedModel
from cohortloom.models.studies import build_training_examples
from cohortloom.operators import encoding, input_layout
from cohortloom.operators.encoding import fit_encoders
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.splits import Splits


def visits(spark, start: int, stop: int, drugs: int):
    return spark.range(start, stop, numPartitions=2).selectExpr(
        "id AS row_id",
        "sin(id) AS x",
        "nullif(string(pmod(hash(id), 4)), '0') AS region",
        f"concat('drug ', id % {drugs}) AS drug",
        f"int(sin(id) + int(pmod(hash(id), 4) = 1) - int(id % {drugs} = 2) > 0.4) AS label",
    )


@pytest.fixture(scope="module")
def fitted(spark):
    splits = Splits.all_training(visits(spark, 0, 400, drugs=9))
    (encoder,) = fit_encoders(splits, ["x"], ["region", "drug"])
    return (
        encoder,
        build_training_examples(splits, encoder, 0),
        visits(spark, 400, 500, drugs=11),
    )


def collect_matrix(df, column) -> np.ndarray:
    return to_matrix(df.select(column).toArrow()[0])


def assert_matches_dense_inputs(fitted, learner, class_count):
    encoder, train, test_df = fitted
    train = replace(train, class_count=class_count)
    output_col = "probabilities" if class_count else "prediction"
    raw = visits(test_df.sparkSession, 0, 400, drugs=9)
    dense = learner.fit(
        replace(
            train,
            rows=raw.withColumn("inputs", encoder.vector(raw)),
            layout=FeatureLayout(),
        ),
        1,
    )
    scored_dfs = (
        TrainedModel(encoder, learner.fit(train, 1)).score(test_df),
        dense.predict(test_df.withColumn("inputs", encoder.vector(test_df))),
    )
    actual, expected = (
        np.array(df.orderBy("row_id").select(output_col).collect()) for df in scored_dfs
    )
    assert actual == pytest.approx(expected, abs=1e-5)


def test_packed_features_expand_to_dense_vectors(fitted, monkeypatch):
    encoder, _, test_df = fitted
    dense = collect_matrix(test_df, encoder.vector(test_df))
    for cardinality_threshold in (100, 2):
        monkeypatch.setattr(encoding, "FEW_VALUES", cardinality_threshold)
        assert np.array_equal(
            encoder.layout.dense(collect_matrix(test_df, encoder.packed(test_df))),
            dense,
        )
        assert np.array_equal(collect_matrix(test_df, encoder.vector(test_df)), dense)


@pytest.mark.parametrize(
    ("learner", "class_count"),
    [
        (LeastSquares(), 0),
        (RbfKernelMachine(landmarks=30), 0),
        (LogisticLearner(1e-9), 2),
    ],
)
def test_packed_and_dense_predictions_match(fitted, learner, class_count):
    assert_matches_dense_inputs(fitted, learner, class_count)


def test_knn_is_exact_when_categories_collide_in_prefilter(
    fitted, either_size, monkeypatch
):
    monkeypatch.setattr(input_layout, "FOLDED_VALUES", 3)
    assert_matches_dense_inputs(fitted, NearestNeighbours(7), 0)


def test_iterative_solver_matches_direct_minimum_norm_solution(fitted, monkeypatch):
    direct_coefficients = LeastSquares().fit(fitted[1], 0).coefficients
    monkeypatch.setattr(least_squares, "MAX_DIRECT_INPUTS", 0)
    assert LeastSquares().fit(fitted[1], 0).coefficients == pytest.approx(
        direct_coefficients, abs=1e-8
    )


def test_forest_splits_on_single_categories_and_accepts_packed_or_dense_features(
    fitted,
):
    encoder, train, test_df = fitted
    predictor = RandomForest(trees=20).fit(replace(train, class_count=2), 1)
    probs = collect_matrix(
        TrainedModel(encoder, predictor).score(test_df), "probabilities"
    )
    assert np.array_equal(
        probs,
        predictor.forest.probabilities(
            collect_matrix(test_df, encoder.vector(test_df))
        ),
    )
    assert encoder.feature_names.index("region=1") in predictor.forest.used_inputs()
    assert (
        np.mean(probs.argmax(axis=1) == [row.label for row in test_df.collect()]) > 0.9
    )


def test_high_cardinality_column_keeps_all_categories(spark):
    df = visits(spark, 0, 50_000, drugs=25_000).selectExpr(
        "row_id", "x", "drug", "x + row_id % 25000 % 7 AS label"
    )
    splits = Splits.all_training(df)
    (encoder,) = fit_encoders(splits, ["x"], ["drug"])
    assert len(encoder.inputs) == 25_001
    train = build_training_examples(splits, encoder, 0)
    scored_df = TrainedModel(encoder, LeastSquares().fit(train, 0)).score(df)
    assert scored_df.selectExpr("max(abs(prediction - label))").first()[0] < 1e-6
    assert max(RandomForest(trees=4, depth=3).fit(train, 0).forest.used_inputs()) > 128
