from dataclasses import dataclass, replace

import numpy as np
import pytest
from cohortloom.models.base import (
    Examples,
    OversampledLearner,
    repartition_deterministically,
)
from cohortloom.models.forests import RandomForest
from cohortloom.models.least_squares import LeastSquares, RbfKernelMachine
from cohortloom.models.mllib import (
    BoostedTrees,
    FeedForwardLearner,
    LogisticLearner,
    read_boosted_trees,
)
from cohortloom.models.nearest import NearestNeighbours
from cohortloom.models.registry import load_model
from cohortloom.models.store import TrainedModel
from cohortloom.models.studies import Study
from cohortloom.operators.encoding import Encoder
from cohortloom.operators.splits import make_random_holdouts
from cohortloom.plans.inputs import is_usable
from cohortloom.sources.scratch import create_local_dataframe

FEATURES = np.random.default_rng(0).normal(size=(900, 3))
RING_LABELS = np.digitize(np.hypot(FEATURES[:, 0], FEATURES[:, 1]), [0.8, 1.5])
SINE_TARGETS = np.sin(FEATURES[:, 0]) + FEATURES[:, 1] / 2


def make_examples(spark, features, labels, class_count, partitions=2) -> Examples:
    rows = zip(range(len(features)), labels.tolist(), features.tolist())
    schema = f"row_id bigint, label {'int' if class_count else 'double'}, inputs array<double>"
    df = repartition_deterministically(
        create_local_dataframe(spark, rows, schema), partitions
    )
    return Examples(df, len(features), features.shape[1], class_count, partitions)


def predicted(predictor, df, column="prediction") -> np.ndarray:
    return np.array([row[column] for row in sorted(predictor.predict(df).collect())])


@pytest.mark.parametrize(
    ("learner", "class_count"),
    [
        (RandomForest(trees=25), 3),
        (RandomForest(trees=25), 0),
        (RandomForest(trees=25, class_weighted=True), 3),
        (OversampledLearner(RandomForest(trees=25)), 3),
        (BoostedTrees(iterations=3, depth=5), 3),
        (
            FeedForwardLearner(
                hidden=(8,), balanced=True, iterations_per_stage=30, max_stages=2
            ),
            3,
        ),
        (RbfKernelMachine(landmarks=64), 3),
        (RbfKernelMachine(landmarks=64), 0),
        (LeastSquares(), 0),
        (NearestNeighbours(5), 3),
        (NearestNeighbours(5), 0),
    ],
    ids=lambda value: (
        type(value).__name__ if not isinstance(value, int) else str(value)
    ),
)
def test_models_generalise_and_round_trip_through_save_and_load(
    spark, tmp_path, learner, class_count
):
    labels = RING_LABELS if class_count else SINE_TARGETS
    predictor = learner.fit(
        make_examples(spark, FEATURES[:700], labels[:700], class_count), seed=1
    )
    model = TrainedModel(
        Encoder.unscaled("abc"), predictor, ("x", "y", "z")[:class_count], (1.5,)
    )
    model.save(spark, str(tmp_path))
    loaded = TrainedModel.load(spark, str(tmp_path))
    assert replace(loaded, predictor=None) == replace(model, predictor=None)

    rows = [(row_id, *row) for row_id, row in enumerate(FEATURES[700:].tolist())]
    test_df = create_local_dataframe(
        spark, rows, "id bigint, a double, b double, c double"
    )
    original_rows, loaded_rows = (
        sorted(m.score(test_df, "id").collect()) for m in (model, loaded)
    )
    assert original_rows == loaded_rows
    predictions = np.array([row.prediction for row in loaded_rows])
    if class_count:
        assert np.sum(
            [row.probabilities for row in loaded_rows], axis=1
        ) == pytest.approx(1)
        assert np.mean(predictions == labels[700:]) > 0.8
    else:
        assert np.mean((predictions - labels[700:]) ** 2) < 0.25 * labels.var()


@pytest.mark.parametrize("weighted", [False, True])
def test_random_forest_learns_rare_class(spark, weighted):
    features = np.random.default_rng(2).normal(size=(100_000, 5))
    features[:, 4] = np.arange(100_000) < 100
    labels = np.where(features[:, 4] == 1, 2, features[:, 0] > 0)
    forest = (
        RandomForest(trees=20, class_weighted=weighted)
        .fit(make_examples(spark, features, labels, 3, 4), 1)
        .forest
    )
    predictions = forest.probabilities(features[:5000]).argmax(axis=1)
    assert (
        np.array_equal(predictions == 2, labels[:5000] == 2)
        and np.mean(predictions == labels[:5000]) > 0.95
    )


def test_fitted_trees_are_well_formed(spark):
    learner = RandomForest(trees=12, depth=3, min_leaf_rows=45)
    forest = learner.fit(make_examples(spark, FEATURES, RING_LABELS, 3), 1).forest
    is_internal = forest.input_no >= 0
    assert len(forest.roots) == 12 and is_internal.sum() <= 12 * 7
    assert np.array_equal(
        forest.cover[is_internal],
        forest.cover[forest.children[is_internal]].sum(axis=1),
    )
    assert forest.cover.min() >= 45
    assert forest.cover[forest.roots].mean() == pytest.approx(900, rel=0.05)
    assert len(set(forest.cover[forest.roots])) > 6
    assert forest.values.sum(axis=1) == pytest.approx(1)


def test_regression_tree_finds_split_with_large_target_offset(spark):
    features = np.repeat(np.arange(10.0), 30)[:, None]
    labels = np.where(features[:, 0] > 6, 1e12 + 1, 1e12)
    forest = (
        RandomForest(trees=3, depth=4)
        .fit(make_examples(spark, features, labels, 0), 1)
        .forest
    )
    assert forest.threshold[forest.input_no >= 0].tolist() == [6.5] * 3
    assert forest.probabilities(features)[:, 0].tolist() == labels.tolist()


@pytest.mark.parametrize("n_rows", [1, 40])
def test_random_forest_handles_constant_features_and_labels(spark, n_rows):
    train = make_examples(spark, np.ones((n_rows, 2)), np.full(n_rows, 2), 3)
    assert set(predicted(RandomForest(trees=15).fit(train, 1), train.rows)) == {2}


def test_class_weights_increase_minority_class_probability(spark):
    train = make_examples(
        spark, np.ones((500, 1)), (np.arange(500) < 50).astype(int), 2
    )
    for weighted, expected_probability in ((False, 0.1), (True, 0.5)):
        forest = RandomForest(trees=30, class_weighted=weighted).fit(train, 1).forest
        assert forest.probabilities(np.ones((1, 1)))[0, 1] == pytest.approx(
            expected_probability, abs=0.03
        )


def test_least_squares_returns_minimum_norm_solution(spark):
    features = np.column_stack(
        [FEATURES, FEATURES[:, 0], np.eye(3)[RING_LABELS], np.zeros(len(FEATURES))]
    )
    coefficients = (
        LeastSquares()
        .fit(make_examples(spark, features, SINE_TARGETS, 0, 4), 0)
        .coefficients[:, 0]
    )
    weights = np.linalg.lstsq(
        features - features.mean(axis=0),
        SINE_TARGETS - SINE_TARGETS.mean(),
        rcond=1e-10,
    )[0]
    assert coefficients == pytest.approx(
        [*weights, SINE_TARGETS.mean() - features.mean(axis=0) @ weights], abs=1e-9
    )


def test_logistic_regression_converges_to_l2_regularised_optimum(spark):
    labels = np.digitize(SINE_TARGETS + FEATURES[:, 2] ** 2, [0, 1.2])
    train = make_examples(spark, FEATURES, labels, 3)
    probabilities = predicted(
        LogisticLearner(tolerance=1e-9).fit(train, 0), train.rows, "probabilities"
    )
    design = np.column_stack([FEATURES, np.ones(len(FEATURES))])
    weights = np.zeros((4, 3))
    for _ in range(3000):
        expected = np.exp(design @ weights)
        expected /= expected.sum(axis=1, keepdims=True)
        weights -= (
            design.T @ (expected - np.eye(3)[labels]) + weights * [[1], [1], [1], [0]]
        ) / len(FEATURES)
    assert probabilities == pytest.approx(expected, abs=2e-4)


def test_svm_satisfies_optimality_conditions(spark):
    learner = RbfKernelMachine(gamma=0.5, landmarks=20, tolerance=1e-9)
    svm = learner.fit(make_examples(spark, FEATURES, RING_LABELS, 3), 0)
    features = svm.kernel(FEATURES)
    signs = 2 * np.eye(3)[RING_LABELS] - 1
    weights = svm.coefficients[:-1]
    intercepts = svm.coefficients[-1]
    negative_gradient = (
        2 * signs * np.maximum(0, 1 - signs * (features @ weights + intercepts))
    )
    assert svm.kernel(svm.kernel.landmarks) @ weights == pytest.approx(
        features.T @ negative_gradient, abs=1e-4
    )
    assert negative_gradient.sum(axis=0) == pytest.approx(0, abs=1e-4)


@pytest.mark.parametrize(
    "learner",
    [RbfKernelMachine(landmarks=64), LogisticLearner(), BoostedTrees(iterations=2)],
    ids=type,
)
def test_class_without_training_rows_is_never_predicted(spark, learner):
    labels = np.where(SINE_TARGETS > 0, 2, 0)
    train = make_examples(spark, FEATURES, labels, 3)
    predictions = predicted(learner.fit(train, 0), train.rows)
    assert set(predictions) == {0, 2} and np.mean(predictions == labels) > 0.93


def test_loaded_boosted_tree_margins_match_model_probabilities(spark, tmp_path):
    train = make_examples(spark, FEATURES, RING_LABELS, 3)
    model = BoostedTrees(iterations=3, depth=2).fit(train, 0)
    model.save(spark, str(tmp_path / "boosted"))
    margins = read_boosted_trees(spark, model, str(tmp_path / "boosted")).probabilities(
        FEATURES
    )
    class_scores = 1 / (1 + np.exp(-2 * margins))
    expected = class_scores / class_scores.sum(axis=1, keepdims=True)
    assert predicted(model, train.rows, "probabilities") == pytest.approx(expected)


@dataclass
class RecordingLearner:
    """Least-squares learner that records the training row IDs of each fit and raises for seed 13."""

    randomized: bool
    seen: list

    def fit(self, train, seed):
        self.seen.append({row.row_id for row in train.rows.collect()})
        if seed == 13:
            raise ArithmeticError("unlucky")
        return LeastSquares().fit(train, seed)


def make_linear_splits(spark, seeds):
    df = spark.range(50).selectExpr("id AS row_id", "2D * id + 1 AS label", "id AS x")
    return make_random_holdouts(df, "row_id", 0.3, seeds)


def test_study_avoids_test_leakage_and_continues_after_failed_fit(spark):
    splits = make_linear_splits(spark, [1, 2])
    learner = RecordingLearner(True, [])
    study = Study({"line": learner}, class_count=0, keep_going=True)
    trials = study.on_splits(splits, [Encoder.unscaled("x")] * 2, [12, 13])
    passed, failed = study.scores(spark, trials).orderBy("run_no").collect()
    assert (passed.n_train, passed.n_test, passed.r2, passed.error_text) == (
        35,
        15,
        pytest.approx(1),
        None,
    )
    assert (failed.n_train, failed.n_test, failed.r2, failed.error_text) == (
        35,
        15,
        None,
        "ArithmeticError: unlucky",
    )
    for run_no in (1, 2):
        assert {
            row.row_id for row in splits.marked(run_no).filter("NOT is_test").collect()
        } in learner.seen
    with pytest.raises(ArithmeticError):
        Study({"line": learner}, class_count=0).on_splits(
            splits, [Encoder.unscaled("x")] * 2, [12, 13]
        )


def test_deterministic_learner_is_fitted_once_for_all_seeds(spark):
    learners = {
        "steady": RecordingLearner(False, []),
        "random": RecordingLearner(True, []),
    }
    study = Study(learners, class_count=0)
    trials = study.on_seeds(
        make_linear_splits(spark, [1]), Encoder.unscaled("x"), [1, 2, 3]
    )
    assert [len(learner.seen) for learner in learners.values()] == [1, 3]
    assert [(t.model_name, t.run_no) for t in trials] == [
        (name, run_no) for name in learners for run_no in (1, 2, 3)
    ]


def test_missing_model_error_includes_model_name(spark, tiny):
    with pytest.raises(LookupError, match="no_such_model"):
        load_model(spark, tiny, "no_such_model")
