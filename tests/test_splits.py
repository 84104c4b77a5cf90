import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortloom.operators import balancing, splits
from cohortloom.operators.splits import StratifyMode
from cohortloom.plans.sampling import class_oversampling
from cohortloom.sources.scratch import create_local_dataframe
from tests.support import draw

LABELS = ["hot"] * 400 + ["B", "a", "b", "é"] * 25 + ["pair"] * 2 + ["single"]
ROWS = [(3 * i + 1, label) for i, label in enumerate(LABELS)]


def make_labeled_df(spark, rows):
    return create_local_dataframe(spark, rows, "id bigint, label string")


def expected_test_ids(rows, seed):
    class_sizes = Counter(label for _, label in rows)
    n_test = (3 * len(rows) + 9) // 10
    quotas = {label: size * n_test // len(rows) for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(class_sizes[label] * n_test % len(rows)), label),
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    shuffled = sorted(rows, key=lambda row: draw(seed, row[0]))
    return {
        key
        for label, count in quotas.items()
        for key in [k for k, row_label in shuffled if row_label == label][:count]
    }


def collect_test_ids(holdouts, run_no=1):
    return {row.id for row in holdouts.marked(run_no).collect() if row.is_test}


def test_stratified_holdouts_match_brute_force(spark, either_size):
    holdouts = splits.make_stratified_holdouts(
        make_labeled_df(spark, ROWS), "id", "label", 0.3, [1, 2]
    )
    assert (holdouts.n_rows, holdouts.test_sizes, holdouts.stratified) == (
        503,
        (151, 151),
        True,
    )
    assert [collect_test_ids(holdouts, run_no) for run_no in (1, 2)] == [
        expected_test_ids(ROWS, seed) for seed in (1, 2)
    ]


def test_training_rows_can_be_split_again_with_the_same_seed(spark):
    test_ids = expected_test_ids(ROWS, 1)
    train_rows = [row for row in ROWS if row[0] not in test_ids]
    holdouts = splits.make_stratified_holdouts(
        make_labeled_df(spark, train_rows).repartition(7), "id", "label", 0.3, [1]
    )
    assert collect_test_ids(holdouts) == expected_test_ids(train_rows, 1)


@pytest.mark.parametrize(
    ("labels", "when", "stratified"),
    [
        ("aaaaaaaaab", StratifyMode.UNLESS_SINGLETON, False),
        ("aabbccddee", StratifyMode.UNLESS_SINGLETON, True),
        ("aabbccddee", StratifyMode.IF_FEASIBLE, False),
        ("aaaabbbccc", StratifyMode.IF_FEASIBLE, True),
        ("", StratifyMode.ALWAYS, False),
    ],
)
def test_fallback_to_unstratified_holdout(spark, labels, when, stratified):
    holdouts = splits.make_stratified_holdouts(
        make_labeled_df(spark, enumerate(labels)), "id", "label", 0.3, [5], when
    )
    unstratified_ids = set(sorted(range(len(labels)), key=lambda key: draw(5, key))[:3])
    assert holdouts.stratified == stratified
    assert collect_test_ids(holdouts) == (
        expected_test_ids(list(enumerate(labels)), 5)
        if stratified
        else unstratified_ids
    )


@pytest.mark.parametrize("size", [3, 503])
def test_folds_are_balanced(spark, many_partitions, size):
    df = make_labeled_df(spark, ROWS[:size])
    shuffled = splits.assign_stratified_folds(df, "id", "label", 7, 42)
    contiguous = splits.assign_contiguous_folds(df, "id", "label", 7)
    for folds in (shuffled, contiguous, splits.assign_random_folds(df, "id", 7, 42)):
        rows = sorted(folds.rows.collect())
        fold_sizes = Counter(row.fold_no for row in rows)
        assert (
            tuple(fold_sizes[fold_no] for fold_no in sorted(fold_sizes))
            == folds.as_splits().test_sizes
        )
        for label in set(LABELS[:size]) if folds.stratified else ():
            class_folds = [row.fold_no for row in rows if row.label == label]
            assert (
                max(map(class_folds.count, range(1, 8)))
                - min(map(class_folds.count, range(1, 8)))
                <= 1
            )
            assert folds is shuffled or class_folds == sorted(class_folds)


def test_oversampling_is_exact_and_independent_of_row_order_and_partitioning(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(balancing, "COPIES_PER_BUNDLE", 30)
    results = []
    for df in (
        make_labeled_df(spark, ROWS),
        make_labeled_df(spark, ROWS[::-1]).repartition(5),
    ):
        balanced_df, n_rows = balancing.oversample(df, "id", "label", 9)
        results.append(sorted(balanced_df.collect()))
        assert n_rows == len(set(results[-1]))
    assert results[0] == results[1]
    assert Counter(row.label for row in results[0]) == dict.fromkeys(LABELS, 400)
    assert {row[:2] for row in results[0]} == set(ROWS)


def test_oversampling_draws_uniformly_with_replacement(spark, small, tmp_path):
    result_pdf = class_oversampling(spark, small, str(tmp_path)).toPandas()
    majority_size = result_pdf.diagnosis.value_counts().max()
    assert (
        set(result_pdf.class_total)
        == set(result_pdf.groupby("diagnosis").copies.sum())
        == {majority_size}
    )
    for _, copies in result_pdf.groupby("diagnosis").copies:
        p_not_resampled = (1 - 1 / len(copies)) ** (majority_size - len(copies))
        assert (copies == 1).mean() == pytest.approx(
            p_not_resampled, abs=2 / math.sqrt(len(copies))
        )
    written_counts_df = (
        spark.read.parquet(str(tmp_path / "balanced"))
        .groupBy("respondent_id")
        .agg(F.count("age"))
    )
    assert dict(written_counts_df.collect()) == dict(
        zip(result_pdf.respondent_id, result_pdf.copies)
    )
