import numpy as np
import pytest

from cohortloom.operators import metrics, result_files
from cohortloom.sources.scratch import create_local_dataframe


def test_classification_metrics_match_hand_computed_values(spark):
    label_pairs = ["aa", "aa", "ab", "aA", "bb", "ca"]
    predictions_df = create_local_dataframe(
        spark, label_pairs, "truth string, prediction string"
    )
    assert metrics.score_classification(
        predictions_df
    ).first().asDict() == pytest.approx(
        {
            "cases": 6,
            "accuracy": 3 / 6,
            "precision_macro": (2 / 3 + 1 / 2) / 4,
            "recall_macro": (2 / 4 + 1) / 4,
            "f1_macro": (4 / 7 + 2 / 3) / 4,
            "precision_weighted": (4 * 2 / 3 + 1 / 2) / 6,
            "recall_weighted": 3 / 6,
            "f1_weighted": (4 * 4 / 7 + 2 / 3) / 6,
            "balanced_accuracy": (2 / 4 + 1) / 3,
        }
    )
    confusion_matrix = metrics.build_confusion_matrix(
        metrics.compute_confusion_counts(predictions_df)
    ).collect()
    assert sorted(confusion_matrix) == [
        (t, p, label_pairs.count(t + p)) for t in "Aabc" for p in "Aabc"
    ]
    assert metrics.score_classification(predictions_df.limit(0)).collect() == []


def test_regression_metrics_handle_degenerate_runs_and_large_offsets(
    spark, either_size
):
    rng = np.random.default_rng(2)
    y_true, y_pred = rng.integers(0, 64, (2, 500)) / 64
    runs = {
        "plain": zip(y_true, y_pred),
        "shifted": zip(y_true + 2.0**45, y_pred + 2.0**45),
        "single": [(1.0, 3.0)],
        "constant, right": [(0.1, 0.1)] * 3,
        "constant, wrong": [(0.1, 0.1), (0.1, 0.2), (0.1, 0.1)],
    }
    rows = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    df = create_local_dataframe(
        spark, rows, "run string, truth double, prediction double"
    )
    scores = {row.run: row for row in metrics.score_regression(df, ["run"]).collect()}
    mse = np.mean((y_true - y_pred) ** 2)
    expected = (
        500,
        np.abs(y_true - y_pred).mean(),
        mse,
        mse**0.5,
        1 - mse / y_true.var(),
    )
    assert scores["plain"][1:] == pytest.approx(expected, rel=1e-12)
    assert scores["shifted"][1:] == pytest.approx(expected, rel=1e-12)
    assert [scores[run].r2 for run in list(runs)[2:]] == [None, 1.0, 0.0]
    assert metrics.score_regression(
        df.filter("run = 'shifted'")
    ).first() == pytest.approx(expected)


def test_metric_extraction_handles_header_aliases_and_invalid_values(spark):
    # Synthetic files, some of them deliberately malformed.
    csv_texts = {
        "preferred": "acc, Accuracy ,ACCURACY,F1 Score\n0.1,failed,0.3,7.5e-1\n0.1, 0.2 ,0.3,inf\n",
        "no records": "tpr\n",
        "no metrics": "run,run\n1,9\n2,9\n",
        "surplus": "acc\n1,2\n",
    }
    schema = "workspace_id bigint, file_path string, file_text string"
    files_df = create_local_dataframe(
        spark, [(1, *item) for item in csv_texts.items()], schema
    )
    records_df = result_files.extract_metric_records(
        result_files.locate_metrics(files_df), ["file_path", "outcome"]
    )
    assert records_df.collect() == [
        ("preferred", "ok", 1, None, None, None, 0.75),
        ("preferred", "ok", 2, 0.2, None, None, None),
        ("no records", "ok", None, None, None, None, None),
        ("no metrics", "no_metrics", None, None, None, None, None),
        ("surplus", "unreadable", None, None, None, None, None),
    ]
    values_df = result_files.extract_numeric_values(files_df).filter(
        "file_path = 'no metrics'"
    )
    assert values_df.select("column_name", "value").collect() == [
        ("run", 1.0),
        ("run", 2.0),
    ]
