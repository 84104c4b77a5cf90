"""Evaluation metrics and summaries for predictions from external studies, computed for all runs at once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    isnotnull,
    lit,
    row_number,
    stddev_pop,
)

from cohortloom.functions.cells import is_finite
from cohortloom.operators import metrics, summaries
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import read_table

RUN_KEY = ("study_id", "model_name", "run_no")


def _read_predictions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read each run's valid, deduplicated cases with their ``truth`` and ``prediction``.

    ``kind`` is ``class`` for classification or ``value`` for regression.
    """
    predictions_df = read_table(spark, data_dir, "study_predictions").selectExpr(
        *RUN_KEY, "case_id", f"true_{kind} AS truth", f"predicted_{kind} AS prediction"
    )
    is_valid = is_finite if kind == "value" else isnotnull
    return predictions_df.filter(
        is_valid(col("truth")) & is_valid(col("prediction"))
    ).distinct()


def _load_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.compute_confusion_counts(
        _read_predictions(spark, data_dir, "class"), RUN_KEY
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full confusion matrix for each run of each classification study."""
    matrices_df = metrics.build_confusion_matrix(
        materialize(_load_confusion_counts(spark, data_dir)), RUN_KEY
    )
    return matrices_df.withColumnsRenamed(
        {"truth": "true_class", "prediction": "predicted_class"}
    )


def class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's classification report: per-class metrics, accuracy, and macro and weighted averages."""
    class_metrics_df = materialize(
        metrics.compute_class_metrics(_load_confusion_counts(spark, data_dir), RUN_KEY)
    )
    return metrics.build_classification_report(class_metrics_df, RUN_KEY)


def classification_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, balanced accuracy, and macro and weighted metrics for each run."""
    return metrics.score_classification(
        _read_predictions(spark, data_dir, "class"), RUN_KEY
    )


def regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared, MAE, MSE and RMSE for each run."""
    return metrics.score_regression(
        _read_predictions(spark, data_dir, "value"), RUN_KEY
    )


def stability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's metrics across runs, and rank the models within each study by mean accuracy."""
    summary_df = (
        classification_scores(spark, data_dir)
        .groupBy("study_id", "model_name")
        .agg(
            count("*").alias("n_runs"),
            *summaries.mean_and_deviation(
                ["accuracy", "f1_macro", "balanced_accuracy"]
            ),
            stddev_pop("accuracy").alias("accuracy_std_pop"),
        )
    )
    rank_window = Window.partitionBy("study_id").orderBy(
        bround("accuracy_mean", summaries.SCORE_DECIMALS).desc(), "model_name"
    )
    return summary_df.withColumn("rank_no", row_number().over(rank_window))


def score_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each study's run metrics, pooled across its models."""
    accuracy_df = summaries.long_scores(
        classification_scores(spark, data_dir), ["study_id"], ["accuracy"]
    )
    errors_df = summaries.long_scores(
        regression_scores(spark, data_dir), ["study_id"], ["mae", "rmse"]
    )
    return summaries.box_statistics(
        accuracy_df.union(errors_df), ["study_id", "metric"]
    )


def best_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each study's best model by mean macro F1, and its best single run by weighted F1."""
    runs_df = materialize(
        classification_scores(spark, data_dir).select(
            *RUN_KEY, "f1_macro", "f1_weighted"
        )
    )
    mean_scores_df = runs_df.groupBy(
        "study_id", lit("mean").alias("policy"), "model_name"
    ).agg(lit(None).cast("int").alias("run_no"), avg("f1_macro").alias("score"))
    run_scores_df = runs_df.select(
        "study_id", lit("single"), "model_name", "run_no", "f1_weighted"
    )
    candidates_df = mean_scores_df.union(run_scores_df)
    return summaries.best_scoring(
        candidates_df, ["study_id", "policy"], "score", "model_name", "run_no"
    )
