"""Classification and regression metrics, computed for any number of runs at once.

Predictions have ``truth`` and ``prediction`` columns; ``group_cols`` lists the columns that identify
a run. All classification metrics are derived from the confusion counts, the only step that scans all
predictions. A ratio of 0/0 is defined as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cohortloom.operators.lookups import join_lookup

CLASSIFICATION_METRICS = (
    "accuracy",
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "precision_weighted",
    "recall_weighted",
    "f1_weighted",
    "balanced_accuracy",
)
REGRESSION_METRICS = ("r2", "mae", "mse", "rmse")

_PER_CLASS_METRICS = ("precision", "recall", "f1")


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_confusion_counts(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``cases`` for each observed pair of truth and prediction."""
    return predictions_df.groupBy(*group_cols, "truth", "prediction").agg(
        count("*").alias("cases")
    )


def build_confusion_matrix(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill the confusion counts to form a square matrix over each run's classes."""
    classes_df = (
        counts_df.select(
            *group_cols, explode(array("truth", "prediction")).alias("name")
        )
        .groupBy(*group_cols)
        .agg(collect_set("name").alias("names"))
    )
    matrix_rows_df = classes_df.withColumn("truth", explode("names")).repartition(
        *group_cols, "truth"
    )
    zeros_df = matrix_rows_df.select(
        *group_cols,
        "truth",
        explode("names").alias("prediction"),
        lit(0).cast("bigint").alias("cases"),
    )
    grouped = counts_df.unionByName(zeros_df).groupBy(
        *group_cols, "truth", "prediction"
    )
    return grouped.agg(F.sum("cases").alias("cases"))


def compute_class_metrics(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``support``, ``hits`` (true positives), precision, recall and F1 per true or predicted ``class``."""
    class_counts_df = counts_df.selectExpr(
        *group_cols,
        """inline(array(
            named_struct('class', truth, 'support', cases, 'predicted', 0L,
                         'hits', if(truth = prediction, cases, 0L)),
            named_struct('class', prediction, 'support', 0L, 'predicted', cases, 'hits', 0L)))""",
    )
    support = F.sum("support")
    predicted = F.sum("predicted")
    true_positives = F.sum("hits")
    return class_counts_df.groupBy(*group_cols, "class").agg(
        support.alias("support"),
        true_positives.alias("hits"),
        _safe_divide(true_positives, predicted).alias("precision_score"),
        _safe_divide(true_positives, support).alias("recall_score"),
        _safe_divide(2 * true_positives, support + predicted).alias("f1_score"),
    )


def average_class_metrics(
    per_class_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per-class metrics into ``cases`` and the :data:`CLASSIFICATION_METRICS` for each run."""
    support = col("support")
    n_samples = F.sum("support")
    metrics_df = per_class_df.groupBy(*group_cols).agg(
        n_samples.alias("cases"),
        _safe_divide(F.sum("hits"), n_samples).alias("accuracy"),
        *(avg(f"{name}_score").alias(f"{name}_macro") for name in _PER_CLASS_METRICS),
        *(
            _safe_divide(F.sum(col(f"{name}_score") * support), n_samples).alias(
                f"{name}_weighted"
            )
            for name in _PER_CLASS_METRICS
        ),
        avg(when(support > 0, col("recall_score"))).alias("balanced_accuracy"),
    )
    return metrics_df.filter(col("cases").isNotNull())


def score_classification(
    predictions_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cases`` and the :data:`CLASSIFICATION_METRICS` for each run."""
    return average_class_metrics(
        compute_class_metrics(
            compute_confusion_counts(predictions_df, group_cols), group_cols
        ),
        group_cols,
    )


def build_classification_report(
    per_class_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build a report with one ``entry`` per class, plus accuracy, macro avg and weighted avg summary rows."""

    def build_summary(entry: str, source_cols: Sequence[str]) -> Column:
        scores = (
            col(source).alias(f"{name}_score")
            for name, source in zip(_PER_CLASS_METRICS, source_cols)
        )
        return struct(lit(entry).alias("entry"), col("cases").alias("support"), *scores)

    summaries = array(
        build_summary("accuracy", ["accuracy"] * len(_PER_CLASS_METRICS)),
        build_summary("macro avg", [f"{name}_macro" for name in _PER_CLASS_METRICS]),
        build_summary(
            "weighted avg", [f"{name}_weighted" for name in _PER_CLASS_METRICS]
        ),
    )
    class_rows_df = per_class_df.select(
        *group_cols,
        lit("class").alias("row_kind"),
        col("class").cast("string").alias("entry"),
        "support",
        *(f"{name}_score" for name in _PER_CLASS_METRICS),
    )
    return class_rows_df.unionByName(
        average_class_metrics(per_class_df, group_cols).select(
            *group_cols, lit("summary").alias("row_kind"), inline(summaries)
        )
    )


def score_regression(
    predictions_df: DataFrame,
    group_cols: Sequence[str] = (),
    origin: float | None = None,
) -> DataFrame:
    """Compute ``cases`` and the :data:`REGRESSION_METRICS` for each run.

    r2 is null for a single sample. For a constant target it is 1 if all predictions are correct, else 0.
    Targets are shifted by their run's minimum to preserve precision for large values with low variance.
    Pass any typical target value as ``origin`` to skip the scan that computes those minimums.
    """
    origins_df = predictions_df.groupBy(*group_cols).agg(
        F.min("truth").alias("_origin")
    )
    if origin is not None:
        with_origin_df = predictions_df.withColumn("_origin", lit(origin))
    elif group_cols:
        with_origin_df = join_lookup(predictions_df, origins_df, group_cols)
    else:
        with_origin_df = predictions_df.withColumn(
            "_origin", lit(origins_df.first()[0])
        )
    error = col("truth") - col("prediction")
    n_samples = count("*")
    mse = avg(error * error)
    variance = var_pop(col("truth") - col("_origin"))
    r2 = when(variance > 0, 1 - mse / variance).when(
        n_samples > 1, (mse == 0).cast("double")
    )
    metrics_df = with_origin_df.groupBy(*group_cols).agg(
        n_samples.alias("cases"),
        avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )
    return metrics_df.filter(col("cases") > 0)
