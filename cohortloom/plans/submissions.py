"""Validation, scoring and logging of submitted symptom forms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, trunc

from cohortloom.domain import ANSWER_RANGES, ILLNESSES, SUBMISSION_SCHEMA
from cohortloom.functions import probabilities as decide
from cohortloom.functions.cells import to_utc_date
from cohortloom.models.registry import SavedModel, load_model
from cohortloom.operators.filters import validate_ranges
from cohortloom.plans.inputs import read_submissions, read_valid_submissions
from cohortloom.session import concurrently
from cohortloom.sources.scratch import create_local_dataframe, materialize
from cohortloom.sources.submission_log import (
    PARTITION_COLUMN,
    append_new_records,
    get_received_dates,
)
from cohortloom.sources.tables import Outputs

LOG_TABLE = "submission_log"
QUARANTINE_TABLE = "quarantine"
LOG_COLUMNS = (
    *SUBMISSION_SCHEMA.names,
    "predicted_class",
    "predicted_label",
    "confidence",
    "unsure",
)

_PREDICTION_COLUMNS = (
    "submission_id",
    "submitted_at",
    "predicted_class",
    "predicted_label",
    "confidence",
)


def score_forms(submissions_df: DataFrame, model: SavedModel) -> DataFrame:
    """Add the predicted illness, confidence and uncertainty flags to valid submissions."""
    probabilities = col("probabilities")
    return model.score(submissions_df, "submission_id").withColumns(
        {
            "predicted_label": decide.index_to_name(col("predicted_class"), ILLNESSES),
            "confidence": decide.confidence(probabilities),
            "low_confidence": decide.has_low_confidence(probabilities),
            "too_close": decide.is_too_close(probabilities),
            "unsure": decide.needs_review(probabilities),
        }
    )


def load_deliveries(batch_df: DataFrame, model: SavedModel, out: Outputs) -> DataFrame:
    """Append a batch's new valid submissions to the log and its new invalid ones to the quarantine table.

    Return all valid submissions in the batch, scored. The batch is read and deduplicated only once.
    """
    deduplicated_df = materialize(batch_df.distinct())
    (valid_df, invalid_df), received_dates = validate_ranges(
        deduplicated_df, ANSWER_RANGES
    ), get_received_dates(deduplicated_df)
    scored_df = score_forms(valid_df, model)
    tables = {LOG_TABLE: scored_df.select(*LOG_COLUMNS), QUARANTINE_TABLE: invalid_df}
    concurrently(
        out.spark,
        lambda name: append_new_records(tables[name], out.path(name), received_dates),
        tables,
        len(tables),
    )
    return scored_df


def answer_range_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and quarantined submissions separately, and return one row per missing or out-of-range answer."""
    valid_df, invalid_df = validate_ranges(
        read_submissions(spark, data_dir).distinct(), ANSWER_RANGES
    )
    out = Outputs(spark, output_dir)
    _, invalid_df = out.write_all(
        valid_submissions=valid_df, quarantined_submissions=invalid_df
    )
    return invalid_df.select("submission_id", inline("broken_rules"))


def submission_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and log the valid submissions with the saved random forest, flagging uncertain predictions."""
    model = load_model(spark, data_dir, "symptom_forest")
    scored_df = load_deliveries(
        read_submissions(spark, data_dir), model, Outputs(spark, output_dir)
    )
    probability_cols = decide.class_probability_columns(col("probabilities"), ILLNESSES)
    return scored_df.select(
        *_PREDICTION_COLUMNS, *probability_cols, "low_confidence", "too_close", "unsure"
    )


def submission_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid submissions with the saved neural network."""
    model = load_model(spark, data_dir, "symptom_network")
    scored_df = score_forms(read_valid_submissions(spark, data_dir), model)
    return scored_df.select(
        *_PREDICTION_COLUMNS,
        *decide.class_probability_columns(col("probabilities"), ILLNESSES),
    )


def _read_monthly_counts(spark: SparkSession, path: str) -> dict[date, list[int]]:
    """Return the total and ``unsure`` record counts per month for a log or quarantine table."""
    records_df = spark.read.schema(f"unsure boolean, {PARTITION_COLUMN} date").parquet(
        path
    )
    return dict(
        records_df.groupBy(trunc(PARTITION_COLUMN, "month"))
        .agg(array(count("*"), count_if("unsure")))
        .collect()
    )


def submission_log_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the submissions into the log in monthly batches, and report the row counts of each load.

    The report is read from the log itself, so rerunning or restarting a load does not change it.
    """
    model = load_model(spark, data_dir, "symptom_forest")
    submissions_df = read_submissions(spark, data_dir)
    out = Outputs(spark, output_dir)
    # Stage the input once, partitioned by month, so each load scans only its own rows regardless of input order.
    staging_path = Outputs(spark).path("deliveries")
    with_month_df = submissions_df.withColumn(
        "month", trunc(to_utc_date("received_at"), "month")
    )
    with_month_df.write.partitionBy("month").parquet(staging_path)
    staged_df = spark.read.schema(with_month_df.schema).parquet(staging_path)
    input_counts = dict(sorted(staged_df.groupBy("month").count().collect()))
    for month in input_counts:
        load_deliveries(
            staged_df.filter(col("month") == month).drop("month"), model, out
        )

    report_rows, log_row_count = [], 0
    if input_counts:
        appended_counts, rejected_counts = (
            _read_monthly_counts(spark, out.path(name))
            for name in (LOG_TABLE, QUARANTINE_TABLE)
        )
        for month, n_read in input_counts.items():
            n_appended, n_unsure = appended_counts.get(month, (0, 0))
            log_row_count += n_appended
            report_rows.append(
                (
                    month,
                    n_read,
                    rejected_counts.get(month, (0, 0))[0],
                    n_appended,
                    n_unsure,
                    log_row_count,
                )
            )
    return create_local_dataframe(
        spark,
        report_rows,
        "load_month date, rows_read bigint, n_rejected bigint, n_appended bigint, "
        "n_unsure bigint, log_rows bigint",
    )
