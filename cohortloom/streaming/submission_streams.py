"""Streaming jobs that score symptom form submissions and maintain daily counts from the log.

Duplicates can arrive arbitrarily late and late submissions must not be dropped, so no watermark can
bound a deduplication state store. Submissions are instead deduplicated against the log table. The
only streaming state is the counts per date and predicted illness.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from cohortloom.domain import SUBMISSION_SCHEMA
from cohortloom.functions.cells import to_utc_date
from cohortloom.models.registry import SavedModel, load_model
from cohortloom.plans.submissions import LOG_TABLE, load_deliveries
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import Outputs, read_if_exists, get_table_path
from cohortloom.streaming.arrivals import run_available_now, read_parquet_stream

COUNTS_TABLE = "daily_counts"

_PREDICTIONS_SCHEMA = (
    "submission_id bigint, submitted_at timestamp, predicted_class int, "
    "predicted_label string, confidence double, unsure boolean"
)
_VERSIONED_COUNTS_SCHEMA = "submitted_on date, predicted_label string, n_submissions bigint, n_unsure bigint, batch_no bigint"


def build_log_writer(
    deliveries_df: DataFrame, model: SavedModel, out: Outputs
) -> DataStreamWriter:
    """Build a stream writer that writes each submission exactly once to the log or quarantine table."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        load_deliveries(batch_df, model, out)

    return deliveries_df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", out.path("progress/log")
    )


def build_counts_writer(spark: SparkSession, out: Outputs) -> DataStreamWriter:
    """Build a stream writer that aggregates the log and appends each updated count.

    Counts are versioned by batch ID. A batch replayed after a restart appends the same rows again,
    which does not affect the result of :func:`read_latest_counts`.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        versioned_df = updates_df.withColumn("batch_no", lit(batch_id).cast("bigint"))
        versioned_df.repartition(1).write.mode("append").parquet(out.path(COUNTS_TABLE))

    counts_df = (
        read_parquet_stream(spark, out.path(LOG_TABLE), _PREDICTIONS_SCHEMA)
        .groupBy(to_utc_date("submitted_at").alias("submitted_on"), "predicted_label")
        .agg(count("*").alias("n_submissions"), count_if("unsure").alias("n_unsure"))
    )
    writer = counts_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", out.path("progress/counts"))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    empty_df = create_local_dataframe(spark, [], schema)
    existing_df = read_if_exists(spark, path, schema)
    return empty_df if existing_df is None else existing_df.select(empty_df.columns)


def read_latest_counts(spark: SparkSession, out: Outputs) -> DataFrame:
    """Return the latest counts for each date and predicted illness."""
    versioned_df = _read_or_empty(
        spark, out.path(COUNTS_TABLE), _VERSIONED_COUNTS_SCHEMA
    )
    return versioned_df.groupBy("submitted_on", "predicted_label").agg(
        *(
            max_by(name, "batch_no").alias(name)
            for name in ("n_submissions", "n_unsure")
        )
    )


def submission_scoring_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the submissions received since the last run, append them to the log and return the full log."""
    out = Outputs(spark, output_dir)
    deliveries_df = read_parquet_stream(
        spark, get_table_path(data_dir, "submissions"), SUBMISSION_SCHEMA
    )
    run_available_now(
        build_log_writer(
            deliveries_df, load_model(spark, data_dir, "symptom_forest"), out
        )
    )
    return _read_or_empty(spark, out.path(LOG_TABLE), _PREDICTIONS_SCHEMA)


def submission_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the log and return the daily counts per predicted illness, including late-arriving submissions."""
    out = Outputs(spark, output_dir)
    submission_scoring_stream(spark, data_dir, out.folder)
    run_available_now(build_counts_writer(spark, out))
    return read_latest_counts(spark, out)
