"""Streaming job that validates and scores uploaded visit files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col

from cohortloom.domain import UPLOAD_SCHEMA
from cohortloom.functions.probabilities import most_probable
from cohortloom.models.registry import SavedModel, load_model
from cohortloom.plans.visit_scoring import UPLOAD_MODEL, score_uploads
from cohortloom.sources.tables import Outputs, get_table_path
from cohortloom.streaming.arrivals import run_available_now, read_parquet_stream


def upload_outcomes(uploads_df: DataFrame, model: SavedModel) -> DataFrame:
    """Return one outcome per upload, with a prediction if accepted. Stateless and shuffle-free."""
    predicted_class = most_probable(col("probabilities"))
    return score_uploads(uploads_df, model).select(
        "upload_id",
        "outcome",
        predicted_class.alias("predicted_class"),
        model.class_name(predicted_class).alias("class_name"),
        array_max("probabilities").alias("probability"),
    )


def upload_scoring_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the outcome of each upload received since the last run and return all outcomes.

    The file sink commits each batch together with its progress, so restarts do not produce duplicates.
    """
    out = Outputs(spark, output_dir)
    uploads_df = read_parquet_stream(
        spark, get_table_path(data_dir, "uploads"), UPLOAD_SCHEMA
    )
    outcomes_df = upload_outcomes(uploads_df, load_model(spark, data_dir, UPLOAD_MODEL))
    path = out.path("upload_outcomes")
    run_available_now(
        outcomes_df.writeStream.format("parquet").options(
            path=path, checkpointLocation=out.path("progress/uploads")
        )
    )
    return spark.read.schema(outcomes_df.schema).parquet(path)
