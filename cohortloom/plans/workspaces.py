"""Reports on the result files across all analyst workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from cohortloom.functions.literals import map_lookup
from cohortloom.operators import result_files
from cohortloom.operators.result_files import FILE_KEY, METRIC_ALIASES
from cohortloom.operators.summaries import describe
from cohortloom.session import spread
from cohortloom.sources.scratch import materialize
from cohortloom.sources.tables import Outputs, read_table

DATASETS = ("survey", "synthetic")

# Glob patterns for the files in each section of the final report.
REPORT_SECTIONS = {
    "crossval": (
        "results/crossval/kfold_metrics.csv",
        "results/crossval/kfold_summary.csv",
        "results/crossval/plots/*.png",
    ),
    "stability": ("results/stability/*.csv", "results/stability/plots/*.png"),
    "test": ("outputs/regression_summary.csv",),
    "shap": ("results/*shap*.*png", "outputs/*shap*.*png"),
}

# Model files under models/, in order of preference.
BEST_MODEL_FILES = ("best_model_survey.bin", "best_model_v2.bin")


def _read_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_files").drop("modified_at")


def _read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the result files that have text content, plus any CSV files whose content is missing."""
    return spread(
        _read_result_files(spark, data_dir).filter(
            "file_text IS NOT NULL OR endswith(file_path, '.csv')"
        )
    )


def metric_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each workspace has the metric files required for the dataset comparison."""
    patterns = {
        name: (f"models/{name}_rf*_metrics.csv", f"models/{name}_rf_runs.csv")
        for name in DATASETS
    }
    inventory_df = result_files.build_file_inventory(
        _read_result_files(spark, data_dir), patterns, col("file_path")
    )
    dataset_files_df = inventory_df.unpivot(
        "workspace_id", list(DATASETS), "dataset", "file_paths"
    )
    return dataset_files_df.withColumn("is_present", size("file_paths") > 0)


def report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each workspace's report manifest, listing its artifacts by section and its best saved model."""
    patterns = {
        **REPORT_SECTIONS,
        "models": [f"models/{name}" for name in BEST_MODEL_FILES],
    }
    inventory_df = result_files.build_file_inventory(
        _read_result_files(spark, data_dir),
        patterns,
        substring_index("file_path", "/", -1),
    )
    best_model = coalesce(
        *(when(array_contains("models", name), name) for name in BEST_MODEL_FILES)
    )
    bundles_df = materialize(inventory_df.withColumn("best_model", best_model))
    manifests_df = bundles_df.select(
        "workspace_id",
        current_timestamp().alias("created_at"),
        "best_model",
        struct(*REPORT_SECTIONS).alias("sections"),
    )
    manifests_path = Outputs(spark, output_dir).path("manifests")
    manifests_df.write.json(manifests_path, mode="overwrite", ignoreNullFields=False)
    sections_df = bundles_df.unpivot(
        ["workspace_id", "best_model"],
        list(REPORT_SECTIONS),
        "section_name",
        "file_names",
    )
    return sections_df.selectExpr(
        "workspace_id",
        "section_name",
        "file_names",
        "bigint(size(file_names)) AS n_files",
        "best_model",
    )


def dataset_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mean random forest metrics between the survey and synthetic datasets in each workspace.

    The written table also lists each file's missing metrics in the ``lacking`` column.
    """
    files_df = _read_result_files(spark, data_dir)
    dataset_by_path = {f"models/{name}_rf_cv30_metrics.csv": name for name in DATASETS}
    metric_files_df = files_df.filter(col("file_path").isin(*dataset_by_path))
    parsed_df = result_files.locate_metrics(
        metric_files_df.withColumn(
            "dataset", map_lookup(col("file_path"), dataset_by_path, "string", "string")
        )
    )
    join_keys = ["workspace_id", "dataset"]
    group_cols = [*join_keys, "outcome", "lacking"]
    means_df = (
        result_files.extract_metric_records(parsed_df, group_cols)
        .groupBy(group_cols)
        .agg(
            when(col("outcome") == "ok", count("record_no")).alias("n_records"),
            *(avg(metric).alias(f"{metric}_mean") for metric in METRIC_ALIASES),
        )
    )
    expected_df = (
        files_df.select("workspace_id")
        .distinct()
        .withColumn("dataset", explode(lit(list(DATASETS))))
    )
    comparison_df = expected_df.join(means_df, join_keys, "left").fillna(
        {"outcome": "absent"}
    )
    return (
        Outputs(spark, output_dir)
        .write("dataset_comparison", comparison_df)
        .drop("lacking")
    )


def metric_file_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the records of all metric files under canonical column names, and write a table of skipped files."""
    parsed_df = result_files.locate_metrics(_read_text_files(spark, data_dir))
    records_df = materialize(
        result_files.extract_metric_records(parsed_df, [*FILE_KEY, "outcome"])
    )
    skipped_df = records_df.filter("outcome != 'ok'").select(*FILE_KEY, "outcome")
    Outputs(spark, output_dir).write("skipped_files", skipped_df)
    column_mapping = {name: f"{name}_score" for name in ("precision", "recall", "f1")}
    return (
        records_df.filter("record_no IS NOT NULL")
        .drop("outcome")
        .withColumnsRenamed(column_mapping)
    )


def metric_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column of each metric file."""
    return describe(
        result_files.extract_numeric_values(_read_text_files(spark, data_dir)),
        [*FILE_KEY, "column_name"],
    )
