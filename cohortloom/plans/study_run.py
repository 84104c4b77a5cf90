"""Resumable end-to-end survey study job, from the latest survey file to the saved random forest."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.models.forests import DEFAULT_MAX_DEPTH
from cohortloom.operators.balancing import get_class_counts
from cohortloom.plans.forest_studies import NO_ILLNESS, train_illness_forest
from cohortloom.plans.ingest import get_latest_survey_file, filter_visits_by_study_code
from cohortloom.plans.inputs import illness_cohort, read_visits
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import Outputs, read_if_exists

log = logging.getLogger(__name__)

_COMPLETION_MARKER_SCHEMA = "source string, rows_out bigint"


def _run_stage_once(
    spark: SparkSession, out: Outputs, stage: str, source: str, work: Callable[[], int]
) -> int:
    """Run a stage unless it has a completion marker for this source, and return its output row count.

    The marker is written last, so output without one is treated as incomplete.
    """
    marker_name = f"receipts/{stage}"
    marker_df = read_if_exists(spark, out.path(marker_name), _COMPLETION_MARKER_SCHEMA)
    marker = None if marker_df is None else marker_df.first()
    if marker and marker.source == source:
        log.info("Stage %s is already finished.", stage)
        return marker.rows_out
    if marker:
        out.write(
            marker_name, create_local_dataframe(spark, [], _COMPLETION_MARKER_SCHEMA)
        )
    rows_out = work()
    out.write(
        marker_name,
        create_local_dataframe(spark, [(source, rows_out)], _COMPLETION_MARKER_SCHEMA),
    )
    return rows_out


def survey_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = DEFAULT_MAX_DEPTH,
) -> DataFrame:
    """Run the export, filter, cohort and train stages, and report their input and output row counts.

    A rerun with the same output directory skips completed stages, unless a newer survey
    file has arrived since.
    """
    out = Outputs(spark, output_dir)
    visits_df = read_visits(spark, data_dir)
    latest_file = get_latest_survey_file(spark, data_dir)

    def read_stage_output(stage: str) -> DataFrame:
        return spark.read.parquet(out.path(stage))

    def train() -> int:
        class_counts = get_class_counts(read_stage_output("cohort"), "label")
        if not class_counts:
            raise ValueError(NO_ILLNESS)
        train_illness_forest(read_stage_output("cohort"), out, depth)
        return len(class_counts) * max(class_counts.values())

    stages = {
        "export": lambda: out.write(
            "export", visits_df.filter(col("file_id") == latest_file.file_id)
        ).count(),
        "filter": lambda: out.write(
            "filter", filter_visits_by_study_code(read_stage_output("export"))
        ).count(),
        "cohort": lambda: out.write(
            "cohort", illness_cohort(read_stage_output("filter"))
        ).count(),
        "train": train,
    }
    source = f"{latest_file.file_id}:{latest_file.file_path}:{latest_file.modified_at.timestamp()}"
    report_rows, rows_in = [], visits_df.count()
    for stage_no, (stage, work) in enumerate(stages.items(), 1):
        rows_out = _run_stage_once(
            spark, out, stage, f"{source}:{depth}" if work is train else source, work
        )
        report_rows.append((stage_no, stage, rows_in, rows_out))
        rows_in = rows_out
    return create_local_dataframe(
        spark,
        report_rows,
        "stage_no int, stage_name string, rows_in bigint, rows_out bigint",
    )
