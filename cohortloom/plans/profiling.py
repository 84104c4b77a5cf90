"""Jobs that profile the survey columns and clean the numeric ones."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortloom.domain import DEPRESSION_FLAGS, DESIGN_COLUMNS, NUMERIC_COLUMNS
from cohortloom.functions.cells import clean_numeric_columns
from cohortloom.operators.columns import drop_leakage_columns
from cohortloom.operators.profiles import infer_tasks, profile_readings, sketch_readings
from cohortloom.operators.screening import screen_columns
from cohortloom.plans.inputs import read_visits
from cohortloom.session import spread
from cohortloom.sources.scratch import create_local_dataframe

log = logging.getLogger(__name__)


def measure_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns, replacing sentinel values and unparseable strings with null."""
    return clean_numeric_columns(
        read_visits(spark, data_dir).select("visit_id", *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for each numeric column and flag the empty or constant ones."""
    numeric_df = spread(read_visits(spark, data_dir).select(*NUMERIC_COLUMNS))
    return profile_readings(numeric_df, NUMERIC_COLUMNS).drop("column_no")


def measure_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and medians of the numeric and weight columns using mergeable sketches."""
    column_names = (*NUMERIC_COLUMNS, "patwt", "physwt")
    numeric_df = spread(read_visits(spark, data_dir).select(*column_names))
    return sketch_readings(numeric_df, column_names).drop("column_no")


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with exact column medians and drop empty or constant columns."""
    profile = {
        row.column_name: row for row in measure_profile(spark, data_dir).collect()
    }
    medians = {
        name: profile[name].median_reading
        for name in NUMERIC_COLUMNS
        if profile[name].verdict == "keep"
    }
    log.info(
        "Medians: %s. Dropped: %s.",
        medians,
        [name for name in NUMERIC_COLUMNS if name not in medians],
    )
    imputed_exprs = ", ".join(
        f"coalesce({name}, {median!r}D)" for name, median in medians.items()
    )
    null_count_expr = " + ".join(["0", *(f"int({name} IS NULL)" for name in medians)])
    return measure_cleaning(spark, data_dir).selectExpr(
        "visit_id",
        f"CAST(array({imputed_exprs}) AS ARRAY<DOUBLE>) AS filled",
        f"{null_count_expr} AS n_filled",
    )


def task_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each column is a classification or a regression target."""
    visits = spread(read_visits(spark, data_dir).drop("visit_id"))
    return infer_tasks(visits, visits.columns)


def survey_column_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each survey column a role that determines whether it can be used as a feature.

    ``design`` columns are identifiers or survey weights, and ``leak`` columns leak the target. The
    rest are classified with sentinel values ignored: ``empty``, ``constant`` and ``free_text``
    columns are excluded, while ``numeric`` and ``categorical`` columns are kept.
    """
    visits = read_visits(spark, data_dir)
    screened = screen_columns(
        spread(drop_leakage_columns(visits, *DEPRESSION_FLAGS, *DESIGN_COLUMNS))
    )
    roles = dict.fromkeys(DESIGN_COLUMNS, "design") | {
        name: column.role for name, column in screened.items()
    }
    rows = (
        (name, column_no, roles.get(name, "leak"))
        for column_no, name in enumerate(visits.columns, 1)
    )
    return create_local_dataframe(
        spark, rows, "column_name string, column_no int, role string"
    )
