"""Ingestion jobs that load raw survey files into the study's input tables."""

import logging
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from cohortloom.functions.cells import parse_number
from cohortloom.functions.literals import quoted
from cohortloom.operators import columns
from cohortloom.operators.code_book import apply_value_labels
from cohortloom.operators.filters import FEMALE_CODE, FEMALE_WORDS, is_one_of
from cohortloom.operators.labels import Matching, first_code_match
from cohortloom.operators.profiles import empty_columns
from cohortloom.operators.ranking import with_position
from cohortloom.operators.type_inference import (
    infer_column_types,
    cast_to_inferred_types,
)
from cohortloom.plans.inputs import read_visits
from cohortloom.session import spread
from cohortloom.sources.csv_files import read_csv, write_csv
from cohortloom.sources.files import list_files, get_latest_file
from cohortloom.sources.sav_files import SurveyFiles
from cohortloom.sources.scratch import collect_at_most, create_local_dataframe
from cohortloom.sources.tables import Outputs, read_table

log = logging.getLogger(__name__)

SURVEY_SUFFIX = ".sav"
MAX_CASES_PER_FILE = 10**11
MAX_CSV_FILES = 1_000_000
ID_COLUMNS = {"survey_visits": "visit_id", "questionnaires": "respondent_id"}


def _quarantine_corrupt_files(survey: SurveyFiles, out: Outputs) -> DataFrame:
    rejected_df = out.write("rejected_files", survey.rejected())
    if n_rejected := rejected_df.count():
        log.warning(
            "%d damaged survey files are listed in %s.",
            n_rejected,
            out.path("rejected_files"),
        )
    return rejected_df


def _open_survey_files(spark: SparkSession, data_dir: str) -> SurveyFiles:
    binaries_df = read_table(spark, data_dir, "survey_binaries")
    return SurveyFiles.open(
        spread(binaries_df.filter(col("file_path").endswith(SURVEY_SUFFIX)))
    )


def survey_binary_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw .sav files into a visits table and a code book, and list the corrupt files.

    Each visit has a ``file_id`` and a 1-based ``case_no`` within that file. Declared missing values become null.
    """
    survey = _open_survey_files(spark, data_dir)
    out = Outputs(spark, output_dir)
    _quarantine_corrupt_files(survey, out)
    out.write("code_book", survey.code_book())
    cases = survey.cases().drop("file_id", "case_no")
    visits = cases.selectExpr(
        "source_file AS file_id",
        "source_case + 1 AS case_no",
        *map(quoted, cases.columns[2:]),
    )
    return out.write("visits", visits)


def survey_binary_code_book(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the value labels of every valid .sav file, flagging the labelled codes declared as missing."""
    return Outputs(spark, output_dir).write(
        "code_book", _open_survey_files(spark, data_dir).code_book()
    )


def ingest_sav_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all .sav files under a directory into the visits, files and value labels tables.

    The output directory can be used as the input directory of the other survey jobs. File IDs are
    assigned in path order. An existing ``visit_id`` is preserved; otherwise one is generated from
    the file ID and the row's index within the file. Corrupt files are listed in ``rejected_files``.
    """
    sav_files = list_files(spark, data_dir).filter(
        col("file_path").endswith(SURVEY_SUFFIX)
    )
    indexed_files, n_files = with_position(sav_files, "file_path")
    if not n_files:
        raise FileNotFoundError(f"There is no {SURVEY_SUFFIX} file below {data_dir}.")
    files = indexed_files.withColumn("file_id", col("position") + 1)
    survey = SurveyFiles.open(files)
    out = Outputs(spark, output_dir)
    cases = survey.cases()
    raw_code_book = survey.code_book()
    code = coalesce("code", parse_number(raw_code_book, "code_text")).alias("code")
    code_book = (
        raw_code_book.select("column_name", code, "value_label").dropna().distinct()
    )
    source_id_expr = "bigint(visit_id)" if "visit_id" in cases.columns else "NULL"
    metadata_columns = ("visit_id", "file_id", "source_file", "source_case")
    visits = cases.selectExpr(
        f"coalesce({source_id_expr}, source_file * {MAX_CASES_PER_FILE} + source_case) AS visit_id",
        "source_file AS file_id",
        *(quoted(name) for name in cases.columns if name not in metadata_columns),
    )
    valid_files = files.join(
        _quarantine_corrupt_files(survey, out), "file_id", "left_anti"
    )
    out.write(
        "survey_files.parquet",
        valid_files.select("file_id", "file_path", "modified_at"),
    )
    out.write("value_labels.parquet", code_book)
    return out.write("survey_visits.parquet", visits)


def ingest_csv_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Ingest the ``<table>.csv`` files under a directory into typed tables and return a summary per table.

    Column names are lower-cased and types are inferred from all values. Visits and questionnaires
    without an ID column get an ID that increases monotonically within each file. Set ``splittable``
    if no value contains a line break, so that a large file is read by many tasks instead of one.
    """
    table_col = regexp_extract("file_path", r"([^/]+)\.csv$", 1).alias("table")
    files = (
        list_files(spark, data_dir)
        .select(table_col, "file_path")
        .filter("`table` != ''")
    )
    out, summary_rows = Outputs(spark, output_dir), []
    for name, table_files in groupby(
        sorted(collect_at_most(files, MAX_CSV_FILES, "CSV files")), itemgetter(0)
    ):
        paths = [path for _, path in table_files]
        raw_df = columns.normalize_column_names(
            read_csv(spark, paths, line_end=None, splittable=splittable)
        )
        typed_df = cast_to_inferred_types(raw_df, infer_column_types(raw_df))
        if name in ID_COLUMNS and ID_COLUMNS[name] not in typed_df.columns:
            typed_df = typed_df.select(
                monotonically_increasing_id().alias(ID_COLUMNS[name]), "*"
            )
        summary_rows.append(
            (
                name,
                out.write(f"{name}.parquet", typed_df).count(),
                len(typed_df.columns),
            )
        )
    return create_local_dataframe(
        spark, summary_rows, "table_name string, n_rows bigint, n_columns int"
    )


def get_latest_survey_file(spark: SparkSession, data_dir: str) -> Row:
    """Return the metadata row of the latest raw survey file."""
    return get_latest_file(read_table(spark, data_dir, "survey_files"), SURVEY_SUFFIX)


def filter_visits_by_study_code(visits: DataFrame) -> DataFrame:
    """Return the visits with a code for one of the three study illnesses in any diagnosis column."""
    return visits.filter(
        first_code_match(columns.find_matching_columns(visits, "diag")).isNotNull()
    )


def _export_visits(visits: DataFrame, out: Outputs) -> str:
    path = out.path("survey_export")
    write_csv(spread(visits), path)
    return path


def survey_latest_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the visits of the latest raw survey file as CSV for downstream jobs.

    Value labels are not applied. The result is read back from the export to show that the round trip is lossless.
    """
    latest_file = get_latest_survey_file(spark, data_dir)
    visits = read_visits(spark, data_dir).filter(col("file_id") == latest_file.file_id)
    exported_df = read_csv(
        spark, _export_visits(visits, Outputs(spark, output_dir)), visits.schema
    )
    log.info(
        "Exported %d rows and %d columns of %s. The first five: %s",
        visits.count(),
        len(visits.columns),
        latest_file.file_path,
        exported_df.take(5),
    )
    file_path = lit(latest_file.file_path).alias("file_path")
    return exported_df.select("visit_id", file_path, "sex", "diag1", "remark", "physwt")


def filter_export(
    spark: SparkSession, export_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of a CSV export that have a study code, keeping all columns as unmodified strings."""
    input_metrics = Observation()
    export_df = read_csv(spark, export_path).observe(
        input_metrics, count("*").alias("n")
    )
    filtered_df = Outputs(spark, output_dir).write(
        "survey_filtered.parquet", filter_visits_by_study_code(export_df)
    )
    log.info("Kept %d of %d visits.", filtered_df.count(), input_metrics.get["n"])
    return filtered_df


def survey_diagnosis_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the survey and filter it to visits with a depression, lupus or fibromyalgia code.

    Returns the first matching column and code of each remaining visit. ``literal_match`` indicates
    whether the visit would also match without normalising case, whitespace and dots.
    """
    out = Outputs(spark, output_dir)
    filtered_df = filter_export(
        spark, _export_visits(read_visits(spark, data_dir), out), out.folder
    )
    diagnosis_columns = columns.find_matching_columns(filtered_df, "diag")
    return filtered_df.withColumn("match", first_code_match(diagnosis_columns)).select(
        col("visit_id").cast("bigint"),
        col("match.column").alias("matched_column"),
        col("match.code").alias("matched_code"),
        first_code_match(diagnosis_columns, matching=Matching.LITERAL)
        .isNotNull()
        .alias("literal_match"),
    )


def survey_female_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply value labels, filter to female visits, drop empty columns and write the cleaned table."""
    visits = columns.normalize_column_names(read_visits(spark, data_dir))
    sex_column = columns.find_first_matching_column(visits, columns.SEX_PATTERN)
    log.info(
        "Columns about illness: %s",
        columns.find_matching_columns(visits, columns.ILLNESS_PATTERN),
    )
    decoded_df = apply_value_labels(visits, read_table(spark, data_dir, "value_labels"))
    female_visits = decoded_df.filter(
        is_one_of(sex_column, [*FEMALE_WORDS, str(FEMALE_CODE)])
    )
    dropped_columns = empty_columns(female_visits)
    pruned_df = female_visits.drop(
        *(name for name in dropped_columns if name != "visit_id")
    )
    clean_df = Outputs(spark, output_dir).write("survey_clean.parquet", pruned_df)
    output_columns = ("sex", "age", "paytype", "usetobac", "major")
    return columns.align_columns(
        clean_df.withColumnRenamed(sex_column, "sex"), ["visit_id", *output_columns]
    ).select(
        "visit_id",
        *(col(name).cast("string") for name in output_columns),
        lit(dropped_columns).cast("array<string>").alias("dropped_columns"),
    )


def survey_csv_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the schema from the full CSV export and write a typed table for downstream reads."""
    out = Outputs(spark, output_dir)
    raw_df = read_csv(spark, _export_visits(read_visits(spark, data_dir), out))
    inferred_types = infer_column_types(raw_df)
    typed_df = out.write(
        "survey_typed.parquet", cast_to_inferred_types(raw_df, inferred_types)
    )
    log.info(
        "Numeric columns: %s. Categorical columns: %s.",
        *columns.split_columns_by_type(typed_df),
    )
    schema_df = create_local_dataframe(
        spark,
        [
            (*type_info, data_type)
            for type_info, (_, data_type) in zip(inferred_types, typed_df.dtypes)
        ],
        "column_name string, column_no int, n_present bigint, kind string, "
        "longest_cell int, data_type string",
    )
    return out.write("survey_schema", schema_df.coalesce(1)).drop(
        "longest_cell", "data_type"
    )
