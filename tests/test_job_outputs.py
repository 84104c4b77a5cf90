"""Tests for job output files and input validation."""

import json

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortloom.models.store import read_encoder
from cohortloom.plans import features, ingest, inputs, workspaces
from cohortloom.sources.csv_files import read_csv
from tests.support import assert_same_rows, create_data_dir_with_overrides


def test_export_round_trips_and_overwrites_previous_output(spark, tiny, tmp_path):
    for _ in range(2):
        result_df = ingest.survey_latest_export(spark, tiny, str(tmp_path))
    visits_df = inputs.read_visits(spark, tiny).join(result_df, "visit_id", "left_semi")
    exported_df = read_csv(spark, str(tmp_path / "survey_export"), visits_df.schema)
    assert_same_rows(exported_df.toArrow(), visits_df.toArrow())


def test_clean_table_omits_exactly_the_dropped_columns(spark, tiny, tmp_path):
    dropped_columns = (
        ingest.survey_female_clean(spark, tiny, str(tmp_path)).first().dropped_columns
    )
    expected_columns = [
        name
        for name in inputs.read_visits(spark, tiny).columns
        if name not in dropped_columns
    ]
    assert (
        dropped_columns
        and pq.read_table(tmp_path / "survey_clean.parquet").column_names
        == expected_columns
    )


@pytest.mark.parametrize(
    ("job", "table", "change", "message"),
    [
        (
            ingest.survey_latest_export,
            "survey_files",
            lambda files: files[:0],
            r"\.sav",
        ),
        (
            ingest.survey_female_clean,
            "survey_visits",
            lambda t: t.drop_columns("sex"),
            "sex",
        ),
        (
            features.questionnaire_preparation,
            "questionnaires",
            lambda t: t.drop_columns("age"),
            "age",
        ),
    ],
)
def test_jobs_raise_descriptive_error_for_missing_input(
    spark, tiny, tmp_path, job, table, change, message
):
    data_dir = create_data_dir_with_overrides(
        tiny, tmp_path, **{table: change(pq.read_table(f"{tiny}/{table}.parquet"))}
    )
    with pytest.raises((ValueError, FileNotFoundError), match=message):
        job(spark, data_dir)


def test_ingests_csv_files_without_id_column(spark, tiny, tmp_path):
    (tmp_path / "in").mkdir()
    questionnaires_pdf = (
        pq.read_table(f"{tiny}/questionnaires.parquet")
        .drop_columns("respondent_id")
        .to_pandas()
    )
    path = tmp_path / "in/questionnaires.csv"
    questionnaires_pdf.rename(columns=str.upper).to_csv(
        path, index=False, lineterminator="\r\n"
    )
    report_df = ingest.ingest_csv_folder(
        spark, str(tmp_path / "in"), str(tmp_path / "tables")
    )
    assert report_df.collect() == [("questionnaires", len(questionnaires_pdf), 21)]
    ingested, original = (
        inputs.read_usable_questionnaires(spark, data_dir)
        .drop("respondent_id")
        .toArrow()
        for data_dir in (str(tmp_path / "tables"), tiny)
    )
    assert_same_rows(ingested, original)


def test_saved_encoder_reproduces_feature_vectors_from_raw_visits(
    spark, tiny, tmp_path
):
    features_df = features.survey_feature_matrix(spark, tiny, str(tmp_path)).drop(
        "is_test"
    )
    visits_df = inputs.select_weight_cohort(inputs.read_visits(spark, tiny))
    vector_col = read_encoder(spark, str(tmp_path / "features")).vector(visits_df)
    assert_same_rows(
        visits_df.select("visit_id", vector_col.alias("feature_vector")).toArrow(),
        features_df.toArrow(),
    )


def test_manifests_match_report_bundle(spark, tiny, tmp_path):
    sections = workspaces.report_bundle(spark, tiny, str(tmp_path)).collect()
    lines = [
        line
        for path in tmp_path.glob("manifests/*.json")
        for line in path.read_text().splitlines()
    ]
    manifests = {
        manifest["workspace_id"]: manifest for manifest in map(json.loads, lines)
    }
    assert len(sections) == 4 * len(lines)
    for row in sections:
        manifest = manifests[row.workspace_id]
        assert manifest["created_at"] and manifest["best_model"] == row.best_model
        assert manifest["sections"][row.section_name] == row.file_names
