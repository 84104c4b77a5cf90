"""End-to-end tests for the model training jobs. Studies use two runs here instead of thirty."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from cohortloom.models.forests import RandomForest
from cohortloom.models.store import TrainedModel
from cohortloom.plans import inputs, study_run
from cohortloom.plans.features import survey_feature_matrix
from cohortloom.plans.submissions import submission_scoring


def test_study_run_resumes_and_recomputes_partially_written_output(
    spark, tiny, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def list_stage_files(stage):
        return {path.name for path in (tmp_path / stage).iterdir()}

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(study_run, "illness_cohort", raise_interrupted)
        study_run.survey_study_run(spark, tiny, str(tmp_path))
    completed_files = list_stage_files("filter")
    (tmp_path / "cohort").mkdir()
    # Simulate a truncated Parquet file left by an interrupted write.
    (tmp_path / "cohort" / "part-0.parquet").write_text("PAR1")

    resumed_stages = study_run.survey_study_run(spark, tiny, str(tmp_path)).collect()
    assert list_stage_files("filter") == completed_files
    assert [row.rows_in for row in resumed_stages[1:]] == [
        row.rows_out for row in resumed_stages[:-1]
    ]
    assert (
        len(TrainedModel.load(spark, str(tmp_path / "model")).predictor.forest.roots)
        == 400
    )
    monkeypatch.setattr(study_run, "train_illness_forest", raise_interrupted)
    assert (
        study_run.survey_study_run(spark, tiny, str(tmp_path)).collect()
        == resumed_stages
    )
