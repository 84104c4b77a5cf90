from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cohortloom.llm.boosting import BoostedTrees, fit_boosted_trees
from cohortloom.llm.language_model import (
    LanguageModel,
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from cohortloom.llm.quality import QualityModel, classify_quality, fit_quality_model
from cohortloom.sources.tables import read_table
from tests.llm.conftest import SAMPLE_TEXT


def test_quality_model_round_trip_preserves_scores_and_rejects_overwrite(
    spark, tiny, tmp_path
):
    docs_df = read_table(spark, tiny, "documents")
    path = str(tmp_path / "model")
    model = fit_quality_model(docs_df)
    model.save(spark, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model._replace(bias=9.0).save(spark, path)
    loaded_model = QualityModel.load(spark, path)
    assert Counter(classify_quality(docs_df, loaded_model).collect()) == Counter(
        classify_quality(docs_df, model).collect()
    )
    assert (loaded_model.labels.accuracies() == model.labels.accuracies()).all()


def test_boosted_trees_round_trip_preserves_log_odds(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(500, 3)).astype(np.float32)
    path = str(tmp_path / "model")
    model = fit_boosted_trees(features, features.sum(axis=1) > 0, trees=5)
    model.save(spark, path)
    assert (
        BoostedTrees.load(spark, path).log_odds(features) == model.log_odds(features)
    ).all()


@pytest.mark.parametrize(
    "texts", [[SAMPLE_TEXT, "the the wind"], []], ids=["some rows", "no rows"]
)
def test_language_model_round_trip_preserves_scores(spark, make_docs, tmp_path, texts):
    model = fit_language_model(
        make_docs(enumerate(texts)), LanguageModelConfig(broadcast_words=2)
    )
    model.save(spark, str(tmp_path))
    docs_df = make_docs([(7, "The wind was cold at dawn,")])
    expected = tuple(score_documents(docs_df, model).first())
    assert tuple(
        score_documents(docs_df, LanguageModel.load(spark, str(tmp_path))).first()
    ) == pytest.approx(expected)
