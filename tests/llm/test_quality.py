from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm.batches import Words, split_at_white_space
from cohortloom.llm.labellers import (
    ABSTAIN,
    SMOOTHING_WORDS,
    CLEAN,
    JUNK,
    fit_label_model,
    compute_text_metrics,
    compute_word_traits,
)
from cohortloom.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from cohortloom.sources.tables import read_table
from tests.llm.conftest import SAMPLE_TEXT

NON_LATIN_TEXTS = [
    "今天天气很好，我们去公园散步。湖边的柳树已经发芽，孩子们在草地上放风筝。傍晚时分，大家一起回家吃饭。",
    "今日は天気がよかったので、家族と一緒に公園へ行きました。「また来ようね」と妹が言いました。夕方には家に帰りました。",
    "วันนี้อากาศดีมากพวกเราจึงไปเดินเล่นที่สวนสาธารณะ เด็กๆวิ่งเล่นกันอยู่ริมทะเลสาบ ตอนเย็นทุกคนกลับบ้านไปกินข้าวด้วยกัน",
    "Сегодня хорошая погода, и мы пошли гулять в парк. У озера уже распустились ивы. Вечером все вернулись домой.",
]


def test_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.7, 0.6, 0.55])
    is_clean = rng.random(50_000) < 0.7
    votes = np.where(
        (rng.random((50_000, 5)) < accuracies) == is_clean[:, None], CLEAN, JUNK
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.clean_share == pytest.approx(0.7, abs=0.02)
    majority_vote_accuracy = np.mean((votes.mean(axis=1) >= ABSTAIN) == is_clean)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_clean)
        > majority_vote_accuracy + 0.04
    )


def test_computes_metrics_for_short_text():
    words = Words.of(
        *split_at_white_space(pa.array(["", "go go go go BUY!! 42 now.", "now."]))
    )
    metrics = {
        name: values[1]
        for name, values in compute_text_metrics(
            words, compute_word_traits(words.distinct)
        ).items()
    }
    assert (metrics["n_words"], metrics["n_distinct"]) == (7, 4)
    expected_counts = {
        "echoes": 3,
        "top_word": 4,
        "repeated_triples": 1,
        "capitals": 1,
        "symbols": 1,
        "no_letter": 1,
    }
    assert {
        name: round(metrics[name] * (7 + SMOOTHING_WORDS)) for name in expected_counts
    } == expected_counts


def test_predictions_match_labels_on_held_out_documents(spark, small):
    docs_df = read_table(spark, small, "documents")
    labels_df = read_table(spark, small, "labels")
    model = fit_quality_model(docs_df.join(labels_df, "doc_id", "left_anti"))
    predictions = classify_quality(docs_df, model).join(labels_df, "doc_id").collect()
    assert np.mean([row.keep for row in predictions if row.quality]) > 0.98
    assert np.mean([row.keep for row in predictions if not row.quality]) < 0.1


def test_retains_nearly_all_documents_in_clean_corpus(spark, small):
    labels_df = read_table(spark, small, "labels").filter("quality = 1")
    clean_df = read_table(spark, small, "documents").join(
        labels_df, "doc_id", "left_semi"
    )
    assert drop_low_quality(clean_df).count() >= 0.99 * clean_df.count()


def test_keeps_non_latin_prose_and_drops_repetitive_text(spark, small, make_docs):
    model = fit_quality_model(read_table(spark, small, "documents"))
    texts = [*NON_LATIN_TEXTS, "买" * 1500, "点击这里领取免费奖品。" * 50]
    filtered_df = drop_low_quality(make_docs(enumerate(texts)), model)
    assert [row.text for row in sorted(filtered_df.collect())] == NON_LATIN_TEXTS


def test_keeps_short_prose(spark, small, make_docs):
    model = fit_quality_model(read_table(spark, small, "documents"))
    texts = [
        "Yes. Come in.",
        "It was a very very long way home.",
        "Row the boat ashore.\nThe river is deep and wide.\nRow the boat ashore.",
        "No. Not now. Go home. We can talk on Monday.",
    ]
    assert [
        row.text
        for row in sorted(
            drop_low_quality(make_docs(enumerate(texts)), model).collect()
        )
    ] == texts


def test_drops_rare_junk_types(spark, small, make_docs):
    # Synthetic hash dumps and URL lists.
    rng = Random(0)
    hash_dumps = [
        " ".join(rng.randbytes(16).hex() for _ in range(80)) for _ in range(2)
    ]
    url_lists = [
        "\n".join(f"http://example.org/{rng.random()}" for _ in range(60))
        for _ in range(2)
    ]
    junk_df = make_docs(enumerate(hash_dumps + url_lists, -4)).select("doc_id", "text")
    model = fit_quality_model(
        read_table(spark, small, "documents").select(junk_df.columns).union(junk_df),
        sample_rows=800,
    )
    assert drop_low_quality(junk_df, model).isEmpty()


def test_handles_edge_case_rows(make_docs, odd_rows):
    docs_df = make_docs(odd_rows)
    model = fit_quality_model(docs_df)
    scored_rows = classify_quality(docs_df, model).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in odd_rows
    )
    assert all(row.quality_score == 0 for row in scored_rows if row.doc_id in (2, 3, 4))
    assert all(
        row.keep for row in classify_quality(docs_df, model, threshold=0).collect()
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scored_rows if row.keep
    )
    assert [row.text for row in filtered_df.filter("doc_id = 1").collect()] == [
        SAMPLE_TEXT
    ] * 2 * bool(odd_rows)
