import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.llm.jobs import language_model_scores
from cohortloom.llm.jobs_sql import COUNT_BASED_SCORES
from cohortloom.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from cohortloom.llm.log_bilinear import (
    ModelShape,
    TokenStream,
    contrastive_gradient,
    log_probabilities,
)
from tests.llm import brute_force
from tests.support import assert_same_rows, connect_duckdb

MODEL_SHAPE = ModelShape(n_inputs=7, n_classes=5, width=3, context=2)
PARAMETERS = (
    np.random.default_rng(0).normal(0, 0.7, MODEL_SHAPE.size).astype(np.float32)
)


def test_probabilities_sum_to_one():
    streams = [
        TokenStream(np.array([3, 6, 0]), np.array([-1, -1, target]))
        for target in range(MODEL_SHAPE.n_classes)
    ]
    assert sum(
        math.exp(log_probabilities(MODEL_SHAPE, PARAMETERS, stream)[2])
        for stream in streams
    ) == pytest.approx(1)


def test_contrastive_gradient_matches_finite_differences():
    batch = TokenStream(np.array([1, 4, 6, 0, 4, 2]), np.array([-1, -1, 3, -1, 0, 3]))
    noise_samples = np.array([[0, 1, 1], [2, 3, 4]])
    noise_probs = np.array([0.4, 0.3, 0.1, 0.1, 0.1])

    def compute_loss(parameters: np.ndarray) -> float:
        input_embeddings, class_embeddings, position_weights, biases = (
            MODEL_SHAPE.views(parameters)
        )
        loss = 0
        for i in (2, 4, 5):
            logits = (
                (input_embeddings[:, batch.inputs[i - 2 : i]] * position_weights).sum(
                    axis=1
                )
                @ class_embeddings
                + biases
                - np.log(3 * noise_probs)
            )
            loss += (
                np.logaddexp(0, -logits[batch.targets[i]])
                + np.logaddexp(0, logits[noise_samples[i // 2 - 1]]).sum()
            )
        return loss

    expected = [
        (compute_loss(PARAMETERS + step) - compute_loss(PARAMETERS - step)) / 2e-5
        for step in 1e-5 * np.eye(MODEL_SHAPE.size)
    ]
    assert contrastive_gradient(
        MODEL_SHAPE, PARAMETERS, batch, noise_samples, noise_probs
    ) == pytest.approx(expected, abs=1e-4)


def test_learns_word_order(make_docs):
    sentence = "one two three four five six seven".split()
    model = fit_language_model(
        make_docs([(doc_id, " ".join(sentence * 20)) for doc_id in range(200)])
    )
    forward, backward = sorted(
        score_documents(
            make_docs(
                enumerate([" ".join(sentence * 5), " ".join(sentence[::-1] * 5)])
            ),
            model,
        ).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert backward.score < forward.base_score < forward.score / 0.5 < 0


def test_baseline_matches_sql_and_neural_model_outperforms_it_on_held_out_text(
    spark, small
):
    scores = language_model_scores(spark, small).toArrow()
    connection = connect_duckdb(small)
    doc_ids = scores["doc_id"].to_pylist()
    connection.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in doc_ids],
            }
        ),
    )
    assert_same_rows(
        scores.drop_columns("score"),
        connection.sql(COUNT_BASED_SCORES).to_arrow_table(),
    )
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (
        held_out.score.sum() - held_out.base_score.sum()
    ) / held_out.n_tokens.sum() > 0.2


def test_frequent_long_word_is_broadcast_and_distinguished_from_similar_words(
    make_docs,
):
    common_word, rare_word = (f"{'x' * 100}{middle}{'é' * 100}" for middle in "ab")
    docs_df = make_docs(
        [
            *((doc_id, f"{common_word} word{doc_id}") for doc_id in range(30)),
            (30, rare_word),
        ]
    )
    model = fit_language_model(
        docs_df, LanguageModelConfig(broadcast_words=1, max_passes=1)
    )
    assert model.lexicon.counts.tolist() == [31, 30] and (
        model.n_tokens,
        model.n_distinct,
    ) == (92, 33)
    scored_rows = sorted(
        score_documents(
            make_docs(enumerate([common_word, rare_word, rare_word + "é"])), model
        ).collect()
    )
    expected = [math.log10((count + 0.5) * 31.5 / 109**2) for count in (30, 1, 0)]
    assert [row.base_score for row in scored_rows] == pytest.approx(expected)


def test_handles_edge_case_rows_when_most_words_are_not_broadcast(make_docs, odd_rows):
    docs_df = make_docs(odd_rows)
    model = fit_language_model(
        docs_df, LanguageModelConfig(broadcast_words=5, max_passes=1)
    )
    tokenized_docs = [
        (doc_id, [*brute_force.words(text), ""]) for doc_id, text in odd_rows
    ]
    counts = Counter(token for _, tokens in tokenized_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokens),
            len(tokens),
            round(
                sum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                3,
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    scored_rows = score_documents(docs_df, model).collect()
    assert Counter(
        (*row[:3], round(row.base_score, 3)) for row in scored_rows
    ) == Counter(expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    # The end token is a possible outcome even if the training corpus is empty.
    n_outcomes = len({*counts, ""}) + len(model.lexicon.endings) + 1
    assert model.lexicon.class_counts.sum() == counts.total() + 0.5 * n_outcomes
    (oov_row,) = score_documents(make_docs([(9, "zzz")]), model).collect()
    assert (oov_row.n_tokens, oov_row.n_known) == (
        2,
        bool(odd_rows),
    ) and oov_row.score < 0
