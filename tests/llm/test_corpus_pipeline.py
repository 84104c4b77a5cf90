import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

import corpus_pipeline
from cohortloom.llm.jobs import BYTE_TOKENIZER
from cohortloom.llm.vocabularies import resolve_tokenizer_file
from cohortloom.sources.tables import read_table
from tests.llm import brute_force


def test_each_stage_transforms_previous_stage_output(spark, small, tmp_path):
    pieces = corpus_pipeline.run(spark, small, str(tmp_path)).collect()
    stage_dfs = [read_table(spark, small, "documents")]
    stage_dfs += [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    raw, filtered, line_deduped, doc_deduped, masked = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )

    assert filtered.items() < raw.items() and len(filtered) > 0.8 * len(raw)
    assert line_deduped == brute_force.remove_duplicate_lines(filtered)
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in line_deduped.items()
    }
    canonical_ids = brute_force.find_connected_components(
        fingerprints, brute_force.find_near_duplicate_pairs(fingerprints, 2)
    ).values()
    assert doc_deduped == {doc_id: line_deduped[doc_id] for doc_id in canonical_ids}
    assert masked.keys() == doc_deduped.keys() and any(
        map(brute_force.core_spans, doc_deduped.values())
    )
    assert not any(map(brute_force.core_spans, masked.values()))

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(BYTE_TOKENIZER)))
    token_ids_by_doc = {}
    for piece in sorted(pieces):
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == masked


def test_interrupted_run_resumes_without_overwriting_output(
    spark, tiny, tmp_path, monkeypatch
):
    def passthrough_stage(spark, docs_df, sf_dir):
        return docs_df

    def failing_stage(spark, docs_df, sf_dir):
        raise InterruptedError

    def run_pipeline(first_stage, second_stage, resume):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", first_stage), ("second", second_stage)],
        )
        return corpus_pipeline.run(spark, tiny, str(tmp_path), resume)

    with pytest.raises(InterruptedError):
        run_pipeline(passthrough_stage, failing_stage, resume=True)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run_pipeline(passthrough_stage, passthrough_stage, resume=False)
    n_docs = read_table(spark, tiny, "documents").count()
    assert run_pipeline(failing_stage, passthrough_stage, resume=True).count() == n_docs
    assert sorted(spark.read.parquet(str(tmp_path / "report")).collect()) == [
        ("first", n_docs),
        ("second", n_docs),
    ]


def test_handles_edge_case_rows(spark, make_docs, odd_rows, tmp_path):
    make_docs(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_ids = [
        piece.doc_id
        for piece in corpus_pipeline.run(spark, str(tmp_path))
        .filter("start = 0")
        .collect()
    ]
    assert doc_ids.count(1) == doc_ids.count(None) == bool(odd_rows) and not {
        2,
        3,
        4,
    } & set(doc_ids)
