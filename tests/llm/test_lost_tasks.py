"""Results must not change when a task fails midway and its retry reads the rows in a different order."""

from collections import Counter

import pytest
from pyspark import TaskContext

from cohortloom.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL
from cohortloom.llm.line_dedup import dedup_lines
from cohortloom.llm.packing import pack_documents
from cohortloom.llm.sentence_pieces import encode_pieces
from cohortloom.llm.simhash import near_duplicate_groups
from cohortloom.llm.vocabularies import resolve_tokenizer_file
from cohortloom.sources.tables import read_table

OPERATORS = {
    "pieces": lambda df: encode_pieces(
        df, resolve_tokenizer_file(PIECE_MODEL)
    ).selectExpr("doc_id", "hash(ids)"),
    "packing": lambda df: pack_documents(df, resolve_tokenizer_file(BYTE_TOKENIZER), 1)
    .groupBy("doc_id")
    .sum("length"),
    "lines": lambda df: dedup_lines(df, batches=1),
    "simhash": near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_result(spark, tiny, name):
    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise ConnectionError("a made-up loss of the executor")
            yield batch[::-1]

    docs_df = read_table(spark, tiny, "documents")
    flaky_df = docs_df.mapInArrow(fail_first_attempt, docs_df.schema)
    assert Counter(OPERATORS[name](flaky_df).collect()) == Counter(
        OPERATORS[name](docs_df).collect()
    )
