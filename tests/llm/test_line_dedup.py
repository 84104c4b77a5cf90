from collections import Counter
from random import Random

import pytest

from cohortloom.llm.jobs import repeated_line_removal
from cohortloom.llm.jobs_sql import REPEATED_LINE_REMOVAL
from cohortloom.llm.line_dedup import (
    dedup_lines,
    dedup_new_batch,
    drop_repeated_lines,
    hash_lines,
)
from cohortloom.llm.sorted_runs import LineIndex
from tests.llm import brute_force
from tests.support import assert_same_rows, run_sql

COPYRIGHT_NOTICE = "All rights are reserved"
LINES = [
    COPYRIGHT_NOTICE,
    f" \t{COPYRIGHT_NOTICE.upper()}\r",
    "é" * 19,
    "é" * 20,
    "É" * 20,
    "",
]
LINES += [f"Line number {i} of a few" for i in range(30)]


def generate_random_texts(count: int) -> dict[int, str]:
    rng = Random(0)
    return {
        doc_id: "\n".join(rng.choices(LINES, k=rng.randint(1, 5)))
        for doc_id in range(count)
    }


@pytest.mark.parametrize("batches", [1, 4])
def test_matches_brute_force_for_any_batch_count(make_docs, batches):
    texts = generate_random_texts(30)
    docs_df = make_docs(texts.items())
    deduped_df = drop_repeated_lines(docs_df, batches=batches)
    assert deduped_df.columns == docs_df.columns
    expected = brute_force.remove_duplicate_lines(texts)
    assert sorted(row[:4] for row in deduped_df.collect()) == [
        (doc_id, text, len(text), "row") for doc_id, text in expected.items()
    ]


def test_persistent_index_reopens_compacts_and_adds_batches_idempotently(
    spark, make_docs, tmp_path
):
    texts = generate_random_texts(28)
    index_path = str(tmp_path / "an index")
    batch_dfs = [
        make_docs([row for row in texts.items() if row[0] % 4 == batch_id])
        for batch_id in range(4)
    ]
    levels = []
    for batch_id, batch_df in enumerate(batch_dfs):
        index = LineIndex(spark, index_path, buckets=3, fan_in=2)
        index.add(f"day {batch_id}", hash_lines(batch_df))
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2]]

    expected = brute_force.remove_duplicate_lines(texts)
    replayed_df = dedup_new_batch(
        batch_dfs[1], LineIndex(spark, index_path), "day 1"
    ).select("doc_id", "text")
    assert dict(replayed_df.collect()) == {
        doc_id: text for doc_id, text in expected.items() if doc_id % 4 == 1
    }
    compacted_df = index.lines(index.runs[0])
    assert (
        compacted_df.count()
        == hash_lines(make_docs(texts.items())).select("line_hash").distinct().count()
    )
    assert spark.catalog.listTables() == []


def test_sorted_runs_merge_without_shuffle(spark, make_docs, capsys):
    index = LineIndex(spark, buckets=4)
    for batch_name in "ab":
        index.add(
            batch_name,
            hash_lines(make_docs([(ord(batch_name), COPYRIGHT_NOTICE + batch_name)])),
        )
    older_df, newer_df = map(index.lines, index.runs)
    newer_df.join(older_df.hint("merge"), "line_hash", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_handles_edge_case_rows(make_docs, odd_rows):
    two_doc_line = "In two documents only, though in three rows"
    overlapping_rows = [
        (None, COPYRIGHT_NOTICE),
        *[(10, f"{COPYRIGHT_NOTICE}\n{two_doc_line}")] * 2,
        (11, f"{COPYRIGHT_NOTICE}\n{two_doc_line}\n{COPYRIGHT_NOTICE}"),
    ]
    expected = [
        (doc_id, text or "", (text or "").count("\n") + 1, 0)
        for doc_id, text in odd_rows
    ]
    expected += (
        [
            (None, "", 1, 1),
            (10, two_doc_line, 2, 1),
            (10, two_doc_line, 2, 1),
            (*overlapping_rows[3], 3, 0),
        ]
        if odd_rows
        else []
    )
    result = dedup_lines(
        make_docs(odd_rows and odd_rows + overlapping_rows), batches=2
    ).collect()
    assert Counter(map(tuple, result)) == Counter(expected)


def test_report_matches_sql(spark, small):
    assert_same_rows(
        repeated_line_removal(spark, small).toArrow(),
        run_sql(small, REPEATED_LINE_REMOVAL),
    )
