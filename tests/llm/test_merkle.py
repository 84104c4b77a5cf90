from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortloom.llm.merkle import (
    MAX_LEAF_CHARS,
    compare_versions,
    diff_trees,
    fingerprint_documents,
    merkle_tree,
)
from cohortloom.llm.merkle_snapshots import compare_snapshots

TEXT_STRATEGY = st.text("ab.! \né😀", max_size=12)
PARAGRAPHS = [
    f"Paragraph {number} begins. It ends with {number}.\n" for number in range(200)
]


@given(TEXT_STRATEGY, TEXT_STRATEGY)
def test_root_digests_match_iff_texts_are_equal(left, right):
    assert (merkle_tree(left).digest == merkle_tree(right).digest) == (left == right)
    forward, backward = (
        diff_trees(*map(merkle_tree, pair)) for pair in ((left, right), (right, left))
    )
    assert (
        0 <= forward.likeness == backward.likeness <= 1
        and forward.removed == backward.added
    )


@given(TEXT_STRATEGY, st.sampled_from([1, 300]))
def test_leaves_concatenate_to_original_text(text, repeats):
    text *= repeats
    leaves = [
        leaf
        for section in merkle_tree(text).children
        for line in section.children
        for leaf in line.children
    ]
    assert "".join(text[leaf.start : leaf.end] for leaf in leaves) == text
    assert all(0 < leaf.end - leaf.start <= MAX_LEAF_CHARS for leaf in leaves)


def test_diff_locates_edits_and_only_affected_subtrees_change():
    old_text = "".join(PARAGRAPHS)
    new_text = "A new opening.\n" + old_text.replace(
        "It ends with 120.", "It stops here."
    )
    diff = diff_trees(merkle_tree(old_text), merkle_tree(new_text))
    assert [old_text[start:end] for start, end in diff.removed] == [
        " It ends with 120."
    ]
    assert [new_text[start:end].strip() for start, end in diff.added] == [
        "A new opening.",
        "It stops here.",
    ]
    assert 0.99 < diff.likeness < 1
    old_digests, new_digests = (
        {section.digest for section in merkle_tree(text).children}
        for text in (old_text, new_text)
    )
    assert len(old_digests) > 10 and len(old_digests - new_digests) <= 3


@pytest.mark.parametrize("separator", [" ", "，"])
def test_diff_locates_edit_without_sentence_boundaries(separator):
    old_text = separator.join(f"word{number}" for number in range(3000))
    new_text = old_text.replace("word1500", "something else")
    diff = diff_trees(merkle_tree(old_text), merkle_tree(new_text))
    ((start, end),) = diff.added
    assert "something else" in new_text[start:end] and diff.likeness > 0.97


def test_unrelated_texts_have_zero_similarity():
    assert diff_trees(merkle_tree("One. Two."), merkle_tree("Three"))[1:] == (
        0,
        [(0, 9)],
        [(0, 5)],
    )


def test_compare_snapshots_reports_change_status_per_document(
    spark, make_docs, tmp_path, either_size
):
    def create_snapshot(name, rows):
        fingerprint_documents(make_docs(rows)).withColumn("old", lit(0)).write.parquet(
            str(tmp_path / name)
        )
        return spark.read.parquet(str(tmp_path / name))

    old_df = create_snapshot(
        "old",
        [(1, "Same."), (2, "One. Two."), (2, "One. Two."), (3, "Gone."), (None, None)],
    )
    new_df = create_snapshot(
        "new", [(1, "Same."), (2, "One. Three."), (4, "New."), (None, "Text")]
    )
    assert {
        row.doc_id: row[1:] for row in compare_snapshots(old_df, new_df).collect()
    } == {
        1: ("unchanged", 1, None, None),
        2: ("edited", pytest.approx(8 / 20), [(4, 9)], [(4, 11)]),
        3: ("deleted", 0, None, None),
        4: ("created", 0, None, None),
        None: ("edited", 0, [], [(0, 4)]),
    }
    assert [
        row.status for row in compare_snapshots(old_df, new_df.limit(0)).collect()
    ] == ["deleted"] * 4


def test_handles_edge_case_rows(make_docs, odd_rows):
    docs_df = make_docs(odd_rows)
    expected = Counter(
        (doc_id, merkle_tree(text or "").digest.hex()) for doc_id, text in odd_rows
    )
    trees = (
        fingerprint_documents(docs_df)
        .select("doc_id", "fingerprint", col("nodes")[0].alias("root"))
        .collect()
    )
    assert Counter(row[:2] for row in trees) == expected
    assert all(row.root.digest.hex() == row.fingerprint for row in trees)
    comparisons = compare_versions(docs_df, ["text", "fingerprint"]).collect()
    assert (
        Counter((row.kept.doc_id, row.fingerprint) for row in comparisons) == expected
    )
    assert all(
        [diff.likeness for diff in row.differences] == [1, 0] for row in comparisons
    )
