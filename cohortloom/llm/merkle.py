"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing subtrees locate edits.

A document is split into sections, paragraphs (lines) and sentences. Every character belongs to exactly
one leaf. A section ends at a blank line or at a content-defined boundary based on the paragraph's digest,
so an edit never shifts the boundaries of unaffected sections. Overlong sentences are also split by
content-defined chunking, with boundaries chosen by word hash.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.batches import Batches, blocks
from cohortloom.llm.documents import select_id_and_text, sanitize_text

LEVELS = ("document", "section", "paragraph", "sentence")
SPANS_TYPE = "array<struct<start: long, end: long>>"
DIGEST_BYTES = 16
PARAGRAPHS_PER_SECTION = 8
WORDS_PER_LEAF = 12
MIN_LEAF_CHARS, MAX_LEAF_CHARS = 32, 256
BLOCK_BYTES = 1 << 20

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*|[.!?。]+")
_WORD_PATTERN = re.compile(r"\w{1,24}\W{0,8}|\W{1,8}")


class Node(NamedTuple):
    """A Merkle tree node with its digest, its span in code points, and its children."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


def _build_parent_node(level: bytes, children: Sequence[Node]) -> Node:
    hasher = blake2b(
        b"".join([child.digest for child in children]),
        digest_size=DIGEST_BYTES,
        person=level,
    )
    start, end = (children[0].start, children[-1].end) if children else (0, 0)
    return Node(hasher.digest(), start, end, children)


def _leaf_spans(text: str, line: re.Match) -> Iterator[tuple[int, int]]:
    """Yield a paragraph's sentence spans, splitting sentences that are too long for one leaf."""
    for sentence in _SENTENCE_PATTERN.finditer(text, *line.span()):
        start, end = sentence.span()
        if end - start > MAX_LEAF_CHARS:
            for word in _WORD_PATTERN.finditer(text, start, end):
                if word.end() - start > MAX_LEAF_CHARS:
                    yield start, word.start()
                    start = word.start()
                if (
                    zlib.crc32(word[0].encode()) % WORDS_PER_LEAF == 0
                    and start + MIN_LEAF_CHARS <= word.end() < end
                ):
                    yield start, word.end()
                    start = word.end()
        yield start, end


def merkle_tree(text: str) -> Node:
    """Build a text's Merkle tree and return the root. Hashes are domain-separated so levels cannot collide."""
    sections, paragraphs = [], []
    for line in _PARAGRAPH_PATTERN.finditer(text):
        sentences = [
            Node(
                blake2b(text[start:end].encode(), digest_size=DIGEST_BYTES).digest(),
                start,
                end,
            )
            for start, end in _leaf_spans(text, line)
        ]
        paragraphs.append(_build_parent_node(b"paragraph", sentences))
        is_hash_boundary = paragraphs[-1].digest[0] % PARAGRAPHS_PER_SECTION == 0
        if (
            is_hash_boundary
            or line.end() == len(text)
            or text.endswith("\n\n", *line.span())
        ):
            sections.append(_build_parent_node(b"section", paragraphs))
            paragraphs = []
    return _build_parent_node(b"document", sections)


def _find_unmatched_nodes(
    nodes: Sequence[Node], candidates: Sequence[Node]
) -> list[Node]:
    digest_counts = Counter([candidate.digest for candidate in candidates])
    unmatched = []
    for node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_leaf_spans(leaves: Sequence[Node]) -> list[tuple[int, int]]:
    spans = []
    for leaf in leaves:
        start = spans.pop()[0] if spans and spans[-1][1] == leaf.start else leaf.start
        spans.append((start, leaf.end))
    return spans


class TreeDiff(NamedTuple):
    """A diff of two versions: the new root hash, a similarity score, and the removed and added spans."""

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def diff_trees(old: Node, new: Node) -> TreeDiff:
    """Diff two trees top-down, descending only into subtrees with no match in the other tree.

    ``likeness`` is the fraction of both texts' characters covered by matching nodes, regardless of
    position. It is 1 for two empty texts. Duplicate nodes are matched in document order.
    """
    left, right = [old], [new]
    for level in LEVELS:
        left, right = _find_unmatched_nodes(left, right), _find_unmatched_nodes(
            right, left
        )
        if level != LEVELS[-1]:
            left, right = (
                [child for node in side for child in node.children]
                for side in (left, right)
            )
    removed = _merge_leaf_spans(left)
    added = _merge_leaf_spans(right)
    changed_chars = sum(end - start for start, end in removed + added)
    return TreeDiff(
        new.digest.hex(), 1 - changed_chars / max(old.end + new.end, 1), removed, added
    )


def _flatten_tree(node: Node, depth: int = 0) -> Iterator[tuple[str, int, int, bytes]]:
    yield LEVELS[depth], node.start, node.end, node.digest
    for child in node.children:
        yield from _flatten_tree(child, depth + 1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash in hex) and ``nodes`` (the full tree in pre-order).

    Null and empty texts have the same childless root, and long texts are not truncated. Null ids and
    duplicate rows each produce their own output row. Empty input gives an empty result.
    """
    schema = StructType.fromDDL(
        "doc_id long, fingerprint string,"
        " nodes array<struct<level: string, start: long, end: long, digest: binary>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def fingerprint_partition(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            trees = [merkle_tree(text) for text in block["text"].to_pylist()]
            root_hashes = [tree.digest.hex() for tree in trees]
            nodes = [list(_flatten_tree(tree)) for tree in trees]
            yield pa.record_batch(
                [block["doc_id"], root_hashes, nodes], schema=arrow_schema
            )

    return select_id_and_text(docs).mapInArrow(fingerprint_partition, schema)


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``.

    Returns ``kept`` (a struct of ``keep_cols``), the text's ``fingerprint``, and ``differences`` with
    one :class:`TreeDiff` per version. Edge cases are handled as in :func:`fingerprint_documents`.
    """
    text_cols = [
        sanitize_text(name).alias(f"text_{i}")
        for i, name in enumerate(["text", *version_cols])
    ]
    input_df = docs.select(struct(*keep_cols).alias("kept"), *text_cols)
    diff_schema = StructType.fromDDL(
        "fingerprint string,"
        f" differences array<struct<fingerprint: string, likeness: double, removed: {SPANS_TYPE}, added: {SPANS_TYPE}>>"
    )
    schema = StructType([input_df.schema["kept"], *diff_schema])
    arrow_schema = to_arrow_schema(schema)

    def diff_partition(batches: Batches) -> Batches:
        tree_cache: dict[str, Node] = {}
        for block in blocks(batches, BLOCK_BYTES, "text_0"):
            root_hashes, diffs = [], []
            for row in zip(*(column.to_pylist() for column in block.columns[1:])):
                # Reuse the previous row's trees: in a revision history, its new text is this row's old text.
                tree_cache = {
                    text: tree_cache.get(text) or merkle_tree(text) for text in set(row)
                }
                root_hashes.append(tree_cache[row[0]].digest.hex())
                diffs.append(
                    [
                        diff_trees(tree_cache[row[0]], tree_cache[version])
                        for version in row[1:]
                    ]
                )
            yield pa.record_batch(
                [block["kept"], root_hashes, diffs], schema=arrow_schema
            )

    return input_df.mapInArrow(diff_partition, schema)
