"""Diff two corpus snapshots using their stored Merkle trees, without reading the texts.

Root hashes are compared first, which reads and shuffles only a few bytes per document. Full trees are
compared only for documents whose root hashes differ.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.batches import Batches
from cohortloom.llm.merkle import LEVELS, SPANS_TYPE, Node, diff_trees
from cohortloom.operators.lookups import join_lookup
from cohortloom.sources.scratch import materialize


def _rebuild_tree(nodes: pa.ListScalar) -> Node:
    """Rebuild a tree from its nodes listed in pre-order."""
    stack: list[Node] = []
    for level, start, end, digest in zip(
        *(field.to_pylist() for field in nodes.values.flatten())
    ):
        depth = LEVELS.index(level)
        stack[depth:] = [Node(digest, start, end, [])]
        if depth:
            stack[depth - 1].children.append(stack[depth])
    return stack[0]


def _align_snapshots(old_df: DataFrame, new_df: DataFrame, column: str) -> DataFrame:
    """Return one row per ``doc_id`` with each snapshot's minimum ``column`` value as ``old`` and ``new``."""
    combined = old_df.select("doc_id", col(column).alias("old")).unionByName(
        new_df.select("doc_id", col(column).alias("new")), allowMissingColumns=True
    )
    return combined.groupBy("doc_id").agg(
        F.min("old").alias("old"), F.min("new").alias("new")
    )


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``status``, ``likeness`` and ``removed`` and ``added`` spans for each id in either snapshot.

    Both inputs are outputs of ``fingerprint_documents``, ideally read from Parquet; other columns are ignored.
    The status is ``unchanged``, ``edited``, ``deleted`` or ``created``, and only edited documents have
    spans. Rows that share an id (including null) are deduplicated by keeping the smallest root hash.
    Either input may be empty.
    """
    schema = StructType.fromDDL(
        f"doc_id long, status string, likeness double, removed {SPANS_TYPE}, added {SPANS_TYPE}"
    )
    arrow_schema = to_arrow_schema(schema)
    root_hashes = materialize(_align_snapshots(old_df, new_df, "fingerprint"))
    status = (
        when(isnull("old"), "created")
        .when(isnull("new"), "deleted")
        .when(col("old") == col("new"), "unchanged")
    )
    unedited_df = root_hashes.where(status.isNotNull()).select(
        "doc_id",
        status.alias("status"),
        (status == "unchanged").cast("double").alias("likeness"),
    )

    def select_edited_trees(snapshot: DataFrame, side: str) -> DataFrame:
        edited_keys = root_hashes.where(status.isNull()).select(
            "doc_id", col(side).alias("fingerprint")
        )
        return join_lookup(
            snapshot.select("doc_id", "fingerprint", "nodes"),
            edited_keys,
            edited_keys.columns,
            "inner",
        )

    def diff_partition(batches: Batches) -> Batches:
        for batch in batches:
            diffs = (
                diff_trees(*map(_rebuild_tree, pair))
                for pair in zip(batch["old"], batch["new"])
            )
            rows = [
                {"doc_id": doc_id, "status": "edited", **diff._asdict()}
                for doc_id, diff in zip(batch["doc_id"].to_pylist(), diffs)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    tree_pairs = _align_snapshots(
        select_edited_trees(old_df, "old"), select_edited_trees(new_df, "new"), "nodes"
    )
    return tree_pairs.mapInArrow(diff_partition, schema).unionByName(
        unedited_df, allowMissingColumns=True
    )
