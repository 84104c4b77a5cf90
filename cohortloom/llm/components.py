"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from cohortloom.llm.batches import Batches
from cohortloom.operators.lookups import join_lookup
from cohortloom.sources.scratch import materialize


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the given edges with an edge from each node to the smallest node in its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_locally(edges_df: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Contract edges within each partition, like a map-side combine before a shuffle."""

    def contract_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= max_edges_per_task:
                yield _contract_to_stars(buffered)
                buffered = []
        if buffered:
            yield _contract_to_stars(buffered)

    n_partitions = max(1, math.ceil(edges_df.count() / max_edges_per_task))
    return materialize(
        edges_df.coalesce(n_partitions).mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "inline(array(struct(node, 1 AS upward), struct(root AS node, 0 AS upward)))"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("upward").alias("upward"), count("*").alias("degree")
    )
    return degrees_df.filter("upward = 1 AND degree > 1").count() == 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        edges_df, _min_neighbours(edges_df).withColumnRenamed("node", "root"), ["root"]
    )
    return materialize(
        joined_df.select("node", coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df), ["node"], "inner")
    return materialize(
        joined_df.selectExpr(
            "if(root = smallest, node, root) AS node", "smallest AS root"
        ).distinct()
    )


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``edges_df`` has two integer columns; direction, duplicates, self-loops and edges with a null are ignored.
    Each task buffers at most roughly ``max_edges_per_task`` edges, and the joins avoid skew on high-degree nodes.
    """
    node = greatest(*edges_df.columns).cast("long")
    root = least(*edges_df.columns).cast("long")
    edges_df = materialize(
        edges_df.select(node.alias("node"), root.alias("root")).filter("node != root")
    )
    while True:
        edges_df = _contract_locally(edges_df, max_edges_per_task)
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(_large_star(edges_df))
