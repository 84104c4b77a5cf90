"""Approximate maximum inner product search with an LSH prefix forest (Bawa et al., 2005).

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew.
Each shard builds its own forest and processes blocks of queries, then the top results from all shards
are merged. Vectors are never replicated per tree.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cohortloom.functions.vectors import chunks, to_matrix
from cohortloom.llm.batches import concat_ranges
from cohortloom.session import core_count
from cohortloom.sources.scratch import materialize

# Each key holds the tree index in its top byte, followed by a hash of this many bits.
HASH_BITS = 56

# Shards with at most this many rows per requested neighbour are always searched exhaustively.
MIN_CANDIDATES_PER_NEIGHBOUR = 4

# Smaller query blocks do not justify the cost of rebuilding a shard's forest.
MIN_BLOCK_QUERIES = 512

QUERIES_PER_BATCH = 2048
MAX_TASKS = 200_000

_RESULT_SCHEMA = "query_id long, vec_id long, score double, share_before double"


class SearchConfig(NamedTuple):
    """Index and search parameters.

    A sample of ``calibration_queries`` queries is searched exhaustively to estimate the fraction of each
    shard that must be scanned to reach ``recall``. That fraction is then used for all queries.
    """

    trees: int = 128
    shard_rows: int = 32_768
    block_queries: int = 32_768
    recall: float = 0.95
    calibration_queries: int = 100
    seed: int = 0


class PrefixForest:
    """An LSH forest stored as concatenated sorted arrays of random-hyperplane hashes, one per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        if not 1 <= trees <= 256:
            raise ValueError("A forest has from 1 to 256 trees.")
        self.size = len(vectors)
        dim = vectors.shape[1] + 1
        # Orthogonal hyperplanes give less correlated bits than independently sampled ones.
        random_matrices = np.random.default_rng(seed).normal(
            size=(math.ceil(trees * HASH_BITS / dim), dim, dim)
        )
        self.planes = (
            np.linalg.qr(random_matrices)
            .Q.reshape(-1, dim)[: trees * HASH_BITS]
            .astype(np.float32)
        )
        # Add a dimension that equalises the norms, so ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        keys = self._keys(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)])
        )
        self.rows = np.concatenate(
            [np.argsort(tree_keys).astype(np.int32) for tree_keys in keys]
        )
        keys.sort(axis=1)
        self.keys = keys.ravel()

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        keys = np.zeros((len(self.planes) // HASH_BITS, len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self.planes.reshape(len(keys), HASH_BITS, -1)):
            keys[tree, :, :7], keys[tree, :, 7] = (
                np.packbits(vectors @ planes.T > 0, axis=1),
                tree,
            )
        return keys.view("<u8")[:, :, 0]

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return hash keys with one row per query and one column per tree."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        return self._keys(np.column_stack([scaled, np.zeros(len(queries))])).T.copy()

    def _matches(
        self, keys: np.ndarray, suffix_bits: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index ranges of stored keys that match ``keys``, ignoring the last ``suffix_bits`` bits."""
        suffix_mask = (np.uint64(1) << np.asarray(suffix_bits, np.uint64)) - np.uint64(
            1
        )
        return self.keys.searchsorted(keys & ~suffix_mask), self.keys.searchsorted(
            keys | suffix_mask, "right"
        )

    def descend(self, keys: np.ndarray, max_matches: int) -> np.ndarray:
        """Return the most suffix bits each query can ignore without exceeding ``max_matches`` across all trees.

        Runs a binary search over prefix lengths, vectorised across queries.
        """
        keys_by_tree = np.ascontiguousarray(keys.T)
        order = keys_by_tree.argsort(axis=1)
        sorted_keys = np.take_along_axis(keys_by_tree, order, axis=1)
        suffix_bits = np.zeros(len(keys), np.int64)
        for step in 1 << np.arange(HASH_BITS.bit_length())[::-1]:
            trial_bits = np.minimum(suffix_bits + step, HASH_BITS)
            low, high = self._matches(sorted_keys, trial_bits[order])
            suffix_bits = np.where(
                np.bincount(order.ravel(), (high - low).ravel()) <= max_matches,
                trial_bits,
                suffix_bits,
            )
        return suffix_bits

    def ascend(self, keys: np.ndarray, suffix_bits: int = 0) -> Iterator[np.ndarray]:
        """Yield each row index once, in groups, starting from the query's longest prefix match in any tree.

        The prefix is then shortened in all trees together, with the first ``suffix_bits`` bits dropped in
        a single step. Prefix lengths that add no match in any tree are skipped.
        """
        low = high = self.keys.searchsorted(keys)
        seen = np.zeros(self.size, bool)
        remaining = self.size
        while remaining:
            adjacent = np.stack([low - 1, high])
            diff_bits = (self.keys.take(adjacent, mode="clip") ^ keys)[
                (adjacent >= 0) & (adjacent < len(self.keys))
            ]
            suffix_bits = max(suffix_bits, int(diff_bits.min()).bit_length())
            next_low, next_high = self._matches(keys, suffix_bits)
            starts = np.column_stack([next_low, high]).ravel()
            sizes = np.column_stack([low - next_low, next_high - high]).ravel()
            low, high = next_low, next_high
            # Each dropped bit roughly doubles the matches, so process large steps a few trees at a time.
            for chunk in chunks(
                len(sizes),
                math.ceil(len(sizes) / min(8, 1 + 8 * sizes.sum() // self.size)),
            ):
                previously_seen = seen.copy()
                seen[self.rows.take(concat_ranges(starts[chunk], sizes[chunk]))] = True
                new_rows = np.flatnonzero(seen != previously_seen)
                remaining -= len(new_rows)
                yield new_rows


class _Scorer:
    """Computes exact inner products for the candidates that pass a single-precision prefilter."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rough = (vectors / np.abs(vectors).max()).astype(np.float32)
        # Upper bound on the error of a float32 inner product when no component exceeds one in magnitude.
        self.error = (
            vectors.shape[1] * (vectors.shape[1] + 2) * float(np.finfo(np.float32).eps)
        )

    def contenders(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in ``rows`` of candidates that could be in the top ``k``, and their exact scores."""
        approx_scores = self.rough.take(rows, axis=0) @ (
            query / np.abs(query).max()
        ).astype(np.float32)
        shortlist = np.flatnonzero(
            approx_scores
            >= (
                np.partition(approx_scores, -k)[-k] - 2 * self.error
                if len(rows) > k
                else -np.inf
            )
        )
        # Unlike matmul, einsum gives identical vectors bit-identical scores.
        return shortlist, np.einsum(
            "ij,j->i", self.vectors.take(rows[shortlist], axis=0), query
        )


def _search_shard(
    queries: pa.Table,
    shard: pa.Table,
    k: int,
    scan_fraction: float,
    config: SearchConfig,
) -> pa.Table:
    """Return each query's top ``k`` candidates, with the fraction of the shard scanned before each was found."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
    if len(queries) and len(shard):
        vectors, query_vectors = (
            to_matrix(table["vector"]).astype(np.float64, copy=False)
            for table in (shard, queries)
        )
        ids = shard["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        forest = PrefixForest(vectors, config.trees, config.seed)
        scorer = _Scorer(vectors)
        min_candidates = max(
            math.floor(scan_fraction * len(ids)) + 1, MIN_CANDIDATES_PER_NEIGHBOUR * k
        )
        for chunk in chunks(len(query_vectors), QUERIES_PER_BATCH):
            batch_keys = forest.query_keys(query_vectors[chunk])
            # A full scan is used to measure when each row is found, so it must not skip prefix lengths.
            initial_bits = forest.descend(
                batch_keys, min_candidates if scan_fraction < 1 else 0
            ).tolist()
            for query_id, query, keys, suffix_bits in zip(
                query_ids[chunk], query_vectors[chunk], batch_keys, initial_bits
            ):
                groups, scanned_counts = [], [0]
                for group in forest.ascend(keys, suffix_bits):
                    groups.append(group[ids.take(group) != query_id])
                    scanned_counts.append(scanned_counts[-1] + len(groups[-1]))
                    if scanned_counts[-1] >= min_candidates:
                        break
                rows = np.concatenate(groups)
                shortlist, scores = scorer.contenders(query, rows, k)
                top_k = np.lexsort((ids[rows[shortlist]], -scores))[:k]
                fraction_before = np.take(
                    scanned_counts,
                    np.searchsorted(scanned_counts, shortlist[top_k], "right") - 1,
                ) / len(ids)
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[rows[shortlist[top_k]]],
                        scores[top_k],
                        fraction_before,
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "share_before"],
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _partition_and_replicate(
    df: DataFrame, bucket_col: str, n_buckets: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Assign each row a hash bucket and replicate it ``n_replicas`` times. Aliases disambiguate the cogroup sides."""
    return df.select(
        col("id").alias("id"),
        col("vector").alias("vector"),
        size("vector").alias("width"),
        pmod(xxhash64("id"), lit(n_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


def _make_search_fn(
    index: DataFrame, k: int, config: SearchConfig
) -> Callable[[DataFrame, float], DataFrame]:
    n_shards = max(1, math.ceil(index.count() / config.shard_rows))

    def search(queries: DataFrame, scan_fraction: float) -> DataFrame:
        # Larger blocks shuffle less data, so only split them further when cores would otherwise be idle.
        n_queries = queries.count()
        blocks_to_fill_cores = min(
            core_count(index.sparkSession) // n_shards, n_queries // MIN_BLOCK_QUERIES
        )
        n_blocks = max(
            1, math.ceil(n_queries / config.block_queries), blocks_to_fill_cores
        )
        group_cols = ("shard", "block", "width")
        n_tasks = min(4 * n_shards * n_blocks, MAX_TASKS)
        query_groups = (
            _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
            .repartition(n_tasks, *group_cols)
            .groupBy(*group_cols)
        )
        index_groups = (
            _partition_and_replicate(index, "shard", n_shards, "block", n_blocks)
            .repartition(n_tasks, *group_cols)
            .groupBy(*group_cols)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            query_groups.cogroup(index_groups)
            .applyInArrow(
                lambda block, shard: _search_shard(
                    block, shard, k, scan_fraction, config
                ),
                _RESULT_SCHEMA,
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )

    return search


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact in double
    precision, ties go to the smaller id, and a query never matches its own id. If there are fewer than
    ``k`` candidates, all are returned. Only vectors of the same dimension are compared. Rows with a null
    id or a null, all-zero or non-finite vector are dropped, and the rest are deduplicated by id, keeping
    the lexicographically smallest vector. Empty input produces empty output.
    """
    search = _make_search_fn(_clean_vectors(vectors), k, config)
    queries = _clean_vectors(queries)
    sample = materialize(
        queries.orderBy(xxhash64("id"), "id").limit(config.calibration_queries)
    )
    required_fractions = (
        search(sample, 1.0).select("share_before").toArrow()[0].to_numpy()
    )
    scan_fraction = (
        float(np.quantile(required_fractions, config.recall, method="higher"))
        if len(required_fractions)
        else 1.0
    )
    return search(queries, scan_fraction).select("query_id", "rank", "vec_id", "score")
