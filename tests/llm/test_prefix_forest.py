import math

import numpy as np
import pytest

from cohortloom.functions.vectors import to_matrix
from cohortloom.llm.jobs import nearest_embeddings
from cohortloom.llm.prefix_forest import (
    PrefixForest,
    SearchConfig,
    find_nearest_vectors,
)
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import read_table
from tests.llm import brute_force

SCHEMA = "vec_id long, embedding array<double>, score string, id string"


def table(spark, rows):
    return create_local_dataframe(spark, [(*row, "x", "x") for row in rows], SCHEMA)


def recall(result, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    ground_truth = brute_force.nearest(ids, vectors, ids[ids % 20 == 0].tolist(), k)
    assert len(result) == k * len(ground_truth)
    return np.mean([row.vec_id in ground_truth[row.query_id] for row in result])


def test_ascend_yields_each_row_once_by_decreasing_prefix_length():
    vectors = np.random.default_rng(0).normal(size=(500, 16))
    forest = PrefixForest(vectors, trees=6, seed=0)
    (keys,) = forest.query_keys(vectors[:1] + 0.3)
    suffix_bits = np.full(500, 64)
    np.minimum.at(
        suffix_bits,
        forest.rows,
        [int(key).bit_length() for key in forest.keys ^ keys.repeat(500)],
    )
    candidates = np.concatenate(list(forest.ascend(keys)))
    assert (
        sorted(candidates) == list(range(500))
        and (np.diff(suffix_bits[candidates]) >= 0).all()
    )


def test_descend_stops_at_shortest_prefix_within_match_limit():
    rng = np.random.default_rng(1)
    forest = PrefixForest(rng.normal(size=(300, 8)), trees=4, seed=0)
    query_keys = forest.query_keys(rng.normal(size=(30, 8)))
    for keys, suffix_bits in zip(query_keys, forest.descend(query_keys, 50).tolist()):
        required_bits = np.array(
            [int(key).bit_length() for key in forest.keys ^ keys.repeat(300)]
        )
        assert (
            (required_bits <= suffix_bits).sum()
            <= 50
            < (required_bits <= suffix_bits + 1).sum()
        )
        matched_rows = set(forest.rows[required_bits <= suffix_bits])
        candidates = np.concatenate(list(forest.ascend(keys, suffix_bits)))
        assert set(candidates[: len(matched_rows)]) == matched_rows and sorted(
            candidates
        ) == list(range(300))


def test_ranks_scores_that_differ_below_float32_precision(spark):
    vectors_df = table(
        spark,
        [
            (0, [1.0, 1.0]),
            *(
                (vec_id, [3.0 + vec_id * 1e-7, 2.0 - vec_id * 0.99e-7])
                for vec_id in range(1, 13)
            ),
        ],
    )
    neighbors_df = find_nearest_vectors(
        vectors_df, vectors_df.filter("vec_id = 0"), k=3
    )
    assert [row.vec_id for row in sorted(neighbors_df.collect())] == [12, 11, 10]


def test_same_cluster_neighbors_are_among_first_candidates():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 32)).repeat(20, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, trees=32, seed=0)
    assert set(range(20)) <= set(
        np.concatenate(list(forest.ascend(forest.query_keys(vectors[:1])[0])))[:80]
    )


def test_recall_across_shards_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    ids = np.arange(3000)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, zip(ids.tolist(), vectors.tolist()))
    neighbors_df = find_nearest_vectors(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        SearchConfig(shard_rows=1000, block_queries=80),
    )
    assert recall(neighbors_df.collect(), ids, vectors, 10) >= 0.9


def test_report_has_exact_scores_and_high_recall(spark, small):
    embeddings = read_table(spark, small, "embeddings").toArrow()
    ids = embeddings["vec_id"].to_numpy()
    vectors = to_matrix(embeddings["embedding"]).astype(float)
    result = nearest_embeddings(spark, small).collect()
    vectors_by_id = dict(zip(ids.tolist(), vectors))
    assert recall(result, ids, vectors, 20) >= 0.9
    assert all(
        row.score
        == pytest.approx(
            vectors_by_id[row.query_id] @ vectors_by_id[row.vec_id], abs=1e-14
        )
        for row in result
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        *((vec_id, [2.0, 5.0]) for vec_id in (3, 2, 2)),
        (4, [-1.0, 0.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbors_df = find_nearest_vectors(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 5"), k=20
    )
    assert sorted(neighbors_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    assert (
        find_nearest_vectors(vectors_df.limit(0), vectors_df.limit(0), k=20).collect()
        == []
    )
