import numpy as np
import pytest

from cohortloom.domain import ANSWER_COLUMNS
from cohortloom.operators import cell_index, neighbours, point_tiles
from cohortloom.plans.inputs import read_usable_questionnaires, read_valid_submissions
from cohortloom.plans.similar_cases import knn_neighbours_approx
from cohortloom.sources.scratch import create_local_dataframe


def make_vector_df(spark, vectors):
    rows = [
        (row_id, row_id % 3, vector)
        for row_id, vector in enumerate(np.asarray(vectors, float).tolist())
    ]
    return create_local_dataframe(
        spark, rows, "row_id bigint, label int, inputs array<double>"
    )


def make_tile_search(points, k):
    return point_tiles.TileSearch(
        point_tiles.PointTile(np.arange(len(points)), np.zeros(len(points)), points), k
    )


def assert_matches_brute_force(spark, queries, points, k):
    actual = neighbours.exact_neighbours(
        make_vector_df(spark, queries), make_vector_df(spark, points), k
    ).collect()
    assert sorted(row.row_id for row in actual) == list(range(len(queries)))
    for row in actual:
        sq_distances = np.square(points - queries[row.row_id]).sum(axis=1)
        expected = np.argsort(sq_distances.round(9), kind="stable")[:k]
        assert [neighbour.row_id for neighbour in row.neighbours] == expected.tolist()
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            sq_distances[expected] ** 0.5
        )


def test_exact_search_handles_ties_duplicates_and_outliers(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(cell_index, "TILE_VALUES", 200)
    monkeypatch.setattr(point_tiles, "_POINTS_PER_STEP", 37)
    rng = np.random.default_rng(5)
    grid = rng.integers(0, 6, (500, 4)) / 10
    points = rng.permutation(
        np.vstack([grid, np.full((250, 4), 0.2), [[900.0, 0, 0, 0]]])
    )
    queries = np.vstack(
        [rng.integers(-1, 8, (150, 4)) / 10, np.full((80, 4), 0.2), [[500.0, 1, 1, 1]]]
    )
    assert_matches_brute_force(spark, queries, points, 5)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
@pytest.mark.parametrize(("offset", "stray"), [(0, 0), (1e6, 0), (0, 1e30), (0, 1e45)])
def test_float32_prefilter_keeps_all_true_neighbours(monkeypatch, offset, stray):
    monkeypatch.setattr(point_tiles, "_POINTS_PER_STEP", 100)
    rng = np.random.default_rng(6)
    points, queries = (
        rng.integers(0, 2, (2, 600, 6)) * 50 + rng.normal(0, 1e-4, (2, 600, 6)) + offset
    )
    points[:3, 0] += stray
    queries[:3, :2] += stray
    actual = make_tile_search(points, 5).nearest(queries)
    expected = (
        np.square(queries[:, None] - points)
        .sum(axis=2)
        .round(9)
        .argsort(kind="stable")[:, :5]
    )
    assert actual.flatten().field("row_id").to_pylist() == expected.ravel().tolist()


def test_fraction_of_pairs_compared_decreases_with_index_size():
    answers = np.random.default_rng(7).integers(0, 4, (64_100, 10)).astype(float)
    queries, compared_fractions = answers[-100:], []
    for size in (4_000, 64_000):
        search = make_tile_search(answers[:size], 5)
        expected = [
            np.square(answers[:size] - query).sum(axis=1).argsort(kind="stable")[:5]
            for query in queries
        ]
        assert (
            search.nearest(queries).flatten().field("row_id").to_pylist()
            == np.ravel(expected).tolist()
        )
        compared_fractions.append(search.compared / (size * len(queries)))
    assert compared_fractions[1] < compared_fractions[0] / 3


def test_exact_search_handles_fewer_than_k_points(spark, either_size):
    assert_matches_brute_force(spark, np.eye(2), np.array([[3.0, 4.0], [3.0, 4.0]]), 7)


def test_search_handles_empty_points_or_queries(spark):
    vectors_df = make_vector_df(spark, np.eye(3))
    empty_df = make_vector_df(spark, [])
    for search in (neighbours.exact_neighbours, neighbours.approximate_neighbours):
        assert [
            row.neighbours for row in search(vectors_df, empty_df, 2).collect()
        ] == [[]] * 3
        assert search(empty_df, vectors_df, 2).collect() == []


def test_approximate_search_has_high_recall(spark, small):
    questionnaires = (
        read_usable_questionnaires(spark, small).toPandas().set_index("respondent_id")
    )
    submissions = (
        read_valid_submissions(spark, small)
        .toPandas()
        .set_index("submission_id")[list(ANSWER_COLUMNS)]
    )
    answers = questionnaires[list(ANSWER_COLUMNS)]
    points, queries = (
        (pdf - answers.mean()) / answers.std(ddof=0) for pdf in (answers, submissions)
    )
    actual = knn_neighbours_approx(spark, small).toPandas().sort_values("rank_no")
    assert set(actual.submission_id) == set(submissions.index)
    assert list(actual.diagnosis) == list(
        questionnaires.diagnosis[actual.respondent_id]
    )
    hit_count = 0
    for submission_id, group in actual.groupby("submission_id"):
        distances = np.linalg.norm(
            points.to_numpy() - queries.loc[submission_id].to_numpy(), axis=1
        )
        assert list(group.rank_no) == [1, 2, 3, 4, 5] and group.respondent_id.is_unique
        true_distances = distances[points.index.get_indexer(group.respondent_id)]
        assert list(group.distance) == pytest.approx(sorted(true_distances))
        hit_count += (group.distance <= np.sort(distances)[4] + 1e-6).sum()
    assert hit_count / len(actual) >= 0.93
