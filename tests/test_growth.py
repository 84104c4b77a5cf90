"""Tests that compute, memory and disk usage stay proportional to input size. All data is synthetic."""

import tracemalloc
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.explain import permutation
from cohortloom.models import forests
from cohortloom.models.classifiers import Forest
from cohortloom.operators import cell_index, neighbours, point_tiles
from cohortloom.sources import sav_files
from tests.test_explanations import build_random_forest, expected_tree_output
from tests.test_models import FEATURES, RING_LABELS, make_examples
from tests.test_neighbours import make_vector_df, make_tile_search
from tests.test_sav import CASES, build_sav_file


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def test_exact_search_does_not_replicate_queries_to_every_cell(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "TILE_VALUES", 1200)
    monkeypatch.setattr(neighbours, "may_broadcast", lambda n_bytes: False)
    original_search = cell_index.CellIndex.search
    replica_counts = []

    def search_spy(index, routed_df, k):
        replica_counts.append(routed_df.selectExpr("sum(size(cells))").first()[0])
        return original_search(index, routed_df, k)

    monkeypatch.setattr(cell_index.CellIndex, "search", search_spy)
    queries, points = np.split(np.random.default_rng(1).normal(size=(700, 20)), [200])
    actual = sorted(
        neighbours.exact_neighbours(
            make_vector_df(spark, queries), make_vector_df(spark, points), 3
        ).collect()
    )
    expected = np.square(queries[:, None] - points).sum(axis=2).argsort()[:, :3]
    assert [
        [neighbour.row_id for neighbour in row.neighbours] for row in actual
    ] == expected.tolist()
    assert sum(replica_counts) < 2 * len(queries)


def test_bitset_traversal_of_top_levels_reaches_correct_leaves(spark):
    forest = build_random_forest(spark, width=7, depths=[0, 3, 11])
    rows = np.random.default_rng(3).integers(0, 4, (131, 7)).astype(float)
    split_bitsets = forest.crown.sides(rows)
    assert split_bitsets.shape == (
        len(set(zip(forest.crown.input_no, forest.crown.threshold))),
        3,
    )
    for tree_idx, root in enumerate(forest.roots):
        leaves = forest.descend(tree_idx, rows, split_bitsets, np.arange(len(rows)))
        assert np.array_equal(
            forest.values[leaves],
            [expected_tree_output(forest, root, row, range(7)) for row in rows],
        )


def test_small_batches_share_one_set_of_histograms(spark, monkeypatch):
    original_sum_arrays = forests.sum_arrays
    batch_counts = []

    def sum_arrays_spy(df, partitions, stats_fn, finalize_fn, *args):
        batch_counts.extend(
            original_sum_arrays(
                df,
                partitions,
                lambda batch: [np.ones(1)],
                lambda i, total: total,
                *args,
            )[0]
        )
        return original_sum_arrays(df, partitions, stats_fn, finalize_fn, *args)

    monkeypatch.setattr(forests, "sum_arrays", sum_arrays_spy)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        forests.RandomForest(trees=2, depth=1).fit(
            make_examples(spark, FEATURES, RING_LABELS, 3, partitions=1), 1
        )
    assert batch_counts == [1]


def test_query_plans_do_not_inline_nodes_or_broadcast_oversampling_counts(
    spark, capsys
):
    forest = build_random_forest(spark, width=7, depths=[0, 3, 6])
    nodes_df = forest.to_nodes(spark)
    nodes_df.explain()
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1t"):
        make_examples(spark, FEATURES, RING_LABELS, 3).with_copies(1).rows.explain()
    nodes_plan, oversampling_plan = capsys.readouterr().out.split(
        "== Physical Plan =="
    )[1:]
    assert (
        "LocalTableScan" not in nodes_plan
        and "BroadcastHashJoin [row_id" not in oversampling_plan
    )
    rows = np.random.default_rng(4).uniform(-1, 3, (200, 7))
    assert np.array_equal(
        Forest.from_nodes(nodes_df).probabilities(rows), forest.probabilities(rows)
    )


def test_queries_share_one_bounding_box_traversal(monkeypatch):
    original_boxes_within = point_tiles.TileSearch._boxes_within
    queries_per_traversal = []

    def boxes_within_spy(search, columns, limits):
        queries_per_traversal.append(len(limits))
        return original_boxes_within(search, columns, limits)

    monkeypatch.setattr(point_tiles.TileSearch, "_boxes_within", boxes_within_spy)
    points, queries = np.split(
        np.random.default_rng(5).integers(0, 40, (10_600, 2)).astype(float), [600]
    )
    actual = (
        make_tile_search(points, 3)
        .nearest(queries)
        .flatten()
        .field("row_id")
        .to_numpy()
    )
    expected = (
        np.square(queries[:, None] - points).sum(axis=2).argsort(kind="stable")[:, :3]
    )
    assert np.array_equal(actual, expected.ravel()) and queries_per_traversal == [
        10_000
    ]


def test_only_feature_swaps_that_change_the_class_are_rescored(spark):
    forest = build_random_forest(spark, width=7, depths=[0, 2, 5, 9])
    original_rows, donor_rows = (
        np.random.default_rng(6).integers(0, 4, (2, 3000, 7)).astype(float)
    )
    swap_masks = np.array(
        [
            np.isin(range(7), feature_indices)
            for feature_indices in ([0], [1, 2, 3], [5], [])
        ]
    )
    baseline_classes = forest.probabilities(original_rows).argmax(axis=1)
    class_changed = np.array(
        [
            forest.probabilities(np.where(mask, donor_rows, original_rows)).argmax(
                axis=1
            )
            != baseline_classes
            for mask in swap_masks
        ]
    )
    assert class_changed.any() and np.array_equal(
        permutation._may_change_class(forest, original_rows, donor_rows, swap_masks),
        class_changed,
    )


def test_sav_header_validation_does_not_copy_file_content():
    content = build_sav_file(CASES * 2000, 0)
    batch = pa.record_batch(
        {
            "file_id": [1, 2, 3],
            "file_path": ["a.sav"] * 3,
            "content": [content, content, None],
        }
    )
    tracemalloc.start()
    try:
        headers = [
            sav_files._read_header(entry)
            for entry in sav_files._iter_file_entries([batch])
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [header.get("problem") for header in headers] == [
        None,
        None,
        "it is not a .sav file",
    ]
    assert peak_bytes < len(content) / 2


def test_search_partition_count_scales_with_rows_for_small_cells(spark, monkeypatch):
    monkeypatch.setattr(cell_index, "TILE_VALUES", 1000)
    monkeypatch.setattr(cell_index, "core_count", lambda spark: 1)
    queries, points = np.split(np.random.default_rng(7).normal(size=(500, 2)), [400])
    index = cell_index.CellIndex.build(make_vector_df(spark, points), 3, 2, cell_size=5)
    result_df = index.search(
        make_vector_df(spark, queries).withColumn("cells", index.all_cells()), 3
    )
    assert (
        len(queries) * len(index.cells.sizes) / result_df.rdd.getNumPartitions() <= 2000
    )
