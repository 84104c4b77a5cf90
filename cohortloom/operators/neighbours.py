"""Nearest-neighbour joins by Euclidean distance.

Queries have a unique ``row_id`` and ``inputs``; points also have a ``label``. Both joins add
``neighbours``, nearest first, each with its ``row_id``, ``label`` and ``distance``. Squared
distances are rounded to nine decimals for comparison, and ties go to the lower id.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    col,
    collect_list,
    row_number,
    sort_array,
    sqrt,
    xxhash64,
)

from cohortloom.functions.vectors import to_matrix
from cohortloom.operators.cell_index import CellIndex
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.lookups import may_broadcast
from cohortloom.operators.point_tiles import (
    NEIGHBOUR_TYPE,
    TIE_TOLERANCE,
    PointTile,
    TileSearch,
)
from cohortloom.operators.ranking import get_top_n
from cohortloom.sources.scratch import materialize

CALIBRATION_QUERIES = 512


def exact_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    layout: FeatureLayout = FeatureLayout(),
) -> DataFrame:
    """Add each query's k nearest points, or all points if there are fewer. Inputs may be packed.

    The points are broadcast if they are small enough, and joined through a cell index otherwise.
    """
    points, n_points, n_dims = _prepare_points(points)
    if not n_points:
        return _with_empty_neighbours(queries)
    n_dims = layout.folded(np.zeros((1, n_dims))).size
    if may_broadcast(8 * n_points * (n_dims + 2)):
        return _search_by_broadcast(queries, points, k, layout)
    return _join_neighbours(
        queries,
        _search_by_cell_index(queries, CellIndex.build(points, k, n_dims, layout), k),
    )


def approximate_neighbours(
    queries: DataFrame, points: DataFrame, k: int, recall: float = 0.96
) -> DataFrame:
    """Add k approximate nearest neighbours per query, targeting the given ``recall``.

    Each query searches only its nearest cells. The search size needed to reach the target depends
    on the data, so it is first calibrated on a sample of queries.
    """
    points, n_points, n_dims = _prepare_points(points)
    if not n_points:
        return _with_empty_neighbours(queries)
    index = CellIndex.build(points, k, n_dims, cell_size=2 * math.isqrt(n_points))
    search_size = _calibrate_search_size(
        queries.select("row_id", "inputs"), index, k, recall
    )
    initial_df, routed_df = _search_nearest_cells(queries, index, k)
    unvisited_cells = array_except(index.nearest_cells(max(search_size, k)), "cells")
    additional_df = index.search(
        materialize(routed_df.withColumn("cells", unvisited_cells)), k
    )
    return _join_neighbours(
        queries, _keep_k_nearest(initial_df.unionByName(additional_df), k)
    )


def _prepare_points(points: DataFrame) -> tuple[DataFrame, int, int]:
    """Cast the points to the standard schema and return them with their count and dimensionality."""
    typed_df = points.selectExpr(
        "bigint(row_id) AS row_id", "double(label) AS label", "inputs"
    )
    return typed_df, *typed_df.selectExpr("count(*)", "max(size(inputs))").first()


def _search_by_broadcast(
    queries: DataFrame, points: DataFrame, k: int, layout: FeatureLayout
) -> DataFrame:
    broadcast_tile = queries.sparkSession.sparkContext.broadcast(
        tuple(PointTile.of(points.toArrow(), k))
    )

    @arrow_udf(f"array<{NEIGHBOUR_TYPE}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tile_search = TileSearch(PointTile(*broadcast_tile.value), k, layout)
        return (tile_search.nearest(to_matrix(inputs)) for inputs in batches)

    return queries.withColumn("neighbours", search.asNondeterministic()("inputs"))


def _search_nearest_cells(
    queries: DataFrame, index: CellIndex, k: int
) -> tuple[DataFrame, DataFrame]:
    """Search each query's nearest cells.

    Returns the top k candidates, and the queries with the searched ``cells`` and ``reach``, the
    search radius given by the k-th candidate.
    """
    routed_df = materialize(
        queries.select("row_id", "inputs", index.nearest_cells(k).alias("cells"))
    )
    initial_df = materialize(_keep_k_nearest(index.search(routed_df, k), k))
    radius_df = initial_df.groupBy("row_id").agg(
        sqrt(F.max("neighbour.rounded") + TIE_TOLERANCE).alias("reach")
    )
    return initial_df, routed_df.join(radius_df.hint("merge"), "row_id")


def _search_by_cell_index(queries: DataFrame, index: CellIndex, k: int) -> DataFrame:
    """Search the nearest cells, then every other cell within the distance of the k-th candidate."""
    initial_df, routed_df = _search_nearest_cells(queries, index, k)
    return _keep_k_nearest(initial_df.unionByName(index.search_others(routed_df, k)), k)


def _calibrate_search_size(
    queries: DataFrame, index: CellIndex, k: int, recall: float
) -> int:
    """Estimate how many points a query must scan to reach the target recall.

    Finds the exact neighbours of a sample of queries and counts the points in cells nearer than
    each neighbour's cell.
    """
    sample_df = materialize(get_top_n(queries, CALIBRATION_QUERIES, xxhash64("row_id")))
    ground_truth_df = _keep_k_nearest(
        index.search(sample_df.withColumn("cells", index.all_cells()), k), k
    )
    neighbour_cells_df = (
        ground_truth_df.groupBy("row_id")
        .agg(collect_list("cell").alias("cells"))
        .join(sample_df, "row_id")
    )
    scan_counts = [
        index.cells.points_nearer(np.array([row.inputs]))[0, row.cells]
        for row in neighbour_cells_df.collect()
    ]
    return (
        int(np.quantile(np.concatenate(scan_counts), recall, method="higher")) + 1
        if scan_counts
        else 0
    )


def _keep_k_nearest(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("row_id").orderBy("neighbour"))
    return (
        candidates_df.withColumn("_rank", rank).filter(col("_rank") <= k).drop("_rank")
    )


def _join_neighbours(queries: DataFrame, nearest_df: DataFrame) -> DataFrame:
    neighbours_df = nearest_df.groupBy("row_id").agg(
        sort_array(collect_list("neighbour")).alias("neighbours")
    )
    return queries.join(neighbours_df.hint("merge"), "row_id")


def _with_empty_neighbours(queries: DataFrame) -> DataFrame:
    return queries.withColumn("neighbours", array().cast(f"array<{NEIGHBOUR_TYPE}>"))
