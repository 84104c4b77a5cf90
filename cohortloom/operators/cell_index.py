"""A k-means cell index for nearest-neighbour joins in which neither side is small.

A query is shuffled only to the cells it is routed to. To search the remaining cells, queries are
materialized once and streamed against each of them. Large cells are split into tiles to bound task
size, and each tile emits only its top k points per query.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cohortloom.functions.literals import array_literal
from cohortloom.functions.vectors import (
    chunks,
    map_vectors,
    coalesce_batches,
    squared_distances,
    to_matrix,
)
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.operators.point_tiles import NEIGHBOUR_TYPE, PointTile, TileSearch
from cohortloom.session import core_count
from cohortloom.sources.scratch import materialize

# Approximate number of values on each side of a tile. Also caps the size of the centroid matrix.
TILE_VALUES = 2_000_000
MAX_TASKS = 100_000

_SAMPLES_PER_CENTROID = 64
_TASKS_PER_CORE = 4
_TILES_PER_TASK = 4
_SEARCH_RESULT_SCHEMA = f"row_id bigint, cell int, neighbour {NEIGHBOUR_TYPE}"


class CellStats(NamedTuple):
    """The centroid, point count and radius (distance to the farthest point) of each cell."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray

    def points_nearer(self, queries: np.ndarray) -> np.ndarray:
        """For each query and cell, count the points in all cells with a closer centroid."""
        order = np.argsort(squared_distances(queries, self.centres), axis=1)
        counts = np.empty(order.shape, np.int64)
        np.put_along_axis(
            counts, order, self.sizes[order].cumsum(axis=1) - self.sizes[order], axis=1
        )
        return counts

    def holding(
        self, queries: np.ndarray, n_points: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest cells in order, and a mask of those needed to cover ``n_points``."""
        max_cells = min(
            np.searchsorted(np.sort(self.sizes).cumsum(), n_points) + 1, len(self.sizes)
        )
        sq_dists = squared_distances(queries, self.centres)
        nearest = sq_dists.argpartition(max_cells - 1)[:, :max_cells]
        nearest = np.take_along_axis(
            nearest, np.take_along_axis(sq_dists, nearest, axis=1).argsort(), axis=1
        )
        return (
            nearest,
            self.sizes[nearest].cumsum(axis=1) - self.sizes[nearest] < n_points,
        )

    def gaps(
        self, queries: np.ndarray, reference_cells: np.ndarray, cell: int
    ) -> np.ndarray:
        """Return a lower bound on the distance from each query to any point in ``cell``.

        Every point lies within its cell's radius, and beyond the hyperplane bisecting its centroid
        and the centroid of the query's reference cell, which may be any cell.
        """
        centroid = self.centres[cell]
        sq_dist = _squared_norms(queries - centroid)
        ref_sq_dist = _squared_norms(queries - self.centres[reference_cells])
        tolerance = 1e-12 * (1 + sq_dist + ref_sq_dist + centroid @ centroid)
        centroid_dist = np.sqrt(
            _squared_norms(self.centres - centroid)[reference_cells] + tolerance
        )
        hyperplane_bound = (sq_dist - ref_sq_dist - tolerance) / (2 * centroid_dist)
        return np.maximum(
            hyperplane_bound,
            np.sqrt(np.maximum(sq_dist - tolerance, 0)) - self.radii[cell],
        )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _serialize_block(rows: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _fit_centroids(
    points: DataFrame, width: int, layout: FeatureLayout, cell_size: int
) -> np.ndarray:
    """Fit k-means on a sample. A few iterations suffice because results are correct for any centroids."""
    n_points = points.count()
    n_centroids = max(2, min(n_points // cell_size, TILE_VALUES // width))
    sample_modulus = max(n_points // (n_centroids * _SAMPLES_PER_CENTROID), 1)
    sample = points.filter(pmod(xxhash64("row_id"), sample_modulus) == 0)
    k_means = KMeans(k=n_centroids, initMode="random", maxIter=8, seed=1)
    folded = (
        map_vectors(layout.folded, "inputs", "array<double>")
        if layout.category_sizes
        else "inputs"
    )
    return np.array(
        k_means.fit(
            sample.select(array_to_vector(folded).alias("features"))
        ).clusterCenters()
    )


@dataclass(frozen=True)
class CellIndex:
    """Materialized points, each assigned to a ``cell``. Cells are defined in the folded feature space."""

    points: DataFrame
    cells: CellStats
    layout: FeatureLayout

    @classmethod
    def build(
        cls,
        points: DataFrame,
        k: int,
        width: int,
        layout: FeatureLayout = FeatureLayout(),
        cell_size: int | None = None,
    ) -> "CellIndex":
        """Build an index for k-nearest-neighbour search. ``cell_size`` defaults to the tile size."""
        # At most k duplicates of a point can be neighbours; Spark applies this limit before the shuffle.
        rank = row_number().over(Window.partitionBy("inputs").orderBy("row_id"))
        points = materialize(
            points.withColumn("_rank", rank).filter(col("_rank") <= k).drop("_rank")
        )
        centroids = _fit_centroids(
            points, width, layout, cell_size or max(TILE_VALUES // width, 1)
        )

        def assign_cells(packed: np.ndarray) -> np.ndarray:
            vectors = layout.folded(packed)
            slices = chunks(len(vectors), max(TILE_VALUES // len(centroids), 1))
            cell = np.concatenate(
                [
                    squared_distances(vectors[s], centroids).argmin(axis=1)
                    for s in slices
                ]
            )
            return np.column_stack(
                [cell, np.linalg.norm(vectors - centroids[cell], axis=1)]
            )

        assigned_df = materialize(
            points.withColumn(
                "_at", map_vectors(assign_cells, "inputs", "array<double>")
            ).selectExpr(*points.columns, "int(_at[0]) AS cell", "_at[1] AS radius")
        )
        sizes = np.zeros(len(centroids), np.int64)
        radii = np.zeros(len(centroids))
        for cell, size, radius in (
            assigned_df.groupBy("cell").agg(count("*"), F.max("radius")).collect()
        ):
            sizes[cell], radii[cell] = size, radius
        return cls(
            assigned_df.drop("radius"), CellStats(centroids, sizes, radii), layout
        )

    def all_cells(self) -> Column:
        """Return an array of all cell IDs, which routes a query to every cell."""
        return sequence(lit(0), lit(len(self.cells.sizes) - 1))

    def nearest_cells(self, n_points: int) -> Column:
        """Return the IDs of the cells nearest to ``inputs``, as many as are needed to cover ``n_points``."""
        find_covering_cells = self.cells.holding
        layout = self.layout
        batch_size = max(TILE_VALUES // len(self.cells.sizes), 1)

        @arrow_udf("array<int>")
        def route(inputs: pa.Array) -> pa.Array:
            queries = layout.folded(to_matrix(inputs))
            counts, cells = [[0]], []
            for batch_slice in chunks(len(queries), batch_size):
                nearest, mask = find_covering_cells(queries[batch_slice], n_points)
                counts.append(mask.sum(axis=1))
                cells.append(nearest[mask])
            offsets = np.concatenate(counts).cumsum(dtype=np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(cells).astype(np.int32)
            )

        return route.asNondeterministic()("inputs")

    @property
    def _tile_rows(self) -> int:
        return max(TILE_VALUES // self.cells.centres.shape[1], 1)

    def _parts(self, sizes: Iterable[int]) -> Column:
        """Return the number of tiles a row's ``cell`` is split into, given each cell's row count."""
        counts = [max(math.ceil(size / self._tile_rows), 1) for size in sizes]
        return array_literal(counts, "array<bigint>")[col("cell")]

    def search(self, routed_df: DataFrame, k: int) -> DataFrame:
        """Find each query's k nearest points in every tile of its ``cells``, one ``neighbour`` per row.

        If the queries have a ``reach`` column, only points within that search radius are returned.
        """
        tile_rows, layout = self._tile_rows, self.layout
        probes_df = routed_df.select(
            "row_id",
            "inputs",
            *{"reach"} & set(routed_df.columns),
            explode("cells").alias("cell"),
        )
        counts_by_cell = dict(probes_df.groupBy("cell").count().collect())
        query_counts = np.array(
            [counts_by_cell.get(cell, 0) for cell in range(len(self.cells.sizes))],
            float,
        )
        # The task count is driven by pairwise comparisons for large cells and by rows to sort for small ones.
        tasks_by_pairs = math.ceil(query_counts @ self.cells.sizes / tile_rows**2)
        tasks_by_rows = math.ceil(
            (query_counts.sum() + self.cells.sizes.sum())
            / (_TILES_PER_TASK * tile_rows)
        )
        n_tasks = min(
            max(tasks_by_pairs, tasks_by_rows, core_count(routed_df.sparkSession)),
            MAX_TASKS,
        )
        salt_counts = {
            "query_part": self._parts(query_counts),
            "point_part": self._parts(self.cells.sizes),
        }

        def group_by_tile(
            rows: DataFrame, salt_col: str, other_salt_col: str
        ) -> GroupedData:
            salted_df = rows.withColumn(
                salt_col, pmod(xxhash64("row_id"), salt_counts[salt_col])
            )
            replicated_df = salted_df.withColumn(
                other_salt_col,
                explode(sequence(lit(0), salt_counts[other_salt_col] - 1)),
            )
            return replicated_df.repartition(n_tasks, "cell", *salt_counts).groupBy(
                "cell", *salt_counts
            )

        def search_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
            if not len(queries) or not len(points):
                return pa.table({})
            search_radii = (
                queries["reach"].to_numpy() if "reach" in queries.column_names else None
            )
            neighbours = TileSearch(PointTile.of(points, k), k, layout).nearest(
                to_matrix(queries["inputs"]), search_radii
            )
            query_keys = queries.select(["row_id", "cell"]).take(
                neighbours.value_parent_indices()
            )
            return query_keys.append_column("neighbour", neighbours.flatten())

        tiles = group_by_tile(probes_df, "query_part", "point_part").cogroup(
            group_by_tile(self.points, "point_part", "query_part")
        )
        return tiles.applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)

    def search_others(self, routed_df: DataFrame, k: int) -> DataFrame:
        """Like :meth:`search`, but search all cells except a query's ``cells``, and only within its ``reach``.

        In high dimensions most cells are within a query's search radius, so replicating it per cell would
        exhaust disk space. Instead, both sides are materialized once as serialized blocks, and each task
        streams query blocks against its own tile (a block nested loop join).
        """
        cells = self.cells
        layout = self.layout
        block_bytes = 8 * TILE_VALUES

        def serialize_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"queries": [_serialize_block(batch)]})
                for batch in coalesce_batches(batches, block_bytes)
            )

        def serialize_points(points: pa.Table) -> pa.Table:
            block = _serialize_block(points.select(["row_id", "label", "inputs"]))
            return (
                points.select(["cell", "part"])
                .slice(0, 1)
                .append_column("points", pa.array([block]))
            )

        def search_block_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            search_cache = {}
            for query_block, cell, part, point_block in (
                pair for batch in batches for pair in zip(*batch.columns)
            ):
                queries = _deserialize_block(query_block)
                cell = cell.as_py()
                part = part.as_py()
                inputs = to_matrix(queries["inputs"])
                search_radii = queries["reach"].to_numpy()
                routes = queries["cells"].combine_chunks()
                visited_cells = routes.values.to_numpy()
                offsets = routes.offsets.to_numpy()[:-1]
                is_pruned = (
                    cells.gaps(layout.folded(inputs), visited_cells[offsets], cell)
                    >= search_radii
                )
                active_indices = np.flatnonzero(
                    ~is_pruned & ~np.logical_or.reduceat(visited_cells == cell, offsets)
                )
                if not len(active_indices):
                    continue
                if (cell, part) not in search_cache:
                    search_cache[cell, part] = TileSearch(
                        PointTile.of(_deserialize_block(point_block), k), k, layout
                    )
                neighbours = search_cache[cell, part].nearest(
                    inputs[active_indices], search_radii[active_indices]
                )
                row_ids = queries["row_id"].to_numpy()[
                    active_indices[neighbours.value_parent_indices().to_numpy()]
                ]
                yield pa.record_batch(
                    {
                        "row_id": row_ids,
                        "cell": np.full(len(row_ids), cell, np.int32),
                        "neighbour": neighbours.flatten(),
                    }
                )

        n_tiles = int(np.ceil(cells.sizes / self._tile_rows).sum())
        salted_df = self.points.withColumn(
            "part", pmod(xxhash64("row_id"), self._parts(cells.sizes))
        )
        grouped_points = salted_df.repartition(n_tiles, "cell", "part").groupBy(
            "cell", "part"
        )
        tiles_df = materialize(
            grouped_points.applyInArrow(
                serialize_points, "cell int, part bigint, points binary"
            )
        )
        tiles_df = materialize(tiles_df.repartitionByRange(n_tiles, "cell", "part"))
        queries_df = routed_df.select("row_id", "inputs", "cells", "reach")
        n_query_partitions = math.ceil(
            _TASKS_PER_CORE * core_count(routed_df.sparkSession) / n_tiles
        )
        blocks_df = materialize(
            queries_df.mapInArrow(serialize_queries, "queries binary")
        ).coalesce(n_query_partitions)
        return blocks_df.crossJoin(tiles_df.hint("shuffle_replicate_nl")).mapInArrow(
            search_block_pairs, _SEARCH_RESULT_SCHEMA
        )
