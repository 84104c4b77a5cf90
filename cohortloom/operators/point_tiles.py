"""Task-local nearest-neighbour search over a bounded tile of points.

The tile is indexed by a k-d tree of bounding boxes, and a query prunes every box farther away than its
current k-th neighbour. The denser the points, the smaller the fraction that has to be compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.functions.vectors import chunks, to_matrix
from cohortloom.operators.input_layout import FeatureLayout

# Squared distances are rounded to this many decimals for comparison, and ties go to the lower id.
DISTANCE_DECIMALS = 9
TIE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS

# The field order defines the sort order; ``rounded`` is the rounded squared distance.
NEIGHBOUR_TYPE = (
    "struct<rounded: double, row_id: bigint, label: double, distance: double>"
)

# Many queries share one tree traversal, but are compared with a box's points in smaller batches.
_QUERIES_PER_TRAVERSAL = 32_768
_QUERIES_PER_BATCH = 1024
_POINTS_PER_STEP = 256

# A query's initial distance bound comes from an enclosing box of at most this many batches of points.
_HOME_BOX_BATCHES = 4


class PointTile(NamedTuple):
    """A set of points small enough to fit in one task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, k: int) -> "PointTile":
        """Build a tile, keeping the k lowest ids per distinct vector, as further duplicates cannot be neighbours."""
        ids = table["row_id"].to_numpy()
        vectors = to_matrix(table["inputs"])
        _, group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids))
        keep_idx = order[positions_within_groups(group_ids[order]) < k]
        return cls(
            ids[keep_idx], table["label"].to_numpy()[keep_idx], vectors[keep_idx]
        )


def positions_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given group ids in ascending order."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _split_query_batches(query_idx: np.ndarray) -> list[np.ndarray]:
    return [query_idx[chunk] for chunk in chunks(len(query_idx), _QUERIES_PER_BATCH)]


def _squared_distance_to_box(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance to a bounding box, summed over the first axis."""
    deltas = np.minimum(np.maximum(values, low), high) - values
    return np.einsum("i...,i...->...", deltas, deltas)


@dataclass
class Box:
    """A k-d tree node with its point indices and bounding box.

    Large nodes are split in two: points above ``middle`` in ``column`` go to the second child.
    """

    members: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    column: int = 0
    middle: float = 0.0
    halves: tuple["Box", ...] = ()

    def as_tuple(self) -> tuple:
        """Serialize the box and its descendants to nested tuples."""
        return (
            self.members,
            self.low,
            self.high,
            self.column,
            self.middle,
            [child.as_tuple() for child in self.halves],
        )

    @classmethod
    def from_tuple(cls, fields: tuple) -> "Box":
        """Deserialize a box from the output of :meth:`as_tuple`."""
        return cls(*fields[:-1], tuple(map(cls.from_tuple, fields[-1])))

    def homes(
        self, queries: np.ndarray, max_points: int, min_points: int
    ) -> Iterator[tuple["Box", np.ndarray]]:
        """Route each query to a leaf or a box of at most ``max_points`` points; yield boxes with query indices.

        Queries that fall in a child with fewer than ``min_points`` points go to its sibling instead.
        """
        stack = [(self, np.arange(len(queries)))]
        while stack:
            box, query_idx = stack.pop()
            if not box.halves or len(box.members) <= max_points:
                yield box, query_idx
                continue
            is_above = queries[query_idx, box.column] > box.middle
            for child, sibling, mask in zip(
                box.halves, box.halves[::-1], (~is_above, is_above)
            ):
                if mask.any():
                    stack.append(
                        (
                            child if len(child.members) >= min_points else sibling,
                            query_idx[mask],
                        )
                    )

    def within(
        self, columns: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each leaf's point indices with batches of the queries whose search radius reaches it.

        The caller may tighten ``sq_radii`` in place during iteration to prune more boxes.
        """
        sq_dists = _squared_distance_to_box(
            columns, self.low[:, None], self.high[:, None]
        )
        stack = [(self, np.arange(len(sq_radii)), sq_dists)]
        while stack:
            box, query_idx, sq_dists = stack.pop()
            in_range = np.flatnonzero(
                ~(
                    sq_dists * (1 - TIE_TOLERANCE)
                    > sq_radii.take(query_idx) + TIE_TOLERANCE
                )
            )
            query_idx, sq_dists = query_idx.take(in_range), sq_dists.take(in_range)
            if not box.halves:
                yield from (
                    (box.members, batch) for batch in _split_query_batches(query_idx)
                )
            for child in box.halves if len(query_idx) else ():
                narrowed_dims = np.flatnonzero(
                    (child.low > box.low) | (child.high < box.high)
                )
                values = columns.take(
                    narrowed_dims[:, None] * len(sq_radii) + query_idx
                )
                child_sq_dists = _squared_distance_to_box(
                    values,
                    child.low[narrowed_dims, None],
                    child.high[narrowed_dims, None],
                )
                parent_sq_dists = _squared_distance_to_box(
                    values, box.low[narrowed_dims, None], box.high[narrowed_dims, None]
                )
                stack.append(
                    (child, query_idx, sq_dists + (child_sq_dists - parent_sq_dists))
                )


def build_box_tree(vectors: np.ndarray) -> Box:
    boxes = [Box(np.random.default_rng(0).permutation(len(vectors)))]
    for box in boxes:
        if len(box.members) > _POINTS_PER_STEP:
            sample = vectors[box.members[:256]]
            # Choose the split that explains the most variance. An exponent just under 0.5 favours balanced splits.
            excess = np.maximum(sample - sample.mean(axis=0), 0)
            n_above = np.count_nonzero(excess, axis=0)
            box.column = (
                excess.sum(axis=0)
                / np.maximum(n_above * (len(sample) - n_above), 1) ** 0.49
            ).argmax()
            box.middle = sample[:, box.column].mean()
            is_above = vectors[box.members, box.column] > box.middle
            if is_above.all() or not is_above.any():
                is_above = np.arange(len(is_above)) % 2 == 1
            box.halves = Box(box.members[~is_above]), Box(box.members[is_above])
            boxes += box.halves
    for box in reversed(boxes):
        corners = [
            corner for child in box.halves for corner in (child.low, child.high)
        ] or vectors[box.members]
        box.low, box.high = np.min(corners, axis=0), np.max(corners, axis=0)
    # Each dimension where a child's bounds differ from its parent's adds search cost, so reuse the
    # parent's bounds where the difference is small.
    for box in boxes:
        for child in box.halves:
            is_similar = child.high - child.low > 0.75 * (box.high - box.low)
            child.low[is_similar], child.high[is_similar] = (
                box.low[is_similar],
                box.high[is_similar],
            )
    return boxes[0]


class TileSearch:
    """Exact nearest-neighbour search in one tile. ``compared`` counts the query-point pairs the prefilter evaluated."""

    def __init__(
        self, tile: PointTile, k: int, layout: FeatureLayout = FeatureLayout()
    ):
        self.tile = tile
        self.k = min(k, len(tile.ids))
        self.layout = layout
        self.compared = 0
        folded = layout.folded(tile.vectors)
        self.root = build_box_tree(folded)
        self.screen = DistancePrefilter(folded, np.median(folded[:64], axis=0))

    def nearest(
        self, queries: np.ndarray, radii: np.ndarray | None = None
    ) -> pa.ListArray:
        """Return up to k nearest points per query, searching only within ``radii`` if given."""
        results = []
        for chunk in chunks(len(queries), _QUERIES_PER_TRAVERSAL):
            sq_radii = (
                self._first_limits(queries[chunk])
                if radii is None
                else np.square(radii[chunk])
            )
            query_idx, point_idx, sq_dists = self._search(queries[chunk], sq_radii)
            results.append((query_idx + chunk.start, point_idx, sq_dists))
        query_idx, point_idx, sq_dists = map(np.concatenate, zip(*results))
        neighbours = pa.StructArray.from_arrays(
            [
                sq_dists.round(DISTANCE_DECIMALS),
                self.tile.ids[point_idx],
                self.tile.labels[point_idx],
                np.sqrt(sq_dists),
            ],
            ["rounded", "row_id", "label", "distance"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx, np.arange(len(queries) + 1)), neighbours
        )

    def _first_limits(self, queries: np.ndarray) -> np.ndarray:
        """Return an initial squared search radius per query that contains at least k points."""
        folded = self.layout.folded(queries)
        sq_radii = np.zeros(len(queries))
        for box, query_idx in self.root.homes(
            folded, _HOME_BOX_BATCHES * max(_POINTS_PER_STEP, self.k), self.k
        ):
            for batch in _split_query_batches(query_idx):
                lower_bounds = (
                    self.screen.lifted(folded[batch])[0]
                    @ self.screen.points[box.members].T
                )
                candidates = self.tile.vectors[
                    box.members[lower_bounds.argpartition(self.k - 1)[:, : self.k]]
                ]
                sq_radii[batch] = self.layout.paired_distances(
                    candidates, queries[batch, None]
                ).max(axis=1)
                self.compared += lower_bounds.size
        return sq_radii

    def _boxes_within(
        self, columns: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return self.root.within(columns, sq_radii)

    def _search(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute exact distances for pairs that pass tree pruning and the prefilter; keep the top k per query."""
        folded = self.layout.folded(queries)
        augmented, sq_norms = self.screen.lifted(folded)
        candidates = [(np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))]
        n_candidates = 0
        for members, batch in self._boxes_within(
            np.ascontiguousarray(folded.T), sq_radii
        ):
            lower_bounds = self.screen.points[members] @ augmented.take(batch, axis=0).T
            self.compared += lower_bounds.size
            thresholds = (
                sq_radii.take(batch) + TIE_TOLERANCE - sq_norms.take(batch)
            ).astype(np.float32)
            in_range = np.flatnonzero(~(lower_bounds.min(axis=0) > thresholds))
            if not len(in_range):
                continue
            point_idx, query_idx = np.divmod(
                np.flatnonzero(
                    ~(lower_bounds.take(in_range, axis=1) > thresholds[in_range])
                ),
                len(in_range),
            )
            query_idx = batch[in_range[query_idx]]
            point_idx = members[point_idx]
            candidates.append(
                (
                    query_idx,
                    point_idx,
                    self.layout.paired_distances(
                        queries[query_idx], self.tile.vectors[point_idx]
                    ),
                )
            )
            n_candidates += len(query_idx)
            if n_candidates > 2 * self.k * len(queries):
                candidates = [self._best(candidates, sq_radii)]
                n_candidates = 0
        return self._best(candidates, sq_radii)

    def _best(
        self, candidates: list[tuple[np.ndarray, ...]], sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top k candidates in order, and tighten ``sq_radii`` in place to the k-th one."""
        query_idx, point_idx, sq_dists = map(np.concatenate, zip(*candidates))
        order = np.lexsort(
            (self.tile.ids[point_idx], sq_dists.round(DISTANCE_DECIMALS), query_idx)
        )
        ranks = positions_within_groups(query_idx[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        np.minimum.at(sq_radii, query_idx[kth], sq_dists[kth])
        return query_idx[top_k], point_idx[top_k], sq_dists[top_k]


class DistancePrefilter:
    """Lower bounds on squared distances, computed with one single-precision matrix product.

    |q - p|^2 = |q|^2 + (q, 1) . (-2p, |p|^2). Both norms are scaled down by more than the product's
    rounding error, so the bound always holds.
    """

    def __init__(self, vectors: np.ndarray, origin: np.ndarray | float):
        self.origin = origin
        self.shrink = 1 - 2 * (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self.points, sq_norms = self.lifted(vectors)
        self.points *= -2
        self.points[:, -1] = sq_norms

    def lifted(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred vectors with a 1 appended, and their scaled-down squared norms."""
        centred = vectors - self.origin
        augmented = np.ones((len(vectors), vectors.shape[1] + 1), np.float32)
        augmented[:, :-1] = centred
        return augmented, self.shrink * np.einsum("ij,ij->i", centred, centred)
