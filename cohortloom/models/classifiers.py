"""Array-based representations of fitted forests and neural networks, for batch inference on executors."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortloom.functions.vectors import to_matrix
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.sources.scratch import collect_at_most

# Model size is capped because every executor holds a copy.
MAX_NODES = 20_000_000
MAX_UNITS = 10_000

# A row's decision path through this many levels fits in one byte. Deeper bitsets are too sparse to be efficient.
TOP_TREE_LEVELS = 8


class TopLevelSplits(NamedTuple):
    """The top levels of all trees, evaluated on row bitsets at 64 rows per operation.

    Splits are deduplicated. ``levels`` holds the split indices by tree and position within each level.
    ``ends`` holds each tree's end node for every decision path, indexed by the path as a binary number.
    """

    input_no: np.ndarray
    threshold: np.ndarray
    is_code: np.ndarray
    levels: list[np.ndarray]
    ends: np.ndarray

    def sides(self, inputs: np.ndarray) -> np.ndarray:
        """Return, for each split, a bitset of the rows that go to the right child."""
        columns = np.zeros(
            (inputs.shape[1], len(inputs) + -len(inputs) % 64), inputs.dtype
        )
        columns[:, : len(inputs)] = inputs.T
        split_masks = np.empty((len(self.input_no), columns.shape[1] // 8), np.uint8)
        for mask, feature, threshold, is_code in zip(
            split_masks, self.input_no, self.threshold.tolist(), self.is_code
        ):
            mask[:] = np.packbits(
                columns[feature] == threshold
                if is_code
                else columns[feature] > threshold
            )
        return split_masks.view(np.uint64)

    def ways(self, tree: int, split_masks: np.ndarray) -> np.ndarray:
        """Return each row's decision path through one tree, followed by padding."""
        return self._walk(tree, split_masks)[0]

    def reaching(
        self, tree: int, split_masks: np.ndarray, end_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows reaching the ``ends`` selected by ``end_mask``, and all paths. Both include padding."""
        paths, node_masks = self._walk(tree, split_masks)
        # Node bitsets are indexed by the bit-reversed path.
        selected = end_mask.reshape((2,) * len(self.levels)).T.ravel()
        return (
            np.flatnonzero(
                np.unpackbits(
                    np.bitwise_or.reduce(node_masks[selected]).view(np.uint8)
                ).view(bool)
            ),
            paths,
        )

    def _walk(
        self, tree: int, split_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_masks = np.empty((self.ends.shape[1], split_masks.shape[1]), np.uint64)
        node_masks[0] = ~np.uint64(0)
        paths = np.zeros(64 * split_masks.shape[1], np.uint8)
        for splits in self.levels:
            left = node_masks[: splits.shape[1]]
            right = node_masks[splits.shape[1] : 2 * splits.shape[1]]
            split_masks.take(splits[tree], axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            paths += paths
            paths += np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8))
        return paths, node_masks


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble that predicts the mean ``values`` of the leaves a row reaches.

    Nodes are indexed globally across all trees. A row goes to the left (first) of a node's ``children``
    if feature ``input_no`` is at most ``threshold``. A leaf has ``input_no`` -1 and is its own child.
    Features from ``first_code`` on are category codes: a row goes right if its code equals ``threshold``.
    """

    roots: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    cover: np.ndarray
    values: np.ndarray
    first_code: int | None = None

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "Forest":
        """Build a forest from a node table, whose rows may be in any order."""
        table = nodes.limit(MAX_NODES + 1).toArrow()
        if not 0 < len(table) <= MAX_NODES:
            raise ValueError(f"A forest must have between 1 and {MAX_NODES:,} nodes.")
        table = table.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        tree_id, node_no, input_no, threshold, left_no, right_no, cover = (
            table[name].to_numpy()
            for name in (
                "tree_id",
                "node_no",
                "input_no",
                "threshold",
                "left_no",
                "right_no",
                "cover",
            )
        )
        _, roots, tree_no = np.unique(tree_id, return_index=True, return_inverse=True)
        tree_offset = tree_no * (int(node_no.max()) + 1)
        is_leaf = left_no < 0
        child_no = np.where(is_leaf, node_no, [left_no, right_no])
        children = np.searchsorted(
            tree_offset + node_no, tree_offset + child_no
        ).T.copy()
        leaf_values = to_matrix(table["class_shares"].filter(is_leaf))
        values = np.zeros((len(table), leaf_values.shape[1]))
        values[is_leaf] = leaf_values
        return cls(roots, input_no.astype(np.intp), threshold, children, cover, values)

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        """Concatenate the trees of several forests into one forest."""
        offsets = np.cumsum([0, *(len(forest.cover) for forest in forests)])
        parts = (
            (
                f.roots + offset,
                f.input_no,
                f.threshold,
                f.children + offset,
                f.cover,
                f.values,
            )
            for f, offset in zip(forests, offsets)
        )
        return cls(*map(np.concatenate, zip(*parts)), forests[0].first_code)

    def with_splits(
        self, leaves: np.ndarray, input_no: np.ndarray, threshold: np.ndarray
    ) -> "Forest":
        """Return a copy with each given leaf split into two new leaves, whose values start at zero."""
        new_nodes = len(self.cover) + np.arange(2 * len(leaves))
        expanded = Forest(
            self.roots,
            np.pad(self.input_no, (0, len(new_nodes)), constant_values=-1),
            np.pad(self.threshold, (0, len(new_nodes))),
            np.vstack([self.children, np.column_stack([new_nodes, new_nodes])]),
            np.pad(self.cover, (0, len(new_nodes))),
            np.pad(self.values, ((0, len(new_nodes)), (0, 0))),
            self.first_code,
        )
        expanded.input_no[leaves], expanded.threshold[leaves] = input_no, threshold
        expanded.children[leaves] = new_nodes.reshape(-1, 2)
        return expanded

    def on_packed_rows(self, layout: FeatureLayout, n_scaled: int) -> "Forest":
        """Convert the forest to accept packed rows, assuming one-hot features are split between 0 and 1."""
        if not layout.category_sizes:
            return self
        category_offsets = layout.first_inputs(n_scaled)
        category = np.searchsorted(category_offsets, self.input_no, "right") - 1
        return replace(
            self,
            input_no=np.where(category < 0, self.input_no, n_scaled + category),
            threshold=np.where(
                category < 0, self.threshold, self.input_no - category_offsets[category]
            ),
            first_code=n_scaled,
        )

    def to_nodes(self, spark: SparkSession) -> DataFrame:
        """Export the forest as a node table that :meth:`from_nodes` can read."""
        tree_id = np.zeros(len(self.input_no), np.int64)
        frontier = self.roots
        tree_id[frontier] = np.arange(len(frontier))
        while len(frontier := frontier[self.input_no[frontier] >= 0]):
            tree_id[self.children[frontier]] = tree_id[frontier, None]
            frontier = self.children[frontier].ravel()
        order = np.argsort(tree_id, kind="stable")
        tree_offsets = np.searchsorted(
            tree_id[order], np.arange(len(self.roots) + 1)
        ).astype(np.int32)
        node_no = (np.argsort(order) - tree_offsets[tree_id]).astype(np.int32)
        is_leaf = self.input_no < 0
        left_no, right_no = np.where(is_leaf, -1, node_no[self.children.T])
        value_offsets = np.append(0, is_leaf.cumsum() * self.values.shape[1]).astype(
            np.int32
        )
        nodes = pa.record_batch(
            {
                "tree_id": tree_id,
                "node_no": node_no,
                "input_no": self.input_no.astype(np.int32),
                "threshold": self.threshold,
                "left_no": left_no,
                "right_no": right_no,
                "cover": self.cover,
                "class_shares": pa.ListArray.from_arrays(
                    value_offsets, self.values[is_leaf].ravel()
                ),
            }
        )
        # Broadcast the nodes: a local relation would hold them all as objects in each version of the query plan.
        broadcast_nodes = spark.sparkContext.broadcast(nodes.take(order))

        def emit_tree_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = (tree for batch in batches for tree in batch["id"].to_pylist())
            return (
                broadcast_nodes.value.take(np.arange(*tree_offsets[tree : tree + 2]))
                for tree in trees
            )

        return spark.range(len(self.roots)).mapInArrow(
            emit_tree_nodes, from_arrow_schema(nodes.schema)
        )

    def used_inputs(self) -> set[int]:
        """Return the indices of the features that can affect the output."""
        return set(self.input_no[self.input_no >= 0].tolist())

    @cached_property
    def crown(self) -> TopLevelSplits:
        """The top levels of the trees, prepared for vectorized bitset traversal."""
        nodes, end_nodes, levels = self.roots[:, None], self.roots[:, None], []
        while len(levels) < TOP_TREE_LEVELS and self.input_no[nodes].max() >= 0:
            levels.append(nodes)
            nodes = np.hstack([self.children[nodes, 0], self.children[nodes, 1]])
            end_nodes = self.children[end_nodes].reshape(len(end_nodes), -1)
        nodes = np.hstack([nodes[:, :0], *levels])
        thresholds, threshold_no = np.unique(
            self.threshold[nodes.ravel()], return_inverse=True
        )
        split_keys = (
            self.input_no[nodes.ravel()].astype(np.int64) * len(thresholds)
            + threshold_no
        )
        _, first_indices, split_no = np.unique(
            split_keys, return_index=True, return_inverse=True
        )
        split_no, split_nodes = (
            split_no.reshape(nodes.shape),
            nodes.ravel()[first_indices],
        )
        is_code = self.input_no[split_nodes] >= (
            np.inf if self.first_code is None else self.first_code
        )
        levels = [
            split_no[:, 2**depth - 1 : 2 ** (depth + 1) - 1]
            for depth in range(len(levels))
        ]
        return TopLevelSplits(
            self.input_no[split_nodes],
            self.threshold[split_nodes],
            is_code,
            levels,
            end_nodes,
        )

    def descend(
        self, tree: int, inputs: np.ndarray, split_masks: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the leaf that each of ``rows`` reaches in one tree, given the masks from ``crown.sides(inputs)``."""
        end_nodes = self.crown.ends[tree]
        node = end_nodes.take(self.crown.ways(tree, split_masks)[rows].astype(np.intp))
        if self.input_no[end_nodes].max() < 0:
            return node
        flat_inputs = inputs.ravel()
        row_offsets = rows * inputs.shape[1]
        children = self.children.ravel()
        while (feature := self.input_no.take(node)).max(initial=-1) >= 0:
            value = flat_inputs[row_offsets + feature]
            threshold = self.threshold.take(node)
            go_right = value > threshold
            if self.first_code is not None:
                go_right ^= (feature >= self.first_code) & (value >= threshold)
            node = children.take(2 * node + go_right)
        return node

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf values averaged over all trees, for each row of the input matrix."""
        rows = np.arange(len(inputs))
        total = np.zeros((len(inputs), self.values.shape[1]))
        split_masks = self.crown.sides(inputs)
        for tree in range(len(self.roots)):
            total += self.values.take(
                self.descend(tree, inputs, split_masks, rows), axis=0
            )
        return total / len(self.roots)


@dataclass(frozen=True, eq=False)
class Network:
    """A dense network with ReLU or sigmoid hidden activations and a softmax output. A linear model has one layer."""

    weights: tuple[np.ndarray, ...]
    biases: tuple[np.ndarray, ...]
    sigmoid: bool = False

    @classmethod
    def from_units(cls, units: DataFrame) -> "Network":
        """Build a network from a unit table, whose rows may be in any order."""
        unit_params = units.select("layer_no", "unit_no", "bias", "weights")
        rows = sorted(collect_at_most(unit_params, MAX_UNITS, "units in the network"))
        if not rows:
            raise ValueError("A network must have at least one unit.")
        layers = [
            [row for row in rows if row.layer_no == layer_no]
            for layer_no in range(rows[-1].layer_no + 1)
        ]
        return cls(
            tuple(
                np.column_stack([unit.weights for unit in layer]) for layer in layers
            ),
            tuple(np.array([unit.bias for unit in layer]) for layer in layers),
        )

    def used_inputs(self) -> set[int]:
        """Return the indices of the features that can affect the output."""
        return set(np.flatnonzero(self.weights[0].any(axis=1)).tolist())

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Run a forward pass and return the softmax of the output logits."""
        values = inputs.T
        for layer_no, (weights, bias) in enumerate(zip(self.weights, self.biases)):
            if layer_no:
                values = (
                    0.5 + 0.5 * np.tanh(values / 2)
                    if self.sigmoid
                    else np.maximum(values, 0, out=values)
                )
            values = weights.T @ values
            values += bias[:, None]
        exp_logits = np.exp(values - values.max(axis=0))
        return (exp_logits / exp_logits.sum(axis=0)).T


@dataclass(frozen=True, eq=False)
class BlackBoxModel:
    """A wrapper for any function that maps a matrix of ``width`` features to class probabilities."""

    probabilities: Callable[[np.ndarray], np.ndarray]
    width: int

    def used_inputs(self) -> set[int]:
        """Return the indices of the features that can affect the output."""
        return set(range(self.width))
