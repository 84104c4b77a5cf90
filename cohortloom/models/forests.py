"""Random forests, trained level-wise with one Spark job per level.

In each job, every task routes its rows to the active nodes of all trees and builds per-bin histograms.
The histograms are shuffled by tree group and summed. The reduce tasks select the best splits, and only
the splits are collected to the driver. Each task reads only its own partition, and all rows are used.
On large datasets, the upper levels use histogram subtraction: one child of each split is aggregated
and its sibling is derived from the parent.

MLlib runs the same algorithm row by row, which is many times slower; that matters for studies that
train ten thousand trees. Bootstrap sampling here also depends only on row ids, not on partitioning.
"""

import math
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from cohortloom.functions.literals import map_lookup
from cohortloom.functions.vectors import chunks, map_vectors, to_binary_block, to_matrix
from cohortloom.models.base import Examples, Predictor, with_probabilities
from cohortloom.models.classifiers import Forest
from cohortloom.models.thresholds import MAX_BINS, find_thresholds
from cohortloom.models.tree_levels import TREES_PER_GROUP, Level, bin_type
from cohortloom.models.tree_siblings import Siblings
from cohortloom.operators.array_sums import IterativeArrayAggregator, sum_arrays
from cohortloom.operators.balancing import get_class_counts
from cohortloom.operators.input_layout import FeatureLayout
from cohortloom.session import concurrently
from cohortloom.sources.tables import write_table

DEFAULT_MAX_DEPTH = 10

# Below roughly this many rows, shuffling a task's histograms for a deep level costs more than computing them.
MIN_ROWS_PER_TASK = 200_000

# With fewer rows, computing histograms for both children is cheaper than retaining the parent's histograms.
MIN_ROWS_FOR_HISTOGRAM_SUBTRACTION = 200_000

# Each batch builds a full set of histograms, so it must have many more rows than a tree has nodes.
_BYTES_PER_BATCH = 16 << 20


@dataclass(frozen=True)
class ForestPredictor:
    """A fitted forest whose leaves store class probabilities, or the target mean for regression."""

    forest: Forest
    classifies: bool
    layout: FeatureLayout = FeatureLayout()

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: FeatureLayout
    ) -> "ForestPredictor":
        """Load a model written by :meth:`save`."""
        nodes_df = spark.read.parquet(path)
        return cls(
            Forest.from_nodes(nodes_df),
            layout=layout,
            **nodes_df.schema["class_shares"].metadata,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest as a table with one row per node."""
        nodes_df = self.forest.to_nodes(spark)
        write_table(
            nodes_df.withMetadata("class_shares", {"classifies": self.classifies}), path
        )

    @cached_property
    def _on_packed_rows(self) -> dict[int, Forest]:
        return {}

    def _outputs(self, packed_inputs: np.ndarray) -> np.ndarray:
        n_scaled = packed_inputs.shape[1] - len(self.layout.category_sizes)
        if n_scaled not in self._on_packed_rows:
            self._on_packed_rows[n_scaled] = self.forest.on_packed_rows(
                self.layout, n_scaled
            )
        return self._on_packed_rows[n_scaled].probabilities(packed_inputs)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, for classification, ``probabilities``."""
        output = map_vectors(self._outputs, "inputs", "array<double>")
        if self.classifies:
            return with_probabilities(rows, output)
        return rows.withColumn("prediction", output[0])


@dataclass(frozen=True)
class RandomForest:
    """A random forest for classification or regression.

    Each split considers sqrt(n) of the n columns for classification and n / 3 for regression, and
    evaluates every value of a categorical column. ``depth`` is the maximum tree depth; each extra level
    can double the size of the model and the histograms. ``min_leaf_rows`` is the minimum weighted count
    of bootstrap samples in a leaf.
    """

    trees: int
    depth: int = DEFAULT_MAX_DEPTH
    min_leaf_rows: int = 1
    class_weighted: bool = False
    randomized: ClassVar[bool] = True

    def fit(self, train: Examples, seed: int) -> Predictor:
        """Compute bin edges from all rows, cache the binned features, then grow the trees level by level."""
        # Values are centred on sample medians only to preserve the numerical precision of counts and sums.
        sample = train.sample(101, seed)
        origin = 0 if train.class_count else float(np.median(sample["label"]))
        rows = train.rows.withColumn("weight", self._weight(train.rows))
        bin_edges = find_thresholds(
            rows, np.median(to_matrix(sample["inputs"])[:, : train.n_scaled], axis=0)
        )
        bin_counts = np.array(
            [*(len(edges) + 1 for edges in bin_edges), *train.layout.category_sizes]
        )
        binned_df = _bin_inputs(rows, bin_edges, origin, bin_type(bin_counts)).persist()
        try:
            # Materialise the cache at full parallelism before fewer, larger tasks read it.
            binned_df.count()
            binned_forest = self._grow(replace(train, rows=binned_df), bin_counts, seed)
        finally:
            binned_df.unpersist()
        forest = _to_dense_forest(
            replace(binned_forest, values=binned_forest.values + origin),
            bin_edges,
            train.layout,
        )
        return ForestPredictor(forest, train.class_count > 0, train.layout)

    def _weight(self, rows: DataFrame) -> Column:
        """Return each row's sample weight (at least 1): ``copies``, if present, times its class weight."""
        copies = (col("copies") if "copies" in rows.columns else lit(1)).cast("double")
        if not self.class_weighted:
            return copies
        class_counts = get_class_counts(rows, "label")
        class_weights = {
            label: max(class_counts.values()) / count
            for label, count in class_counts.items()
        }
        return copies * map_lookup(col("label"), class_weights, "int", "double")

    def _grow(self, train: Examples, bin_counts: np.ndarray, seed: int) -> Forest:
        coalesced = train.coarser(MIN_ROWS_PER_TASK)

        def grow_trees(tree_ids: range) -> Forest:
            level = Level.of_roots(
                tree_ids,
                seed,
                bin_counts,
                train.n_scaled,
                train.class_count,
                self.min_leaf_rows - 0.5,
            )
            if train.n_rows >= MIN_ROWS_FOR_HISTOGRAM_SUBTRACTION:
                level = self._upper_levels(coalesced, level)
            while level.depth < self.depth and (passes := level.passes()):
                splits_by_pass = (
                    sum_arrays(
                        coalesced.rows,
                        coalesced.partitions,
                        scan.histograms,
                        scan.best_splits,
                        _BYTES_PER_BATCH,
                    )
                    for scan in passes
                )
                level = level.grown(
                    np.vstack(
                        [splits for by_group in splits_by_pass for splits in by_group]
                    )
                )
            return level.forest

        # On small datasets, parallelising across trees uses the cores better than smaller partitions would.
        concurrency = math.ceil(train.tasks / coalesced.partitions)
        trees_per_chunk = TREES_PER_GROUP * math.ceil(
            self.trees / TREES_PER_GROUP / concurrency
        )
        tree_ranges = [
            range(self.trees)[chunk] for chunk in chunks(self.trees, trees_per_chunk)
        ]
        return Forest.joined(
            concurrently(train.rows.sparkSession, grow_trees, tree_ranges, concurrency)
        )

    def _upper_levels(self, train: Examples, root_level: Level) -> Level:
        """Grow levels by histogram subtraction, aggregating only the smaller child, for as long as it is cheaper."""
        siblings = Siblings.of_roots(root_level)
        with closing(
            IterativeArrayAggregator(train.rows, train.partitions, _BYTES_PER_BATCH)
        ) as aggregator:
            while siblings.level.depth < self.depth and siblings.pays(
                train.n_rows // train.partitions
            ):
                siblings = siblings.grown(
                    np.vstack(
                        aggregator.next_pass(siblings.histograms, siblings.best_splits)
                    )
                )
        return siblings.level


def _bin_inputs(
    rows: DataFrame, bin_edges: list[np.ndarray], origin: float, bin_dtype: type
) -> DataFrame:
    """Convert features to bin indices and pack rows into binary blocks to avoid per-row conversion on each pass."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = to_matrix(batch["inputs"])
            bins = np.column_stack(
                [
                    *map(np.searchsorted, bin_edges, inputs.T),
                    inputs[:, len(bin_edges) :],
                ]
            )
            blocks = {
                name: to_binary_block(batch[name].to_numpy())
                for name in ("hash", "label", "weight")
            }
            yield pa.record_batch(
                {**blocks, "bins": to_binary_block(bins.astype(bin_dtype))}
            )

    label = (col("label") - origin).cast("double")
    typed_df = rows.select(
        xxhash64("row_id").alias("hash"), label.alias("label"), "weight", "inputs"
    )
    return typed_df.mapInArrow(
        to_blocks, "hash binary, label binary, weight binary, bins binary"
    )


def _to_dense_forest(
    forest: Forest, bin_edges: list[np.ndarray], layout: FeatureLayout
) -> Forest:
    """Convert splits on bin indices to numeric thresholds, and splits on category codes to one-hot splits."""
    feature_idx = forest.input_no.copy()
    threshold = np.zeros(len(forest.input_no))
    is_categorical = feature_idx >= len(bin_edges)
    is_numeric = (feature_idx >= 0) & ~is_categorical
    edge_table = np.array(
        [np.pad(edges, (0, MAX_BINS - len(edges))) for edges in bin_edges]
    ).reshape(-1, MAX_BINS)
    threshold[is_numeric], threshold[is_categorical] = (
        edge_table[feature_idx[is_numeric], forest.threshold[is_numeric]],
        0.5,
    )
    feature_idx[is_categorical] = (
        layout.first_inputs(len(bin_edges))[
            feature_idx[is_categorical] - len(bin_edges)
        ]
        + forest.threshold[is_categorical]
    )
    return replace(forest, input_no=feature_idx, threshold=threshold, first_code=None)
