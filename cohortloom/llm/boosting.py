"""Gradient-boosted trees for binary classification, small enough to ship in a task closure for scoring."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession

from cohortloom.llm.model_files import read_model_params, write_model_params

NUM_BINS = 32


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a model written by :meth:`save`."""
        params = read_model_params(spark, path)
        return cls(*(np.array(params[name]) for name in cls._fields))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_model_params(spark, path, **self._asdict())

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each feature row by summing its leaf values across trees."""
        n_leaves = self.leaves.shape[1]
        flat_features = np.ascontiguousarray(features).ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        scores = np.zeros(len(features))
        for columns, thresholds, leaves in zip(*self):
            node = np.ones(len(features), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                node = 2 * node + (
                    flat_features[row_offsets + columns[node]] > thresholds[node]
                )
            scores += leaves[node - n_leaves]
        return scores


def _grow(
    bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int, l2_reg: float
):
    """Grow one tree level-wise by Newton gain; return split columns, inclusive bin thresholds and leaf values."""
    n_columns, n_rows = bins.shape
    columns, split_bins, node = (
        np.zeros(1 << depth, np.intp),
        np.zeros(1 << depth, np.intp),
        np.zeros(n_rows, np.intp),
    )
    for n_nodes in 1 << np.arange(depth):
        histograms = np.array(
            [
                [
                    np.bincount(hist_idx, weights, n_nodes * NUM_BINS)
                    for weights in (grad, hess)
                ]
                for hist_idx in (node * NUM_BINS + column_bins for column_bins in bins)
            ]
        )
        left = (
            histograms.reshape(n_columns, 2, n_nodes, NUM_BINS)
            .transpose(1, 2, 0, 3)
            .cumsum(axis=3)
        )
        right = left[..., -1:] - left
        gains = left[0] ** 2 / (left[1] + l2_reg) + right[0] ** 2 / (right[1] + l2_reg)
        best_column, best_bin = np.divmod(
            gains.reshape(n_nodes, -1).argmax(axis=1), NUM_BINS
        )
        columns[n_nodes : 2 * n_nodes], split_bins[n_nodes : 2 * n_nodes] = (
            best_column,
            best_bin,
        )
        node = 2 * node + (bins[best_column[node], np.arange(n_rows)] > best_bin[node])
    return (
        columns,
        split_bins,
        -np.bincount(node, grad, 1 << depth)
        / (np.bincount(node, hess, 1 << depth) + l2_reg),
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 100,
    depth: int = 5,
    learning_rate: float = 0.25,
    l2_reg: float = 3.0,
) -> BoostedTrees:
    """Fit gradient-boosted trees with logistic loss on quantile-binned features.

    Each tree is trained on an importance-weighted sample that favors rows with large gradients.
    """
    quantiles = np.linspace(0, 1, NUM_BINS)[:-1]
    edges = np.array(
        [
            [*np.quantile(np.unique(column), quantiles, method="lower"), np.inf]
            for column in features.T
        ]
    )
    bins = np.array(
        [
            np.searchsorted(col_edges, column).astype(np.uint8)
            for col_edges, column in zip(edges, features.T)
        ]
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    fitted_trees = []
    for _ in range(trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        grad = probabilities - labels
        hess = probabilities * (1 - probabilities)
        sample_probs = np.minimum(1, 0.02 + 0.1 * np.abs(grad) / np.abs(grad).mean())
        sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        grad_hess = (
            grad[sample_idx] / sample_probs[sample_idx],
            hess[sample_idx] / sample_probs[sample_idx],
        )
        columns, split_bins, leaves = _grow(
            bins.take(sample_idx, axis=1), *grad_hess, depth, l2_reg
        )
        fitted_trees.append(
            (
                columns,
                edges[columns, split_bins].astype(features.dtype),
                learning_rate * leaves,
            )
        )
        log_odds += BoostedTrees(*(param[None] for param in fitted_trees[-1])).log_odds(
            features
        )
    return BoostedTrees(*map(np.array, zip(*fitted_trees)))
