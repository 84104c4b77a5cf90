"""Packed feature vectors, whose size is independent of categorical cardinality.

A packed row holds the scaled features followed by one *code* per categorical column: the index of its
value, or -1 for a value not seen in training. It represents the equivalent dense, one-hot encoded row.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cohortloom.functions.vectors import chunks

UNSEEN_CODE = -1

# Maximum one-hot buckets per categorical column in a folded row. Each adds to the cost of screening every row pair.
FOLDED_VALUES = 8


def _one_hot_squared_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the squared distance between the one-hot encodings of two codes."""
    return (left != right) * (
        (left != UNSEEN_CODE).astype(np.int8) + (right != UNSEEN_CODE)
    )


class FeatureLayout(NamedTuple):
    """The cardinality of each categorical column. If there are none, packed and dense rows are identical."""

    category_sizes: tuple[int, ...] = ()

    def split(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split packed rows into scaled features and categorical codes."""
        n_scaled = packed.shape[-1] - len(self.category_sizes)
        return packed[..., :n_scaled], packed[..., n_scaled:].astype(np.intp)

    def first_inputs(self, n_scaled: int) -> np.ndarray:
        """Return the start offset of each categorical column in a dense row, followed by the row length."""
        return np.cumsum([n_scaled, *self.category_sizes])

    def dense(self, packed: np.ndarray) -> np.ndarray:
        """Expand packed rows to dense form. Only suitable for few rows or low cardinality."""
        if not self.category_sizes:
            return packed
        scaled, codes = self.split(packed)
        offsets, (row_idx, col_idx) = self.first_inputs(scaled.shape[1]), np.nonzero(
            codes != UNSEEN_CODE
        )
        dense = np.pad(scaled, ((0, 0), (0, sum(self.category_sizes))))
        dense[row_idx, offsets[col_idx] + codes[row_idx, col_idx]] = 1
        return dense

    def folded(self, packed: np.ndarray) -> np.ndarray:
        """Return bounded-width dense rows by bucketing codes. Their distances are lower bounds on the exact ones."""
        scaled, codes = self.split(packed)
        folded_layout = FeatureLayout(
            tuple(min(size, FOLDED_VALUES) for size in self.category_sizes)
        )
        return folded_layout.dense(
            np.hstack(
                [
                    scaled,
                    np.where(codes == UNSEEN_CODE, UNSEEN_CODE, codes % FOLDED_VALUES),
                ]
            )
        )

    def paired_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact squared distance between the dense forms of corresponding packed rows."""
        (left, left_codes), (right, right_codes) = self.split(left), self.split(right)
        return np.square(left - right).sum(axis=-1) + _one_hot_squared_distance(
            left_codes, right_codes
        ).sum(axis=-1)

    def all_distances(
        self, left: np.ndarray, right: np.ndarray, batch_size: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield pairwise squared distances between the dense forms, up to rounding error, for each slice of ``left``."""
        (left, left_codes), (right, right_codes) = self.split(left), self.split(right)
        distance_tables = []
        dtype = np.min_scalar_type(2 * len(self.category_sizes))
        for left_col, right_col in zip(left_codes.T, right_codes.T):
            unique_codes, inverse = np.unique(left_col, return_inverse=True)
            distance_tables.append(
                (
                    _one_hot_squared_distance(unique_codes[:, None], right_col).astype(
                        dtype
                    ),
                    inverse,
                )
            )
        # |l - r|^2 = (l, |l|^2, 1) . (-2r, 1, |r|^2)
        left = np.column_stack(
            [left, np.einsum("ij,ij->i", left, left), np.ones(len(left))]
        )
        right = np.vstack(
            [-2 * right.T, np.ones(len(right)), np.einsum("ij,ij->i", right, right)]
        )
        for batch_slice in chunks(len(left), batch_size):
            sq_dists = left[batch_slice] @ right
            sq_dists[sq_dists < 0] = 0
            sq_dists += sum(
                table.take(inverse[batch_slice], axis=0)
                for table, inverse in distance_tables
            )
            yield batch_slice, sq_dists
