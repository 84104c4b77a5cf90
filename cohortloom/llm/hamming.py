"""Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign each a threshold of at least -1. If the thresholds sum to
d - m + 1, any two fingerprints within distance d are within the threshold in at least one partition.
Thresholds are chosen per fingerprint, so each can skip the partitions where it has many candidates.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, posexplode, when

from cohortloom.functions.vectors import chunks
from cohortloom.llm.batches import Batches
from cohortloom.llm.gathering import sum_partition_vectors

FINGERPRINT_BITS = 64

# Shuffling one key costs about as much as verifying this many candidates.
KEY_COST = 8

# Track exact sizes for up to this many of the largest buckets; the rest are assumed to be of average size.
MAX_TRACKED_BUCKETS = 200_000

KEYS_PER_BATCH = 1 << 19

# Sentinel partition id under which hot fingerprints are joined on midpoint keys (see _SearchPlan).
_MIDPOINT_PARTITION = -1
_ENTRY_SCHEMA = "part int, key long, fingerprint long"


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _to_bitmasks(bit_sets: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_ball(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``radius`` of the given bits."""
    return _to_bitmasks(
        [
            flipped_bits
            for size in range(radius + 1)
            for flipped_bits in combinations(bits, size)
        ]
    )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, size) for size in range(radius + 1))


def group_correlated_bits(
    correlation: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Build equal-width bit partitions one at a time, greedily adding the most correlated unassigned bit."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned_bits = list(range(FINGERPRINT_BITS))
    partitions = []
    for n_remaining in range(n_partitions, 0, -1):
        partition_bits: list[int] = []
        for _ in range(len(unassigned_bits) // n_remaining):
            affinity = abs_correlation[
                np.ix_(unassigned_bits, partition_bits or unassigned_bits)
            ].sum(axis=1)
            partition_bits.append(unassigned_bits.pop(int(affinity.argmax())))
        partitions.append(sorted(partition_bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost thresholds ``[partition, fingerprint]`` and their costs by dynamic programming.

    ``costs[partition, threshold + 1, fingerprint]`` covers the thresholds from -1 to the distance d.
    Counting from -1, a valid allocation distributes a budget of exactly d + 1 units across the partitions.
    """
    n_parts, n_options, n_rows = costs.shape
    min_costs = np.full((n_options, n_rows), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for part in range(n_parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(n_options)
        ]
        choices[part] = [option.argmin(axis=0) for option in options]
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = np.zeros((n_parts, n_rows), np.int64)
    remaining_budget = np.full(n_rows, n_options - 1)
    for part in reversed(range(n_parts)):
        units = choices[part, remaining_budget, np.arange(n_rows)]
        thresholds[part], remaining_budget = units - 1, remaining_budget - units
    return thresholds, min_costs[-1]


class _BitPartition(NamedTuple):
    bits: list[int]
    full_keys: np.ndarray
    full_sizes: np.ndarray
    usual_size: float

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & _to_bitmasks([self.bits])[0]

    def estimated_sizes(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.full_keys):
            return np.full(keys.shape, self.usual_size)
        indices = np.searchsorted(self.full_keys, keys).clip(
            max=len(self.full_keys) - 1
        )
        return np.where(
            self.full_keys[indices] == keys, self.full_sizes[indices], self.usual_size
        )


def _generate_entries(
    part: int, keys: np.ndarray, flip_masks: np.ndarray, fingerprints: np.ndarray
) -> Batches:
    for chunk in chunks(len(keys), max(1, KEYS_PER_BATCH // len(flip_masks))):
        flipped_keys = (keys[chunk, None] ^ flip_masks).ravel()
        yield pa.record_batch(
            {
                "part": np.full(len(flipped_keys), part, np.int32),
                "key": flipped_keys,
                "fingerprint": np.repeat(fingerprints[chunk], len(flip_masks)),
            }
        )


class _SearchPlan(NamedTuple):
    """Determines the join keys that each fingerprint is indexed under and the keys that it probes.

    A fingerprint is *hot* if even its optimal thresholds yield too many candidates, as in a large cluster
    of near-duplicates. Hot fingerprints probe no bit partition. They remain indexed there for others to
    find, and two hot fingerprints are joined on a midpoint key halfway between them. As a result, the
    largest buckets are never probed or shuffled.
    """

    partitions: list[_BitPartition]
    distance: int

    @property
    def cost_limit(self) -> int:
        return KEY_COST * (
            _hamming_ball_size(FINGERPRINT_BITS, self.distance // 2)
            + _hamming_ball_size(FINGERPRINT_BITS, (self.distance + 1) // 2)
        )

    def plan(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        costs = np.zeros((len(self.partitions), self.distance + 2, len(fingerprints)))
        for part, partition in enumerate(self.partitions):
            keys = partition.keys(fingerprints)
            for threshold in range(self.distance + 1):
                probe_cost = costs[part, threshold + 1] = KEY_COST * _hamming_ball_size(
                    len(partition.bits), threshold
                )
                for flip_mask in (
                    _hamming_ball(partition.bits, threshold)
                    if probe_cost <= self.cost_limit
                    else ()
                ):
                    costs[part, threshold + 1] += partition.estimated_sizes(
                        keys ^ flip_mask
                    )
        thresholds, cost = allocate_thresholds(costs)
        return thresholds, cost > self.cost_limit

    def _midpoints(self, hot_fingerprints: np.ndarray, radius: int) -> Batches:
        if len(hot_fingerprints):
            yield from _generate_entries(
                _MIDPOINT_PARTITION,
                hot_fingerprints,
                _hamming_ball(range(FINGERPRINT_BITS), radius),
                hot_fingerprints,
            )

    def postings(self, batches: Batches) -> Batches:
        for fingerprints in _iter_fingerprints(batches):
            for part, partition in enumerate(self.partitions):
                keys = partition.keys(fingerprints)
                should_index = partition.estimated_sizes(keys) <= self.cost_limit
                yield from _generate_entries(
                    part,
                    keys[should_index],
                    _hamming_ball([], 0),
                    fingerprints[should_index],
                )
            yield from self._midpoints(
                fingerprints[self.plan(fingerprints)[1]], self.distance // 2
            )

    def probes(self, batches: Batches) -> Batches:
        for fingerprints in _iter_fingerprints(batches):
            thresholds, is_hot = self.plan(fingerprints)
            for part, partition in enumerate(self.partitions):
                for threshold in set(thresholds[part, ~is_hot].tolist()) - {-1}:
                    selected = fingerprints[~is_hot & (thresholds[part] == threshold)]
                    yield from _generate_entries(
                        part,
                        partition.keys(selected),
                        _hamming_ball(partition.bits, threshold),
                        selected,
                    )
            yield from self._midpoints(fingerprints[is_hot], (self.distance + 1) // 2)


def _iter_fingerprints(batches: Batches) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _bit_correlation(fingerprints_df: DataFrame) -> tuple[np.ndarray, int]:
    def compute_gram_matrix(batches: Batches) -> np.ndarray:
        total = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for values in _iter_fingerprints(batches):
            bits = np.column_stack([unpack_bits(values), np.ones(len(values))])
            total += bits.T @ bits
        return total.ravel()

    sums = sum_partition_vectors(
        fingerprints_df, compute_gram_matrix, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1)
    moments = sums / max(sums[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    covariance = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev), int(
        sums[FINGERPRINT_BITS, FINGERPRINT_BITS]
    )


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the cheapest partition count for uniform bits. Larger inputs get fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        key_counts = np.array(
            [
                _hamming_ball_size(width, threshold)
                for threshold in range(-1, distance + 1)
            ],
            float,
        )
        threshold_costs = key_counts * (KEY_COST + n_fingerprints / 2**width)
        return (
            n_partitions * KEY_COST
            + allocate_thresholds(
                np.tile(threshold_costs[:, None], (n_partitions, 1, 1))
            )[1][0]
        )

    return min(range(1, distance + 2), key=estimate_cost)


def _build_search_plan(
    fingerprints_df: DataFrame, distance: int, n_partitions: int | None
) -> _SearchPlan:
    correlation, n_rows = _bit_correlation(fingerprints_df)
    bit_groups = group_correlated_bits(
        correlation, n_partitions or choose_partition_count(n_rows, distance)
    )
    avg_bucket_sizes = [n_rows / 2 ** len(bits) for bits in bit_groups]
    keys = array(
        *(
            col("fingerprint").bitwiseAND(mask)
            for mask in _to_bitmasks(bit_groups).tolist()
        )
    )
    largest_buckets = (
        fingerprints_df.select(posexplode(keys).alias("part", "key"))
        .groupBy("part", "key")
        .count()
        .filter(col("count") > KEY_COST + 2 * max(avg_bucket_sizes))
        .orderBy(desc("count"), "part", "key")
        .limit(MAX_TRACKED_BUCKETS)
        .toArrow()
        .sort_by("key")
    )
    parts, keys, sizes = (column.to_numpy() for column in largest_buckets.columns)
    partitions = [
        _BitPartition(
            bits, keys[parts == part], sizes[parts == part], avg_bucket_sizes[part]
        )
        for part, bits in enumerate(bit_groups)
    ]
    return _SearchPlan(partitions, distance)


def find_hamming_pairs(
    fingerprints_df: DataFrame, distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return ``(fingerprint, neighbour)`` pairs that differ in at most ``distance`` bits.

    The input must be materialised and have a ``fingerprint`` column of distinct values. Any two
    fingerprints within the distance are linked, either directly or, if both are hot, through a common
    neighbour. The output may contain duplicate pairs. Bucket size estimates only affect performance:
    inaccurate estimates never cause a missed link.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    search_plan = _build_search_plan(fingerprints_df, distance, n_partitions)
    # Fingerprints that share a midpoint key are within the distance of each other, so keep one representative.
    postings_df = (
        fingerprints_df.mapInArrow(search_plan.postings, _ENTRY_SCHEMA)
        .repartition("part", "key")
        .groupBy(
            "part",
            "key",
            when(col("part") != _MIDPOINT_PARTITION, col("fingerprint")).alias("own"),
        )
        .agg(F.min("fingerprint").alias("neighbour"))
    )
    return (
        fingerprints_df.mapInArrow(search_plan.probes, _ENTRY_SCHEMA)
        .join(postings_df, ["part", "key"])
        .filter(expr("bit_count(fingerprint ^ neighbour)").between(1, distance))
        .select("fingerprint", "neighbour")
    )
