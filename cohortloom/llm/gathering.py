"""Aggregation and sampling helpers that reduce a full table to bounded-size model inputs."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cohortloom.llm.batches import Batches


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sum_partition_vectors(
    df: DataFrame, compute_vector: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Compute one vector per partition and sum the vectors element-wise in a shuffle."""

    def emit_nonzero_entries(batches: Batches) -> Batches:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"slot": indices, "value": vector[indices].astype(np.float64)}
        )

    sums = (
        df.mapInArrow(emit_nonzero_entries, "slot long, value double")
        .groupBy("slot")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(length)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def is_sampled(sample_size: int, n_rows: int, key_col: str) -> Column:
    """Return a predicate that samples about ``sample_size`` of ``n_rows`` rows by key hash, without a shuffle."""
    n_buckets = 1 << 48
    return pmod(xxhash64(key_col), lit(n_buckets)) < n_buckets * min(
        1, sample_size / max(n_rows, 1)
    )
