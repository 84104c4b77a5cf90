"""Moving batches of equally long ``array<double>`` cells to and from NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per vector, zero-copy where possible."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_arrow_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to Arrow; the first axis becomes rows and further axes become nested lists."""
    if values.ndim == 1:
        return pa.array(values)
    n_rows, width, *inner_dims = values.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, to_arrow_array(values.reshape(n_rows * width, *inner_dims))
    )


def to_binary_block(values: np.ndarray) -> pa.Array:
    """Pack many rows into one binary value, which Spark can cache and transfer without conversion."""
    return pa.array([values.tobytes()], pa.binary())


def from_binary_blocks(blocks: pa.Array, dtype: type) -> np.ndarray:
    """Return the concatenated values of several :func:`to_binary_block` blocks as a zero-copy view."""
    _, offsets_buf, data_buf = blocks.buffers()
    offsets = np.frombuffer(
        offsets_buf, np.int64 if pa.types.is_large_binary(blocks.type) else np.int32
    )[blocks.offset :]
    return np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[len(blocks)]].view(
        dtype
    )


def chunks(length: int, chunk_size: int) -> list[slice]:
    """Split ``length`` elements into consecutive slices of at most ``chunk_size``."""
    return [slice(start, start + chunk_size) for start in range(0, length, chunk_size)]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes``, preserving row order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, buffered_bytes = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vectors: Column | str, return_type: str
) -> Column:
    """Apply a matrix function to a vector column, one Arrow batch at a time."""

    @arrow_udf(return_type)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return to_arrow_array(func(to_matrix(batch)))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses it.
    return apply_to_batch.asNondeterministic()(vectors)


def factorize_keys(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct key, and the inverse indices. Keys must be below ``n_keys``."""
    lookup = np.full(n_keys, -1)
    lookup[keys] = np.arange(len(keys))
    unique_keys = np.flatnonzero(lookup >= 0)
    unique_indices = lookup[unique_keys]
    lookup[unique_keys] = np.arange(len(unique_keys))
    return unique_indices, lookup.take(keys)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices, up to rounding error."""
    squared = left @ (-2 * right.T)
    squared += np.square(left).sum(axis=1)[:, None]
    squared += np.square(right).sum(axis=1)
    return np.maximum(squared, 0, out=squared)
