"""Tree aggregation of NumPy arrays: sum within each task, then merge the partial sums across tasks."""

import io
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, greatest

from cohortloom.functions.vectors import coalesce_batches
from cohortloom.session import core_count

# Approximate upper bound on the number of partial sums a task receives per array.
FAN_IN = 64
PARTITIONS_PER_TASK = 16

_ARRAY_PARTS_SCHEMA = "array_no int, sender int, content binary"

IndexedArrays = Iterable[tuple[int, np.ndarray]]
FinalizeFn = Callable[[int, np.ndarray], np.ndarray]
_OutputFn = Callable[[dict[int, np.ndarray]], IndexedArrays]


def _serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array's dtype and values, downcasting counts to the smallest lossless integer type."""
    values, buffer = array, io.BytesIO()
    if (
        array.dtype == np.float64
        and array.size
        and array.min() >= 0
        and (max_value := array.max()) < 2**32
    ):
        counts = array.astype(np.min_scalar_type(int(max_value)))
        values = counts if np.array_equal(counts, array) else array
    np.save(buffer, np.empty(0, array.dtype))
    np.save(buffer, values)
    return buffer.getvalue()


def _deserialize_array(content: bytes | pa.Buffer) -> np.ndarray:
    stream = io.BytesIO(content)
    dtype = np.load(stream).dtype
    return np.load(stream).astype(dtype, copy=False)


def _deserialize_batch(batch: pa.RecordBatch) -> IndexedArrays:
    for array_index, content in zip(batch["array_no"], batch["content"]):
        yield array_index.as_py(), _deserialize_array(content.as_buffer())


def _sum_within_partitions(
    rows: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], IndexedArrays],
    output_fn: _OutputFn | None,
    batch_bytes: int = 0,
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in coalesce_batches(batches, batch_bytes):
            for array_index, array in extract_fn(batch):
                totals[array_index] = (
                    totals[array_index] + array if array_index in totals else array
                )
        for array_index, total in output_fn(totals) if output_fn else totals.items():
            yield pa.record_batch(
                {
                    "array_no": np.int32([array_index]),
                    "sender": np.int32([TaskContext.get().partitionId()]),
                    "content": [_serialize_array(np.asarray(total))],
                }
            )

    return rows.mapInArrow(sum_partition, _ARRAY_PARTS_SCHEMA)


def _get_task_count(rows: DataFrame, partitions: int) -> int:
    """Return the number of tasks to coalesce the input into.

    Each task emits every array once, so fewer, larger tasks shuffle less data with the same memory per task.
    """
    return min(
        partitions,
        max(core_count(rows.sparkSession), partitions // PARTITIONS_PER_TASK),
    )


def _aggregate_arrays(
    rows: DataFrame,
    partitions: int,
    statistics: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    output_fn: _OutputFn,
    batch_bytes: int,
    state_df: DataFrame | None = None,
) -> DataFrame:
    """Tree-aggregate the arrays and apply ``output_fn`` to the totals in each final-stage task.

    Array ``~n`` from ``state_df`` is shuffled to the same task as sum ``n``.
    """
    partitions = _get_task_count(rows, partitions)
    is_final_stage = partitions == 1 and state_df is None
    rows = rows.coalesce(partitions)
    sums_df = _sum_within_partitions(
        rows,
        lambda batch: enumerate(statistics(batch)),
        output_fn if is_final_stage else None,
        batch_bytes,
    )
    while not is_final_stage:
        n_tasks = partitions
        partitions = math.ceil(partitions / FAN_IN)
        is_final_stage = partitions == 1
        sums_df = (
            sums_df.union(state_df)
            if is_final_stage and state_df is not None
            else sums_df
        )
        sum_index = greatest("array_no", bitwise_not("array_no"))
        shuffled_df = sums_df.repartition(
            n_tasks, sum_index, col("sender") % partitions
        )
        sums_df = _sum_within_partitions(
            shuffled_df, _deserialize_batch, output_fn if is_final_stage else None
        )
    return sums_df


def _collect_arrays(arrays_df: DataFrame) -> list[np.ndarray]:
    return [_deserialize_array(row.content) for row in sorted(arrays_df.collect())]


def sum_arrays(
    rows: DataFrame,
    partitions: int,
    statistics: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    finish: FinalizeFn,
    batch_bytes: int = 0,
) -> list[np.ndarray]:
    """Sum each ``statistics`` array over all batches, apply ``finish`` to each sum and collect the results.

    The input is read by at most ``partitions`` tasks. Partial sums are shuffled by array index, in as
    many stages as needed to bound each task's input. Only the finalized results reach the driver.
    Batches are first coalesced to ``batch_bytes``, which helps when the arrays are larger than a batch.
    """

    def finalize_totals(totals: dict[int, np.ndarray]) -> IndexedArrays:
        return ((index, finish(index, total)) for index, total in totals.items())

    return _collect_arrays(
        _aggregate_arrays(rows, partitions, statistics, finalize_totals, batch_bytes)
    )


class IterativeArrayAggregator:
    """Iterative :func:`sum_arrays` that caches one state array per sum on the executors between passes."""

    def __init__(self, rows: DataFrame, partitions: int, batch_bytes: int = 0):
        self.rows = rows
        self.partitions = partitions
        self.batch_bytes = batch_bytes
        self._last: DataFrame | None = None

    def next_pass(
        self,
        statistics: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
        finish: Callable[
            [int, np.ndarray, np.ndarray | None], tuple[np.ndarray, np.ndarray]
        ],
    ) -> list[np.ndarray]:
        """Run one aggregation pass and collect its results.

        ``finish`` also receives its state from the previous pass, and returns ``(result, new_state)``.
        """

        def finalize_totals(totals: dict[int, np.ndarray]) -> IndexedArrays:
            for index in [index for index in totals if index >= 0]:
                yield from zip(
                    (index, ~index),
                    finish(index, totals.pop(index), totals.pop(~index, None)),
                )

        state_df = None if self._last is None else self._last.filter("array_no < 0")
        arrays_df = _aggregate_arrays(
            self.rows,
            self.partitions,
            statistics,
            finalize_totals,
            self.batch_bytes,
            state_df,
        ).persist()
        try:
            return _collect_arrays(arrays_df.filter("array_no >= 0"))
        finally:
            self.close()
            self._last = arrays_df

    def close(self) -> None:
        """Unpersist the cached state arrays."""
        if self._last is not None:
            self._last.unpersist()
        self._last = None


def sum_small_array(
    rows: DataFrame,
    partitions: int,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray | None:
    """Sum a single model-sized array over all batches, or return None if there are no batches.

    With at most :data:`FAN_IN` tasks, partial sums are merged on the driver to avoid a shuffle.
    """
    n_tasks = _get_task_count(rows, partitions)
    if n_tasks > FAN_IN:
        partial_sums = sum_arrays(
            rows,
            partitions,
            lambda batch: [statistic_fn(batch)],
            lambda _, total: total,
        )
    else:
        partial_sums = _collect_arrays(
            _sum_within_partitions(
                rows.coalesce(n_tasks), lambda batch: [(0, statistic_fn(batch))], None
            )
        )
    return sum(partial_sums) if partial_sums else None
