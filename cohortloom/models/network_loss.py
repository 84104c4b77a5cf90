"""Cross-entropy loss and gradient of a sigmoid network, aggregated by Spark over cached row blocks.

The loss and weight ordering match MLlib's multilayer perceptron, whose own passes are several times slower.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortloom.functions.vectors import chunks, coalesce_batches, to_matrix
from cohortloom.models.base import Examples
from cohortloom.models.classifiers import Network
from cohortloom.operators.array_sums import sum_small_array
from cohortloom.operators.input_layout import FeatureLayout

# The loss is averaged over stacks of this many rows (MLlib's blockSize). A partition's last stack may be shorter.
_STACK_SIZE = 128

# Sized so that each chunk's arrays fit in the CPU cache.
_UNITS_PER_STEP = 30_000

# A block has many more rows than its lookup tables. Beyond _MAX_TABLES, lookups cost as much as direct computation.
_BYTES_PER_BLOCK = 8 << 20
_MAX_LOOKUP_ROWS = 256
_MAX_TABLES = 10

# Products of exponentials neither overflow nor underflow while their absolute exponents sum to less than this.
_MAX_EXPONENT = 700


class _DictionaryEncodedInputs(NamedTuple):
    """Low-cardinality inputs, stored per column group as a table of all value combinations and each row's index in it."""

    tables: list[np.ndarray]
    codes: np.ndarray


def _dictionary_encode(inputs: np.ndarray) -> _DictionaryEncodedInputs | None:
    """Dictionary-encode the inputs losslessly, or return ``None`` if their cardinality is too high."""
    column_groups, codes = [], []
    for column in inputs.T:
        values = np.unique(column)
        if (
            not column_groups
            or math.prod(map(len, column_groups[-1])) * len(values) > _MAX_LOOKUP_ROWS
        ):
            column_groups.append([])
            codes.append(0)
        if len(values) > _MAX_LOOKUP_ROWS or len(column_groups) > min(
            _MAX_TABLES, len(inputs) // _MAX_LOOKUP_ROWS
        ):
            return None
        column_groups[-1].append(values)
        codes[-1] = codes[-1] * len(values) + np.searchsorted(values, column)
    tables = []
    for group in column_groups:
        table = np.zeros((0, 1))
        for values in group:
            table = np.vstack(
                [table.repeat(len(values), axis=1), np.tile(values, table.shape[1])]
            )
        tables.append(table)
    return _DictionaryEncodedInputs(tables, np.array(codes, np.uint8))


def build_sigmoid_network(weights: np.ndarray, layers: Sequence[int]) -> Network:
    """Build a network with the given layer sizes, whose parameters are views into the flat ``weights`` vector."""
    sizes = np.array(layers)
    layer_params = np.split(weights, np.cumsum((sizes[:-1] + 1) * sizes[1:])[:-1])
    layer_params = [
        params.reshape(-1, n_units) for params, n_units in zip(layer_params, sizes[1:])
    ]
    return Network(
        tuple(params[:-1] for params in layer_params),
        tuple(params[-1] for params in layer_params),
        sigmoid=True,
    )


def pack_into_blocks(
    rows: DataFrame, layout: FeatureLayout = FeatureLayout()
) -> DataFrame:
    """Pack ``label`` and ``inputs`` into serialised blocks, with ``share`` as each row's weight within its stack."""

    def serialise_block(table: pa.Table) -> pa.RecordBatch:
        labels = table["label"].to_numpy().astype(np.int32)
        inputs = np.asarray(to_matrix(table["inputs"]), float)
        encoded = None if layout.category_sizes else _dictionary_encode(inputs)
        # Pickle only plain values: tasks receive this library's classes by value and cannot import them.
        content = pickle.dumps((labels, tuple(encoded) if encoded else inputs))
        return pa.record_batch(
            {"share": [1 / min(len(table), _STACK_SIZE)], "content": [content]}
        )

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remainder = []
        for batch in coalesce_batches(batches, _BYTES_PER_BLOCK):
            table = pa.Table.from_batches([*remainder, batch])
            if n_aligned_rows := len(table) - len(table) % _STACK_SIZE:
                yield serialise_block(table[:n_aligned_rows])
            remainder = (
                table[n_aligned_rows:].to_batches()
                if n_aligned_rows < len(table)
                else []
            )
        if remainder:
            yield serialise_block(pa.Table.from_batches(remainder))

    return rows.select("label", "inputs").mapInArrow(
        to_blocks, "share double, content binary"
    )


def _exp_neg_logits(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return ``exp(-(inputs @ weights + bias))`` with shape (rows, units)."""
    result = inputs @ weights
    np.subtract(-bias, result, out=result)
    with np.errstate(over="ignore"):
        return np.exp(result, out=result)


def _forward_first_layer(
    network: Network,
    inputs: np.ndarray | _DictionaryEncodedInputs,
    layout: FeatureLayout,
    row_chunks: list[slice],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk's dense inputs and their :func:`_exp_neg_logits`.

    For dictionary-encoded inputs, the latter is a product of precomputed per-table factors where numerically safe.
    """
    weights = network.weights[0]
    bias = network.biases[0]
    if not isinstance(inputs, _DictionaryEncodedInputs):
        for dense in (layout.dense(inputs[chunk]) for chunk in row_chunks):
            yield dense, _exp_neg_logits(dense, weights, bias)
        return
    weights_by_table = np.split(
        weights, np.cumsum([len(table) for table in inputs.tables])
    )
    table_logits = [
        table.T @ table_weights
        for table, table_weights in zip(inputs.tables, weights_by_table)
    ]
    table_logits[0] += bias
    factors = (
        [np.exp(-logits) for logits in table_logits]
        if sum(np.abs(logits).max() for logits in table_logits) < _MAX_EXPONENT
        else None
    )
    for chunk in row_chunks:
        codes = inputs.codes[:, chunk].astype(np.intp)
        dense = np.concatenate(
            [
                table.take(table_codes, axis=1)
                for table, table_codes in zip(inputs.tables, codes)
            ]
        ).T
        if factors is None:
            yield dense, _exp_neg_logits(dense, weights, bias)
            continue
        exp_neg_logits = factors[0].take(codes[0], axis=0)
        for factor, table_codes in zip(factors[1:], codes[1:]):
            exp_neg_logits *= factor.take(table_codes, axis=0)
        yield dense, exp_neg_logits


def _backpropagate(
    network: Network,
    gradient: Network,
    inputs: np.ndarray,
    exp_neg_logits: np.ndarray,
    labels: np.ndarray,
    share: float,
) -> float:
    """Accumulate the loss gradient into ``gradient`` in place and return the loss, weighting each row by ``share``."""
    activations = [inputs]
    for layer in range(len(network.weights) - 1):
        units = (
            _exp_neg_logits(
                activations[-1], network.weights[layer], network.biases[layer]
            )
            if layer
            else exp_neg_logits
        )
        units += 1
        activations.append(np.reciprocal(units, out=units))
    logits = network.weights[-1].T @ activations[-1].T + network.biases[-1][:, None]
    logits -= logits.max(axis=0)
    deltas = np.exp(logits)
    true_class_idx = (labels, np.arange(len(labels)))
    exp_sums = deltas.sum(axis=0)
    deltas *= share / exp_sums
    deltas[true_class_idx] -= share
    deltas, ones = deltas.T, np.ones(len(labels))
    for layer in reversed(range(len(activations))):
        gradient.weights[layer][:] += activations[layer].T @ deltas
        gradient.biases[layer][:] += ones @ deltas
        if layer:
            deltas = deltas @ network.weights[layer].T
            deltas *= activations[layer]
            deltas *= np.subtract(1, activations[layer], out=activations[layer])
    return share * (np.log(exp_sums) - logits[true_class_idx]).sum()


def _sum_loss_and_gradient(
    batch: pa.RecordBatch,
    weights: np.ndarray,
    layers: Sequence[int],
    layout: FeatureLayout,
) -> np.ndarray:
    """Return ``[stack count, summed loss, *gradient]`` for a batch of blocks."""
    sums = np.zeros(2 + len(weights))
    network = build_sigmoid_network(weights, layers)
    gradient = build_sigmoid_network(sums[2:], layers)
    for share, content in zip(batch["share"].to_pylist(), batch["content"]):
        labels, stored_inputs = pickle.loads(content.as_buffer())
        inputs = (
            _DictionaryEncodedInputs(*stored_inputs)
            if isinstance(stored_inputs, tuple)
            else stored_inputs
        )
        sums[0] += round(share * len(labels))
        row_chunks = chunks(len(labels), _UNITS_PER_STEP // sum(layers) + _STACK_SIZE)
        for chunk, first_layer in zip(
            row_chunks, _forward_first_layer(network, inputs, layout, row_chunks)
        ):
            sums[1] += _backpropagate(
                network, gradient, *first_layer, labels[chunk], share
            )
    return sums


def loss_and_gradient(
    blocks: Examples, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the mean loss and its gradient in one pass over examples packed by :func:`pack_into_blocks`."""
    layout = blocks.layout
    sums = sum_small_array(
        blocks.rows,
        blocks.partitions,
        lambda batch: _sum_loss_and_gradient(batch, weights, layers, layout),
    )
    if sums is None:
        raise ValueError("There are no rows to train on.")
    return sums[1] / sums[0], sums[2:] / sums[0]
