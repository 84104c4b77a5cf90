"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, 1985).

A piece longer than capacity / (j + 1) and at most capacity / j belongs to size class j, and a sequence
of class j holds exactly j pieces. This needs no search or coordination between workers, so each task
packs its own partition, with one open sequence per class and no shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.llm.batches import Batches, blocks
from cohortloom.llm.byte_pairs import TextEncoder
from cohortloom.llm.documents import select_id_and_text

ID_BYTES = 4
BLOCK_BYTES = 16 << 20
SEQUENCES_PER_BATCH = 256

_PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    """A document slice of ``length`` token ids from offset ``start``, encoded as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    length: int
    ids: bytes

    def part(self, offset: int, length: int) -> "Piece":
        """Return the slice of ``length`` token ids starting at ``offset`` within this piece."""
        ids = self.ids[offset * ID_BYTES : (offset + length) * ID_BYTES]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, length, ids)


class HarmonicPacking(NamedTuple):
    """Harmonic packing strategy and its parameters.

    A piece of class j occupies capacity / j tokens of its sequence, regardless of its length. If that
    would waste more than ``max_waste`` tokens, it is split to fill a slot of the next class, and the
    remainder is packed separately. Setting ``max_waste`` to half the capacity therefore avoids these
    splits for all but the shortest documents. Short pieces, whose class exceeds ``classes``, are
    concatenated into shared sequences.
    """

    capacity: int = 2048
    classes: int = 16
    max_waste: int = 24

    def cut(self, document: Piece) -> Iterator[Piece]:
        """Split a document into full-length pieces, then pieces that nearly fill their size class's slot."""
        offset = 0
        while offset < document.length:
            length = min(document.length - offset, self.capacity)
            size_class = self.capacity // length
            if (
                size_class <= self.classes
                and self.capacity // size_class - length > self.max_waste
            ):
                length = self.capacity // (size_class + 1)
            yield document.part(offset, length)
            offset += length

    def sequences(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack a stream of documents. Bins still open at the end are flushed into shared sequences."""
        open_bins: dict[int, list[Piece]] = {}
        shared_bin: list[Piece] = []
        remaining = self.capacity

        def add_to_shared_bin(piece: Piece) -> Iterator[list[Piece]]:
            nonlocal shared_bin, remaining
            if piece.length >= remaining:
                yield [*shared_bin, piece.part(0, remaining)]
                piece, shared_bin, remaining = (
                    piece.part(remaining, piece.length - remaining),
                    [],
                    self.capacity,
                )
            if piece.length:
                shared_bin.append(piece)
                remaining -= piece.length

        for document in documents:
            for piece in self.cut(document):
                size_class = self.capacity // piece.length
                if size_class > self.classes:
                    yield from add_to_shared_bin(piece)
                    continue
                open_bins.setdefault(size_class, []).append(piece)
                if len(open_bins[size_class]) == size_class:
                    yield open_bins.pop(size_class)
        for pieces in open_bins.values():
            for piece in pieces:
                yield from add_to_shared_bin(piece)
        if shared_bin:
            yield shared_bin


def _tokenize_into_pieces(
    batches: Batches, tokenizer_json: str, end_id: int
) -> Iterator[Piece]:
    encoder = None
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for block in blocks(batches, BLOCK_BYTES):
        encoder = encoder or TextEncoder(tokenizer_json)
        encoded = encoder.encode(block["text"])
        ids = np.asarray(encoded.values, "<u4")
        offsets = encoded.offsets.to_pylist()
        for doc_id, start, stop in zip(
            block["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            length = stop - start + 1
            yield Piece(
                doc_id, length, 0, length, ids[start:stop].tobytes() + end_bytes
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    strategy: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenise and pack documents, returning one row per :class:`Piece` with its ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``, and each token belongs to exactly
    one piece. Sequence ids are unique but not consecutive, and are stable when a task is retried on the
    same rows.

    Null or empty text produces only the end id, and long text spans as many sequences as needed. Rows
    with null ids and duplicate rows are packed normally. Empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    schema = StructType.fromDDL(_PIECE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Batches) -> Batches:
        sequences = strategy.sequences(
            _tokenize_into_pieces(batches, tokenizer_json, end_id)
        )
        for sequence_batch in batched(
            enumerate(sequences, TaskContext.get().partitionId() << 32),
            SEQUENCES_PER_BATCH,
        ):
            rows = []
            for sequence_id, pieces in sequence_batch:
                offset = 0
                for piece in pieces:
                    rows.append((*piece, sequence_id, offset))
                    offset += piece.length
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    return select_id_and_text(docs).mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces from :func:`pack_documents` into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    n_tokens = col("n_tokens")
    padded_length = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, padded_length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .select("sequence_id", "n_tokens", padded.alias("ids"))
    )
