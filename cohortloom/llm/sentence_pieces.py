"""SentencePiece encoding with a cache of distinct chunks, and decoding.

A *chunk* is a run of spaces plus the following word. If no piece spans a word boundary, a text's token
ids are the concatenated ids of its chunks, so each distinct chunk in the corpus is encoded only once:

1. Each block of documents is dictionary-encoded and stored as its distinct chunks plus a code per position.
2. The chunks are hash-partitioned into shards. Each shard encodes a chunk on first use and caches the ids.
3. The ids are joined back to their blocks, without shuffling the blocks, and expanded using the codes.

Chunks and ids are shuffled as compressed lists, one per block and shard. One row per word would make the
shuffles several times larger than the corpus; this way, even a word like "the" is sent once per block.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor

from cohortloom.llm.batches import (
    Batches,
    Words,
    to_list_array,
    blocks,
    sizes_to_offsets,
    split_into_chunks,
    gather_lists,
    get_text_buffer,
)
from cohortloom.llm.buckets import MAX_BUCKETS, read_bucketed, write_bucketed
from cohortloom.llm.documents import select_id_and_text
from cohortloom.llm.gathering import get_shuffle_partitions
from cohortloom.sources.tables import Outputs

SPACE_MARKER = "▁"
BLOCK_BYTES = 16 << 20

# The shard count scales with the input, capped where a block's lists would become too short to compress.
PARTITIONS_PER_SHARD, MAX_SHARDS = 4, 4096

# A shard clears its cache once it exceeds this size, which costs time but does not affect results.
MAX_CACHE_BYTES = 512 << 20
_BYTES_PER_ENTRY = 120

_BLOCK_SCHEMA = (
    "doc_ids array<long>, bounds binary, codes binary, shard_of binary,"
    " chunks array<struct<shard: long, content: binary>>"
)
# Safe delimiters: this byte never occurs in UTF-8, and no piece has this id.
_CHUNK_END, _IDS_END = b"\xff", -1


def _load_processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def require_separable_words(processor: SentencePieceProcessor) -> None:
    """Raise ``ValueError`` if encoding chunk by chunk would differ from encoding the whole text."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
        raise ValueError("The model has pieces that reach across the start of a word.")
    probe = " A  ﬁ\tｂ \n "
    if processor.normalize(probe) != f" {probe}".replace(" ", SPACE_MARKER):
        raise ValueError(
            "The model must mark the start of a text and otherwise leave it as it is."
        )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress 32-bit integers >= -1 one byte plane at a time, since their high bytes are mostly zero."""
    planes = np.add(values, 1, dtype="<i4").view(np.uint8).reshape(-1, 4).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def _decompress_ints(content: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(content.as_buffer()), np.uint8).reshape(
        4, -1
    )
    return np.column_stack(planes).view("<i4").ravel() - 1


def _split_marked_chunks(texts: pa.Array) -> Words:
    texts = pc.replace_substring(texts, SPACE_MARKER, " ")
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = get_text_buffer(prefixed)
    is_space = data == ord(" ")
    return split_into_chunks(data, offsets, is_space[1:] & ~is_space[:-1])


def _shard_chunks(shards: int, batches: Batches) -> Batches:
    for block in blocks(batches, BLOCK_BYTES):
        words = _split_marked_chunks(block["text"])
        # Assign the smallest codes to the most frequent chunks for better compression.
        frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
        distinct = (
            words.distinct.take(frequency_order)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        shard_ids = (
            np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % shards
        )
        by_shard, offsets = distinct[
            np.argsort(shard_ids, kind="stable")
        ], sizes_to_offsets(np.bincount(shard_ids))
        chunks = [
            {
                "shard": shard,
                "content": zstandard.compress(_CHUNK_END.join(by_shard[start:stop])),
            }
            for shard, (start, stop) in enumerate(zip(offsets, offsets[1:]))
            if start < stop
        ]
        yield pa.record_batch(
            {
                "doc_ids": to_list_array([0, len(block)], block["doc_id"]),
                "bounds": [_compress_ints(words.bounds)],
                "codes": [
                    _compress_ints(
                        np.argsort(frequency_order).astype(np.int32)[words.codes]
                    )
                ],
                "shard_of": [_compress_ints(shard_ids)],
                "chunks": pa.array(
                    [chunks],
                    pa.list_(pa.struct({"shard": pa.int64(), "content": pa.binary()})),
                ),
            }
        )


def _encode_chunks(model: bytes, table_bytes: int, batches: Batches) -> Batches:
    processor = _load_processor(model)
    # The model re-adds a chunk's leading space marker, unless the rest of the chunk is empty.
    space_marker_ids = processor.encode("a ")[-1:]
    for shard, shard_rows in groupby(
        (row for batch in batches for row in zip(*batch.columns)), lambda row: row[1]
    ):
        cache: dict[bytes, bytes] = {}
        cache_bytes = 0
        for block, _, content in shard_rows:
            if cache_bytes > table_bytes:
                cache, cache_bytes = {}, 0
            chunks = zstandard.decompress(content.as_buffer()).split(_CHUNK_END)
            if uncached := [chunk for chunk in chunks if chunk not in cache]:
                encoded = processor.encode(
                    [chunk[1:].decode() for chunk in uncached], num_threads=1
                )
                for chunk, ids in zip(uncached, encoded):
                    cache[chunk] = np.array(
                        [*(ids or space_marker_ids), _IDS_END], np.int32
                    ).tobytes()
                    cache_bytes += len(chunk) + 4 * len(ids) + _BYTES_PER_ENTRY
            flat_ids = np.frombuffer(
                b"".join([cache[chunk] for chunk in chunks]), np.int32
            )
            yield pa.record_batch(
                {
                    "block": [block],
                    "shard": [shard],
                    "content": [_compress_ints(flat_ids)],
                }
            )


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    rows = (
        row.values.drop_null().to_numpy().tolist() if row.is_valid else []
        for row in ids
    )
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def _reassemble_documents(
    block: pa.Table, encoded_chunks: pa.Table, decoding_model: bytes | None
) -> pa.Table:
    offsets, codes, shard_ids = (
        _decompress_ints(block[name][0]) for name in ("bounds", "codes", "shard_of")
    )
    flat_ids = np.concatenate(
        [
            np.int32([_IDS_END]),
            *map(_decompress_ints, encoded_chunks.sort_by("shard")["content"]),
        ]
    )
    is_end = flat_ids == _IDS_END
    ids_by_shard = to_list_array(
        np.flatnonzero(is_end) - np.arange(len(shard_ids) + 1), flat_ids[~is_end]
    )
    ids = gather_lists(
        ids_by_shard.take(np.argsort(np.argsort(shard_ids, kind="stable"))),
        codes,
        offsets,
    )
    decoded = (
        {"decoded": _decode_ids(_load_processor(decoding_model), ids)}
        if decoding_model
        else {}
    )
    return pa.table({"doc_id": block["doc_ids"][0].values, "ids": ids, **decoded})


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    decode: bool = False,
    shards: int | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row, exactly as the model encodes the text, without BOS or EOS ids.

    If ``decode`` is set, a ``decoded`` column holds the text decoded from the ids. A task caches the
    distinct chunks of one shard at a time. ``shards`` defaults to the number of shuffle partitions, or
    more for large inputs.

    Null and empty texts produce no ids, and long texts are not truncated. Rows with null ids and
    duplicate rows are preserved. Empty input gives empty output.
    """
    model = Path(model_file).read_bytes()
    require_separable_words(_load_processor(model))
    docs, path = select_id_and_text(docs), Outputs(docs.sparkSession).path("blocks")
    n_partitions = docs.rdd.getNumPartitions()
    shards = shards or max(
        get_shuffle_partitions(docs),
        min(n_partitions // PARTITIONS_PER_SHARD, MAX_SHARDS),
    )
    n_buckets = min(max(get_shuffle_partitions(docs), n_partitions), MAX_BUCKETS)
    # Materialize once, so that chunks and positions refer to the same blocks even if a task is retried.
    sharded_blocks = docs.mapInArrow(partial(_shard_chunks, shards), _BLOCK_SCHEMA)
    write_bucketed(
        sharded_blocks.withColumn("block", monotonically_increasing_id()),
        path,
        "block",
        n_buckets,
    )
    stored_blocks = read_bucketed(
        docs.sparkSession, path, f"{_BLOCK_SCHEMA}, block long", "block", n_buckets
    )
    encoded_chunks = (
        stored_blocks.select("block", inline("chunks"))
        .repartitionById(shards, col("shard").cast("int"))
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_encode_chunks, model, MAX_CACHE_BYTES),
            "block long, shard long, content binary",
        )
    )
    decoding_model = model if decode else None
    return (
        stored_blocks.drop("chunks")
        .groupBy("block")
        .cogroup(encoded_chunks.groupBy("block"))
        .applyInArrow(
            lambda block, encoded: _reassemble_documents(
                block, encoded, decoding_model
            ),
            "doc_id long, ids array<int>" + ", decoded string" * decode,
        )
    )


def decode_pieces(ids: Column | str, model_file: str | Path) -> Column:
    """Decode an array of token ids to text. Null arrays are treated as empty, and null ids are skipped."""
    model = Path(model_file).read_bytes()

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _load_processor(model)
        return (_decode_ids(processor, batch) for batch in batches)

    return decoded(ids)
