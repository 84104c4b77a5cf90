import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortloom.llm.byte_pairs import TextEncoder
from cohortloom.llm.jobs import BYTE_TOKENIZER, packed_pieces
from cohortloom.llm.packing import (
    HarmonicPacking,
    Piece,
    assemble_sequences,
    pack_documents,
)
from cohortloom.llm.vocabularies import resolve_tokenizer_file
from cohortloom.sources.tables import read_table

FRAGMENTS = [" ", " ", "\n", "\t", "\xa0", "\u3000", "\x1c"]
FRAGMENTS += ["the", "'s", "'", "12", "é", "你", "😀", "<|endoftext|>", "."]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_file(BYTE_TOKENIZER)))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return TextEncoder(resolve_tokenizer_file(request.param).read_text("utf-8"))


def documents(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, size, 0, size, np.arange(size, dtype="<u4").tobytes())
        for doc_id, size in enumerate(lengths)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_size_class_j_packs_j_documents_per_sequence():
    packer = HarmonicPacking(capacity=60, classes=4, max_waste=30)
    sequences = packer.sequences(documents([25, 18, 40, 30, 20, 16, 130]))
    assert [[piece.length for piece in sequence] for sequence in sequences] == [
        [40],
        [25, 30],
        [18, 20, 16],
        [60],
        [60],
        [10],
    ]


@given(
    st.lists(st.integers(1, 200), max_size=40), st.integers(1, 70), st.integers(0, 32)
)
def test_every_token_is_packed_exactly_once(lengths, n_classes, max_waste):
    sequences = list(
        HarmonicPacking(64, n_classes, max_waste).sequences(documents(lengths))
    )
    assert all(
        0 < sum(piece.length for piece in sequence) <= 64 for sequence in sequences
    )
    pieces = sorted(piece for sequence in sequences for piece in sequence)
    assert b"".join(piece.ids for piece in pieces) == b"".join(
        document.ids for document in documents(lengths)
    )
    assert all(np.frombuffer(piece.ids, "<u4")[0] == piece.start for piece in pieces)


def test_handles_edge_case_rows(make_docs, odd_rows, library):
    pieces_df = pack_documents(
        make_docs(odd_rows), resolve_tokenizer_file(BYTE_TOKENIZER), end_id=1
    )
    rows = pieces_df.collect()
    actual = [
        (row.doc_id, indexed_token)
        for row in rows
        for indexed_token in enumerate(np.frombuffer(row.ids, "<u4"), row.start)
    ]
    encoded_docs = [
        (doc_id, [*library.encode(text or "").ids, 1]) for doc_id, text in odd_rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=7).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in rows
    )
    for _, n_tokens, ids in sequences.values():
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * (
            2048 - n_tokens
        ) * (n_tokens.bit_count() > 1)


def test_report_covers_all_tokens_with_low_padding(spark, small, library):
    texts = read_table(spark, small, "documents").select("doc_id", "text").collect()
    token_ids_by_doc = {
        doc_id: np.array([*library.encode(text).ids, 1], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, small).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.99 * 2048 * len(sequence_lengths)
