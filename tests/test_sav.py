"""Tests for reading SPSS .sav survey files, using synthetic files built byte by byte."""

import io
import struct
import sys
import zlib

import pyarrow as pa
import pytest
from cohortloom.plans.ingest import survey_binary_code_book, survey_binary_ingest
from cohortloom.sources import sav_format
from tests.support import create_data_dir_with_overrides

SYSTEM_MISSING = -sys.float_info.max
LONG_STRING = "é" * 140
CASES = [(2.0, "F32.1", ""), (None, "  M797 more", LONG_STRING), (1.25, "", "short")]


def encode_case_slots(case, byte_order):
    sex, diagnosis_code, note = case
    note = note.encode().ljust(303)
    data = struct.pack(byte_order + "d", SYSTEM_MISSING if sex is None else sex)
    data += diagnosis_code.encode().ljust(16) + note[:255] + b" " + note[255:]
    return [data[start : start + 8] for start in range(0, len(data), 8)]


def compress_bytecode(slots, byte_order):
    opcodes = {
        struct.pack(byte_order + "d", 2): 102,
        b" " * 8: 254,
        struct.pack(byte_order + "d", SYSTEM_MISSING): 255,
    }
    data = b""
    for start in range(0, len(slots), 8):
        group = slots[start : start + 8]
        data += bytes(opcodes.get(slot, 253) for slot in group).ljust(8, b"\0")
        data += b"".join(slot for slot in group if slot not in opcodes)
    return data + bytes([252]).ljust(8, b"\0")


def build_sav_file(
    cases, compression, byte_order="<", note_long_name=b"Remark", missing=99
):
    def pack(fmt, *values):
        return struct.pack(byte_order + fmt, *values)

    def pack_string_variable(name, width):
        continuation_records = pack("6i8s", 2, -1, 0, 0, 0, 0, b"") * ((width - 1) // 8)
        return pack("6i8s", 2, width, 0, 0, 0, 0, name.ljust(8)) + continuation_records

    def pack_extension_record(subtype, data):
        return pack("4i", 7, subtype, 1, len(data)) + data

    header = b"".join(
        [
            pack(
                "4s60s5id84s",
                b"$FL2",
                b"test",
                2,
                41,
                compression,
                0,
                len(cases),
                100,
                b"",
            ),
            pack("6i8s", 2, 0, 1, -3, 0, 0, b"SEX     ")
            + pack("i", 5)
            + b"title   "
            + pack("3d", -9, -7, missing),
            pack_string_variable(b"DIAG1", 12),
            pack_string_variable(b"NOTE", 255) + pack_string_variable(b"NOTE0", 48),
            pack("2id", 3, 1, 2) + b"\x08A female       " + pack("3i", 4, 1, 1),
            pack("2i", 6, 1) + b"a line of documentation".ljust(80),
            pack_extension_record(13, b"SEX=Sex\tNOTE=" + note_long_name),
            pack_extension_record(14, b"NOTE=00300\0\t"),
            pack_extension_record(20, b"UTF-8"),
            pack("2i", 999, 0),
        ]
    )
    slots = [slot for case in cases for slot in encode_case_slots(case, byte_order)]
    if compression == sav_format.PLAIN:
        return header + b"".join(slots)
    data = compress_bytecode(slots, byte_order)
    if compression == sav_format.BYTE_CODES:
        return header + data
    blocks, trailer = b"", b""
    for chunk in (data[:20], data[20:]):
        block = zlib.compress(chunk)
        trailer += pack(
            "2q2i", 0, len(header) + 24 + len(blocks), len(chunk), len(block)
        )
        blocks += block
    trailer = pack("2q2i", -100, 0, 0x3FF000, 2) + trailer
    return (
        header
        + pack("3q", len(header), len(header) + 24 + len(blocks), len(trailer))
        + blocks
        + trailer
    )


def decoded(content):
    file = io.BytesIO(content)
    dictionary, _ = sav_format.validate_file(file)
    batches = sav_format.read_cases(
        file, dictionary, dictionary.data_start, len(content)
    )
    return dictionary, [
        case for arrays in batches for case in zip(*(a.to_pylist() for a in arrays))
    ]


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize(
    "compression", [sav_format.PLAIN, sav_format.BYTE_CODES, sav_format.ZLIB]
)
@pytest.mark.parametrize("chunk_bytes", [13, 1 << 20])
def test_decodes_same_cases_for_every_compression_and_byte_order(
    monkeypatch, order, compression, chunk_bytes
):
    monkeypatch.setattr(sav_format, "_CHUNK_BYTES", chunk_bytes)
    dictionary, cases = decoded(build_sav_file(CASES, compression, order))
    assert [(v.name, v.width, v.labels) for v in dictionary.variables] == [
        ("Sex", 0, {2.0: "A female"}),
        ("DIAG1", 12, {}),
        ("Remark", 300, {}),
    ]
    assert cases == CASES


@pytest.mark.parametrize("compression", [sav_format.PLAIN, sav_format.BYTE_CODES])
@pytest.mark.parametrize("lost", [3, 40])
def test_truncated_file_is_rejected(compression, lost):
    with pytest.raises(ValueError, match="cut off"):
        decoded(build_sav_file(CASES, compression)[:-lost])


def test_ingest_applies_per_file_missing_values_and_rejects_corrupt_files(
    spark, tiny, tmp_path
):
    cases = [(code, "", "") for code in (2.0, -9.0, -7.5, -6.0, 99.0)]
    compressed = build_sav_file(cases, sav_format.ZLIB)
    contents = [
        build_sav_file(cases, sav_format.PLAIN),
        build_sav_file(cases, sav_format.BYTE_CODES, ">", missing=2),
        build_sav_file([], sav_format.PLAIN),
        # Deliberately corrupt: a missing case, a truncated trailer, a modified block, and null content.
        build_sav_file(cases, sav_format.PLAIN)[: -41 * 8],
        compressed[:-24],
        compressed[:-80] + b"\xff\xff" + compressed[-78:],
        None,
        compressed,
    ]
    table = pa.table(
        {
            "file_id": range(8),
            "file_path": ["a.sav"] * 7 + ["a.SAV"],
            "content": contents,
        }
    )
    data_dir = create_data_dir_with_overrides(
        tiny, tmp_path / "in", survey_binaries=table
    )
    out_dir = tmp_path / "out"
    visits_df = survey_binary_ingest(spark, data_dir, str(out_dir)).select(
        "file_id", "case_no", "sex"
    )
    assert sorted(visits_df.collect()) == [
        *(
            (0, case_no, sex)
            for case_no, sex in enumerate([2.0, None, None, -6.0, None], 1)
        ),
        *(
            (1, case_no, sex)
            for case_no, sex in enumerate([None, None, None, -6.0, 99.0], 1)
        ),
    ]
    assert sorted(
        row.file_id
        for row in spark.read.parquet(str(out_dir / "rejected_files")).collect()
    ) == [3, 4, 5, 6]
    assert sorted(survey_binary_code_book(spark, data_dir).collect()) == [
        (file_id, "sex", 1, 2.0, None, "A female", "title", file_id == 1)
        for file_id in range(3)
    ]
