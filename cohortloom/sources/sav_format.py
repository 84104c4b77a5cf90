"""Decoder for SPSS ``.sav`` system files, based on the format description in the GNU PSPP manual.

A file consists of a dictionary followed by cases. Each case has a fixed number of 8-byte slots: one per
numeric value and as many as needed per string. Cases are either uncompressed or bytecode-compressed,
optionally with additional zlib compression.
"""

import io
import math
import re
import struct
import sys
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

SLOT_BYTES = 8
PLAIN, BYTE_CODES, ZLIB = range(3)

# Compression bytecodes: padding, end of data, uncompressed slot, eight spaces, system-missing value.
_SKIP = 0
_END = 252
_VERBATIM = 253
_BLANKS = 254
_MISSING = 255

# Dictionary record types and the supported extension record subtypes.
_VARIABLE = 2
_VALUE_LABELS = 3
_DOCUMENT = 6
_EXTENSION = 7
_LAST = 999
_MACHINE = 3
_LONG_NAMES = 13
_LONG_TEXTS = 14
_ENCODING = 20
_CODE_PAGES = {1252: "cp1252", 65001: "utf-8"}

_SYSTEM_MISSING = -sys.float_info.max
_CHUNK_BYTES = 1 << 20


class Variable(NamedTuple):
    """Column metadata, including its first slot in a case, width in bytes (0 if numeric) and labels."""

    name: str
    slot: int
    width: int
    labels: dict[float | str, str]
    title: str | None
    missing_values: list[float | str]
    missing_range: list[float]

    def declares_missing(self, values: np.ndarray | float | str) -> np.ndarray:
        """Return whether each value is a declared missing value or within the inclusive missing range."""
        is_listed = np.isin(values, self.missing_values)
        if not self.missing_range:
            return is_listed
        low, high = self.missing_range
        return is_listed | (low <= values) & (values <= high)


class Dictionary(NamedTuple):
    """File metadata needed to decode the cases, which begin at byte offset ``data_start``."""

    variables: list[Variable]
    slots: int
    compression: int
    bias: float
    byte_order: str
    encoding: str
    n_cases: int
    data_start: int


def read_dictionary(file: BinaryIO) -> Dictionary:
    """Parse the file header and dictionary records, stopping before the first case."""
    header = file.read(176)
    if len(header) < 176 or header[:4] not in (b"$FL2", b"$FL3"):
        raise ValueError("it is not a .sav file")
    byte_order = "<" if header[64] else ">"
    compression, _, n_cases, bias = struct.unpack(byte_order + "3id", header[72:92])

    def unpack(fmt: str) -> tuple:
        size = struct.calcsize(byte_order + fmt)
        if len(data := file.read(size)) < size:
            raise ValueError("its dictionary is cut off")
        return struct.unpack(byte_order + fmt, data)

    slots, labels, extensions = [], {}, {}
    while (record_type := unpack("i")[0]) != _LAST:
        if record_type == _VARIABLE:
            width, has_title, n_missing, _, _, name = unpack("5i8s")
            title = (
                unpack(f"{(length := unpack('i')[0])}s{-length % 4}x")[0]
                if has_title
                else None
            )
            slots.append(
                (
                    name.rstrip(b" "),
                    width,
                    title,
                    unpack("8s" * min(abs(n_missing), 3)),
                    n_missing < 0,
                )
            )
        elif record_type == _VALUE_LABELS:
            labels_by_code = {}
            for _ in range(unpack("i")[0]):
                code, length = unpack("8sB")
                labels_by_code[code] = file.read(length | 7)[:length]
            for slot in unpack(f"{unpack('2i')[1]}i"):
                labels.setdefault(slot - 1, {}).update(labels_by_code)
        elif record_type == _DOCUMENT:
            file.read(80 * unpack("i")[0])
        elif record_type == _EXTENSION:
            subtype, size, count = unpack("3i")
            extensions[subtype] = file.read(size * count)
        else:
            raise ValueError(
                f"its dictionary has a record of unknown type {record_type}"
            )
    unpack("i")
    if not slots or compression not in (PLAIN, BYTE_CODES, ZLIB):
        raise ValueError("it has no variables or an unknown compression")

    (code_page,) = struct.unpack(
        byte_order + "i", extensions.get(_MACHINE, bytes(4))[-4:]
    )
    encoding = (
        _CODE_PAGES.get(code_page) or extensions.get(_ENCODING, b"cp1252").decode()
    )
    long_names, long_string_widths = (
        dict(re.findall(rb"([^\t\0=]+)=([^\t\0]+)", extensions.get(subtype, b"")))
        for subtype in (_LONG_NAMES, _LONG_TEXTS)
    )

    def decode_text(raw: bytes) -> str:
        return raw.rstrip(b" ").decode(encoding, "replace")

    def decode_value(raw: bytes, width: int) -> float | str:
        return decode_text(raw) if width else struct.unpack(byte_order + "d", raw)[0]

    variables, segments_to_skip = [], 0
    for slot, (name, width, title, raw_missing, has_range) in enumerate(slots):
        if width < 0:
            continue
        if segments_to_skip:
            segments_to_skip -= 1
            continue
        # Strings longer than 255 bytes are declared as several consecutive variables (segments).
        if name in long_string_widths:
            width = int(long_string_widths[name])
            segments_to_skip = math.ceil(width / 252) - 1
        value_labels = {
            decode_value(code, width): decode_text(label)
            for code, label in labels.get(slot, {}).items()
        }
        missing = [decode_value(raw, width) for raw in raw_missing]
        n_bounds = 2 * has_range
        title = None if title is None else decode_text(title)
        name = decode_text(long_names.get(name, name))
        variables.append(
            Variable(
                name,
                slot,
                width,
                value_labels,
                title,
                missing[n_bounds:],
                missing[:n_bounds],
            )
        )
    return Dictionary(
        variables,
        len(slots),
        compression,
        bias,
        byte_order,
        encoding,
        n_cases,
        file.tell(),
    )


def _read_chunks(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    file.seek(start)
    for offset in range(start, end, _CHUNK_BYTES):
        yield file.read(min(_CHUNK_BYTES, end - offset))


def _decompress_zlib_blocks(file: BinaryIO, dictionary: Dictionary) -> Iterator[bytes]:
    byte_order = dictionary.byte_order
    file.seek(dictionary.data_start)
    header_start, index_start, index_bytes = struct.unpack(
        byte_order + "3q", file.read(24)
    )
    if (
        not dictionary.data_start
        == header_start
        < index_start
        < index_start + index_bytes
        <= file.seek(0, io.SEEK_END)
    ):
        raise ValueError("it is cut off")
    file.seek(index_start)
    (*_, n_blocks), *blocks = struct.iter_unpack(
        byte_order + "2q2i", file.read(index_bytes)
    )
    expected_offsets = np.cumsum(
        [header_start + 24, *(n_bytes for *_, n_bytes in blocks)]
    ).tolist()
    if n_blocks != len(blocks) or expected_offsets != [
        *(start for _, start, _, _ in blocks),
        index_start,
    ]:
        raise ValueError("its list of blocks is damaged")
    for _, start, uncompressed_bytes, n_bytes in blocks:
        file.seek(start)
        if len(block := zlib.decompress(file.read(n_bytes))) != uncompressed_bytes:
            raise ValueError("one of its blocks is damaged")
        yield block


def _decompress_bytecode(
    chunks: Iterator[bytes], dictionary: Dictionary
) -> Iterator[bytes]:
    """Decompress groups of eight bytecodes, each followed by the slots that it marks as uncompressed."""
    lookup_table = (np.arange(256) - dictionary.bias).astype(
        dictionary.byte_order + "f8"
    )
    lookup_table[_MISSING] = _SYSTEM_MISSING
    lookup_table = lookup_table.view(np.uint64)
    lookup_table[_BLANKS] = int.from_bytes(b" " * SLOT_BYTES)
    data = b""
    for chunk in chunks:
        data, group_indices, offset = data + chunk, [], 0
        while (
            end := offset
            + SLOT_BYTES * (1 + data.count(_VERBATIM, offset, offset + SLOT_BYTES))
        ) <= len(data):
            group_indices.append(offset // SLOT_BYTES)
            offset = end
        words = np.frombuffer(data[:offset], np.uint64)
        data = data[offset:]
        codes = words[group_indices].view(np.uint8)
        slots = lookup_table[codes]
        slots[codes == _VERBATIM] = np.delete(words, group_indices)
        eof_mask = np.logical_or.accumulate(codes == _END)
        yield slots[(codes != _SKIP) & ~eof_mask].tobytes()
        if eof_mask.any():
            return
    if data:
        raise ValueError("it is cut off")


def _decode_column(
    cases: np.ndarray, variable: Variable, dictionary: Dictionary
) -> pa.Array:
    start = variable.slot * SLOT_BYTES
    if not variable.width:
        numbers = (
            cases[:, start : start + SLOT_BYTES]
            .view(dictionary.byte_order + "f8")[:, 0]
            .astype(float)
        )
        return pa.array(
            numbers,
            mask=(numbers == _SYSTEM_MISSING) | variable.declares_missing(numbers),
        )
    # Each full 255-byte segment is followed by one padding byte.
    segments = (
        cases[:, start + i * 256 :][:, :255]
        for i in range(math.ceil(variable.width / 255))
    )
    raw_values = np.hstack(list(segments))[:, : variable.width]
    texts = (
        raw.tobytes().rstrip(b" ").decode(dictionary.encoding, "replace")
        for raw in raw_values
    )
    return pa.array(
        [None if text in variable.missing_values else text for text in texts],
        pa.string(),
    )


def _read_slots(
    file: BinaryIO, dictionary: Dictionary, start: int, end: int
) -> Iterator[bytes]:
    chunks = (
        _decompress_zlib_blocks(file, dictionary)
        if dictionary.compression == ZLIB
        else _read_chunks(file, start, end)
    )
    return (
        chunks
        if dictionary.compression == PLAIN
        else _decompress_bytecode(chunks, dictionary)
    )


def validate_file(file: BinaryIO) -> tuple[Dictionary, int]:
    """Return the file's dictionary and size; raise if a case is truncated or the declared case count is wrong."""
    dictionary = read_dictionary(file)
    n_bytes = file.seek(0, io.SEEK_END)
    data_bytes = n_bytes - dictionary.data_start
    if dictionary.compression != PLAIN:
        data_bytes = sum(
            map(len, _read_slots(file, dictionary, dictionary.data_start, n_bytes))
        )
    n_cases, remainder = divmod(data_bytes, dictionary.slots * SLOT_BYTES)
    if remainder or dictionary.n_cases not in (-1, n_cases):
        raise ValueError("it is cut off or misstates its number of cases")
    return dictionary, n_bytes


def read_cases(
    file: BinaryIO, dictionary: Dictionary, start: int, end: int
) -> Iterator[list[pa.Array]]:
    """Yield the cases in a byte range of a validated file, in bounded batches of one array per variable.

    Only uncompressed files are splittable. Trailing spaces are trimmed from strings, and missing values are null.
    """
    case_bytes = dictionary.slots * SLOT_BYTES
    data = b""
    for chunk in _read_slots(file, dictionary, start, end):
        data += chunk
        cases = np.frombuffer(
            data, np.uint8, len(data) - len(data) % case_bytes
        ).reshape(-1, case_bytes)
        data = data[cases.size :]
        if len(cases):
            yield [
                _decode_column(cases, variable, dictionary)
                for variable in dictionary.variables
            ]
