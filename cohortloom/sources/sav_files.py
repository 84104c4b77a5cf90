"""Read SPSS ``.sav`` survey files into a single table of cases and a codebook.

Each input row holds either a file's ``content`` or its path. Tasks stream files given by path directly,
so those can be of any size. Uncompressed files on disk are split into byte ranges across tasks; compressed
files are not splittable and take one task each. A corrupt file is rejected in full without failing the job.
"""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, inline, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from cohortloom.sources import sav_format
from cohortloom.sources.scratch import collect_at_most, materialize

BYTES_PER_TASK = 128 << 20
MAX_COLUMNS = 32_767
MAX_TASKS = 100_000

_HEADER_SCHEMA = """
    file_id bigint, file_path string, problem string, data_start bigint, data_end bigint, case_bytes bigint,
    splittable boolean,
    variables array<struct<
        name: string, is_text: boolean, variable_label: string,
        labels: array<struct<code: double, code_text: string, value_label: string, declared_missing: boolean>>
    >>
"""
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    struct.error,
    zlib.error,
)


def _open_file(entry: dict) -> BinaryIO:
    if "content" in entry:
        return io.BufferedReader(pa.BufferReader(entry["content"] or b""))
    path = entry["file_path"]
    scheme, colon, rest = path.partition(":")
    if colon and scheme.isalnum():
        path = f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    file_system, fs_path = pyarrow.fs.FileSystem.from_uri(path)
    return io.BufferedReader(file_system.open_input_file(fs_path))


def _iter_file_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one dict per file, exposing ``content`` as a zero-copy view of the batch's buffer."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield {
                name: (
                    scalar.as_buffer()
                    if name == "content" and scalar.is_valid
                    else scalar.as_py()
                )
                for name, scalar in zip(batch.schema.names, row)
            }


def _describe_variable(variable: sav_format.Variable) -> tuple:
    labels = [
        (
            *((None, code) if variable.width else (code, None)),
            label,
            bool(variable.declares_missing(code)),
        )
        for code, label in sorted(variable.labels.items())
    ]
    return variable.name.lower(), variable.width > 0, variable.title, labels


def _read_header(entry: dict) -> dict:
    file_info = {"file_id": entry["file_id"], "file_path": entry["file_path"]}
    with _open_file(entry) as file:
        try:
            dictionary, n_bytes = sav_format.validate_file(file)
        except _CORRUPT_FILE_ERRORS as error:
            return {**file_info, "problem": str(error)}
    return {
        **file_info,
        "data_start": dictionary.data_start,
        "data_end": n_bytes,
        "case_bytes": dictionary.slots * sav_format.SLOT_BYTES,
        "splittable": dictionary.compression == sav_format.PLAIN,
        "variables": list(map(_describe_variable, dictionary.variables)),
    }


def _plan_byte_ranges(headers_df: DataFrame) -> DataFrame:
    split_size_expr = f"greatest({BYTES_PER_TASK} div case_bytes, 1) * case_bytes"
    ranges_df = (
        headers_df.where("data_start < data_end")
        .withColumn("step", expr(f"if(splittable, {split_size_expr}, data_end)"))
        .withColumn("start", expr("explode(sequence(data_start, data_end - 1, step))"))
        .selectExpr(
            "file_id",
            "file_path",
            "start AS data_start",
            "least(start + step, data_end) AS data_end",
        )
    )
    return ranges_df.repartitionByRange(
        max(min(ranges_df.count(), MAX_TASKS), 1), "file_id", "data_start"
    )


def _decode_range(
    entry: dict, column_types: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    # Revalidating the content is cheaper than shuffling it to join with the validation results.
    split = _read_header(entry) if "content" in entry else entry
    if "problem" in split:
        return
    with _open_file(entry) as file:
        dictionary = sav_format.read_dictionary(file)
        names = [variable.name.lower() for variable in dictionary.variables]
        case_offset = (split["data_start"] - dictionary.data_start) // (
            dictionary.slots * sav_format.SLOT_BYTES
        )
        for arrays in sav_format.read_cases(
            file, dictionary, split["data_start"], split["data_end"]
        ):
            columns, n_rows = dict(zip(names, arrays)), len(arrays[0])
            yield pa.record_batch(
                {
                    "source_file": np.full(n_rows, entry["file_id"]),
                    "source_case": case_offset + np.arange(n_rows),
                    **{
                        name: columns.get(name, pa.nulls(n_rows)).cast(dtype)
                        for name, dtype in column_types.items()
                    },
                }
            )
            case_offset += n_rows


class SurveyFiles(NamedTuple):
    """Survey files keyed by ``file_id``, with their materialized validation results and dictionaries."""

    files: DataFrame
    heads: DataFrame

    @classmethod
    def open(cls, files_df: DataFrame) -> "SurveyFiles":
        """Validate the files given by ``file_id``, ``file_path`` and, unless they are on disk, ``content``."""
        schema = to_arrow_schema(StructType.fromDDL(_HEADER_SCHEMA))

        def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.RecordBatch.from_pylist([_read_header(entry)], schema)
                for entry in _iter_file_entries(batches)
            )

        files_df = files_df.select(
            "file_id", "file_path", *{"content"} & set(files_df.columns)
        )
        return cls(
            files_df, materialize(files_df.mapInArrow(read_headers, _HEADER_SCHEMA))
        )

    def rejected(self) -> DataFrame:
        """Return the files that failed validation, with the error message in ``problem``."""
        return self.heads.where("problem IS NOT NULL").select(
            "file_id", "file_path", "problem"
        )

    def code_book(self) -> DataFrame:
        """Return all value labels per file and column, with ``entry_no`` ordered by ``code`` or ``code_text``."""
        variables_df = self.heads.select("file_id", inline("variables"))
        return variables_df.select("*", posexplode("labels")).selectExpr(
            "file_id",
            "name AS column_name",
            "pos + 1 AS entry_no",
            "col.code",
            "col.code_text",
            "col.value_label",
            "variable_label",
            "col.declared_missing",
        )

    def cases(self) -> DataFrame:
        """Return the cases of all valid files, each with its ``source_file`` and zero-based ``source_case``.

        Schemas are merged by lowercase column name. Columns missing from a file are filled with nulls, and
        a column that is a string in any file is cast to string in all. Codes are not mapped to their labels;
        values that their file declares missing become null.
        """
        grouped_variables = self.heads.select(posexplode("variables")).groupBy(
            "col.name"
        )
        columns = grouped_variables.agg(
            F.min("pos").alias("pos"), bool_or("col.is_text").alias("is_text")
        )
        columns = sorted(
            collect_at_most(
                columns.select("pos", "name", "is_text"), MAX_COLUMNS, "survey columns"
            )
        )
        column_types = {
            name: pa.string() if is_text else pa.float64()
            for _, name, is_text in columns
        }
        schema = StructType(
            [
                StructField("source_file", LongType()),
                StructField("source_case", LongType()),
                *(
                    StructField(name, StringType() if is_text else DoubleType())
                    for _, name, is_text in columns
                ),
            ]
        )

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                cases
                for entry in _iter_file_entries(batches)
                for cases in _decode_range(entry, column_types)
            )

        splits_df = (
            self.files
            if "content" in self.files.columns
            else _plan_byte_ranges(self.heads)
        )
        return splits_df.mapInArrow(decode_partition, schema)
