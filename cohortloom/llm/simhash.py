"""Near-duplicate detection using SimHash fingerprints of word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, row_number
from xxhash import xxh64_intdigest

from cohortloom.functions.vectors import chunks
from cohortloom.llm.batches import (
    Batches,
    to_list_array,
    blocks,
    sizes_to_offsets,
    split_at_white_space,
)
from cohortloom.llm.components import connected_components
from cohortloom.llm.documents import row_join_key, unique_column_name, sanitize_text
from cohortloom.llm.hamming import FINGERPRINT_BITS, unpack_bits, find_hamming_pairs
from cohortloom.operators.lookups import join_lookup
from cohortloom.sources.scratch import materialize

HASH_SEED = 42
BLOCK_BYTES = 2 << 20
SHINGLES_PER_BATCH = 50_000


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lower-cased, and the words of a shingle are joined by a single space. A text with
    fewer than ``shingle_words`` words forms one shingle, and a text with no words hashes to zero.
    """
    words, text_offsets = split_at_white_space(pc.ascii_lower(texts))
    joined = pc.binary_join(
        to_list_array([0, len(words)], words.cast(pa.binary())), b" "
    )[0].as_py()
    byte_offsets = sizes_to_offsets(pc.binary_length(words).to_numpy() + 1)
    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row in np.flatnonzero(np.diff(text_offsets)):
        row_offsets = byte_offsets[text_offsets[row] : text_offsets[row + 1] + 1]
        width = min(shingle_words, len(row_offsets) - 1)
        starts = row_offsets[:-width]
        ends = row_offsets[width:] - 1
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for batch_slice in chunks(len(starts), SHINGLES_PER_BATCH):
            spans = zip(starts[batch_slice].tolist(), ends[batch_slice].tolist())
            hashes = np.array(
                [xxh64_intdigest(joined[start:end], HASH_SEED) for start, end in spans],
                np.uint64,
            )
            bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(starts)
    return np.packbits(majority_bits, axis=1, bitorder="little").view(np.int64).ravel()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(batches: Batches) -> Batches:
        for block in blocks(batches, BLOCK_BYTES):
            yield pa.record_batch(
                {
                    "row": block["row"],
                    "fingerprint": compute_simhashes(block["text"], shingle_words),
                }
            )

    texts = docs.select(row_join_key().alias("row"), sanitize_text().alias("text"))
    hashed = materialize(
        texts.mapInArrow(
            compute_fingerprints, texts.select("row").schema.add("fingerprint", "long")
        )
    )
    # Deduplicate exact copies with a partial aggregate, so each fingerprint enters the pair search only once.
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            F.min("row.doc_id").alias("first_id"), count("*").alias("copies")
        )
    )
    roots = connected_components(find_hamming_pairs(distinct, max_distance))
    membership = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicates = materialize(
        distinct.join(membership, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select(
            "fingerprint", "first_id", coalesce("root", "fingerprint").alias("root")
        )
    )
    components = join_lookup(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    assigned = join_lookup(
        hashed, components.select("fingerprint", "component_id"), ["fingerprint"]
    )
    return assigned.withColumn("component_id", coalesce("component_id", "row.doc_id"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint zero and are
    linked normally; long texts are not truncated. Duplicate rows are preserved. ``component_id`` is
    null only if every id in the component is null. Empty input gives empty output.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "row.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated to one.
    """
    key_col = unique_column_name(docs, "row")
    row_number_col = unique_column_name(docs, "copy")
    representatives = _assign_components(docs, shingle_words, max_distance).filter(
        "row.doc_id <=> component_id"
    )
    return (
        docs.withColumn(key_col, row_join_key())
        .join(representatives.select(col("row").alias(key_col)), key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
