"""Deduplicate lines shared by many documents, such as notices, signatures and copied passages.

Lines are added to a :class:`LineIndex` in batches, as 128-bit hashes. The document texts are shuffled
at most once, to join them with the line numbers to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cohortloom.llm.documents import (
    row_join_key,
    unique_column_name,
    sanitize_text,
    with_text,
)
from cohortloom.llm.sorted_runs import LineIndex
from cohortloom.operators.lookups import join_lookup
from cohortloom.sources.scratch import materialize


def _split_lines() -> Column:
    return split(sanitize_text(), "\n")


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and ``line_hash`` for each line with a long enough key.

    A line's dedup key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than
    ``min_chars`` are skipped.
    """
    stripped = btrim("line", lit(string.whitespace))
    # For ASCII-only lines, ``lower`` is equivalent to ``translate`` and much faster.
    dedup_key = when(
        octet_length(stripped) == length(stripped), lower(stripped)
    ).otherwise(translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    return (
        docs.select(row_join_key().alias("row"), _split_lines().alias("lines"))
        .select("row.*", posexplode_outer("lines").alias("line_no", "line"))
        .filter(length(stripped) >= min_chars)
        .select(
            "doc_id",
            "text_hash",
            "line_no",
            unhex(substring(sha2(dedup_key, 256), 1, 32)).alias("line_hash"),
        )
    )


def _find_lines_to_drop(
    line_hashes: DataFrame, index: LineIndex, min_docs: int
) -> DataFrame:
    """Return the join key and the sorted line numbers to drop for each affected row."""
    return (
        join_lookup(
            line_hashes, index.frequent(min_docs).drop("n_docs"), ["line_hash"], "inner"
        )
        .filter("NOT doc_id <=> last_doc")
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(sort_array(collect_set("line_no")).alias("lost"))
    )


def _index_and_find_duplicates(
    docs: DataFrame, min_chars: int, min_docs: int, batches: int
) -> DataFrame:
    line_hashes = materialize(hash_lines(docs, min_chars))
    index = LineIndex(docs.sparkSession)
    for batch_id in range(batches):
        index.add(
            str(batch_id),
            line_hashes.filter(pmod(xxhash64("doc_id"), lit(batches)) == batch_id),
        )
    return _find_lines_to_drop(line_hashes, index, min_docs)


def _remaining_lines(dropped_line_nos: Column) -> Column:
    """Rebuild the text from the slices between dropped lines, in linear time however many are dropped."""
    starts = concat(
        array(lit(0)), transform(dropped_line_nos, lambda line_no: line_no + 1)
    )

    def slice_lines(lines: Column) -> Column:
        ends = array_append(dropped_line_nos, size(lines))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Binding the lines to a lambda variable splits the text once instead of once per slice.
    return when(dropped_line_nos.isNull(), col("text")).otherwise(
        array_join(transform(array(_split_lines()), slice_lines)[0], "\n")
    )


def _without(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    key_col = unique_column_name(docs, "row")
    dropped_col = unique_column_name(docs, "lost")
    joined = docs.withColumn(key_col, row_join_key()).join(
        lines_to_drop.toDF(key_col, dropped_col), key_col, "left"
    )
    return with_text(joined, _remaining_lines(col(dropped_col))).drop(
        key_col, dropped_col
    )


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_dropped`` for every row.

    Lines whose key (see :func:`hash_lines`) appears in at least ``min_docs`` documents are dropped from
    all but the document with the largest id. The number of ``batches`` does not affect the result.

    A null or empty text counts as one empty line, and long texts are not truncated. Rows that share an
    id count as one document, but each produces its own output row. Null ids sort first. Empty input
    gives an empty result.
    """
    dropped_line_nos = col("lost")
    return (
        docs.select(row_join_key().alias("row"), "text")
        .join(
            _index_and_find_duplicates(docs, min_chars, min_docs, batches),
            "row",
            "left",
        )
        .select(
            "row.doc_id",
            coalesce(_remaining_lines(dropped_line_nos), lit("")).alias("text"),
            size(_split_lines()).cast("long").alias("n_lines"),
            coalesce(array_size(dropped_line_nos), lit(0))
            .cast("long")
            .alias("n_dropped"),
        )
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, keeping all rows and columns and updating ``n_chars``.

    A null text stays null, and a document whose lines are all dropped is kept with an empty text.
    """
    return _without(
        docs, _index_and_find_duplicates(docs, min_chars, min_docs, batches)
    )


def dedup_new_batch(
    docs: DataFrame,
    index: LineIndex,
    batch_id: str,
    min_chars: int = 20,
    min_docs: int = 3,
) -> DataFrame:
    """Add new documents to a persistent index and deduplicate their lines against everything indexed so far.

    For these documents, the result matches running :func:`drop_repeated_lines` over all batches.
    Rerunning the same ``batch_id`` does not double-count.
    """
    line_hashes = materialize(hash_lines(docs, min_chars))
    index.add(batch_id, line_hashes)
    return _without(docs, _find_lines_to_drop(line_hashes, index, min_docs))
