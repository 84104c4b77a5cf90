"""Jobs that run each operator on a full input table with production settings and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from cohortloom.llm.language_model import fit_language_model, in_fold, score_documents
from cohortloom.llm.line_dedup import dedup_lines
from cohortloom.llm.main_text import extract_main_text
from cohortloom.llm.packing import pack_documents
from cohortloom.llm.pii import detect_pii
from cohortloom.llm.prefix_forest import find_nearest_vectors
from cohortloom.llm.quality import classify_quality
from cohortloom.llm.sentence_pieces import encode_pieces
from cohortloom.llm.simhash import near_duplicate_groups
from cohortloom.llm.vocabularies import resolve_tokenizer_file
from cohortloom.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document and flag whether to keep it."""
    return classify_quality(read_table(spark, data_dir, "documents"))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document. The counts and the digest cover only the core spans."""
    core_spans = F.filter("spans", lambda span: span.core)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(core_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(_format_spans(core_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model with one of five folds held out, then score all documents."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash of three-word shingles differs in at most two bits."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    return encode_pieces(
        docs_df, resolve_tokenizer_file(PIECE_MODEL, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each chunk's position and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs_df, resolve_tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, and return a digest of the remaining text."""
    return dedup_lines(
        read_table(spark, data_dir, "documents"), min_chars=20, min_docs=3
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_vectors(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )
