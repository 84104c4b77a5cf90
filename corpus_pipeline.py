"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages preserve their input columns except the
last, which returns sequence segments with their token IDs.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.llm.jobs import BYTE_TOKENIZER, END_ID
from cohortloom.llm.line_dedup import drop_repeated_lines
from cohortloom.llm.packing import pack_documents
from cohortloom.llm.pii import mask_pii
from cohortloom.llm.quality import drop_low_quality
from cohortloom.llm.simhash import drop_near_duplicates
from cohortloom.llm.vocabularies import resolve_tokenizer_file
from cohortloom.sources.scratch import create_local_dataframe
from cohortloom.sources.tables import Outputs, read_if_exists, read_table

# A row is appended to the ``report`` table in the output directory after each stage is fully written.
REPORT_SCHEMA = "stage string, n_rows long"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier fitted on the input documents."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, keeping each in only one document."""
    return drop_repeated_lines(docs, min_chars=20, min_docs=3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags that indicate its type."""
    return mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return pack_documents(docs, resolve_tokenizer_file(BYTE_TOKENIZER), END_ID)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("pii", mask_private_data),
    ("packing", pack_sequences),
]


def _write_stage(outputs: Outputs, name: str, df: DataFrame) -> None:
    df.write.parquet(outputs.path(name))
    n_rows = outputs.spark.read.parquet(outputs.path(name)).count()
    create_local_dataframe(outputs.spark, [(name, n_rows)], REPORT_SCHEMA).write.mode(
        "append"
    ).parquet(outputs.path("report"))


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage is written as Parquet under its name in ``output_dir`` (by default, in the shared scratch
    directory) and read back. Losing an executor therefore only recomputes tasks of the current stage.

    Outputs are never overwritten, so the run fails if a stage's output already exists. With ``resume``,
    stages completed there by a previous run on the same documents are read instead of recomputed.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    report_df = (
        read_if_exists(spark, outputs.path("report"), REPORT_SCHEMA) if resume else None
    )
    completed_stages = (
        set() if report_df is None else {row.stage for row in report_df.collect()}
    )
    for name, stage in STAGES:
        if name not in completed_stages:
            _write_stage(outputs, name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(outputs.path(name))
    return docs
