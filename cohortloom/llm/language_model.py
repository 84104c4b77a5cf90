"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are tokenized into words with A-Z lowercased, followed by an end token. The output layer is
class-factored: the network predicts a token's *class* from its context, and the probability within the
class is proportional to the token's corpus count. Each very frequent token has its own class; the rest
are grouped by their last two characters. Probabilities therefore sum to one over a vocabulary of any size
(with one unseen word per shared class) using only a small softmax. Only frequent tokens are broadcast.
"""

import math
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    right,
    xxhash64,
)

from cohortloom.llm.batches import (
    Batches,
    Words,
    to_list_array,
    blocks,
    sizes_to_offsets,
    offsets_to_segment_ids,
    split_at_white_space,
)
from cohortloom.llm.documents import select_id_and_text
from cohortloom.llm.gathering import sum_partition_vectors
from cohortloom.llm.log_bilinear import (
    NO_TARGET,
    ModelShape,
    TokenStream,
    AdaGradTrainer,
    log_probabilities,
)
from cohortloom.llm.model_files import read_model_params, write_model_params
from cohortloom.sources.scratch import materialize

# Words are never empty, so the end token cannot collide with one.
END = ""
PSEUDO_COUNT = 0.5
SUFFIX_CHARS = 2
MAX_TOKEN_BYTES = 64
BLOCK_BYTES = 4 << 20

# Each stage is (document hash buckets out of 16, learning rate). Tasks train on their own partitions,
# and their parameters are averaged after each stage. The short early stages align the embedding spaces
# across tasks; without that, averaging the embeddings would be meaningless.
STAGES = ((range(0, 1), 0.3), (range(1, 4), 0.2), (range(4, 16), 0.1))


class LanguageModelConfig(NamedTuple):
    """Model hyperparameters. A corpus smaller than ``min_tokens`` gets up to ``max_passes`` training passes."""

    word_classes: int = 96
    ending_classes: int = 127
    input_words: int = 2048
    width: int = 12
    context: int = 8
    broadcast_words: int = 1 << 18
    min_tokens: int = 2_000_000
    max_passes: int = 4


def _shorten_long_words(words: pa.Array) -> pa.Array:
    """Replace each long word with its digest, a space (which no real word contains) and its suffix.

    This bounds the token size, so any frequent token can be broadcast instead of shuffled.
    """
    is_long = pc.greater(pc.binary_length(words), MAX_TOKEN_BYTES)
    digests = [
        f"{blake2b(word.encode(), digest_size=16).hexdigest()} {word[-SUFFIX_CHARS:]}"
        for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, pa.string()))
        if digests
        else words
    )


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(*split_at_white_space(pc.ascii_lower(texts)))
    distinct = pa.concat_arrays(
        [_shorten_long_words(words.distinct.cast(pa.string())), pa.array([END])]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Words(distinct, codes, words.bounds + np.arange(len(words.bounds)))


def _lookup_indices(table: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each value's index in ``table``, or ``len(table)`` if it is missing."""
    return pc.index_in(values, value_set=table).fill_null(len(table)).to_numpy()


class Vocabulary(NamedTuple):
    """The frequent tokens (end token first, then by descending count) and the token-to-class mapping."""

    tokens: pa.Array
    counts: np.ndarray
    word_classes: int
    input_words: int
    endings: pa.Array
    class_counts: np.ndarray

    def look_up(
        self, tokens: Words, context_size: int
    ) -> tuple[np.ndarray, TokenStream]:
        """Return each distinct token's rank and the encoded token stream. The end token doubles as padding."""
        ranks = _lookup_indices(self.tokens, tokens.distinct)
        suffix_ids = _lookup_indices(
            self.endings, pc.utf8_slice_codeunits(tokens.distinct, -SUFFIX_CHARS)
        )
        class_ids = np.where(
            ranks < self.word_classes, ranks, self.word_classes + suffix_ids
        )
        input_ids = np.where(
            ranks < self.input_words, ranks, self.input_words + suffix_ids
        )
        pad_positions = np.repeat(tokens.bounds[:-1], context_size)
        inputs = np.insert(input_ids[tokens.codes], pad_positions, 0)
        return ranks, TokenStream(
            inputs, np.insert(class_ids[tokens.codes], pad_positions, NO_TARGET)
        )


class LanguageModel(NamedTuple):
    """A fitted model. ``counts`` has the ``count`` of every training ``token``; other fields are bounded in size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    lexicon: Vocabulary
    shape: ModelShape
    parameters: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`. The token counts are read lazily."""
        saved = read_model_params(spark, f"{path}/network")
        lexicon = Vocabulary(
            tokens=pa.array(saved.tokens, pa.string()),
            counts=np.array(saved.counts),
            word_classes=saved.word_classes,
            input_words=saved.input_words,
            endings=pa.array(saved.endings, pa.string()),
            class_counts=np.array(saved.class_counts),
        )
        counts = spark.read.parquet(f"{path}/counts")
        shape = ModelShape(*saved.shape)
        return cls(
            counts,
            saved.n_tokens,
            saved.n_distinct,
            lexicon,
            shape,
            np.array(saved.parameters, np.float32),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can score other corpora in later sessions."""
        self.counts.write.parquet(f"{path}/counts")
        sizes = {
            "n_tokens": self.n_tokens,
            "n_distinct": self.n_distinct,
            "shape": self.shape,
        }
        write_model_params(
            spark,
            f"{path}/network",
            **sizes,
            **self.lexicon._asdict(),
            parameters=self.parameters,
        )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``token``, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        for block in blocks(batches, 2 * BLOCK_BYTES):
            tokens = _tokenize(block["text"])
            yield pa.record_batch(
                {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
            )

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "token string, count long")
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _top_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` of the most frequent words, using a histogram to avoid a global sort."""
    words = counts.filter(col("token") != END)
    buckets = words.groupBy(floor(8 * log2("count"))).agg(
        F.min("count").alias("least"), count("*").alias("size")
    )
    cutoff, remaining = math.inf, limit
    for bucket in sorted(buckets.collect(), reverse=True):
        remaining -= bucket.size
        if remaining >= 0:
            cutoff = bucket.least
    return (
        words.filter(col("count") >= cutoff)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )


def _build_vocabulary(
    counts: DataFrame, config: LanguageModelConfig
) -> tuple[Vocabulary, int, int]:
    n_tokens, n_distinct, n_end_tokens = counts.selectExpr(
        "ifnull(sum(count), 0)",
        "count(*)",
        f"ifnull(sum(count) FILTER (WHERE token = '{END}'), 0)",
    ).first()
    top_words = _top_frequent_words(counts, config.broadcast_words)
    tokens = pa.concat_arrays(
        [pa.array([END]), top_words["token"].combine_chunks().cast(pa.string())]
    )
    token_counts = np.append(n_end_tokens, top_words["count"].to_numpy())
    word_classes, input_words = (
        min(size, len(tokens)) for size in (config.word_classes, config.input_words)
    )
    suffix_rows = (
        counts.filter(~col("token").isin(tokens[:word_classes].to_pylist()))
        .groupBy(right("token", lit(SUFFIX_CHARS)).alias("ending"))
        .agg((F.sum(col("count") + PSEUDO_COUNT) + PSEUDO_COUNT).alias("count"))
        .orderBy(desc("count"), "ending")
        .limit(config.ending_classes)
        .collect()
    )
    class_counts = np.append(
        token_counts[:word_classes] + PSEUDO_COUNT,
        [row["count"] for row in suffix_rows],
    )
    other_count = (
        n_tokens
        + PSEUDO_COUNT * (max(n_distinct, 1) + len(suffix_rows) + 1)
        - class_counts.sum()
    )
    suffixes = pa.array([row.ending for row in suffix_rows], pa.string())
    lexicon = Vocabulary(
        tokens,
        token_counts,
        word_classes,
        input_words,
        suffixes,
        np.append(class_counts, other_count),
    )
    return lexicon, n_tokens, n_distinct


def _train_partition(
    lexicon: Vocabulary,
    shape: ModelShape,
    parameters: np.ndarray,
    rate: float,
    passes: int,
    batches: Batches,
) -> np.ndarray:
    """Train on one partition and return the parameters weighted by its token count, followed by that count."""
    noise_probs = lexicon.class_counts / lexicon.class_counts.sum()
    trainer = AdaGradTrainer(
        shape, parameters, noise_probs, rate, TaskContext.get().partitionId()
    )
    n_tokens = 0
    for block in blocks(batches, BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        stream = lexicon.look_up(tokens, shape.context)[1]
        n_tokens = n_tokens + len(tokens.codes)
        for _ in range(passes):
            trainer.learn(stream)
    return np.append(trainer.parameters, 1.0) * n_tokens


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Fit the model on every token of every row. Empty input leaves the initial parameters unchanged."""
    docs = select_id_and_text(docs)
    counts = materialize(count_tokens(docs))
    lexicon, n_tokens, n_distinct = _build_vocabulary(counts, config)
    n_inputs = lexicon.input_words + len(lexicon.endings) + 1
    shape = ModelShape(
        n_inputs, len(lexicon.class_counts), config.width, config.context
    )
    parameters = shape.initial(lexicon.class_counts / lexicon.class_counts.sum())
    passes = min(config.max_passes, math.ceil(config.min_tokens / max(n_tokens, 1)))
    train_ranks = np.arange(max(lexicon.input_words, lexicon.word_classes))
    train_lexicon = lexicon._replace(
        tokens=lexicon.tokens.take(train_ranks), counts=lexicon.counts[train_ranks]
    )
    bucket = pmod(xxhash64("doc_id"), lit(16))
    for stage_buckets, rate in STAGES:
        train_fn = partial(
            _train_partition, train_lexicon, shape, parameters, rate, passes
        )
        sums = sum_partition_vectors(
            docs.filter(bucket.isin(*stage_buckets)).select("text"),
            train_fn,
            shape.size + 1,
        )
        if sums[-1]:
            parameters = (sums[:-1] / sums[-1]).astype(np.float32)
    return LanguageModel(counts, n_tokens, n_distinct, lexicon, shape, parameters)


def _score_partition(
    lexicon: Vocabulary, shape: ModelShape, parameters: np.ndarray, batches: Batches
) -> Batches:
    """Score one partition, treating tokens missing from the lexicon as unseen and listing them in ``rare``."""
    counts = np.append(lexicon.counts, 0)
    for block in blocks(batches, BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        ranks, stream = lexicon.look_up(tokens, shape.context)
        is_token = stream.targets != NO_TARGET
        class_terms = (
            log_probabilities(shape, parameters, stream)
            - np.log(lexicon.class_counts)[stream.targets]
        )
        sum_per_doc = partial(np.bincount, offsets_to_segment_ids(tokens.bounds))
        is_rare = (ranks == len(lexicon.tokens))[tokens.codes]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(tokens.bounds),
                "n_known": sum_per_doc((counts[ranks] > 0)[tokens.codes]).astype(
                    np.int64
                ),
                "log_counts": sum_per_doc(
                    np.log10(counts[ranks] + PSEUDO_COUNT)[tokens.codes]
                ),
                "log_classes": sum_per_doc(class_terms[is_token]) / math.log(10),
                "rare": to_list_array(
                    sizes_to_offsets(is_rare)[tokens.bounds],
                    tokens.distinct.take(tokens.codes[is_rare]),
                ),
            }
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per row.

    ``score`` is the model's log10 probability of the text, and ``base_score`` is the unigram baseline.
    A null or empty text is scored as just the end token, and long texts are not truncated. Null ids and
    duplicate rows each produce their own output row. Empty input gives an empty result.
    """
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, rare array<string>"
    score_fn = partial(_score_partition, model.lexicon, model.shape, model.parameters)
    scored = materialize(
        select_id_and_text(docs)
        .mapInArrow(score_fn, schema)
        .withColumn("row", monotonically_increasing_id())
    )
    # Only rare tokens are shuffled, so the join has no hot key.
    rare_corrections = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_found"),
            F.sum(log10(col("count") / PSEUDO_COUNT + 1)).alias("gain"),
        )
    )
    log_counts = expr("log_counts + ifnull(gain, 0)")
    log_total = math.log10(model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1))
    return scored.join(rare_corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + ifnull(n_found, 0)").alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_classes")).alias("score"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
