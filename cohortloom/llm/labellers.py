"""Heuristic labelling functions for text quality, and a label model that estimates their reliability."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.batches import Words, offsets_to_segment_ids, split_at_white_space

JUNK, ABSTAIN, CLEAN = 0, 1, 2

# Language-independent word shape patterns.
WORD_TRAIT_PATTERNS = {
    "no_letter": r"^\PL*$",
    "symbols": r"[#$%&*<=>\\^_`{|}~\x{FFFD}]|[!?]{2}",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "irregular": r"^[^\pL\pN\"'(\p{Pi}¿¡「『（《]|[^\pL\pN\pM\"'.,;:)\p{Pf}」』）》]{2}$",
    "encoded": r"://|[A-Za-z0-9+/=]{28}",
    "sentence_end": r"[.!?。！？।؟][\"')\p{Pf}」』）]?$",
}

# In scripts without word spacing, up to four characters plus trailing punctuation count as one word.
_UNSPACED_LETTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_UNSPACED_WORD = _UNSPACED_LETTER + r"{1,4}[\p{Po}\p{Pe}\p{Pf}]*"

# Pseudo-count added to the denominator of word ratios, since very short texts provide little evidence.
SMOOTHING_WORDS = 8

_EMPTY_RANGE = (np.inf, np.inf)


class LabellingFunction(NamedTuple):
    """Rule that votes clean or junk on one metric from :func:`compute_text_metrics`.

    Both ranges are half-open. The rule abstains if the metric falls in neither.
    """

    measure: str
    clean: tuple[float, float]
    junk: tuple[float, float]


LABELLING_FUNCTIONS = (
    LabellingFunction("n_distinct", clean=(30, np.inf), junk=(0, 1)),
    LabellingFunction("no_letter", clean=(0, 0.1), junk=(0.25, np.inf)),
    LabellingFunction("symbols", clean=(0, 0.03), junk=(0.15, np.inf)),
    LabellingFunction("capitals", clean=(0, 0.08), junk=(0.35, np.inf)),
    LabellingFunction("irregular", clean=(0, 0.05), junk=(0.2, np.inf)),
    LabellingFunction("encoded", clean=(0, 0.05), junk=(0.5, np.inf)),
    LabellingFunction("sentence_end", clean=(0.02, 0.25), junk=_EMPTY_RANGE),
    LabellingFunction("word_length", clean=(3, 9), junk=_EMPTY_RANGE),
    LabellingFunction("echoes", clean=(0, 0.05), junk=(0.25, np.inf)),
    LabellingFunction("top_word", clean=(0, 0.15), junk=(0.3, np.inf)),
    LabellingFunction("repeated_triples", clean=(0, 0.2), junk=(0.6, np.inf)),
)


def tokenize_texts(texts: pa.Array) -> Words:
    """Split texts into words, including texts in scripts without word spacing."""
    words = Words.of(*split_at_white_space(texts))
    if pc.any(pc.match_substring_regex(words.distinct, _UNSPACED_LETTER)).as_py():
        return Words.of(
            *split_at_white_space(
                pc.replace_substring_regex(texts, _UNSPACED_WORD, r"\0 ")
            )
        )
    return words


def compute_word_traits(distinct_words: pa.Array) -> np.ndarray:
    """Return a bitmask for each word, with one bit per entry of :data:`WORD_TRAIT_PATTERNS`."""
    traits = np.zeros(len(distinct_words), np.int64)
    for bit, pattern in enumerate(WORD_TRAIT_PATTERNS.values()):
        traits[
            pc.match_substring_regex(distinct_words, pattern).to_numpy(
                zero_copy_only=False
            )
        ] |= (1 << bit)
    return traits


def compute_text_metrics(words: Words, traits: np.ndarray) -> dict[str, np.ndarray]:
    """Compute each text's word count, distinct word count, mean word length and smoothed word ratios."""
    n_texts = len(words.bounds) - 1
    n_words = np.diff(words.bounds)
    text_ids = offsets_to_segment_ids(words.bounds)
    codes = words.codes.astype(np.int64)
    vocab_size = max(len(words.distinct), 1)
    n_trait_masks = 1 << len(WORD_TRAIT_PATTERNS)

    text_word_keys, term_counts = np.unique(
        text_ids * vocab_size + codes, return_counts=True
    )
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_word_keys // vocab_size, term_counts)
    trigram_hashes = (codes[:-2] * 2_654_435_761 + codes[1:-1]) * 1_000_003 + codes[2:]
    trigram_keys = np.sort(
        (text_ids[2:] << 40 | trigram_hashes & (1 << 40) - 1)[
            text_ids[:-2] == text_ids[2:]
        ]
    )
    is_consecutive_repeat = (codes[1:] == codes[:-1]) & (text_ids[1:] == text_ids[:-1])
    trait_mask_counts = np.bincount(
        text_ids * n_trait_masks + traits[codes], minlength=n_texts * n_trait_masks
    ).reshape(n_texts, n_trait_masks)
    n_chars = np.bincount(
        text_ids, pc.utf8_length(words.distinct).to_numpy()[codes], n_texts
    )
    totals = {
        "echoes": np.bincount(text_ids[1:][is_consecutive_repeat], minlength=n_texts),
        "top_word": top_word_counts,
        "repeated_triples": np.bincount(
            trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]] >> 40,
            minlength=n_texts,
        ),
        **{
            name: trait_mask_counts @ (np.arange(n_trait_masks) >> bit & 1)
            for bit, name in enumerate(WORD_TRAIT_PATTERNS)
        },
    }
    return {
        "n_words": n_words,
        "n_distinct": np.bincount(text_word_keys // vocab_size, minlength=n_texts),
        "word_length": n_chars / np.maximum(n_words, 1),
        **{name: total / (n_words + SMOOTHING_WORDS) for name, total in totals.items()},
    }


def apply_labelling_functions(
    metrics: dict[str, np.ndarray], labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    votes = np.full((len(metrics["n_words"]), len(labellers)), ABSTAIN, np.int8)
    for column, labeller in enumerate(labellers):
        values = metrics[labeller.measure]
        for vote, (low, high) in ((CLEAN, labeller.clean), (JUNK, labeller.junk)):
            votes[(low <= values) & (values < high), column] = vote
    return votes


# Prior pseudo-counts, in documents, for a labelling function's votes on junk and on clean text.
# The prior prevents label switching and determines the result for tiny or single-class corpora.
_PRIOR_VOTES = np.array([[12.0, 8.0, 20.0], [0.05, 7.95, 32.0]])


class LabelModel(NamedTuple):
    """Naive Bayes label model, with vote probabilities indexed as ``vote_rates[labeller, is_clean, vote]``."""

    clean_share: float
    vote_rates: np.ndarray

    def posterior(
        self, votes: np.ndarray, count_abstentions: bool = True
    ) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes.

        Labelling functions abstain more often on junk, but also on any text that is too short to
        classify. If ``count_abstentions`` is false, abstentions do not count as evidence.
        """
        log_likelihood_ratios = np.log(self.vote_rates[:, 1] / self.vote_rates[:, 0])
        log_likelihood_ratios[:, ABSTAIN] *= count_abstentions
        odds = (
            np.exp(
                log_likelihood_ratios[np.arange(len(log_likelihood_ratios)), votes].sum(
                    axis=1
                )
            )
            * self.clean_share
        )
        return odds / (odds + 1 - self.clean_share)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = (
            self.vote_rates
            * np.array([1 - self.clean_share, self.clean_share])[:, None]
        )
        return (joint[:, 0, JUNK] + joint[:, 1, CLEAN]) / joint[
            :, :, [JUNK, CLEAN]
        ].sum(axis=(1, 2))


def fit_label_model(
    vote_patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> LabelModel:
    """Run expectation-maximisation to convergence on distinct vote patterns and their counts."""
    one_hot_votes = np.eye(3)[vote_patterns]
    weights = np.zeros((len(vote_patterns), 2))
    posterior = np.full(len(vote_patterns), np.inf)
    while True:
        vote_counts = _PRIOR_VOTES + np.einsum("pc,plv->lcv", weights, one_hot_votes)
        class_counts = vote_counts[0].sum(axis=1)
        model = LabelModel(
            class_counts[1] / class_counts.sum(), vote_counts / class_counts[:, None]
        )
        previous_posterior = posterior
        posterior = model.posterior(vote_patterns)
        if np.abs(posterior - previous_posterior).max(initial=0) < tolerance:
            return model
        weights = counts[:, None] * np.column_stack([1 - posterior, posterior])
