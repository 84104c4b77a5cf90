"""Byte-level BPE tokenization for blocks of text, encoding each distinct word once per block."""

import json
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortloom.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    split_into_chunks,
    gather_lists,
    get_text_buffer,
)

# Larger batches cause CPU cache misses; smaller ones add per-call overhead.
WORDS_PER_BATCH = 24

# Possible UTF-8 lead bytes of a whitespace character.
_WHITE_SPACE_LEAD_BYTES = [
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0xC2,
    0xE1,
    0xE2,
    0xE3,
]


def _splits_at_words(config: dict) -> bool:
    """Check that tokens never cross word boundaries and map directly to their input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            set(token["content"]).isdisjoint(" ,.") for token in config["added_tokens"]
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark lowercase ASCII letters followed by a comma or period. The mask excludes the last byte."""
    mask = (data[1:] == ord(",")) | (data[1:] == ord("."))
    prev_bytes = data[:-1][mask]
    mask[mask] = (ord("a") <= prev_bytes) & (prev_bytes <= ord("z"))
    return mask


class TextEncoder:
    """Batch encoder that produces the same ids as a ``tokenizers`` tokenizer with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self.by_word = _splits_at_words(config)
        self.starts_word = np.ones(256, bool)
        self.starts_word[_WHITE_SPACE_LEAD_BYTES] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in config["added_tokens"]:
            content_bytes = token["content"].encode()
            self.starts_word[content_bytes[0]], self.token_bytes[token["id"]] = (
                False,
                len(content_bytes),
            )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark spaces at which a new token must start. The mask excludes the last byte."""
        mask = data[:-1] == ord(" ")
        space_idx = np.flatnonzero(mask)
        mask[space_idx] = self.starts_word[data[1:][space_idx]]
        return mask

    def _table(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, batching adjacent words that cannot merge into one tokenizer call."""
        data, offsets = get_text_buffer(words)
        can_concat = np.append(self._word_starts(data), False)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        can_concat[::WORDS_PER_BATCH] = False
        batch_offsets = [*offsets[:-1][~can_concat].tolist(), len(data)]
        raw_bytes = data.tobytes()
        ids = array("I")
        for start, stop in pairwise(batch_offsets):
            ids.fromlist(self._ids(raw_bytes[start:stop].decode()))
        return to_list_array(
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[np.asarray(ids)]), offsets
            ),
            np.asarray(ids),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, encoding whole texts if the tokenizer cannot be applied per word."""
        if not self.by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
            )
        data, offsets = get_text_buffer(texts)
        split_mask = _word_end_mask(data)
        split_mask[:-1] |= self._word_starts(data)[1:]
        words = split_into_chunks(data, offsets, split_mask)
        return gather_lists(self._table(words.distinct), words.codes, words.bounds)
