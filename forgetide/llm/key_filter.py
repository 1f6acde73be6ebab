"""A bounded-size Bloom filter for dropping most unmatched rows before a shuffle join."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 23

_KEYS_PER_WORD = 3
# Each key sets four bits in one 64-bit word. These shifts extract the bit positions and the word index from the key.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter capped at ``MAX_WORDS``. Excess keys add false positives but never cause false negatives."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. Spark aggregates the bits; only the words are collected."""
        words = np.zeros(filter_size_in_words(df.count()), np.int64)
        mask = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({key_col}, {shift}) & 63))"
                for shift in _BIT_SHIFTS
            )
        )
        word_idx = (
            F.shiftright(key_col, _WORD_SHIFT).bitwiseAND(len(words) - 1).cast("int")
        )
        nonzero_words = (
            df.groupBy(word_idx.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .toArrow()
        )
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        masks = bit_mask(keys)
        return self.words[word_index(keys, len(self.words))] & masks == masks


def filter_size_in_words(n_keys: int) -> int:
    """Return the number of 64-bit words to allocate for ``n_keys`` keys, always a power of two."""
    return min(MAX_WORDS, 1 << (n_keys // _KEYS_PER_WORD).bit_length())


def word_index(keys: np.ndarray, n_words: int) -> np.ndarray:
    return keys >> _WORD_SHIFT & n_words - 1


def bit_mask(keys: np.ndarray) -> np.ndarray:
    return reduce(operator.or_, [1 << (keys >> shift & 63) for shift in _BIT_SHIFTS])
