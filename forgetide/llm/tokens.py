"""Encode batches of texts as token ids."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from forgetide.llm.words import WHITESPACE_BYTE_MAP, TokenizedTexts

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_WORDS_PER_CALL = 256

_PUNCTUATION = b'.,;:!?)"#$%&*'
_LETTER, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER * bytes([byte]).isalpha() + _MARK * (byte in _PUNCTUATION)
    for byte in range(256)
)
_SEPARATOR = "~"
# Covers every kind of boundary at which texts are split into words.
_PROBE_TEXT = " to  get\ther\n\n. .\r\x0b\x0c1 2 " + "".join(
    f"it{mark} it{mark}{mark}s " for mark in _PUNCTUATION.decode()
)


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens.

    A tokenizer that splits on whitespace and before punctuation encodes a word the same way in any context. For these
    tokenizers, each distinct word in a batch is encoded once and results are kept in a bounded cache. For all other
    tokenizers, each text is encoded in full.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        expected_ids = [self._ids(_PROBE_TEXT).tobytes()]
        self._by_word = (
            len(self._separator) == 1
            and self._by_words(pa.array([_PROBE_TEXT])) == expected_ids
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._by_words(texts)
            if self._by_word
            else [self._ids(text).tobytes() for text in texts.to_pylist()]
        )

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts, WHITESPACE_BYTE_MAP)
        byte_classes = np.frombuffer(
            words.data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        words = words.cut_at(
            np.flatnonzero((byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _MARK))
            + 1
        )
        dict_encoded = words.strings().dictionary_encode()
        ids = pa.array(self._recall(dict_encoded.dictionary), pa.large_binary()).take(
            dict_encoded.indices
        )
        _, offsets, data = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offsets].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(bounds)]

    def _recall(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            chunk = cache_misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                chunk,
                self._together([words[i].decode(errors="replace") for i in chunk]),
                strict=True,
            ):
                encoded[index] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(words[index]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        return encoded

    def _together(self, words: list[str]) -> list[bytes]:
        """Encode separator-joined words in one call, or individually if the separator's id also occurs in a word."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        splits = np.flatnonzero(ids == self._separator).tolist()
        data = ids.tobytes()
        width = ID_TYPE.itemsize
        if len(splits) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        return [
            data[(prev_sep + 1) * width : next_sep * width]
            for prev_sep, next_sep in pairwise([-1, *splits, len(ids)])
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class SharedTokenizer:
    """A broadcastable tokenizer definition. Each worker caches its encoder while its tasks use the broadcast."""

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self._definition)
