"""Vectorized tokenization of text batches into flat arrays, with related array utilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = 0x20

# Translation tables that map token delimiters to spaces. The first preserves case; the others lowercase A-Z.
WHITESPACE_BYTE_MAP = bytes(
    SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_WHITESPACE_BYTE_MAP = WHITESPACE_BYTE_MAP.lower()
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` spans tokens ``offsets[t]:offsets[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation_table), np.uint8
        )
        in_token = data != SPACE
        starts, ends = (
            (np.flatnonzero(in_token[1:] != in_token[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in encoded], np.int64))
            + 1
        )
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def cut_at(self, positions: np.ndarray) -> TokenizedTexts:
        """Return the same texts with tokens split at the given byte positions, which must fall inside tokens."""
        starts, ends = (
            np.sort(np.append(bounds, positions), kind="stable")
            for bounds in (self.starts, self.ends)
        )
        return TokenizedTexts(
            self.data,
            starts,
            ends,
            np.searchsorted(starts, self.text_starts),
            self.text_starts,
        )

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.data != SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Compute a 64-bit hash of each token in ``selection`` (all by default), reading eight bytes at a time."""
        chunks = sliding_uint64_view(self.data)
        starts = self.starts[selection]
        lengths = self.ends[selection] - starts
        hashes = (
            mix64(chunks[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip"))
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_tokens = np.flatnonzero(lengths > 8)
        parent_idx, chunk_idx = explode_indices((lengths[long_tokens] - 1) // 8)
        token_idx = long_tokens[parent_idx]
        byte_offsets = 8 * chunk_idx + 8
        tail_chunks = (
            chunks[starts[token_idx] + byte_offsets]
            & LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes, token_idx, mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64))
        )
        return hashes

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets from the start of their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each position as a little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def explode_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_list_array(
    parent_indices: np.ndarray, values: pa.Array | np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` Arrow lists. The input must be sorted by parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32),
        values,
    )
