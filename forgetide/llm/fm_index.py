"""An FM-index over one shard's token ids (Ferragina and Manzini, 2000). All query methods are vectorized."""

from __future__ import annotations

import numpy as np

from forgetide.llm.words import counts_to_offsets, mark_run_starts


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = counts_to_offsets(np.bitwise_count(self._blocks))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._blocks[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[block_indices] + np.bitwise_count(
            self._blocks[block_indices] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree that stores the nodes of each level in one bit vector (Claude and Navarro, 2012).

    Levels split on the least significant bit first, so the leaves are sorted by symbol. A position therefore maps to
    a leaf position equal to the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[RankedBits, int]] = []
        for level in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((RankedBits(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def leaf_positions(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaf positions for ``symbols``, which default to the symbols stored at those positions."""
        for level, (bits, n_zeros) in enumerate(self._levels):
            go_right = bits.at(positions) if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(go_right, n_zeros + ranks, positions - ranks)
        return positions


class FMIndex:
    """A phrase search index over positive integers. Suffix positions are sampled every ``sample_rate`` symbols."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._rows = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1])
        self._sampled = RankedBits(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open suffix array range matching each phrase ``symbols[start:start + length]``."""
        ranges = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active, n_matched = np.flatnonzero(lengths), 0
        while len(active):
            n_matched += 1
            symbol = symbols[starts[active] + lengths[active] - n_matched]
            ranges[:, active] = self._preceding.leaf_positions(
                ranges[:, active], symbol
            )
            active = active[
                (ranges[0, active] < ranges[1, active]) & (lengths[active] > n_matched)
            ]
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row, applying LF-mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.leaf_positions(rows[~is_sampled])
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique 0 sentinel."""
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]

    suffix_array = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    while len(tied_rows):
        order = np.argsort(keys)
        suffixes = suffix_array[tied_rows][order]
        is_run_start = mark_run_starts(keys[order])
        suffix_array[tied_rows] = suffixes
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied_rows = tied_rows.compress(still_tied)
        suffixes = suffixes.compress(still_tied)
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
