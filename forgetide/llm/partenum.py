"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into bands by size, and a pair is matched in the band of its smaller set. Within a band, the Jaccard
threshold bounds the pair's Hamming distance to ``k`` shingles. The shingle space is split into ``n > k / 2`` partitions
of three parts each. For every choice of two parts in a partition, a set's signature is a hash of its shingles in them.
Changing all of a partition's signatures takes two differing shingles, so a similar pair shares at least ``2n - k``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forgetide.llm.words import (
    GOLDEN_GAMMA,
    LOWERCASE_WHITESPACE_BYTE_MAP,
    TokenizedTexts,
    explode_indices,
    mix64,
    counts_to_offsets,
    mark_run_starts,
)

_PARTS = 3
_PARTITIONS_PER_DIFFERENCE = 0.625
_MIN_BAND_RATIO = 1.4
_MAX_SET_SIZE = 1 << 31
_BAND_MASK = 0x7F


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets. Set ``i`` is the sorted 64-bit hashes from ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's distinct ``width``-word shingles. A shorter text yields one, or none if it has no words."""
        words = TokenizedTexts.of(texts, LOWERCASE_WHITESPACE_BYTE_MAP)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
        rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        text_indices, positions = explode_indices(counts)
        hashes = mix64(
            rolling_hashes[
                words.offsets[text_indices] + width * text_indices + positions
            ]
        )
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        distinct_mask = mark_run_starts(text_indices, hashes)
        return cls(
            hashes[distinct_mask],
            counts_to_offsets(distinct_mask)[counts_to_offsets(counts)],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def as_bytes(self) -> list[bytes]:
        return [
            set_hashes.tobytes()
            for set_hashes in np.split(self.hashes, self.offsets[1:-1])
        ]


class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``. A signature's low bits encode its band."""

    def __init__(self, percent: int) -> None:
        if not 0 < percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")
        self.percent = percent
        # Each band spans at least the maximum size ratio of a similar pair, so a set has signatures in at most two.
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(_MIN_BAND_RATIO, 100 / percent)) + 1
            )
        self._tops = np.array(upper_bounds)
        self._differences = self._tops * (100 - percent) // percent
        self._partitions = (
            np.round(self._differences * _PARTITIONS_PER_DIFFERENCE).astype(np.int64)
            + 1
        )

    def signatures(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures for a batch as parallel arrays of set indices and 64-bit signatures."""
        bands = np.searchsorted(self._tops, sets.sizes)
        min_match_bands = np.searchsorted(
            self._tops, -(-sets.sizes * self.percent // 100)
        )
        band_signatures = [
            self._sign(sets, bands, sets.sizes > 0),
            self._sign(sets, bands - 1, min_match_bands < bands),
        ]
        set_indices, signatures = map(
            np.concatenate, zip(*band_signatures, strict=True)
        )
        return set_indices, signatures

    def spare(self, signature: Column, set_size: Column) -> Column:
        """Return how many signatures a set can drop in this band and still share one with every similar set."""
        max_distance, partitions = (
            F.lit(values.tolist())[band_of(signature)]
            for values in (self._differences, self._partitions)
        )
        return (
            2 * partitions
            - F.least(
                max_distance, F.floor(set_size * (100 - self.percent) / self.percent)
            )
            - 1
        )

    def _sign(
        self, sets: ShingleSets, bands: np.ndarray, set_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        partitions = self._partitions[bands] * set_mask
        sizes = sets.sizes * set_mask
        hashes = sets.hashes[np.repeat(set_mask, sets.sizes)]
        part_offsets = counts_to_offsets(partitions * _PARTS)
        part_indices = (hashes >> 32).view(np.int64) * np.repeat(
            partitions * _PARTS, sizes
        ) >> 32
        part_sums = np.zeros(part_offsets[-1], np.uint64)
        np.add.at(part_sums, np.repeat(part_offsets[:-1], sizes) + part_indices, hashes)

        by_partition = part_sums.reshape(-1, _PARTS)
        leave_one_out_sums = (sum(by_partition.T)[:, None] - by_partition).ravel()
        set_indices, omitted_parts = explode_indices(partitions * _PARTS)
        signatures = mix64(
            leave_one_out_sums + (omitted_parts + 1).view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        return set_indices, signatures & ~_BAND_MASK | bands[set_indices]


def band_of(signature: Column) -> Column:
    return signature.bitwiseAND(_BAND_MASK).cast("int")
