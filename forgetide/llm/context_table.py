"""A sharded table of next-byte statistics, with one row per (context, byte) pair observed in a corpus.

A key is the hash of a context, with the next byte in its lowest eight bits. Its ``log_odds`` pack eight signed bytes:
the log-odds of each bit of that byte, given the context and the preceding bits. The contexts with the most
occurrences per key are broadcast, up to a fixed number of keys (the head). The rest are joined shard by shard (the
tail). Results do not depend on the split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.llm.blocks import (
    LabelledRecords,
    map_blocks,
    stack_records,
    sum_by_key,
    total,
    unpack_records,
)
from forgetide.llm.columns import text_or_empty
from forgetide.llm.tasks import bounded_slices, map_texts
from forgetide.llm.weight_table import HEAD_KEYS
from forgetide.llm.words import GOLDEN_GAMMA, counts_to_offsets, mark_run_starts
from forgetide.session import materialize_as_table

LOG_ODDS_UNIT = 1 / 12

# Maps texts to chunks of (text index of each byte, keys indexed by predictor and byte).
KeyExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]]
# Keys or windows, and their occurrence counts.
Counts = tuple[np.ndarray, np.ndarray]
# Batches of texts, each paired with the tail entries for its keys that are missing from the head.
BatchesWithTails = Iterator[tuple[pa.RecordBatch, "Entries"]]

_PSEUDO_COUNT = 0.2
_PRIORITIES_PER_DOUBLING = 64
_BATCH_BYTES, _UNPACKED_BYTES = 1 << 19, 1 << 22
_FLUSH_KEYS, _KEYS_PER_BATCH = 1 << 21, 1 << 16
_MAX_SLOT_BITS, _ROWS_PER_BUCKET = 20, 16
_TEXT_BYTES_PER_SHARD = 1 << 22
_MIN_SHARD_BITS = 10
_TEXT_BYTES_PER_GROUP = 1 << 20
_MIN_GROUPS = 1 << 10
_BYTES_TOGETHER, _ROWS_TOGETHER = 1 << 22, 1 << 12
_NOTHING = np.zeros(0, np.int64)
_BLOCKS = "shard long, keys binary, values binary"
# Indexed by the XOR of two keys: shared leading bits keep their log-odds, the next is negated and the rest are zeroed.
_SIGNS = np.array(
    [
        ([1] * 8 + [-1] + [0] * 8)[difference.bit_length() :][:8]
        for difference in range(257)
    ],
    np.int8,
)


@dataclass(frozen=True)
class Entries:
    """A subset of the table's rows, sorted by key."""

    keys: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, log_odds: np.ndarray) -> Entries:
        order = np.argsort(keys)
        return cls(keys[order], log_odds[order])

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log-odds and whether its context was found.

        Log-odds for an unseen byte are derived from the nearest observed byte in the same context.
        """
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        positions = self._places(keys)
        left_xor, right_xor = (
            (self.keys.take(idx, mode="clip") ^ keys).view(np.uint64)
            for idx in (positions - 1, positions)
        )
        difference = np.minimum(np.minimum(left_xor, right_xor), 256).view(np.int64)
        nearest = self.log_odds.take(positions - (left_xor < right_xor), mode="clip")
        return (nearest.view(np.int8) * _SIGNS.take(difference, axis=0).ravel()).view(
            np.int64
        ), difference < 256

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's lower-bound index, clamped to the last row, using a vectorized binary search.

        Advancing all keys in lockstep lets the CPU overlap memory reads that ``np.searchsorted`` makes sequentially.
        """
        shift, offsets, depth = self._directory
        keys = keys.clip(self.keys[0], self.keys[-1])
        positions = offsets.take(self._buckets(keys, shift)).astype(np.intp)
        for level in reversed(range(depth)):
            positions += (
                self.keys[(1 << level) - 1 :].take(positions, mode="clip") < keys
            ) * (1 << level)
        return positions

    @cached_property
    def _directory(self) -> tuple[int, np.ndarray, int]:
        """Index of equal-width key buckets: (bucket width in bits, bucket row offsets, maximum search depth)."""
        key_range = int(self.keys[-1]) - int(self.keys[0])
        shift = max(
            key_range.bit_length()
            - (len(self.keys) // _ROWS_PER_BUCKET + 1).bit_length(),
            0,
        )
        bucket_sizes = np.bincount(self._buckets(self.keys, shift))
        return (
            shift,
            counts_to_offsets(bucket_sizes).astype(np.uint32),
            int(bucket_sizes.max()).bit_length(),
        )

    def _buckets(self, keys: np.ndarray, shift: int) -> np.ndarray:
        return ((keys - self.keys[0]).view(np.uint64) >> shift).view(np.int64)


class BroadcastHead:
    """The part of the table broadcast to every task. Hash slots let frequent keys and contexts skip the binary search.

    Slots are broadcast as row indices only. An empty slot points to row 0, which is correct for any key matching it.
    """

    def __init__(
        self, keys: np.ndarray, log_odds: np.ndarray, counts: np.ndarray
    ) -> None:
        order = np.argsort(keys)
        self.entries = Entries(keys[order], log_odds[order])
        self._bits = min(max(len(keys), 1).bit_length(), _MAX_SLOT_BITS)
        rarest_first = np.argsort(counts[order])
        self._key_rows, self._context_rows = np.zeros((2, 1 << self._bits), np.uint32)
        self._key_rows[self._key_slots(self.entries.keys[rarest_first])] = rarest_first
        self._context_rows[self._context_slots(self.entries.keys[rarest_first])] = (
            rarest_first
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's log-odds and the indices of keys whose context is missing from the head."""
        if not len(self.entries.keys):
            return np.zeros(len(keys), np.int64), np.arange(len(keys))
        slot_keys, log_odds = self._by_slot.take(
            self._key_slots(keys), axis=0, mode="wrap"
        ).T
        slot_misses = np.flatnonzero(slot_keys != keys)
        log_odds = log_odds.copy()
        log_odds[slot_misses], found = self.entries.search(keys[slot_misses])
        return log_odds, slot_misses[~found]

    def lacking(self, keys: np.ndarray) -> np.ndarray:
        """Return only the indices of keys whose context is missing. This is cheaper than :meth:`look_up`."""
        if not len(self.entries.keys):
            return np.arange(len(keys))
        slot_keys = self._contexts_by_slot.take(self._context_slots(keys), mode="wrap")
        slot_keys ^= keys
        slot_misses = np.flatnonzero(slot_keys.view(np.uint64) > 0xFF)
        return slot_misses[~self.entries.search(keys[slot_misses])[1]]

    @cached_property
    def _by_slot(self) -> np.ndarray:
        slots = np.empty((len(self._key_rows), 2), np.int64)
        for offset in range(0, len(slots), _KEYS_PER_BATCH):
            rows = self._key_rows[offset : offset + _KEYS_PER_BATCH]
            slots[offset : offset + len(rows)] = stack_records(
                self.entries.keys[rows], self.entries.log_odds[rows]
            )
        return slots

    @cached_property
    def _contexts_by_slot(self) -> np.ndarray:
        return self.entries.keys[self._context_rows]

    def _key_slots(self, keys: np.ndarray) -> np.ndarray:
        return self._context_slots(keys.view(np.uint64) * GOLDEN_GAMMA)

    def _context_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) >> 64 - self._bits).view(np.int64)


class ContextTable:
    """The materialized ``rows`` from :func:`count_contexts`, of which at most ``head_keys`` are broadcast."""

    def __init__(
        self, rows: DataFrame, shard_bits: int, head_keys: int = HEAD_KEYS
    ) -> None:
        priority_counts = rows.groupBy("priority").count()
        cumulative = priority_counts.withColumn(
            "keys", F.sum("count").over(Window.orderBy(F.desc("priority")))
        )
        cutoff = (
            cumulative.filter(F.col("keys") > head_keys)
            .agg(F.max("priority"))
            .first()[0]
            or 0
        )
        head = (
            rows.filter(F.col("priority") > cutoff)
            .select("key", "log_odds", "count")
            .toArrow()
        )
        self.head = rows.sparkSession.sparkContext.broadcast(
            BroadcastHead(*(column.to_numpy() for column in head.columns))
        )
        self.rows, self._shard_bits = rows, shard_bits
        self._tail = (
            rows.filter(F.col("priority") <= cutoff).select("key", "log_odds")
            if cutoff
            else None
        )

    def map_with_tails(
        self,
        docs: DataFrame,
        extract_keys: KeyExtractor,
        func: Callable[[BatchesWithTails], Iterable[dict]],
        schema: StructType,
    ) -> DataFrame:
        """Like :func:`map_texts`, but pair each batch with the tail entries it needs. Scans ``docs`` three times.

        Texts are grouped so that each group's lookup results are shuffled as blocks; the number of groups grows with
        the input size. The group is a hash of the text and the ``salt`` column, which spreads duplicates.
        """
        if self._tail is None:
            return map_texts(
                docs,
                lambda batches: func((batch, NO_ENTRIES) for batch in batches),
                schema,
                _TEXT_BYTES_PER_GROUP,
            )
        num_groups = max(_MIN_GROUPS, _total_text_bytes(docs) // _TEXT_BYTES_PER_GROUP)
        labelled_docs = docs.withColumn(
            "label", F.pmod(F.hash("salt", text_or_empty()), num_groups)
        )
        tail_entries = self._answer(
            self._ask(labelled_docs.select("label", "text"), extract_keys)
        )
        combined = tail_entries.unionByName(labelled_docs, allowMissingColumns=True)
        by_group = combined.repartition("label").sortWithinPartitions(
            "label", F.isnull("data")
        )
        return map_texts(
            by_group,
            lambda batches: func(_together(_attach_tail_entries(batches))),
            schema,
        )

    def _ask(self, texts: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        """Build lookup requests: blocks of keys missing from the head, with the labels of the requesting groups."""
        head, shard_bits = self.head, self._shard_bits

        def pack_requests(
            chunks: list[tuple[np.ndarray, np.ndarray]],
        ) -> Iterator[dict]:
            if chunks:
                keys, labels = map(np.concatenate, zip(*chunks, strict=True))
                order = np.argsort(keys, kind="stable")
                distinct_idx = order[mark_run_starts(keys[order], labels[order])]
                yield from _blocks(keys[distinct_idx], labels[distinct_idx], shard_bits)

        def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            chunks, num_buffered = [], 0
            for batch in batches:
                labels = batch["label"].to_numpy()
                for text_indices, keys in extract_keys(batch["text"]):
                    missing_idx = head.value.lacking(keys.ravel())
                    chunks.append(
                        (
                            keys.take(missing_idx),
                            labels[text_indices[missing_idx % len(text_indices)]],
                        )
                    )
                    num_buffered += len(missing_idx)
                    if num_buffered >= _FLUSH_KEYS // 8:
                        yield from pack_requests(chunks)
                        chunks, num_buffered = [], 0
            yield from pack_requests(chunks)

        return map_texts(texts, build_requests, _BLOCKS, _BATCH_BYTES)

    def _answer(self, requests: DataFrame) -> DataFrame:
        """Look up requests in the tail. Each task loads one shard at a time and streams that shard's requests."""
        shard_bits = self._shard_bits

        def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = Entries.of(
                    batch["key"].to_numpy(), batch["log_odds"].to_numpy()
                )
                yield from map(
                    pa.record_batch, _blocks(entries.keys, entries.log_odds, shard_bits)
                )

        def resolve_requests(batches: Iterator[pa.RecordBatch]) -> LabelledRecords:
            for shard in _iter_shards(batches):
                entries = NO_ENTRIES
                for is_request, blocks in groupby(shard, itemgetter("asks")):
                    if not is_request:
                        entries = Entries.of(
                            *map(
                                np.concatenate,
                                zip(*_unpack_blocks(blocks, np.int64), strict=True),
                            )
                        )
                        continue
                    for keys, labels in _unpack_blocks(blocks, np.int32):
                        log_odds, found = entries.search(keys)
                        yield labels[found], stack_records(keys[found], log_odds[found])

        tail = self._tail.mapInArrow(pack_entries, _BLOCKS).withColumn(
            "asks", F.lit(False)
        )
        combined = requests.withColumn("asks", F.lit(True)).unionByName(tail)
        by_shard = combined.repartition("shard").sortWithinPartitions("shard", "asks")
        return map_blocks(by_shard, resolve_requests)


NO_ENTRIES = Entries(_NOTHING, _NOTHING)


class _ChunkedCounter:
    """Counts values incrementally by sorting about ``chunk_size`` of them at a time."""

    def __init__(self, chunk_size: int) -> None:
        self._at_once = chunk_size
        self._clear()

    def add(self, values: np.ndarray) -> None:
        self._waiting.append(values)
        self._held += len(values)
        if self._held >= self._at_once:
            self._recent.append(_counted(self._waiting))
            self._waiting, self._held = [_NOTHING], 0
            if sum(len(counts) for _, counts in self._recent) >= self._at_once // 2:
                self._totals, self._recent = (
                    _merge_counts(self._totals, *self._recent),
                    [],
                )

    @property
    def distinct(self) -> int:
        """The number of distinct values, excluding those not yet merged into the totals."""
        return len(self._totals[0])

    def take(self) -> Counts:
        """Return all counts sorted by value and reset the counter."""
        partial_counts = self._totals, *self._recent, _counted(self._waiting)
        self._clear()
        return _merge_counts(*partial_counts)

    def _clear(self) -> None:
        self._totals, self._recent, self._waiting, self._held = (
            (_NOTHING, _NOTHING),
            [],
            [_NOTHING],
            0,
        )


def count_contexts(
    docs: DataFrame, extract_keys: KeyExtractor
) -> tuple[DataFrame, int]:
    """Return a materialized table with one row per key, and the number of leading key bits that identify a shard."""
    return count_windows(
        docs,
        lambda texts: ((_NOTHING, keys.ravel()) for _, keys in extract_keys(texts)),
        lambda *_: (),
    )


def count_windows(
    docs: DataFrame,
    extract_windows: Callable[[pa.Array], Iterable[tuple[np.ndarray, np.ndarray]]],
    windows_to_keys: Callable[[np.ndarray, np.ndarray], Iterable[Counts]],
) -> tuple[DataFrame, int]:
    """Like :func:`count_contexts`, but sort less data when one text window determines several keys.

    ``extract_windows`` yields chunks of windows, along with the keys that cannot be derived from a window. Each task
    pre-aggregates its windows, then calls ``windows_to_keys`` to convert the distinct windows and their counts to keys.
    """
    shard_bits = max(
        _MIN_SHARD_BITS, (_total_text_bytes(docs) // _TEXT_BYTES_PER_SHARD).bit_length()
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        window_counter = _ChunkedCounter(_FLUSH_KEYS // 2)
        key_counter = _ChunkedCounter(_FLUSH_KEYS // 2)

        def flush() -> Iterator[dict]:
            yield from _blocks(*key_counter.take(), shard_bits)
            for key_counts in windows_to_keys(*window_counter.take()):
                yield from _blocks(*_merge_counts(key_counts), shard_bits)

        for batch in batches:
            for windows, keys in extract_windows(batch["text"]):
                window_counter.add(windows)
                key_counter.add(keys)
                if window_counter.distinct + key_counter.distinct >= _FLUSH_KEYS:
                    yield from flush()
        yield from flush()

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            totals = _NOTHING, _NOTHING
            for key_counts in _unpack_blocks(shard, np.int64):
                totals = _merge_counts(totals, key_counts)
            yield pa.record_batch(_build_table_columns(*totals))

    partial_counts = map_texts(
        docs.select("text"), count_partition, _BLOCKS, _BATCH_BYTES
    )
    by_shard = partial_counts.repartition("shard").sortWithinPartitions("shard")
    counts_df = by_shard.mapInArrow(
        aggregate_shards,
        "key long, count long, priority long, log_odds long, left_out long",
    )
    return materialize_as_table(counts_df, "contexts"), shard_bits


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def _attach_tail_entries(batches: Iterator[pa.RecordBatch]) -> BatchesWithTails:
    """Stream text batches paired with their group's tail entries. Each group's entries must precede its texts."""

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            is_text = batch["data"].is_null().to_numpy(zero_copy_only=False)
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(labels, is_text)), len(batch)]
            ):
                yield labels[start], is_text[start], batch[start:end]

    for _, group in groupby(iter_runs(), itemgetter(0)):
        tail = NO_ENTRIES
        for is_text, run in groupby(group, itemgetter(1)):
            if is_text:
                for *_, batch in run:
                    yield from (
                        (batch[chunk], tail)
                        for chunk in bounded_slices(
                            batch["text"], _TEXT_BYTES_PER_GROUP
                        )
                    )
            else:
                tail_records = (unpack_records(batch["data"], 2) for *_, batch in run)
                tail = Entries.of(
                    *total(
                        tail_records,
                        lambda records: sum_by_key(records[:, 0], records, 2),
                    ).T
                )


def _together(batches: BatchesWithTails) -> BatchesWithTails:
    """Coalesce small batches and their entries up to a size limit, so that long texts are vectorized with others."""
    while True:
        buffered, num_bytes, num_rows = [], 0, 0
        for batch, tail in batches:
            buffered.append((batch, tail.keys, tail.log_odds))
            num_bytes = num_bytes + batch.nbytes + 2 * tail.keys.nbytes
            num_rows = num_rows + len(batch)
            if num_bytes >= _BYTES_TOGETHER or num_rows >= _ROWS_TOGETHER:
                break
        if not buffered:
            return
        text_batches, keys, log_odds = zip(*buffered, strict=True)
        keys, first_idx = np.unique(np.concatenate(keys), return_index=True)
        tail = Entries(keys, np.concatenate(log_odds)[first_idx])
        # Use the system allocator: Arrow's default pool retains freed memory, so NumPy could not reuse it.
        combined = pa.Table.from_batches(text_batches).combine_chunks(
            pa.system_memory_pool()
        )
        del buffered, text_batches, log_odds, first_idx
        for batch in combined.to_batches():
            yield batch, tail


def _blocks(keys: np.ndarray, values: np.ndarray, shard_bits: int) -> Iterator[dict]:
    """Pack sorted keys and their values into per-shard rows, which are far cheaper to shuffle than one row per key."""
    for offset in range(0, len(keys), _KEYS_PER_BATCH):
        batch = slice(offset, offset + _KEYS_PER_BATCH)
        shards = keys[batch] >> 64 - shard_bits
        starts = np.flatnonzero(mark_run_starts(shards))
        bounds = list(pairwise([*starts.tolist(), len(shards)]))
        packed = [
            [array[start:end].tobytes() for start, end in bounds]
            for array in (keys[batch], values[batch])
        ]
        yield {"shard": shards[starts], "keys": packed[0], "values": packed[1]}


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    return (shard for _, shard in groupby(blocks, itemgetter("shard")))


def _unpack_blocks(
    blocks: Iterable[dict], value_dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and values of ``blocks`` in chunks of bounded size."""
    keys, values = bytearray(), bytearray()
    for block in blocks:
        if len(keys) >= _UNPACKED_BYTES:
            yield np.frombuffer(keys, np.int64), np.frombuffer(values, value_dtype)
            keys, values = bytearray(), bytearray()
        keys += block["keys"]
        values += block["values"]
    yield np.frombuffer(keys, np.int64), np.frombuffer(values, value_dtype)


def _counted(chunks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys across ``chunks`` and their occurrence counts."""
    keys = np.concatenate(chunks)
    keys.sort()
    starts = np.flatnonzero(mark_run_starts(keys))
    return keys[starts], np.diff(starts, append=len(keys))


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into sorted distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    counts = counts[order]
    ends = np.flatnonzero(np.roll(mark_run_starts(keys), -1))
    return keys[ends], np.diff(counts.cumsum(out=counts)[ends], prepend=0)


def _build_table_columns(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Build the table's columns from all of a shard's sorted keys. ``left_out`` holds the leave-one-out log-odds."""

    def sum_by_prefix(low_bits: int) -> np.ndarray:
        starts = np.flatnonzero(mark_run_starts(keys >> low_bits))
        return np.add.reduceat(counts, starts).repeat(np.diff(starts, append=len(keys)))

    prefix_counts = np.column_stack(
        [sum_by_prefix(low_bits) for low_bits in range(8, -1, -1)]
    )
    same = prefix_counts[:, 1:]
    other = -np.diff(prefix_counts)
    log_odds_columns = {
        "log_odds": _log_odds(same, other),
        "left_out": _log_odds(same - 1, other),
    }
    # Broadcasting a context costs one head row per key and saves one tail lookup per occurrence.
    sizes = np.diff(np.flatnonzero(mark_run_starts(keys >> 8)), append=len(keys))
    priority = 1 + (
        _PRIORITIES_PER_DOUBLING * np.log2(prefix_counts[:, 0] / sizes.repeat(sizes))
    ).astype(np.int64)
    return {"key": keys, "count": counts, "priority": priority, **log_odds_columns}


def _log_odds(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    unquantized = np.log((same + _PSEUDO_COUNT) / (other + _PSEUDO_COUNT))
    return (
        np.round(unquantized / LOG_ODDS_UNIT)
        .clip(-127, 127)
        .astype(np.int8)
        .ravel()
        .view(np.int64)
    )
