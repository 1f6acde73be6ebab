"""Sum weights over each document's keys like :mod:`weight_table`, for tables about as large as the corpus.

Table entries, lookup requests and results are shuffled as packed blocks. Each table record holds a unique key and its
weight, labelled by priority.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm import blocks
from forgetide.llm.blocks import (
    BLOCK_SCHEMA,
    Batches,
    LabelledRecords,
    shuffle_by_shard,
    float_column,
    map_blocks,
    stack_records,
    shard_of,
)
from forgetide.llm.key_filter import (
    BloomFilter,
    bit_mask,
    filter_size_in_words,
    word_index,
)
from forgetide.llm.tasks import map_texts
from forgetide.llm.weight_table import BroadcastHead
from forgetide.session import scratch_tables, materialize_as_table

# Maps texts to (text index of each matrix column, key matrix). Only keys in even rows count towards n_found.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BATCH_BYTES, _BATCHES_AT_ONCE = 1 << 19, 128
_ENTRY_BYTES = 16
_PRIORITIES_PER_DOUBLING = 8
_WORDS_PER_SHARD = 1 << 14


def entries(
    keys: np.ndarray, weights: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build table records labelled by priority. Keys that occurred once have priority 0."""
    return (_PRIORITIES_PER_DOUBLING * np.log2(occurrences)).astype(
        np.int32
    ), stack_records(keys, weights)


def sum_weights(
    texts: DataFrame,
    slices: Sequence[tuple[KeyExtractor, DataFrame, int]],
    head_keys: int,
) -> DataFrame:
    """Materialize one row of ``n_found`` and ``weight`` per ``owner``, a 63-bit id shared only by identical texts.

    Each slice is a (key extractor, table, shard count) tuple, and at least one is required. Each slice is merged into
    running totals that replace the previous ones, so storage does not grow with the number of slices.
    """
    totals = []
    with ExitStack() as stack:
        for keys_of, table, shards in slices:
            with stack.pop_all(), _partial_sums(
                texts, keys_of, table, shards, head_keys
            ) as sums:
                materialize = stack.enter_context(scratch_tables(texts.sparkSession))
                totals = [
                    materialize(
                        map_blocks(
                            shuffle_by_shard(shards, sums, *totals), _totals, shards
                        )
                    )
                ]
        schema = "owner long, n_found long, weight double"
        n_slices = len(slices)
        return materialize_as_table(
            totals[0].mapInArrow(
                lambda batches: _average_by_owner(batches, n_slices), schema
            ),
            "weight-sums",
        )


@contextmanager
def _partial_sums(
    texts: DataFrame,
    keys_of: KeyExtractor,
    table: DataFrame,
    shards: int,
    head_keys: int,
) -> Iterator[DataFrame]:
    """Yield one slice's sums as blocks labelled by owner shard. The slice stays on disk until the context exits."""
    with scratch_tables(texts.sparkSession) as materialize:
        table = materialize(table).coalesce(blocks.task_count(table, shards))
        cutoff, tail_keys = _find_priority_cutoff(table, head_keys)
        in_tail = F.col("label") <= cutoff
        head_entries = np.concatenate(
            [
                np.zeros((0, 2), np.int64),
                *_iter_entries(_collect_batches(table.where(~in_tail))),
            ]
        )
        tail_filter = _build_bloom_filter(table.where(in_tail), tail_keys, shards)
        head = texts.sparkSession.sparkContext.broadcast(
            BroadcastHead(
                pd.Index(head_entries[:, 0].copy()),
                float_column(head_entries, 1).copy(),
                tail_filter,
            )
        )

        def build_requests(batches: Batches) -> Iterator[dict]:
            return _ask(batches, keys_of, head.value, shards)

        try:
            requests = map_texts(texts, build_requests, BLOCK_SCHEMA, _BATCH_BYTES)
            tail = map_blocks(table.where(in_tail), _shard_by_key, shards)
            yield map_blocks(
                shuffle_by_shard(shards, tail, requests), _sum_lookup_weights, shards
            )
        finally:
            head.destroy()


def _find_priority_cutoff(table: DataFrame, head_keys: int) -> tuple[int, int]:
    """Return the tail's highest priority and key count. Keys that occurred once are broadcast only if all keys fit."""
    sizes = table.groupBy("label").agg(F.sum(F.octet_length("data"))).collect()
    head_bytes = 0
    for priority, size in sorted(sizes, reverse=True):
        if head_bytes + size > head_keys * _ENTRY_BYTES:
            return (
                priority,
                (sum(size for _, size in sizes) - head_bytes) // _ENTRY_BYTES,
            )
        head_bytes += size
    return -1, 0


def _collect_batches(df: DataFrame) -> Batches:
    return (batch for batch in df.toArrow().to_batches() if len(batch))


def _iter_entries(batches: Batches) -> Iterator[np.ndarray]:
    return (blocks.unpack_records(batch["data"], 2) for batch in batches)


def _shard_by_key(batches: Batches, shards: int) -> LabelledRecords:
    return (
        (shard_of(records[:, 0], shards), records) for records in _iter_entries(batches)
    )


def _build_bloom_filter(table: DataFrame, n_keys: int, shards: int) -> BloomFilter:
    """Build each range of the filter's 64-bit words on the executors, and collect only the words to the driver."""
    # Halve the filter size: every executor holds a copy, so the memory saved outweighs a few more false positives.
    n_words = filter_size_in_words(n_keys // 2)
    range_size = min(n_words, _WORDS_PER_SHARD)

    def label_by_range(batches: Batches) -> LabelledRecords:
        return (
            (word_index(records[:, 0], n_words) // range_size, records[:, :1])
            for records in _iter_entries(batches)
        )

    def set_bits(batches: Batches) -> Batches:
        for label, chunks in blocks.iter_shards(batches):
            range_words = np.zeros(range_size, np.int64)
            for _, records in chunks:
                np.bitwise_or.at(
                    range_words,
                    word_index(records[:, 0], range_size),
                    bit_mask(records[:, 0]),
                )
            yield pa.record_batch({"label": [label], "data": [range_words.tobytes()]})

    words = np.zeros((n_words // range_size, range_size), np.int64)
    if n_keys:
        ranges = shuffle_by_shard(shards, map_blocks(table, label_by_range)).mapInArrow(
            set_bits, "label long, data binary"
        )
        with scratch_tables(table.sparkSession) as materialize:
            for batch in _collect_batches(materialize(ranges)):
                words[batch["label"].to_numpy()] = blocks.unpack_records(
                    batch["data"], range_size
                )
    return BloomFilter(words.ravel())


def _ask(
    batches: Batches, keys_of: KeyExtractor, head: BroadcastHead, shards: int
) -> Iterator[dict]:
    """Yield blocks of tail lookup requests, plus blocks of per-text head sums with labels offset by ``shards``.

    A request is (key, owner), where the owner's lowest bit is set if the key does not count towards ``n_found``.
    A sum record is (owner, number of keys found, total weight, row count).
    """
    head_sums = []

    def iter_requests() -> LabelledRecords:
        for batch in batches:
            owners, (text_indices, keys) = batch["owner"].to_numpy() << 1, keys_of(
                batch["text"]
            )
            indices = head.keys.get_indexer(keys.ravel()).reshape(keys.shape)
            in_head = indices >= 0
            weights = (
                (head.weights.take(indices) * in_head).sum(axis=0)
                if len(head.weights)
                else np.zeros(len(text_indices))
            )
            n_found = np.bincount(
                text_indices, in_head[::2].sum(axis=0), len(batch)
            ).astype(np.int64)
            weight = np.bincount(text_indices, weights, len(batch)).astype(np.float64)
            head_sums.append(
                (
                    shards + shard_of(owners, shards),
                    stack_records(owners, n_found, weight, np.ones_like(owners)),
                )
            )
            for row, row_keys in enumerate(keys):
                missing = np.flatnonzero(~in_head[row])
                pending = missing[head.tail_filter.may_hold(row_keys[missing])]
                lookup_keys = row_keys[pending]
                yield shard_of(lookup_keys, shards), stack_records(
                    lookup_keys, owners[text_indices[pending]] | row % 2
                )
            if len(head_sums) == _BATCHES_AT_ONCE:
                return

    while True:
        yield from blocks.pack_blocks(iter_requests())
        if not head_sums:
            return
        yield from blocks.pack_blocks(head_sums)
        head_sums.clear()


def _sum_lookup_weights(batches: Batches, shards: int) -> LabelledRecords:
    """Aggregate by owner: first the tail lookup results, then the head sums, whose labels sort last."""

    def split_batches() -> Iterator[tuple[bool, pa.RecordBatch]]:
        for batch in batches:
            split = np.searchsorted(batch["label"].to_numpy(), shards)
            yield from (
                (is_head, part)
                for is_head, part in ((False, batch[:split]), (True, batch[split:]))
                if len(part)
            )

    def sum_matches(requests: np.ndarray, matches: np.ndarray) -> np.ndarray:
        owners = requests[:, 1]
        return _sum_by_owner(
            stack_records(
                owners & ~1, ~owners & 1, matches[:, 1], np.zeros_like(owners)
            )
        )

    for is_head, group in groupby(split_batches(), itemgetter(0)):
        parts = (part for _, part in group)
        if is_head:
            chunks = (blocks.unpack_records(part["data"], 4) for part in parts)
        else:
            chunks = starmap(sum_matches, blocks.iter_shard_matches(parts))
        yield from (
            (shard_of(sums[:, 0], shards), sums)
            for sums in blocks.pre_aggregate(chunks, _sum_by_owner)
        )


def _sum_by_owner(sums: np.ndarray) -> np.ndarray:
    group_ids, owners = pd.factorize(sums[:, 0])
    n_found, n_rows = (
        np.bincount(group_ids, sums[:, column]).astype(np.int64) for column in (1, 3)
    )
    return stack_records(
        owners, n_found, np.bincount(group_ids, float_column(sums, 2)), n_rows
    )


def _totals(batches: Batches, shards: int) -> LabelledRecords:
    return (
        (shard_of(sums[:, 0], shards), sums)
        for sums in blocks.iter_shard_totals(batches, _sum_by_owner)
    )


def _average_by_owner(batches: Batches, n_slices: int) -> Batches:
    """Divide each owner's totals by its row count, correcting for rows being counted once per slice."""
    for batch in batches:
        sums = blocks.unpack_records(batch["data"], 4)
        owners = sums[:, 0]
        n_found = sums[:, 1]
        n_rows = sums[:, 3] // n_slices
        yield pa.record_batch(
            {
                "owner": owners >> 1,
                "n_found": n_found // n_rows,
                "weight": float_column(sums, 2) / n_rows,
            }
        )
