"""Pack many small records into a few Spark rows for efficient shuffling.

A record is a row of an int64 matrix, with floats bit-cast to int64. A block is one Spark row of records with the same
``label``, usually their shard. Spark partitions, shuffles and sorts the blocks, and tasks process one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.llm.words import GOLDEN_GAMMA, mark_run_starts

BLOCK_SCHEMA = "label int, width int, data binary"

Batches = Iterator[pa.RecordBatch]
# Chunks of (labels, records), with one label per record.
LabelledRecords = Iterable[tuple[np.ndarray, np.ndarray]]

_HELD_BYTES, _BATCH_BYTES = 1 << 23, 1 << 21
_SHARDS_PER_TASK = 48


def stack_records(*columns: np.ndarray) -> np.ndarray:
    return np.column_stack([column.view(np.int64) for column in columns])


def float_column(records: np.ndarray, column: int) -> np.ndarray:
    return records[:, column].view(np.float64)


def shard_of(keys: np.ndarray, num_shards: int) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_GAMMA >> 32) * num_shards >> 32


def sum_by_key(
    keys: np.ndarray, records: np.ndarray, first_sum_column: int
) -> np.ndarray:
    """Return one record per distinct key, summing the columns from ``first_sum_column`` onwards."""
    group_ids, unique_keys = pd.factorize(keys)
    representative_rows = np.empty(len(unique_keys), np.intp)
    representative_rows[group_ids] = np.arange(len(keys))
    totals = records.take(representative_rows, axis=0)
    for column in range(first_sum_column, records.shape[1]):
        totals[:, column] = np.bincount(group_ids, records[:, column])
    return totals


def pre_aggregate(
    chunks: Iterable[np.ndarray], agg_func: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Apply ``agg_func`` map-side with a bounded buffer, combining most duplicate keys before the shuffle."""
    buffer, buffered_bytes = [], 0
    for records in chunks:
        buffer.append(records)
        buffered_bytes += records.nbytes
        if buffered_bytes >= _HELD_BYTES:
            buffer = [agg_func(np.concatenate(buffer))]
            buffered_bytes = 0
            if buffer[0].nbytes >= _HELD_BYTES:
                yield buffer.pop()
    if any(map(len, buffer)):
        yield agg_func(np.concatenate(buffer))


def pack_blocks(chunks: LabelledRecords) -> Iterator[dict]:
    """Pack records into size-bounded batches of ``BLOCK_SCHEMA`` columns."""
    # Freeing one large array makes the C allocator reuse memory for smaller ones instead of requesting new OS pages.
    np.empty(2 * _HELD_BYTES, np.uint8)
    buffer, buffered_bytes = [], 0
    for labels, records in chunks:
        buffer.append((labels, records))
        buffered_bytes += records.nbytes
        if buffered_bytes >= _HELD_BYTES:
            yield from _blocks(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield from _blocks(buffer)


def unpack_records(data: pa.Array, width: int) -> np.ndarray:
    """Return a zero-copy view of the records in a binary column."""
    _, offsets, values = (data := data.cast(pa.large_binary())).buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [data.offset, data.offset + len(data)]
    ]
    return np.frombuffer(values[start:end] if end > start else b"", np.int64).reshape(
        -1, width
    )


def map_blocks(
    df: DataFrame, func: Callable[..., LabelledRecords], *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition and pack the resulting records into blocks."""
    return df.mapInArrow(
        lambda batches: map(pa.record_batch, pack_blocks(func(batches, *args))),
        BLOCK_SCHEMA,
    )


def task_count(df: DataFrame, num_shards: int) -> int:
    """Return a task count that uses all cores and scales with the data.

    Tasks handle multiple shards because starting a Python task costs more than processing a few of them.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism, num_shards // _SHARDS_PER_TASK
    )


def shuffle_by_shard(num_shards: int, *dfs: DataFrame) -> DataFrame:
    """Union the inputs, repartition by ``label`` and sort each partition by ``label`` and input index (``side``)."""
    tagged = [df.withColumn("side", F.lit(side)) for side, df in enumerate(dfs)]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return combined.repartition(
        task_count(combined, num_shards), "label"
    ).sortWithinPartitions("label", "side")


def iter_shards(
    batches: Batches,
) -> Iterator[tuple[int, Iterator[tuple[int, np.ndarray]]]]:
    """Yield each label in :func:`shuffle_by_shard` output with its size-bounded ``(side, records)`` chunks."""

    def iter_runs() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            labels, sides, widths = (
                batch[name].to_numpy() for name in ("label", "side", "width")
            )
            data = batch["data"].cast(pa.large_binary())
            for start, end in pairwise(
                [*np.flatnonzero(mark_run_starts(labels, sides)), len(batch)]
            ):
                yield int(labels[start]), sides[start], unpack_records(
                    data[start:end], widths[start]
                )

    return (
        (label, (run[1:] for run in shard))
        for label, shard in groupby(iter_runs(), itemgetter(0))
    )


def total(
    chunks: Iterable[np.ndarray], agg_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Aggregate all chunks with ``agg_func``, applying it incrementally so duplicate keys do not accumulate."""
    buffer, buffered_bytes = [], 0
    for records in chunks:
        if buffer and buffered_bytes >= max(_HELD_BYTES, buffer[0].nbytes):
            buffer = [agg_func(np.concatenate(buffer))]
            buffered_bytes = 0
        buffer.append(records)
        buffered_bytes += records.nbytes
    return agg_func(np.concatenate(buffer))


def iter_shard_totals(
    batches: Batches, agg_func: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the :func:`total` of each shard in :func:`shuffle_by_shard` output."""
    return (
        total(map(itemgetter(1), chunks), agg_func)
        for _, chunks in iter_shards(batches)
    )


def iter_shard_matches(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash join :func:`shuffle_by_shard` output on the first column, yielding matching (probe, build) records.

    A task holds one shard of the build side (side 0) in memory and streams the probe side.
    """
    for _, chunks in iter_shards(batches):
        build_records = None
        for side, run in groupby(chunks, itemgetter(0)):
            if side == 0:
                build_records = np.concatenate([records for _, records in run])
                key_index = pd.Index(build_records[:, 0].copy())
            elif build_records is not None:
                for _, probe_records in run:
                    build_indices = key_index.get_indexer(probe_records[:, 0])
                    matched = np.flatnonzero(build_indices >= 0)
                    yield probe_records.take(matched, axis=0), build_records.take(
                        build_indices[matched], axis=0
                    )


def _blocks(chunks: LabelledRecords) -> Iterator[dict]:
    labels, records = map(np.concatenate, zip(*chunks, strict=True))
    # Downcast the labels, since narrow integers are radix sorted in linear time.
    labels = labels.astype(np.min_scalar_type(labels.max()))
    order = np.argsort(labels, kind="stable")
    record_bytes = records[0].nbytes
    for batch_start in range(0, len(order), _BATCH_BYTES // record_bytes):
        indices = order[batch_start : batch_start + _BATCH_BYTES // record_bytes]
        starts = np.flatnonzero(mark_run_starts(labels.take(indices)))
        offsets = (np.append(starts, len(indices)) * record_bytes).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(records.take(indices, axis=0).ravel()),
        ]
        yield {
            "label": labels[indices[starts]].astype(np.int32),
            "width": np.full(len(starts), records.shape[1], np.int32),
            "data": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
