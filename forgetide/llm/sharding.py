"""Assign documents to shards with best-fit-decreasing bin packing, keeping each group in a single shard.

Groups are processed in descending size order, and each goes to the shard with the least free space that can hold it.
The algorithm is sequential, but equal-sized groups are interchangeable and the best-fit shard remains the best fit
until it is full, so packing the histogram of group sizes gives exactly the same result. A corpus of ``n`` bytes has
fewer than ``sqrt(2n)`` distinct sizes, regardless of the number of groups. Spark computes the histogram, ranks the
groups by size and looks up the shard for each rank.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.llm.columns import text_key, text_or_empty
from forgetide.llm.search_tree import SearchTree
from forgetide.llm.tasks import prepare_workers
from forgetide.operators.ordering import preceding_sum, with_preceding_aggregates
from forgetide.operators.skew import HotKeys
from forgetide.session import scratch_tables, materialize_as_table

Histogram = np.ndarray

_CAPACITY_PRECISION = 10_000


@dataclass(frozen=True)
class ShardPlan:
    """Shard assignments for groups ranked by descending size: ranks ``[ends[i - 1], ends[i])`` go to ``shards[i]``."""

    ends: np.ndarray
    shards: np.ndarray
    shard_count: int


def with_sizes(docs: DataFrame, group: Column | None = None) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus a separator) and ``group`` (by default one per distinct text)."""
    size = F.octet_length(text_or_empty()).cast("long") + 1
    return docs.withColumns(
        {"size": size, "group": text_key() if group is None else group}
    )


def assign_shards(
    rows: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Add contiguous, zero-based ``shard`` and ``slot`` to rows with a ``doc_id``, positive ``size`` and ``group``.

    With ``capacity``, the packing opens as few shards as it can. With ``shards``, it uses the smallest capacity that
    fits the data into that many shards, which makes them nearly equal in size. A group larger than the capacity gets
    its own shard. Null is treated as a regular group. Size ties are broken by group key, and each group's rows fill
    consecutive slots ordered by ``doc_id``, nulls first. Drop the text column first if the result does not need it.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keyed = rows.drop("shard", "slot").select(
        F.struct("*").alias("row"), F.struct("group").alias("key"), "doc_id"
    )
    with scratch_tables(rows.sparkSession) as materialize:
        keyed = materialize(keyed)
        groups = materialize(keyed.groupBy("key").agg(F.sum("row.size").alias("bytes")))
        histogram = _collect_size_histogram(groups)
        plan = (
            best_fit_decreasing(histogram, capacity)
            if capacity
            else fit_into_shards(histogram, shards)
        )
        hot_keys = HotKeys.of(keyed, "key")
        assigned = materialize_as_table(
            hot_keys.join_spread(
                hot_keys.spread(keyed, "doc_id"), _apply_plan(plan, groups)
            ),
            "shards",
        )
    with_slots = with_preceding_aggregates(
        assigned, ["key", "doc_id"], ["shard"], slot=preceding_sum(F.lit(1))
    )
    return with_slots.select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Files hold slot ranges, so a shard can span tasks."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> ShardPlan:
    """Bin-pack a histogram of (size, group count) rows, which must be sorted by descending size."""
    by_free_space = SearchTree()
    counts = array("q")
    shard_ids = array("i")
    shard_count = 0
    for size, remaining in map(np.ndarray.tolist, histogram):
        while remaining:
            free_space, shard_id = by_free_space.pop_at_least((size, 0)) or (
                capacity,
                shard_count,
            )
            n_packed = min(remaining, max(1, free_space // size))
            by_free_space.add((free_space - n_packed * size, shard_id))
            counts.append(n_packed)
            shard_ids.append(shard_id)
            remaining = remaining - n_packed
            shard_count = max(shard_count, shard_id + 1)
    return ShardPlan(np.cumsum(counts), np.array(shard_ids, np.int32), shard_count)


def fit_into_shards(histogram: Histogram, shards: int) -> ShardPlan:
    """Return the plan for the smallest capacity, to within 0.01%, that needs at most ``shards`` shards."""
    remaining_bytes = int(histogram.prod(axis=1).sum())
    remaining_shards = shards
    for size, count in map(np.ndarray.tolist, histogram):
        if size * remaining_shards <= remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        remaining_shards = remaining_shards - count
    lower_bound = max(1, -(-remaining_bytes // remaining_shards)) - 1
    step = tolerance = max(1, lower_bound // _CAPACITY_PRECISION)
    while (
        plan := best_fit_decreasing(histogram, lower_bound + step)
    ).shard_count > shards:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (
            candidate := best_fit_decreasing(histogram, lower_bound + step)
        ).shard_count <= shards:
            plan = candidate
        else:
            lower_bound += step
    return plan


def _collect_size_histogram(groups: DataFrame) -> Histogram:
    size_counts = (
        groups.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    return np.column_stack([column.to_numpy() for column in size_counts.columns])


def _apply_plan(plan: ShardPlan, groups: DataFrame) -> DataFrame:
    prepare_workers(groups.sparkSession)
    broadcast_plan = groups.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_plan.value.shards[
                np.searchsorted(broadcast_plan.value.ends, ranks.to_numpy(), "right")
            ]
        )

    ranked = with_preceding_aggregates(
        groups, [-F.col("bytes"), "key"], rank=preceding_sum(F.lit(1))
    )
    return ranked.select("key", lookup_shard("rank").alias("shard"))
