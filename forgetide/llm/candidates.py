"""Prune text signatures to those that can produce near-duplicate candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetide.llm.partenum import PartEnum, ShingleSets, band_of
from forgetide.llm.tasks import map_texts
from forgetide.llm.words import to_list_array, mix64, mark_run_starts
from forgetide.operators.skew import salted_join

_SHINGLES_PER_SHARD = 1_000_000
_FREQUENT_THRESHOLD = 3


def find_shared_signatures(
    texts: DataFrame, scheme: PartEnum, shingle_size: int, num_shingles: int
) -> DataFrame:
    """Return (``owner``, ``signature``) rows for signatures with multiple owners, given ``owner`` and ``text`` rows.

    Most signatures occur once, so they are shuffled as arrays, with the shard count derived from the corpus-wide
    ``num_shingles``. Signatures that are frequent within a task skip the global duplicate check. Their rows are
    salted across all shards and only one goes to the unsalted shard, so groups of duplicate texts do not cause skew.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = num_partitions * math.ceil(
        max(num_shingles, 1) / _SHINGLES_PER_SHARD / num_partitions
    )

    def pack_by_shard(
        signatures: np.ndarray, owners: np.ndarray, frequent: bool
    ) -> dict:
        shard_ids = mix64(
            (signatures ^ owners if frequent else signatures).view(np.uint64)
        ) % np.uint64(num_shards)
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
        )
        is_run_start = mark_run_starts(shard_ids[order])
        row_indices = np.cumsum(is_run_start) - 1
        num_rows = np.count_nonzero(is_run_start)
        return {
            "shard": shard_ids[order[is_run_start]],
            "frequent": np.full(num_rows, frequent),
            "signatures": to_list_array(row_indices, signatures[order], num_rows),
            "owners": to_list_array(row_indices, owners[order], num_rows),
        }

    def generate_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        frequent_sigs = np.empty(0, np.int64)
        for batch in batches:
            row_indices, signatures = scheme.signatures(
                ShingleSets.of(batch["text"], shingle_size)
            )
            owners = batch["owner"].to_numpy()[row_indices]
            sorted_sigs = np.sort(signatures)
            repeated = sorted_sigs[_FREQUENT_THRESHOLD - 1 :][
                sorted_sigs[_FREQUENT_THRESHOLD - 1 :]
                == sorted_sigs[: 1 - _FREQUENT_THRESHOLD]
            ]
            prev_frequent_sigs = frequent_sigs
            frequent_sigs = np.union1d(frequent_sigs, repeated)
            unsalted_mask = ~_is_in(signatures, frequent_sigs)
            salted_indices = np.flatnonzero(~unsalted_mask)
            unique_sigs, first_indices = np.unique(
                signatures[salted_indices], return_index=True
            )
            unsalted_mask[
                salted_indices[first_indices[~_is_in(unique_sigs, prev_frequent_sigs)]]
            ] = True
            yield pack_by_shard(
                signatures[unsalted_mask], owners[unsalted_mask], frequent=False
            )
            yield pack_by_shard(
                signatures[salted_indices], owners[salted_indices], frequent=True
            )

    sharded = map_texts(
        texts,
        generate_signatures,
        "shard int, frequent boolean, signatures array<long>, owners array<long>",
    )
    by_shard = sharded.repartitionById(num_partitions, "shard").groupBy(
        "shard", "frequent"
    )
    return by_shard.applyInArrow(
        _filter_shared_signatures, "owner long, signature long"
    )


def select_probe_signatures(
    shared_signatures: DataFrame, sizes: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Drop each owner's redundant signatures, most frequent first. ``sizes`` provides ``n_shingles`` per owner.

    All owners use the same global ordering, so a similar pair retains its rarest shared signature. This prunes the
    signatures of empty parts and boilerplate. ``anchor`` is the minimum owner id for a signature.
    """
    buckets = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("owners"), F.min("owner").alias("anchor")
    )
    signature = F.col("signature")
    frequency_window = Window.partitionBy("owner", band_of(signature)).orderBy(
        F.desc("owners"), signature
    )
    return (
        salted_join(shared_signatures, buckets, "signature")
        .join(sizes.groupBy("owner").agg(F.max("n_shingles").alias("size")), "owner")
        .withColumn("rank", F.dense_rank().over(frequency_window))
        .filter(F.col("rank") > scheme.spare(signature, F.col("size")))
        .select("owner", "signature", "anchor")
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _filter_shared_signatures(shard: pa.Table) -> pa.Table:
    signatures, owners = (
        shard[name].combine_chunks().flatten().to_numpy()
        for name in ("signatures", "owners")
    )
    is_frequent = shard["frequent"][0].as_py()
    indices = np.argsort(signatures)
    if not is_frequent:
        indices = indices[_duplicate_mask(signatures[indices])]
    indices = indices[np.lexsort([owners[indices], signatures[indices]])]
    indices = indices[mark_run_starts(signatures[indices], owners[indices])]
    if not is_frequent:
        indices = indices[_duplicate_mask(signatures[indices])]
    return pa.table({"owner": owners[indices], "signature": signatures[indices]})


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = mark_run_starts(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))
