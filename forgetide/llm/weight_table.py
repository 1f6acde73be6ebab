"""Sum weights over each document's keys, using a lookup table of any size.

Word frequencies are so skewed that a plain join would shuffle the whole corpus and send much of it to a few tasks.
Instead, the most frequent keys (the head), up to a fixed limit, are broadcast and summed during the scan. The remaining
keys (the tail) are pre-filtered with a size-limited Bloom filter and looked up in a shuffle join. The sums do not
depend on where the table is split.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetide.llm.key_filter import BloomFilter
from forgetide.llm.words import to_list_array
from forgetide.operators.skew import salted_join
from forgetide.session import materialize_as_table

HEAD_KEYS = 1 << 21
PARTIAL_SUMS_SCHEMA = "n_found long, weight double, pending array<long>"


@dataclass(frozen=True)
class BroadcastHead:
    """The broadcast part of the table: the most frequent keys, their weights and a Bloom filter of the tail keys."""

    keys: pd.Index
    weights: np.ndarray
    tail_filter: BloomFilter

    def partial_sums(
        self, doc_indices: np.ndarray, keys: np.ndarray, n_docs: int
    ) -> dict:
        """Compute the ``PARTIAL_SUMS_SCHEMA`` columns for ``n_docs`` documents. Keys must be sorted by document."""
        indices = self.keys.get_indexer(keys)
        found = np.flatnonzero(indices >= 0)
        missing = np.flatnonzero(indices < 0)
        pending = missing[self.tail_filter.may_hold(keys[missing])]
        return {
            "n_found": np.bincount(doc_indices[found], minlength=n_docs),
            "weight": np.bincount(
                doc_indices[found], self.weights[indices[found]], n_docs
            ),
            "pending": to_list_array(doc_indices[pending], keys[pending], n_docs),
        }


class WeightTable:
    """A materialized table of unique ``key``, ``weight`` and ``priority`` (a count, or a few levels per count)."""

    def __init__(self, weights: DataFrame, head_keys: int = HEAD_KEYS) -> None:
        priority_counts = weights.groupBy("priority").count()
        cumulative_counts = priority_counts.withColumn(
            "keys", F.sum("count").over(Window.orderBy(F.desc("priority")))
        )
        cutoff = (
            cumulative_counts.where(F.col("keys") > head_keys)
            .agg(F.max("priority"))
            .first()[0]
        )
        in_tail = F.lit(False) if cutoff is None else F.col("priority") <= cutoff
        self._tail = weights.where(in_tail).select("key", "weight")
        head = weights.where(~in_tail).select("key", "weight").toArrow()
        self.head = weights.sparkSession.sparkContext.broadcast(
            BroadcastHead(
                pd.Index(head["key"].to_numpy()),
                head["weight"].to_numpy(),
                BloomFilter.of(self._tail, "key"),
            )
        )

    def complete(self, partial_sums: DataFrame) -> DataFrame:
        """Look up the ``pending`` keys from :meth:`BroadcastHead.partial_sums` and update ``n_found`` and ``weight``."""
        head_sums = materialize_as_table(
            partial_sums.withColumn("row", F.monotonically_increasing_id()),
            "partial-sums",
        )
        matches = salted_join(
            head_sums.select("row", F.explode("pending").alias("key")),
            self._tail,
            "key",
        )
        tail_sums = matches.groupBy("row").agg(
            F.count("*").alias("more_found"), F.sum("weight").alias("more_weight")
        )
        totals = {"n_found": F.col("n_found") + F.zeroifnull("more_found")}
        totals["weight"] = F.col("weight") + F.zeroifnull("more_weight")
        return (
            head_sums.join(tail_sums, "row", "left")
            .withColumns(totals)
            .select(*partial_sums.drop("pending").columns)
        )
