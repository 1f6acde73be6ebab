"""Sessionization of time intervals into episodes, such as bursts and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetide.functions.time import add_seconds


def sessionize(
    intervals: DataFrame, key_col: str, start_col: str, end_col: str, gap_seconds: int
) -> DataFrame:
    """Add ``episode_start`` and ``episode_end``, grouping each key's intervals that are at most ``gap_seconds`` apart.

    All intervals for a key are processed in one task. Aggregate events into windows first to limit skew, so that a
    hot key has no more rows than any other continuously active key.
    """
    ordered_window = Window.partitionBy(key_col).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_episode = F.col(start_col) <= add_seconds(prev_max_end, gap_seconds)
    return (
        intervals.withColumn(
            "opens_at", F.when(continues_episode, None).otherwise(F.col(start_col))
        )
        .withColumn("episode_start", F.max("opens_at").over(ordered_window))
        .withColumn(
            "episode_end",
            F.max(end_col).over(Window.partitionBy(key_col, "episode_start")),
        )
        .drop("opens_at")
    )
