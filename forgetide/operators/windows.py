"""Windowed event counts for batch and streaming DataFrames."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, HOUR, WindowSpec
from forgetide.functions.time import (
    add_seconds,
    epoch_seconds,
    floor_time,
    from_epoch_seconds,
    from_stream_time,
    to_stream_time,
)
from forgetide.schemas import ACTIVITY_SCHEMA
from forgetide.session import materialize_as_table

BLOCKS_PER_TASK = 250_000

_WINDOWS_PER_BLOCK = 8


def with_watermark(events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Apply the watermark from ``spec`` to a stream so that old windows close and state stays bounded."""
    timestamped_events = events.withColumn(
        "created_time", to_stream_time("created_time")
    )
    return timestamped_events.withWatermark("created_time", spec.watermark)


def flatten_window(windowed_df: DataFrame) -> DataFrame:
    """Replace a stream's ``window`` struct with the UTC timestamps ``window_start`` and ``window_end``."""
    bounds = [
        from_stream_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return windowed_df.select(*bounds, "*").drop("window")


def streaming_window_activity(
    events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`window_activity` on a stream. Late events are counted in windows that are still open."""
    return flatten_window(
        with_watermark(events, spec)
        .withColumnsRenamed({"repo_name": "repository_name", "type": "event_type"})
        .groupBy(spec.column("created_time"), "repository_name", "event_type")
        .agg(F.count("*").alias("event_count"), *extra_aggs)
    )


def window_activity(events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Count events per window, repository and event type. Empty windows are omitted."""
    return window_activity_for_specs(events, [spec]).select(*ACTIVITY_SCHEMA.names)


def pane_counts(events: DataFrame, seconds: int) -> DataFrame:
    """Count events per repository, type and pane (an interval of ``seconds`` starting at the ``second`` column)."""
    epoch_second = epoch_seconds("created_time")
    return events.groupBy(
        "repo_name",
        "type",
        (epoch_second - F.pmod(epoch_second, F.lit(seconds))).alias("second"),
    ).count()


def window_activity_for_specs(
    events: DataFrame, specs: Sequence[WindowSpec]
) -> DataFrame:
    """Compute activity for several window specs in one pass, keyed by ``window_seconds`` and ``slide_seconds``.

    Grouping by window would shuffle one row for every window containing an event. Instead, consecutive windows
    are packed into blocks with one count per window, and exploded into rows only after aggregation. With the
    default spec, this shuffles a third as many rows.

    Each task holds all its blocks in memory, and the blocks are many times larger than the input events. This
    function therefore eagerly materializes the pane counts and uses their row count to size the repartition.
    """
    window_params = sorted(
        {(spec.duration_seconds, spec.slide_seconds) for spec in specs}
    )
    spec_columns = F.inline(
        F.array(*[F.struct(*map(F.lit, params)) for params in window_params])
    )
    duration = F.col("window_seconds")
    slide = F.col("slide_seconds")
    pane_start = F.col("second")

    panes = materialize_as_table(
        pane_counts(
            events,
            math.gcd(*[seconds for params in window_params for seconds in params]),
        ),
        "panes",
    )
    blocks_per_pane = sum(
        1 + (window_seconds / slide_seconds - 1) / _WINDOWS_PER_BLOCK
        for window_seconds, slide_seconds in window_params
    )
    num_partitions = math.ceil(panes.count() * blocks_per_pane / BLOCKS_PER_TASK)
    group_keys = [duration, slide, "block", "repo_name", "type"]

    # Window n starts n slides after the epoch. An event belongs to windows ``first`` through ``last``, inclusive.
    first_window = F.col("first")
    last_window = F.col("last")
    block_start = F.col("block") * _WINDOWS_PER_BLOCK
    window_conditions = [
        (block_start + offset).between(first_window, last_window)
        for offset in range(_WINDOWS_PER_BLOCK)
    ]
    counts = [
        F.zeroifnull(F.sum(F.when(in_window, F.col("count"))))
        for in_window in window_conditions
    ]
    blocks = (
        panes.select("*", spec_columns.alias("window_seconds", "slide_seconds"))
        .withColumns(
            {
                "first": F.floor((pane_start - duration) / slide) + 1,
                "last": F.floor(pane_start / slide),
            }
        )
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    *[
                        F.floor(bound / _WINDOWS_PER_BLOCK)
                        for bound in (first_window, last_window)
                    ]
                )
            ),
        )
        .repartition(
            max(num_partitions, events.sparkSession.sparkContext.defaultParallelism),
            *group_keys,
        )
        .groupBy(*group_keys)
        .agg(F.array(*counts).alias("counts"))
    )
    window_start = (block_start + F.col("place")) * slide
    return (
        blocks.select("*", F.posexplode("counts").alias("place", "event_count"))
        .filter(F.col("event_count") > 0)
        .select(
            duration,
            slide,
            from_epoch_seconds(window_start).alias("window_start"),
            from_epoch_seconds(window_start + duration).alias("window_end"),
            F.col("repo_name").alias("repository_name"),
            F.col("type").alias("event_type"),
            "event_count",
        )
    )


def window_weighted_activity(
    events: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Return one row per event, weighted by its number of windows. Totals over time match :func:`window_activity`."""
    epoch_second = epoch_seconds("created_time")
    slide = spec.slide_seconds
    num_windows = F.floor(epoch_second / slide) - F.floor(
        (epoch_second - spec.duration_seconds) / slide
    )
    return events.select("repo_name", "type", num_windows).toDF(
        "repository_name", "event_type", "event_count"
    )


def is_tumbling_window(spec: WindowSpec = DEFAULT_WINDOWS) -> Column:
    """Return a predicate selecting contiguous, non-overlapping windows, which count each event exactly once."""
    if spec.duration_seconds % spec.slide_seconds:
        raise ValueError(
            f"windows of {spec.duration} that slide by {spec.slide} do not tile time"
        )
    has_expected_duration = F.col("window_end") == add_seconds(
        "window_start", spec.duration_seconds
    )
    return (
        F.col("window_start") == floor_time("window_start", spec.duration_seconds)
    ) & has_expected_duration


def hourly_activity(
    activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Roll up activity into hourly windows, counting each event once."""
    if HOUR % spec.duration_seconds:
        raise ValueError(f"windows of {spec.duration} do not add up to hours")
    return (
        activity.filter(is_tumbling_window(spec))
        .groupBy(
            floor_time("window_start", HOUR).alias("window_start"),
            "repository_name",
            "event_type",
        )
        .agg(F.sum("event_count").alias("event_count"))
        .withColumn("window_end", add_seconds("window_start", HOUR))
    )
