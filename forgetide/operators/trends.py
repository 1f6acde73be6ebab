"""Time-series analysis of activity: moving averages, trends and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetide.config import DAY, DEFAULT_WINDOWS, HOUR, WindowSpec, duration_seconds
from forgetide.functions.time import (
    add_seconds,
    floor_time,
    from_epoch_seconds,
    period_index,
    time_literal,
)
from forgetide.operators.ordering import top_k
from forgetide.operators.reports import TOP_REPOSITORIES
from forgetide.operators.windows import is_tumbling_window
from forgetide.session import materialize

_POINTS_PER_CHUNK = 1_440


def gap_filled_timeline(
    activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS, average_over: int = 15
) -> DataFrame:
    """Return zero-filled totals per event type and slide, with a moving average over ``average_over`` points.

    The time range is split into chunks that are filled and averaged independently. Each chunk also generates
    the preceding points needed to compute its first moving averages.
    """
    duration = spec.duration_seconds
    slide = spec.slide_seconds
    is_aligned = (F.col("window_end") == add_seconds("window_start", duration)) & (
        F.col("window_start") == floor_time("window_start", slide)
    )
    totals = materialize(
        activity.filter(is_aligned)
        .groupBy("event_type", period_index("window_start", slide).alias("point"))
        .agg(F.sum("event_count").alias("event_count"))
    )
    min_point, max_point = (
        F.lit(point).cast("long")
        for point in totals.agg(F.min("point"), F.max("point")).first()
    )

    chunk_start = F.col("stretch")
    points = F.sequence(
        F.greatest(min_point, chunk_start - average_over + 1),
        F.least(max_point, chunk_start + _POINTS_PER_CHUNK - 1),
    )
    grid = (
        totals.select("event_type")
        .distinct()
        .withColumn(
            "stretch",
            F.explode(F.sequence(min_point, max_point, F.lit(_POINTS_PER_CHUNK))),
        )
        .repartition(
            activity.sparkSession.sparkContext.defaultParallelism,
            "event_type",
            "stretch",
        )
        .withColumn("point", F.explode(points))
    )
    trailing_window = (
        Window.partitionBy("event_type", "stretch")
        .orderBy("point")
        .rowsBetween(1 - average_over, 0)
    )
    return (
        grid.join(totals, ["event_type", "point"], "left")
        .fillna(0, ["event_count"])
        .withColumn("moving_average", F.avg("event_count").over(trailing_window))
        .filter(F.col("point") >= chunk_start)
        .select(
            "event_type",
            from_epoch_seconds(F.col("point") * slide + duration).alias("window_end"),
            "event_count",
            "moving_average",
        )
    )


def trending_repositories(
    activity: DataFrame,
    period: str = "1 day",
    k: int = TOP_REPOSITORIES,
    spec: WindowSpec = DEFAULT_WINDOWS,
) -> DataFrame:
    """Return the top ``k`` repositories by event growth in the table's latest ``period`` over the previous one."""
    latest_window_end = time_literal(activity.agg(F.max("window_end")).first()[0])
    period_seconds = duration_seconds(period)
    is_current_period = F.col("window_end") > add_seconds(
        latest_window_end, -period_seconds
    )
    growing_repositories = (
        activity.filter(
            F.col("window_end") > add_seconds(latest_window_end, -2 * period_seconds)
        )
        .filter(is_tumbling_window(spec))
        .groupBy("repository_name")
        .agg(
            F.sum(F.when(is_current_period, F.col("event_count")).otherwise(0)).alias(
                "current_events"
            ),
            F.sum(F.when(~is_current_period, F.col("event_count")).otherwise(0)).alias(
                "previous_events"
            ),
        )
        .withColumn("growth", F.col("current_events") - F.col("previous_events"))
        .filter(F.col("growth") > 0)
    )
    return top_k(growing_repositories, [F.desc("growth"), "repository_name"], k)


def detect_hourly_bursts(
    events: DataFrame, min_events: int = 10, factor: int = 5
) -> DataFrame:
    """Return the hours in which a repository reached both ``min_events`` and ``factor`` times its ``baseline``.

    The baseline is the hourly mean over the previous 24 hours, so the feed's first day produces no rows.
    Events are pre-aggregated by hour to limit skew: even the busiest repository contributes at most one row
    per hour to the window function.
    """
    hours_per_day = DAY // HOUR
    hourly_counts = materialize(
        events.groupBy(
            F.col("repo_name").alias("repository_name"),
            period_index("created_time", HOUR).alias("hour"),
        ).agg(F.count("*").alias("event_count"))
    )
    baseline_window = (
        Window.partitionBy("repository_name")
        .orderBy("hour")
        .rangeBetween(-hours_per_day, -1)
    )
    event_count = F.col("event_count")
    trailing_count = F.col("events_before")
    return (
        hourly_counts.withColumn(
            "events_before", F.zeroifnull(F.sum(event_count).over(baseline_window))
        )
        .filter(
            (event_count >= min_events)
            & (event_count * hours_per_day >= trailing_count * factor)
        )
        .filter(
            F.col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + hours_per_day
        )
        .select(
            "repository_name",
            from_epoch_seconds(F.col("hour") * HOUR).alias("hour_start"),
            event_count,
            (trailing_count / hours_per_day).alias("baseline"),
        )
    )
