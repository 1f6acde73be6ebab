"""Anomaly scoring of activity windows against per-repository baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.functions.time import seconds_between
from forgetide.operators.skew import salted_join
from forgetide.operators.windows import is_tumbling_window
from forgetide.session import materialize

# Repository baselines are smoothed towards a feed-wide prior, weighted as this many observations.
_PRIOR_WEIGHT = 5.0


def compute_anomaly_scores(
    activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Score each stored window against its repository's baseline.

    ``score`` is the sum of three non-negative log-likelihood ratios:

    * ``volume_score``: the event count exceeds ``expected_count``, the mean for an active window of that duration;
    * ``rhythm_score``: the repository is rarely active at this hour of the day;
    * ``mix_score``: the event type distribution differs from the repository's baseline.

    Baselines are estimated from tumbling windows, which count each event once. A window's own events are excluded from
    its baseline (leave-one-out), so a single spike cannot mask itself. A window without events scores 0.
    """
    repo_key = "repository_name"
    count = F.col("event_count")
    windows = materialize(
        _aggregate_window_type_mix(
            activity.withColumn("teaches", is_tumbling_window(spec) & (count > 0))
        )
    )

    training_aggs = [
        F.count_if("teaches").alias("at_hour"),
        _sum_training_events().alias("events"),
    ]
    hourly_totals = materialize(windows.groupBy(repo_key, "hour").agg(*training_aggs))
    global_totals = (
        hourly_totals.groupBy("hour").agg(F.sum("at_hour"), F.sum("events")).collect()
    )
    total_windows = max(sum(row[1] for row in global_totals), 1)
    prior_count = max(sum(row[2] for row in global_totals), 1) / total_windows
    hour_shares = {
        hour: max(window_count, 1) / total_windows
        for hour, window_count, _ in global_totals
    }
    prior_share = F.get(
        F.lit([hour_shares.get(hour, 0.0) for hour in range(24)]), "hour"
    )

    # Each window partition has at most 24 rows, one per hour.
    repo_window = Window.partitionBy(repo_key)
    baselines = hourly_totals.withColumns(
        {
            "windows": F.sum("at_hour").over(repo_window),
            "events": F.sum("events").over(repo_window),
        }
    )

    duration_ratio = (
        F.greatest(seconds_between("window_start", "window_end"), F.lit(1))
        / spec.duration_seconds
    )
    other_windows = _leave_one_out("windows", duration_ratio) + _PRIOR_WEIGHT
    other_events = _leave_one_out("events", count)
    expected = (
        duration_ratio * (other_events + _PRIOR_WEIGHT * prior_count) / other_windows
    )
    hour_share = (
        _leave_one_out("at_hour", duration_ratio) + _PRIOR_WEIGHT * prior_share
    ) / other_windows
    components = {
        "volume_score": F.when(
            count > expected, count * F.log(count / expected) - count + expected
        ),
        "rhythm_score": F.when(count > 0, -F.log(24 * hour_share)),
        "mix_score": F.col("type_surprise")
        - count * F.log(count / (other_events + _PRIOR_WEIGHT)),
    }
    return (
        salted_join(windows, baselines, repo_key, "hour")
        .select(
            repo_key,
            "window_start",
            "window_end",
            count,
            expected.alias("expected_count"),
            *[
                F.greatest(component, F.lit(0.0)).alias(name)
                for name, component in components.items()
            ],
        )
        .withColumn("score", sum(map(F.col, components)))
    )


def _aggregate_window_type_mix(activity: DataFrame) -> DataFrame:
    """Aggregate by repository and window. ``type_surprise`` is the type-dependent term of the mix score."""
    repo_key = "repository_name"
    count = F.col("event_count")
    type_counts = materialize(
        activity.groupBy(repo_key, "event_type").agg(
            _sum_training_events().alias("of_type")
        )
    )
    clamped_total = F.greatest(F.sum("of_type"), F.lit(1))
    type_priors = type_counts.groupBy("event_type").agg(
        (clamped_total / type_counts.agg(clamped_total).scalar()).alias("feed_share")
    )
    baseline_count = _leave_one_out("of_type", count) + _PRIOR_WEIGHT * F.col(
        "feed_share"
    )
    return (
        salted_join(
            activity,
            salted_join(type_counts, type_priors, "event_type"),
            repo_key,
            "event_type",
        )
        .groupBy(repo_key, "window_start", "window_end")
        .agg(
            F.sum(count).alias("event_count"),
            F.bool_or("teaches").alias("teaches"),
            F.sum(count * F.log(count / baseline_count)).alias("type_surprise"),
        )
        .withColumn("hour", F.hour("window_start"))
    )


def _sum_training_events() -> Column:
    return F.sum(F.when(F.col("teaches"), F.col("event_count")).otherwise(0))


def _leave_one_out(total_col: str, contribution: Column) -> Column:
    """Subtract a window's contribution from a total, clamping at 0 since lost writes can leave the total too low."""
    return F.greatest(F.col(total_col) - contribution, F.lit(0))
