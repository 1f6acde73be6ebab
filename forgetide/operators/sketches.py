"""Approximate aggregations using fixed-size sketches that can be merged across tasks and days."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.functions.time import seconds_between
from forgetide.operators.events import with_event_time

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Sketches are merged in this many groups first, so that no single task receives a sketch from every scan task.
_MERGE_GROUPS = 256


def distinct_sketch(col_name: str) -> Column:
    """Build a HyperLogLog sketch of a string column. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), HLL_LG_CONFIG_K
    )


def build_daily_hll_sketches(archive: DataFrame) -> DataFrame:
    """Build ``repositories`` and ``actors`` sketches per event date. Duplicate events affect neither."""
    return (
        with_event_time(archive)
        .groupBy(F.to_date("created_time").alias("event_date"))
        .agg(
            distinct_sketch("repo_name").alias("repositories"),
            distinct_sketch("actor_login").alias("actors"),
        )
        .dropna(subset=["event_date"])
    )


def estimate_total_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct repositories and actors across the daily sketches. Filter the input to query a date range."""
    return sketches.agg(
        *[
            _estimate_cardinality(F.col(name)).alias(name)
            for name in ("repositories", "actors")
        ]
    )


def estimate_rolling_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct repositories and actors per date and over the rolling ``days``-day window ending on it."""
    is_same_day = F.col("age") == 0
    sketch_cols = ("repositories", "actors")
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("event_date", "age").alias("event_date"))
        .agg(
            F.bool_or(is_same_day).alias("has_events"),
            *[
                _estimate_cardinality(F.when(is_same_day, F.col(name))).alias(name)
                for name in sketch_cols
            ],
            *[
                _estimate_cardinality(F.col(name)).alias(f"{name}_{days}d")
                for name in sketch_cols
            ],
        )
        .filter("has_events")
        .drop("has_events")
    )


def find_heavy_hitters(
    archive: DataFrame, min_share: float = 0.005, max_error: float = 0.0004
) -> DataFrame:
    """Find repository names with at least ``min_share`` of all rows, with counts within ``max_error`` of all rows.

    Names below ``min_share`` by less than twice ``max_error`` may be returned as false positives.
    """
    # A frequent-items sketch with m counters has an error bound of 3.5 / m of the rows.
    num_counters = math.ceil(3.5 / max_error)
    max_items = min(
        num_counters, math.ceil(1 / max(min_share - 2 * max_error, max_error))
    )
    # Combining zero sketches raises an error. Group by a constant so that an empty archive returns no rows instead.
    return (
        archive.filter(F.col("repo_name").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(repo_name, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .select("rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")))
        .filter(F.col("count") >= F.col("rows") * (min_share - max_error))
        .select(
            F.col("item").alias("repository_name"),
            F.col("count").alias("estimated_rows"),
        )
    )


def estimate_delay_quantiles(
    archive: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival, in seconds, per arrival date."""
    delay = seconds_between("created_time", "received_at")
    return (
        with_event_time(archive)
        .select(F.to_date("received_at").alias("received_date"), delay.alias("delay"))
        .groupBy("received_date")
        .agg(
            F.count("delay").alias("row_count"),
            F.percentile_approx(
                "delay", list(quantiles.values()), math.ceil(1 / rank_error)
            ).alias("delays"),
        )
        .filter(F.col("row_count") > 0)
        .select(
            "received_date",
            "row_count",
            *[F.get("delays", i).alias(name) for i, name in enumerate(quantiles)],
        )
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
