"""Data quality checks for records lost, duplicated or corrupted between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgetide.config import DAY, DEFAULT_WINDOWS, WindowSpec
from forgetide.functions.text import has_text
from forgetide.functions.time import (
    add_seconds,
    floor_time,
    parse_event_time,
    period_index,
    time_literal,
)
from forgetide.operators.episodes import sessionize
from forgetide.operators.events import get_valid_first_arrivals, drop_missing_ids
from forgetide.operators.windows import window_activity
from forgetide.schemas import ACTIVITY_KEY
from forgetide.session import materialize

OFFSETS_PER_BLOCK = 2**17


def compute_daily_quality(events: DataFrame) -> DataFrame:
    """Count missing fields, invalid timestamps and duplicates in flattened events, per arrival date."""
    dated_events = events.withColumn("received_date", F.to_date("received_at"))
    quality_counts = dated_events.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(~has_text("id")).alias("no_id"),
        F.count_if(F.isnull("type")).alias("no_type"),
        F.count_if(F.isnull("repo_id")).alias("no_repo_id"),
        F.count_if(F.isnull("repo_name")).alias("no_repo_name"),
        F.count_if(F.isnull("actor_login")).alias("no_actor"),
        F.count_if(parse_event_time("created_at").isNull()).alias("bad_time"),
    )
    # Every row after an id's first arrival is a duplicate, so subtracting counts avoids a row-level join on id.
    first_arrival_counts = (
        drop_missing_ids(dated_events)
        .groupBy("id")
        .agg(F.min_by("received_date", "arrival_id").alias("received_date"))
        .groupBy("received_date")
        .agg(F.count("*").alias("firsts"))
    )
    duplicate_count = F.col("row_count") - F.col("no_id") - F.zeroifnull("firsts")
    return (
        quality_counts.join(first_arrival_counts, "received_date", "left")
        .withColumn("repeats", duplicate_count)
        .drop("firsts")
    )


def audit_published_events(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Classify each ingested id as ``published`` (exactly once), ``repeated``, ``lost`` or ``pending``."""
    ingested = (
        drop_missing_ids(events)
        .groupBy("id")
        .agg(
            F.count("*").alias("sightings"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    # The cast preserves the key's bytes, and strings are compared byte for byte.
    published = messages.groupBy(F.col("key").cast("string").alias("id")).agg(
        F.count("*").alias("messages")
    )
    status = (
        F.when(F.col("messages") == 1, "published")
        .when(F.col("messages") > 1, "repeated")
        .when(
            F.col("first_received_at") <= messages.agg(F.max("appended_at")).scalar(),
            "lost",
        )
        .otherwise("pending")
    )
    return (
        ingested.join(published, "id", "left")
        .fillna(0, ["messages"])
        .withColumn("status", status)
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each topic partition.

    Offsets are unique within a partition, so block size is bounded regardless of partition size. Each block is
    searched independently, then only boundary messages are compared across blocks.
    """
    message = F.struct("message_offset", "appended_at")
    offset = F.col("message.message_offset")
    block_window = Window.partitionBy("topic_partition", "block").orderBy(
        "message_offset"
    )
    bucketed = messages.withColumn(
        "block", F.expr(f"message_offset div {OFFSETS_PER_BLOCK}")
    )

    within_block_pairs = bucketed.select(
        "topic_partition",
        message.alias("message"),
        F.lag(message).over(block_window).alias("lower"),
    )
    cross_block_pairs = (
        bucketed.groupBy("topic_partition", "block")
        .agg(
            *[
                F.struct(
                    agg_fn("message_offset").alias("message_offset"),
                    agg_by_fn("appended_at", "message_offset").alias("appended_at"),
                ).alias(name)
                for name, agg_fn, agg_by_fn in (
                    ("message", F.min, F.min_by),
                    ("last", F.max, F.max_by),
                )
            ]
        )
        .withColumn(
            "lower",
            F.lag("last").over(Window.partitionBy("topic_partition").orderBy("block")),
        )
        .select(*within_block_pairs.columns)
    )
    prev_offset = F.col("lower.message_offset")
    return (
        within_block_pairs.unionByName(cross_block_pairs)
        .filter(offset - prev_offset > 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("lower.appended_at").alias("before_at"),
            F.col("message.appended_at").alias("after_at"),
        )
    )


def reconcile_activity(
    archive: DataFrame, activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Return the keys whose stored count differs from a recount of the archive, within the shared time range."""
    start = F.col("window_start")
    latest_start = time_literal(activity.agg(F.max(start)).first()[0])
    before_cutoff = F.col("created_time") < add_seconds(
        latest_start, spec.duration_seconds
    )
    events = materialize(
        get_valid_first_arrivals(
            archive, "repo_name", "type", "created_time", where=before_cutoff
        )
    )
    in_overlap = start.between(
        time_literal(events.agg(F.min("created_time")).first()[0]), latest_start
    )

    recounted = (
        window_activity(events, spec)
        .filter(in_overlap)
        .withColumnRenamed("event_count", "recount")
    )
    stored = activity.filter(
        in_overlap & (F.col("window_end") == add_seconds(start, spec.duration_seconds))
    ).select(*ACTIVITY_KEY, F.col("event_count").alias("stored_count"))
    stored_count = F.col("stored_count")
    recount = F.col("recount")
    status = (
        F.when(stored_count.isNull(), "missing")
        .when(recount.isNull(), "extra")
        .when(stored_count < recount, "under")
        .when(stored_count > recount, "over")
    )
    return (
        stored.join(recounted, list(ACTIVITY_KEY), "full")
        .withColumn("status", status)
        .dropna(subset=["status"])
    )


def find_undercounted_ranges(
    activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Find contiguous window ranges with missing counts per repository and type, using only the activity table.

    Sliding windows form several phase-shifted series of tumbling windows, each counting every event once. Within a run
    of overlapping windows all phases must have the same sum; ``missing_at_least`` is their shortfall from the largest.
    Runs are built per day and then merged, so a continuously active key does not send its full history to one task.
    """
    duration = spec.duration_seconds
    slide = spec.slide_seconds
    count = F.col("event_count")
    if duration % slide:
        raise ValueError(
            f"windows of {spec.duration} that slide by {spec.slide} do not tile time"
        )
    keys = ("repository_name", "event_type")
    phase_cols = [f"tiling_{n}" for n in range(duration // slide)]
    phase = F.pmod(period_index("window_start", slide), F.lit(len(phase_cols)))

    def merge_intervals(intervals: DataFrame, *group_keys: str) -> DataFrame:
        keyed_intervals = intervals.withColumn("owner", F.struct(*group_keys))
        return (
            sessionize(
                keyed_intervals, "owner", "window_start", "window_end", gap_seconds=-1
            )
            .groupBy("owner", F.col("episode_start").alias("window_start"))
            .agg(
                F.max("window_end").alias("window_end"),
                *[F.sum(name).alias(name) for name in phase_cols],
            )
            .select("owner.*", "window_start", "window_end", *phase_cols)
        )

    aligned_windows = activity.filter(
        (F.col("window_start") == floor_time("window_start", slide))
        & (F.col("window_end") == add_seconds("window_start", duration))
    ).withColumns(
        {
            name: F.when(phase == n, count).otherwise(0)
            for n, name in enumerate(phase_cols)
        }
    )
    ranges = merge_intervals(
        merge_intervals(
            aligned_windows.withColumn("day", period_index("window_start", DAY)),
            *keys,
            "day",
        ),
        *keys,
    )
    total = sum(map(F.col, phase_cols))
    return ranges.select(
        *keys,
        F.col("window_start").alias("stretch_start"),
        F.col("window_end").alias("stretch_end"),
        total.alias("stored_total"),
        (len(phase_cols) * F.array_max(F.array(*phase_cols)) - total).alias(
            "missing_at_least"
        ),
    ).filter(F.col("missing_at_least") > 0)
