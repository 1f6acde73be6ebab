"""Incrementally sessionize events by actor, extending and merging sessions as messages arrive.

``session_window`` would emit a session only after it closes, and would hold all of its repositories in one row.
A bot's session never closes and may span any number of repositories. Spark's state therefore aggregates *visits*:
one actor's events in one repository within a tumbling window as long as the session gap. Each micro-batch merges
its updated visits with those of the open sessions, so its cost scales with those sessions, not the full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec, duration_seconds
from forgetide.functions.text import has_text
from forgetide.functions.time import add_seconds, floor_time
from forgetide.operators.episodes import sessionize
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.skew import salted_join
from forgetide.operators.windows import flatten_window, with_watermark
from forgetide.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from forgetide.session import cached
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.layout import TableLayout
from forgetide.sources.message_log import MessageLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.job import (
    DEFAULT_MICRO_BATCH,
    Job,
    Trigger,
    start_update_stream,
)

SESSION_GAP = "30 minutes"

# Partition by end date so that open sessions are in the latest partitions.
ACTOR_SESSIONS_LAYOUT = TableLayout(
    make_schema(
        actor_login=STRING,
        first_event=TIMESTAMP_NTZ,
        last_event=TIMESTAMP_NTZ,
        event_count=LONG,
        repositories=LONG,
    ),
    key=("actor_login", "first_event"),
    partition="end_date",
    partition_by="to_date(last_event)",
    sort_by=("actor_login", "first_event"),
)

_WINDOW_KEY = ("actor_login", "window_start")
_SESSION_KEY = ("actor_login", "episode_start", "episode_end")

# Batches alternate between two partitions, so a retried batch reads the same state as its first attempt.
OPEN_VISITS_LAYOUT = TableLayout(
    make_schema(
        turn=LONG,
        actor_login=STRING,
        window_start=TIMESTAMP_NTZ,
        repo_name=STRING,
        first_event=TIMESTAMP_NTZ,
        last_event=TIMESTAMP_NTZ,
        event_count=LONG,
        episode_start=TIMESTAMP_NTZ,
        episode_end=TIMESTAMP_NTZ,
    ),
    key=("turn", *_WINDOW_KEY, "repo_name"),
    partition="turn",
    partition_by="turn",
    partition_type=LONG,
    sort_by=_WINDOW_KEY,
    rebalance=False,
)


def start_actor_sessions(
    log: MessageLog,
    sessions: ParquetTable,
    checkpoint: str,
    gap: str = SESSION_GAP,
    watermark: str = DEFAULT_WINDOWS.watermark,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Upsert open and closed sessions into an ``ACTOR_SESSIONS_LAYOUT`` table. Inactivity over ``gap`` ends a session."""
    window_spec = WindowSpec(gap, gap, watermark)
    settings = {"slots": window_spec.shape, "watermark": duration_seconds(watermark)}
    query_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=sessions.address, **settings
    )
    open_visits = ParquetTable(
        log.spark, f"{checkpoint}/open_visits", OPEN_VISITS_LAYOUT
    )
    open_visits.ensure()
    sessions.ensure()
    events_df = decode_valid_events(
        log.stream(query_checkpoint, start), "actor_login"
    ).filter(has_text("actor_login"))
    visit_totals_df = flatten_window(
        with_watermark(
            events_df.withColumn("event_time", F.col("created_time")), window_spec
        )
        .groupBy(window_spec.column("created_time"), "actor_login", "repo_name")
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("event_count"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = open_visits.scan(open_visits.partitions() - {str(batch_id % 2)})
        with cached(_merge_visit_totals(batch_df, state_df)) as visits_df, cached(
            _with_session_bounds(visits_df, window_spec)
        ) as sessionized_df:
            sessions.upsert(
                _aggregate_sessions(sessionized_df),
                retract=_aggregate_sessions(state_df),
            )
            open_visits.replace_partitions(
                _get_open_session_visits(sessionized_df, window_spec).withColumn(
                    "turn", F.lit(batch_id % 2)
                )
            )

    return start_update_stream(
        "actor_sessions", visit_totals_df, process_batch, query_checkpoint, trigger
    )


def _merge_visit_totals(updates_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return one row per visit. Values are cumulative, so the widest time range and highest count are the latest."""
    return (
        updates_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy(*_WINDOW_KEY, "repo_name")
        .agg(*_event_time_bounds(), F.max("event_count").alias("event_count"))
    )


def _with_session_bounds(visits_df: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Add the session start and end to each visit.

    A window is no longer than the session gap, so all of an actor's visits in it belong to one session.
    """
    bounds_df = visits_df.groupBy(*_WINDOW_KEY).agg(*_event_time_bounds())
    sessionized_df = sessionize(
        bounds_df,
        "actor_login",
        "first_event",
        "last_event",
        window_spec.duration_seconds,
    )
    return salted_join(
        visits_df, sessionized_df.drop("first_event", "last_event"), *_WINDOW_KEY
    )


def _aggregate_sessions(visits_df: DataFrame) -> DataFrame:
    return (
        visits_df.groupBy(*_SESSION_KEY)
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count_distinct("repo_name").alias("repositories"),
        )
        .withColumnsRenamed(
            {"episode_start": "first_event", "episode_end": "last_event"}
        )
    )


def _get_open_session_visits(
    visits_df: DataFrame, window_spec: WindowSpec
) -> DataFrame:
    """Return visits of sessions that can still receive events, compacting a session's closed windows into its first."""
    gap_seconds = window_spec.duration_seconds
    watermark = add_seconds(
        F.max("last_event"), -duration_seconds(window_spec.watermark)
    )
    first_open_window = visits_df.agg(floor_time(watermark, gap_seconds)).scalar()
    window_start = F.col("window_start")
    compacted_start = F.when(
        window_start < first_open_window, floor_time("episode_start", gap_seconds)
    ).otherwise(window_start)
    return (
        visits_df.filter(add_seconds("episode_end", gap_seconds) >= first_open_window)
        .withColumn("window_start", compacted_start)
        .groupBy(*_SESSION_KEY, window_start, "repo_name")
        .agg(*_event_time_bounds(), F.sum("event_count").alias("event_count"))
    )


def _event_time_bounds() -> tuple[Column, Column]:
    return F.min("first_event").alias("first_event"), F.max("last_event").alias(
        "last_event"
    )
