"""Daily summary tables. Each run overwrites the dates in its input, so the input must contain complete days."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgetide.operators.events import get_valid_first_arrivals
from forgetide.operators.repositories import daily_profile
from forgetide.operators.sketches import build_daily_hll_sketches
from forgetide.schemas import BINARY, DATE, LONG, STRING, make_schema
from forgetide.sources.layout import TableLayout
from forgetide.sources.parquet_table import ParquetTable

DAILY_PROFILES = TableLayout(
    make_schema(
        repository_name=STRING,
        event_date=DATE,
        event_count=LONG,
        pushes=LONG,
        watches=LONG,
        forks=LONG,
        creates=LONG,
        other_events=LONG,
        actors=LONG,
        bot_events=LONG,
    ),
    key=("repository_name", "event_date"),
    partition="event_date",
    partition_by="event_date",
    sort_by=("repository_name",),
)

REACH_SKETCHES = TableLayout(
    make_schema(event_date=DATE, repositories=BINARY, actors=BINARY),
    key=("event_date",),
    partition="event_month",
    partition_by="trunc(event_date, 'month')",
    sort_by=("event_date",),
)


def store_daily_profiles(archive: DataFrame, table: ParquetTable) -> None:
    """Update a ``DAILY_PROFILES`` table with event type, actor and bot event counts per repository and date."""
    table.ensure()
    events = get_valid_first_arrivals(
        archive, "repo_name", "type", "actor_login", "created_time"
    )
    table.replace_partitions(daily_profile(events))


def store_reach_sketches(archive: DataFrame, table: ParquetTable) -> None:
    """Upsert daily HLL sketches into a ``REACH_SKETCHES`` table.

    The sketches estimate distinct counts over any date range without rescanning the events.
    """
    table.ensure()
    table.upsert(build_daily_hll_sketches(archive))
