"""Polling health metrics: failures, rate limits, event counts and coverage gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.config import HOUR
from forgetide.functions.time import epoch_seconds, floor_time, from_epoch_seconds
from forgetide.operators.ordering import (
    preceding_max,
    preceding_sum,
    with_preceding_aggregates,
)
from forgetide.operators.pages import HTTP_RATE_LIMITED, HTTP_OK, parse_pages
from forgetide.schemas import NESTED_EVENT_SCHEMA, select_fields
from forgetide.session import materialize

# Quota is low below 10 remaining requests. A rate-limited poller backs off until the reset plus 2 s, capped at 120 s.
LOW_QUOTA = 10
RESET_MARGIN_SECONDS = 2
MAX_BACKOFF_SECONDS = 120


def poll_health(polls: DataFrame, low_quota_threshold: int = LOW_QUOTA) -> DataFrame:
    """Aggregate response outcomes and remaining quota per poller and hour."""
    status = F.col("status_code")
    return polls.groupBy(
        "poller_id", floor_time("polled_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(status == HTTP_OK).alias("served"),
        F.count_if(status == HTTP_RATE_LIMITED).alias("rate_limited"),
        F.count_if(status.isNull()).alias("network_errors"),
        F.count_if(~status.isin(HTTP_OK, HTTP_RATE_LIMITED)).alias("other_errors"),
        F.count_if(F.col("rate_remaining") < low_quota_threshold).alias("low_quota"),
        F.min("rate_remaining").alias("min_remaining"),
    )


def compute_rate_limit_backoffs(
    polls: DataFrame, max_backoff_seconds: int = MAX_BACKOFF_SECONDS
) -> DataFrame:
    """Return the quota reset time, the uncapped wait and the capped retry backoff for each rate-limited poll."""
    seconds_until_reset = F.greatest(
        F.col("rate_reset") - epoch_seconds("polled_at"), F.lit(0)
    )
    wait_seconds = F.when(F.col("rate_reset").isNull(), 0).otherwise(
        seconds_until_reset + RESET_MARGIN_SECONDS
    )
    return polls.filter(F.col("status_code") == HTTP_RATE_LIMITED).select(
        "poll_id",
        "poller_id",
        "polled_at",
        from_epoch_seconds("rate_reset").alias("resets_at"),
        wait_seconds.alias("wait_seconds"),
        F.least(wait_seconds, F.lit(max_backoff_seconds)).alias("pause_seconds"),
    )


def count_events_per_poll(polls: DataFrame) -> DataFrame:
    """Count each poll's events, and how many of them had no id, were new or were duplicates."""
    pages = _extract_page_ids(polls)
    new_event_counts = (
        pages.select("poll_id", "polled_at", F.explode("ids").alias("id"))
        .groupBy("id")
        .agg(F.min(F.struct("polled_at", "poll_id")).alias("first"))
        .groupBy("first.poll_id")
        .agg(F.count("*").alias("new_events"))
    )
    id_count = F.array_size("ids").cast("long")
    return (
        pages.select("poll_id", "polled_at", "listed", id_count.alias("with_id"))
        .join(new_event_counts, "poll_id", "left")
        .fillna(0, ["listed", "with_id", "new_events"])
        .select(
            "poll_id",
            "polled_at",
            "listed",
            (F.col("listed") - F.col("with_id")).alias("without_id"),
            "new_events",
            (F.col("with_id") - F.col("new_events")).alias("repeats"),
        )
    )


def find_coverage_gaps(polls: DataFrame) -> DataFrame:
    """Find pages that share no id with their poller's previous page. Events between the two may have been missed."""
    has_ids = F.array_size("ids") > 0
    ordered_polls = with_preceding_aggregates(
        _extract_page_ids(polls),
        ["polled_at", "poll_id"],
        ["poller_id"],
        earlier_polls=preceding_sum(F.lit(1)),
        previous=preceding_max(
            F.when(has_ids, F.struct("polled_at", "poll_id", "ids"))
        ),
    )
    pages = materialize(
        ordered_polls.filter(has_ids).select(
            "poll_id",
            "poller_id",
            F.col("previous.poll_id").alias("previous_poll_id"),
            F.col("previous.polled_at").alias("gap_start"),
            F.col("polled_at").alias("gap_end"),
            "earlier_polls",
            F.arrays_overlap("ids", "previous.ids").alias("overlaps"),
        )
    )
    previous_pages = pages.select(
        F.col("poll_id").alias("previous_poll_id"),
        F.col("earlier_polls").alias("before_gap"),
    )
    return (
        pages.filter(~F.col("overlaps"))
        .join(previous_pages, "previous_poll_id")
        .select(
            "poll_id",
            "poller_id",
            "previous_poll_id",
            "gap_start",
            "gap_end",
            (F.col("earlier_polls") - F.col("before_gap") - 1).alias("polls_between"),
        )
    )


def _extract_page_ids(polls: DataFrame) -> DataFrame:
    """Return each poll's event count (``listed``) and non-empty ``ids``; both are null without a readable page."""
    return materialize(
        parse_pages(polls, select_fields(NESTED_EVENT_SCHEMA, "id")).select(
            "poll_id",
            "poller_id",
            "polled_at",
            F.array_size("events").cast("long").alias("listed"),
            F.filter("events.id", lambda event_id: event_id != "").alias("ids"),
        )
    )
