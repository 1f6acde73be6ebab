"""Parse API responses into events. A page is a JSON array of nested events, newest first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from forgetide.functions.codec import with_parsed_json
from forgetide.operators.events import flatten_events
from forgetide.schemas import NESTED_EVENT_SCHEMA, select_fields

HTTP_OK = 200
HTTP_RATE_LIMITED = 403

PAGE_METRICS = "pages"


def parse_pages(
    polls: DataFrame, element_schema: StructType = NESTED_EVENT_SCHEMA
) -> DataFrame:
    """Parse the body into ``events``, which is null unless the poll succeeded with a complete array of objects."""
    body = F.when(F.col("status_code") == HTTP_OK, F.col("body"))
    parsed_df = with_parsed_json(polls, "events", body, ArrayType(element_schema))
    return parsed_df.withColumn(
        "events",
        F.when(F.forall("events", lambda event: event.isNotNull()), F.col("events")),
    )


def explode_page_events(polls: DataFrame) -> DataFrame:
    """Explode pages into one flattened row per event, with ``poll_id``, ``polled_at`` and its page ``position``.

    Polls without a readable page produce no rows. They are counted in the observed metrics named ``pages``, and
    :func:`unreadable_pages` lists them.
    """
    is_success = F.col("status_code").eqNullSafe(HTTP_OK)
    pages = (
        parse_pages(polls)
        .select("poll_id", "polled_at", "status_code", "events")
        .observe(
            PAGE_METRICS,
            F.count_if(~is_success).alias("failed_polls"),
            F.count_if(is_success & F.col("events").isNull()).alias("unreadable_pages"),
        )
    )
    exploded_df = pages.select(
        "poll_id", "polled_at", F.posexplode("events").alias("place", "event")
    )
    return flatten_events(
        exploded_df.select(
            "poll_id", "polled_at", (F.col("place") + 1).alias("position"), "event.*"
        )
    )


def poll_arrival_order() -> Column:
    """Return the arrival sort key for :func:`explode_page_events` rows: by poll, then oldest first within a page."""
    return F.struct(
        "polled_at", "poll_id", (-F.col("position")).alias("place_from_end")
    )


def unreadable_pages(polls: DataFrame) -> DataFrame:
    """Return the polls without a readable page, with the failure reason in ``problem``."""
    failure_reason = (
        F.when(F.col("status_code").isNull(), "no_response")
        .when(F.col("status_code") == HTTP_RATE_LIMITED, "quota_used_up")
        .when(F.col("status_code") != HTTP_OK, "error_status")
        .when(F.zeroifnull(F.octet_length("body")) == 0, "empty_body")
        .otherwise("malformed_body")
    )
    return (
        parse_pages(polls, select_fields(NESTED_EVENT_SCHEMA, "id"))
        .filter(F.col("events").isNull())
        .select(
            "poll_id",
            "poller_id",
            "polled_at",
            "status_code",
            failure_reason.alias("problem"),
        )
    )
