"""Flattening, validation and deduplication of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.functions.text import has_text
from forgetide.functions.time import parse_event_time
from forgetide.schemas import EVENT_FIELDS, NESTED_EVENT_SCHEMA


def drop_missing_ids(events: DataFrame) -> DataFrame:
    """Drop events with a null or empty id, since they cannot be deduplicated."""
    return events.filter(has_text("id"))


def flatten_events(nested_events: DataFrame) -> DataFrame:
    """Replace the nested event fields with the six flat ones. A missing parent object yields nulls."""
    return nested_events.select(
        *[
            name
            for name in nested_events.columns
            if name not in NESTED_EVENT_SCHEMA.names
        ],
        "id",
        "type",
        F.col("repo.id").alias("repo_id"),
        F.col("repo.name").alias("repo_name"),
        F.col("actor.login").alias("actor_login"),
        "created_at",
    )


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``created_time``, which is null where ``created_at`` is not a well-formed UTC timestamp."""
    return events.withColumn("created_time", parse_event_time("created_at"))


def rejection_reason() -> Column:
    """Return the reason an event is invalid, or null if it is valid. The activity table does not allow null keys."""
    return (
        F.when(F.col("created_time").isNull(), "bad_time")
        .when(F.col("repo_name").isNull(), "no_repository")
        .when(F.col("type").isNull(), "no_type")
    )


def split_valid(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into those that have an id and pass validation, and rejected ones with a ``reason``."""
    validated = events.withColumn(
        "reason", F.when(~has_text("id"), "no_id").otherwise(rejection_reason())
    )
    return validated.filter(F.col("reason").isNull()).drop("reason"), validated.filter(
        F.col("reason").isNotNull()
    )


def first_per_id(events: DataFrame, order_by: Column | str, *columns: str) -> DataFrame:
    """Return ``id`` and ``columns`` of each id's first row. Duplicates are combined map-side, before the shuffle."""
    first_row = F.min_by(
        F.struct(*[name for name in columns if name != "id"]), order_by
    )
    return (
        drop_missing_ids(events)
        .groupBy("id")
        .agg(first_row.alias("first"))
        .select("id", "first.*")
    )


def dedup_events(archive: DataFrame) -> DataFrame:
    """Keep each id's first arrival, adding its number of ``copies`` and a ``conflicting`` flag set if any differ."""
    fields = [name for name in EVENT_FIELDS if name != "id"]
    # Compare duplicates by 64-bit hash so that only one copy is shuffled. xxhash64 skips nulls, hence the null flags.
    return (
        drop_missing_ids(archive)
        .withColumn("digest", F.xxhash64(*fields, *map(F.isnull, fields)))
        .groupBy("id")
        .agg(
            F.min("arrival_id").alias("arrival_id"),
            F.min_by(F.struct(*fields), "arrival_id").alias("first"),
            F.count("*").alias("copies"),
            (F.min("digest") != F.max("digest")).alias("conflicting"),
        )
        .select("arrival_id", "id", "first.*", "copies", "conflicting")
    )


def get_valid_first_arrivals(
    archive: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Return ``columns`` of each id's first arrival, provided that row is valid and satisfies ``where``.

    A later duplicate must never replace a first arrival that fails the filter, so rows cannot be dropped before
    deduplication. For rows that fail it, only the id and arrival id are shuffled.
    """
    condition = rejection_reason().isNull()
    if where is not None:
        condition = condition & where
    return (
        with_event_time(drop_missing_ids(archive))
        .select(
            "id", "arrival_id", F.when(condition, F.struct(*columns)).alias("event")
        )
        .groupBy("id")
        .agg(F.min_by("event", "arrival_id").alias("event"))
        .filter(F.col("event").isNotNull())
        .select("event.*")
    )


def sort_by_event_time(events: DataFrame) -> DataFrame:
    """Sort by event time, then id, with null timestamps last."""
    return events.orderBy(F.asc_nulls_last("created_time"), "id")
