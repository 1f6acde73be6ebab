"""Message serialization. The key is the event id and the value is its six fields as JSON, both UTF-8 encoded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.functions.codec import encode_json, decode_utf8, with_parsed_json
from forgetide.operators.events import rejection_reason, with_event_time
from forgetide.schemas import EVENT_SCHEMA, EVENT_FIELDS, select_fields

_REQUIRED_FIELDS = ("type", "repo_name", "created_at")


def encode_messages(events: DataFrame) -> DataFrame:
    """Replace the six event fields with serialized ``key`` and ``value`` columns."""
    return events.withColumns(
        {"key": F.col("id").cast("binary"), "value": encode_json(*EVENT_FIELDS)}
    ).drop(*EVENT_FIELDS)


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the decoded ``fields``, ``created_time``, and a rejection ``reason`` that is null for valid events.

    Type, repository name and timestamp are always decoded. Malformed input yields nulls and never fails the job.
    """
    schema = select_fields(EVENT_SCHEMA, *fields, *_REQUIRED_FIELDS)
    parsed = with_parsed_json(messages, "event", decode_utf8("value"), schema)
    reason = F.when(F.col("event").isNull(), "unreadable").otherwise(rejection_reason())
    return (
        with_event_time(parsed.select("*", "event.*"))
        .withColumn("reason", reason)
        .drop("event")
    )


def decode_valid_events(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages and keep only valid events."""
    return (
        decode_messages(messages, fields)
        .filter(F.col("reason").isNull())
        .drop("key", "value", "reason")
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original bytes and rejection ``reason``."""
    return (
        decode_messages(messages, ())
        .filter(F.col("reason").isNotNull())
        .select(*messages.columns, "reason")
    )
