"""Schemas for each stage of the pipeline. Timestamps are in UTC and stored without a time zone."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name in names])


# A raw response from the feed API, as received by the poller.
POLL_SCHEMA = make_schema(
    poll_id=LONG,
    poller_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    status_code=INT,
    rate_remaining=INT,
    rate_reset=LONG,
    body=STRING,
)

# One event from an API response page, limited to the fields used downstream.
NESTED_EVENT_SCHEMA = make_schema(
    id=STRING,
    type=STRING,
    repo=make_schema(id=LONG, name=STRING),
    actor=make_schema(login=STRING),
    created_at=STRING,
)

# The six event fields published to the message log.
EVENT_SCHEMA = make_schema(
    id=STRING,
    type=STRING,
    repo_id=LONG,
    repo_name=STRING,
    actor_login=STRING,
    created_at=STRING,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)

_ARRIVAL_SCHEMA = make_schema(arrival_id=LONG, received_at=TIMESTAMP_NTZ)
RAW_EVENT_SCHEMA = StructType(_ARRIVAL_SCHEMA.fields + NESTED_EVENT_SCHEMA.fields)
ARCHIVED_EVENT_SCHEMA = StructType(_ARRIVAL_SCHEMA.fields + EVENT_SCHEMA.fields)

MESSAGE_SCHEMA = make_schema(
    topic_partition=LONG,
    message_offset=LONG,
    appended_at=TIMESTAMP_NTZ,
    key=BINARY,
    value=BINARY,
)

ACTIVITY_SCHEMA = make_schema(
    window_start=TIMESTAMP_NTZ,
    window_end=TIMESTAMP_NTZ,
    repository_name=STRING,
    event_type=STRING,
    event_count=LONG,
)
ACTIVITY_KEY = ("window_start", "window_end", "repository_name", "event_type")

# A running count emitted by a micro-batch.
ACTIVITY_UPDATE_SCHEMA = StructType(
    make_schema(batch_id=LONG).fields + ACTIVITY_SCHEMA.fields
)

DASHBOARD_FILTER_SCHEMA = make_schema(
    filter_id=LONG, event_types=ArrayType(STRING), search_text=STRING
)

# Event types that reports reference explicitly. The feed can contain other types.
PUSH = "PushEvent"
WATCH = "WatchEvent"
FORK = "ForkEvent"
CREATE = "CreateEvent"
PULL_REQUEST = "PullRequestEvent"
MAIN_TYPES = (PUSH, WATCH, FORK, CREATE)
