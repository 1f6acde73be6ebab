"""Move events between the archive and the message log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.operators.events import first_per_id, sort_by_event_time, with_event_time
from forgetide.operators.messages import decode_messages, encode_messages
from forgetide.schemas import (
    EVENT_SCHEMA,
    EVENT_FIELDS,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from forgetide.sources.layout import TableLayout
from forgetide.sources.message_log import MessageLog
from forgetide.sources.parquet_table import ParquetTable

CLEAN_ARCHIVE = TableLayout(
    StructType(EVENT_SCHEMA.fields + make_schema(origin=STRING).fields),
    key=("id",),
    partition="origin",
    partition_by="origin",
    partition_type=STRING,
    sort_by=("id",),
    rebalance=False,
)

_SPLIT_MESSAGE_SCHEMA = StructType(
    MESSAGE_SCHEMA.fields
    + EVENT_SCHEMA.fields
    + make_schema(created_time=TIMESTAMP_NTZ, reason=STRING, status=STRING).fields
)


def start_archive(arrivals: DataFrame, table: ParquetTable) -> None:
    """Deduplicate by id, keeping the first arrival, and write to a table with the ``CLEAN_ARCHIVE`` layout."""
    _insert_new_events(
        first_per_id(arrivals, "arrival_id", *EVENT_FIELDS), table, "archive"
    )


def merge_topic(messages: DataFrame, table: ParquetTable) -> None:
    """Insert events with new ids, using the first message per id. Existing rows are never updated."""
    order_key = F.struct("appended_at", "topic_partition", "message_offset")
    _insert_new_events(
        first_per_id(decode_messages(messages), order_key, *EVENT_FIELDS),
        table,
        "topic",
    )


def replay_archive(arrivals: DataFrame, log: MessageLog) -> str:
    """Publish the first arrival per id as one batch in event-time order, and return the batch name."""
    events = with_event_time(first_per_id(arrivals, "arrival_id", *EVENT_FIELDS))
    batch_name = f"replay-{uuid.uuid4().hex}"
    log.publish(encode_messages(sort_by_event_time(events)), batch_name)
    return batch_name


def split_messages(messages: DataFrame, output_path: str) -> None:
    """Decode messages in one pass and write them to the new directory ``output_path``, partitioned by status.

    ``status=valid`` holds the events that pass validation. ``status=rejected`` quarantines the remaining
    messages with their original bytes and the rejection reason.
    """
    is_rejected = F.col("reason").isNotNull()
    decode_messages(messages).withColumns(
        {
            "key": F.when(is_rejected, F.col("key")),
            "value": F.when(is_rejected, F.col("value")),
            "status": F.when(is_rejected, "rejected").otherwise("valid"),
        }
    ).write.partitionBy("status").parquet(output_path)


def read_valid(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the events that :func:`split_messages` accepted."""
    return _read_split(spark, output_path, "valid").drop(
        "key", "value", "reason", "status"
    )


def read_rejected(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the messages that :func:`split_messages` quarantined."""
    return _read_split(spark, output_path, "rejected").select(
        *MESSAGE_SCHEMA.names, "reason"
    )


def _read_split(spark: SparkSession, output_path: str, status: str) -> DataFrame:
    return (
        spark.read.schema(_SPLIT_MESSAGE_SCHEMA)
        .parquet(output_path)
        .filter(F.col("status") == status)
    )


def _insert_new_events(events: DataFrame, table: ParquetTable, origin: str) -> None:
    table.ensure()
    table.insert_missing(events.withColumn("origin", F.lit(origin)))
