"""Queries that ingest polled API pages into the message log and the archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.jobs import archive
from forgetide.operators import events, messages, pages
from forgetide.plans.common_sql import (
    DECODED_MESSAGES_CTE,
    EVENT_COLUMNS,
    FIRST_ARRIVALS_CTE,
    FIRST_SEEN_EVENTS_CTE,
    PAGE_EVENTS_CTE,
)
from forgetide.schemas import EVENT_FIELDS, RAW_EVENT_SCHEMA
from forgetide.session import new_scratch_path
from forgetide.sources.dataset import read_table, stream_table
from forgetide.sources.files import stream_parquet
from forgetide.sources.message_log import FileLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.ingest import start_event_ingest, start_ingest
from forgetide.streaming.job import AVAILABLE_NOW, DEFAULT_MICRO_BATCH, Job
from forgetide.streaming.replay import replay_by_day


def raw_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode polled pages into one row per event, including duplicates and events without an id."""
    return pages.explode_page_events(read_table(spark, data_dir, "api_polls")).drop(
        "polled_at"
    )


RAW_PAGE_SCAN_SQL = (
    f"WITH {PAGE_EVENTS_CTE} SELECT poll_id, position, {EVENT_COLUMNS} FROM listed"
)


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the polls skipped during ingestion, with the reason for each."""
    return pages.unreadable_pages(read_table(spark, data_dir, "api_polls"))


UNREADABLE_PAGES_SQL = f"""
    WITH {PAGE_EVENTS_CTE}
    SELECT poll_id, poller_id, polled_at, status_code,
        CASE WHEN status_code IS NULL THEN 'no_response' WHEN status_code = 403 THEN 'quota_used_up'
            WHEN status_code <> 200 THEN 'error_status' WHEN coalesce(body, '') = '' THEN 'empty_body'
            ELSE 'malformed_body' END AS problem
    FROM api_polls ANTI JOIN readable_pages USING (poll_id)
"""


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested events into the six event fields, dropping events without an id."""
    raw_events = read_table(spark, data_dir, "raw_events")
    return events.flatten_events(events.drop_missing_ids(raw_events)).drop(
        "received_at"
    )


FLATTEN_EVENTS_SQL = """
    SELECT arrival_id, id, type, repo.id AS repo_id, repo.name AS repo_name, actor.login AS actor_login, created_at
    FROM raw_events WHERE id <> ''
"""


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate archived events by id, keeping the first arrival with an occurrence count and a conflict flag."""
    return events.dedup_events(read_table(spark, data_dir, "flat_events"))


DEDUP_EVENTS_SQL = f"""
    WITH {FIRST_ARRIVALS_CTE}, copies AS (
        SELECT id, count(*) AS copies, count(DISTINCT row({EVENT_COLUMNS})) > 1 AS conflicting
        FROM flat_events GROUP BY id
    )
    SELECT arrival_id, {EVENT_COLUMNS}, copies, conflicting FROM first_arrivals JOIN copies USING (id)
"""


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each nested event that has an id as a message key and JSON value, both cast to strings."""
    return messages.encode_messages(flatten_events(spark, data_dir)).select(
        "arrival_id",
        *[
            F.col(column).cast("string").alias(f"message_{column}")
            for column in ("key", "value")
        ],
    )


ENCODE_MESSAGES_SQL = f"""
    SELECT arrival_id, id AS message_key, to_json(struct_pack({EVENT_COLUMNS}))::VARCHAR AS message_value
    FROM ({FLATTEN_EVENTS_SQL})
"""


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed event with its event time. Unparseable fields are null."""
    decoded = messages.decode_messages(read_table(spark, data_dir, "event_messages"))
    return decoded.select(
        "topic_partition", "message_offset", *EVENT_FIELDS, "created_time"
    )


DECODE_MESSAGES_SQL = f"""
    WITH {DECODED_MESSAGES_CTE} SELECT topic_partition, message_offset, {EVENT_COLUMNS}, created_time FROM decoded
"""


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate invalid messages from valid events and return the quarantined messages."""
    output_path = new_scratch_path(spark, "split-messages")
    archive.split_messages(read_table(spark, data_dir, "event_messages"), output_path)
    return archive.read_rejected(spark, output_path).select(
        "topic_partition",
        "message_offset",
        "reason",
        F.length("value").alias("value_bytes"),
    )


REJECTED_MESSAGES_SQL = f"""
    WITH {DECODED_MESSAGES_CTE}
    SELECT topic_partition, message_offset,
        CASE WHEN object IS NULL THEN 'unreadable' WHEN created_time IS NULL THEN 'bad_time'
            WHEN repo_name IS NULL THEN 'no_repository' WHEN type IS NULL THEN 'no_type' END AS reason,
        octet_length(value)::INTEGER AS value_bytes
    FROM decoded WHERE reason IS NOT NULL
"""


def publish_oldest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a new message log in event-time order and read the log back."""
    log = FileLog(spark, new_scratch_path(spark, "replayed-log"))
    batch_name = archive.replay_archive(read_table(spark, data_dir, "flat_events"), log)
    return _decode_with_key(log.read_segment(batch_name)).select(
        "position", "message_key", *EVENT_FIELDS
    )


PUBLISH_OLDEST_FIRST_SQL = f"""
    WITH {FIRST_ARRIVALS_CTE}
    SELECT row_number() OVER (ORDER BY created_time NULLS LAST, id) AS position, id AS message_key, {EVENT_COLUMNS}
    FROM first_arrivals
"""


def archive_topic_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated archive, insert topic events with new ids, and read the table back."""
    table = ParquetTable(
        spark, new_scratch_path(spark, "clean-archive"), archive.CLEAN_ARCHIVE
    )
    archive.start_archive(read_table(spark, data_dir, "flat_events"), table)
    archive.merge_topic(read_table(spark, data_dir, "event_messages"), table)
    return table.read()


ARCHIVE_TOPIC_MERGE_SQL = f"""
    WITH {FIRST_ARRIVALS_CTE}, {DECODED_MESSAGES_CTE}
    SELECT {EVENT_COLUMNS}, 'archive' AS origin FROM first_arrivals
    UNION ALL
    SELECT {EVENT_COLUMNS}, 'topic' FROM decoded WHERE id <> '' AND id NOT IN (SELECT id FROM first_arrivals)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY appended_at, topic_partition, message_offset) = 1
"""


def ingest_pages_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated events from the polled pages into a new message log and read the log back."""
    scratch_dir = new_scratch_path(spark, "ingest")
    log = FileLog(spark, f"{scratch_dir}/log")
    start_ingest(
        stream_table(spark, data_dir, "api_polls"),
        log,
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return _decode_with_key(log.read()).select("message_key", *EVENT_FIELDS)


INGEST_PAGES_TO_TOPIC_SQL = f"WITH {FIRST_SEEN_EVENTS_CTE} SELECT id AS message_key, {EVENT_COLUMNS} FROM first_sightings"


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate nested events into a new log in daily batches, expiring an id's state after a day of inactivity."""
    scratch_dir = new_scratch_path(spark, "bounded-ingest")
    log = FileLog(spark, f"{scratch_dir}/log")

    def start_job(source_path: str, advance_day: Callable[[], None]) -> Job:
        raw_events = stream_parquet(spark, source_path, RAW_EVENT_SCHEMA)
        return start_event_ingest(
            raw_events,
            log,
            f"{scratch_dir}/checkpoint",
            DEFAULT_MICRO_BATCH,
            "1 day",
            advance_day,
        )

    replay_by_day(
        read_table(spark, data_dir, "raw_events").select(*RAW_EVENT_SCHEMA.names),
        "received_at",
        scratch_dir,
        start_job,
    )
    return _decode_with_key(log.read()).select(*EVENT_FIELDS)


STREAM_DEDUP_SQL = """
    SELECT id, type, repo.id AS repo_id, repo.name AS repo_name, actor.login AS actor_login, created_at
    FROM raw_events WHERE id <> ''
    QUALIFY coalesce(
        received_at::DATE - lag(received_at::DATE) OVER (PARTITION BY id ORDER BY received_at, arrival_id) > 1, true
    )
"""


def _decode_with_key(published_messages: DataFrame) -> DataFrame:
    return messages.decode_messages(published_messages).withColumn(
        "message_key", F.col("key").cast("string")
    )
