"""Queries for monitoring feed completeness and data quality, and for sizing the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgetide.operators import audits, drift, polls, sizing, sketches
from forgetide.operators.events import flatten_events
from forgetide.plans.common_sql import (
    VALID_FIRST_ARRIVALS_CTE,
    DECODED_MESSAGES_CTE,
    EVENT_TIME,
    KEY_COLUMNS,
    PAGE_EVENTS_CTE,
    batched_messages_cte,
    explode_windows,
    window_counts,
)
from forgetide.sources.dataset import read_table


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures and rate limit usage per poller and hour."""
    return polls.poll_health(read_table(spark, data_dir, "api_polls"))


POLL_HEALTH_SQL = """
    SELECT poller_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
        count(*) FILTER (status_code = 200) AS served, count(*) FILTER (status_code = 403) AS rate_limited,
        count(*) FILTER (status_code IS NULL) AS network_errors,
        count(*) FILTER (status_code NOT IN (200, 403)) AS other_errors,
        count(*) FILTER (rate_remaining < 10) AS low_quota, min(rate_remaining) AS min_remaining
    FROM api_polls GROUP BY ALL
"""


def poll_quota_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quota reset time and backoff duration for each rate-limited poll."""
    return polls.compute_rate_limit_backoffs(read_table(spark, data_dir, "api_polls"))


POLL_QUOTA_PAUSES_SQL = """
    SELECT poll_id, poller_id, polled_at, make_timestamp(rate_reset * 1000000) AS resets_at,
        CASE WHEN rate_reset IS NULL THEN 0
            ELSE greatest(rate_reset - epoch_us(polled_at) // 1000000, 0) + 2 END AS wait_seconds,
        least(wait_seconds, 120) AS pause_seconds
    FROM api_polls WHERE status_code = 403
"""


def poll_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and duplicate events in each poll."""
    return polls.count_events_per_poll(read_table(spark, data_dir, "api_polls"))


POLL_NEW_EVENTS_SQL = f"""
    WITH {PAGE_EVENTS_CTE}, judged AS (
        SELECT poll_id, CASE WHEN coalesce(id, '') = '' THEN 'without_id'
            WHEN row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id) = 1 THEN 'new'
            ELSE 'repeat' END AS kind
        FROM listed
    )
    SELECT poll_id, polled_at, count(kind) AS listed, count(*) FILTER (kind = 'without_id') AS without_id,
        count(*) FILTER (kind = 'new') AS new_events, count(*) FILTER (kind = 'repeat') AS repeats
    FROM api_polls LEFT JOIN judged USING (poll_id) GROUP BY ALL
"""


def poll_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where two consecutive pages do not overlap, so events may have been missed."""
    return polls.find_coverage_gaps(read_table(spark, data_dir, "api_polls"))


POLL_COVERAGE_GAPS_SQL = f"""
    WITH {PAGE_EVENTS_CTE}, numbered AS (
        SELECT poll_id, poller_id, polled_at,
            row_number() OVER (PARTITION BY poller_id ORDER BY polled_at, poll_id) AS place
        FROM api_polls
    ), page_ids AS (SELECT poll_id, list(id) AS ids FROM listed WHERE id <> '' GROUP BY poll_id)
    SELECT poll_id, poller_id, lag(poll_id) OVER in_turn AS previous_poll_id, lag(polled_at) OVER in_turn AS gap_start,
        polled_at AS gap_end, place - lag(place) OVER in_turn - 1 AS polls_between
    FROM numbered JOIN page_ids USING (poll_id)
    WINDOW in_turn AS (PARTITION BY poller_id ORDER BY place)
    QUALIFY NOT list_has_any(ids, lag(ids) OVER in_turn)
"""


def event_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing fields, invalid timestamps and duplicates in each day's incoming events."""
    return audits.compute_daily_quality(
        flatten_events(read_table(spark, data_dir, "raw_events"))
    )


EVENT_QUALITY_DAILY_SQL = f"""
    SELECT received_at::DATE AS received_date, count(*) AS row_count, count(*) FILTER (coalesce(id, '') = '') AS no_id,
        count(*) - count(type) AS no_type, count(*) - count(repo.id) AS no_repo_id,
        count(*) - count(repo.name) AS no_repo_name, count(*) - count(actor.login) AS no_actor,
        count(*) - count({EVENT_TIME}) AS bad_time, count(*) FILTER (id <> '' AND copy > 1) AS repeats
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival_id) AS copy FROM raw_events)
    GROUP BY ALL
"""


def publish_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ingested event was published to the topic exactly once."""
    messages = read_table(spark, data_dir, "event_messages")
    return audits.audit_published_events(
        read_table(spark, data_dir, "raw_events"), messages
    )


PUBLISH_AUDIT_SQL = """
    WITH ingested AS (
        SELECT id, count(*) AS sightings, min(received_at) AS first_received_at FROM raw_events
        WHERE id <> '' GROUP BY id
    ), counted AS (
        SELECT ingested.*, count(key) AS messages FROM ingested LEFT JOIN event_messages ON key = encode(id)
        GROUP BY ALL
    )
    SELECT *, CASE WHEN messages = 1 THEN 'published' WHEN messages > 1 THEN 'repeated'
        WHEN first_received_at <= (SELECT max(appended_at) FROM event_messages) THEN 'lost'
        ELSE 'pending' END AS status
    FROM counted
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges of lost messages, which the activity aggregation job skips."""
    return audits.find_offset_gaps(read_table(spark, data_dir, "event_messages"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT topic_partition, lag(message_offset) OVER in_log + 1 AS first_missing, message_offset - 1 AS last_missing,
        message_offset - lag(message_offset) OVER in_log - 1 AS missing, lag(appended_at) OVER in_log AS before_at,
        appended_at AS after_at
    FROM event_messages WINDOW in_log AS (PARTITION BY topic_partition ORDER BY message_offset)
    QUALIFY missing > 0
"""


def activity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the activity table against the archive and return missing, extra and mismatched counts."""
    stored_activity = read_table(spark, data_dir, "repository_activity")
    return audits.reconcile_activity(
        read_table(spark, data_dir, "flat_events"), stored_activity
    )


ACTIVITY_AUDIT_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, recounts AS ({window_counts("countable")}), stored AS (
        SELECT * FROM repository_activity WHERE window_end = window_start + INTERVAL 5 MINUTE
    ), compared AS (
        SELECT {KEY_COLUMNS}, stored.event_count AS stored_count, recounts.event_count AS recount
        FROM stored FULL JOIN recounts USING ({KEY_COLUMNS})
    )
    SELECT *, CASE WHEN stored_count IS NULL THEN 'missing' WHEN recount IS NULL THEN 'extra'
        WHEN stored_count < recount THEN 'under' ELSE 'over' END AS status
    FROM compared
    WHERE stored_count IS DISTINCT FROM recount AND window_start >= (SELECT min(created_time) FROM countable)
        AND window_start <= (SELECT max(window_start) FROM repository_activity)
"""


def activity_damaged_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undercounted time ranges in the activity table using only its overlapping windows."""
    return audits.find_undercounted_ranges(
        read_table(spark, data_dir, "repository_activity")
    )


ACTIVITY_DAMAGED_STRETCHES_SQL = """
    WITH regular AS (
        SELECT *, lag(window_end) OVER (PARTITION BY repository_name, event_type ORDER BY window_start) AS reached
        FROM repository_activity
        WHERE window_end = window_start + INTERVAL 5 MINUTE AND epoch_us(window_start) % 60000000 = 0
    ), numbered AS (
        SELECT *, sum((reached IS NULL OR window_start >= reached)::INTEGER)
            OVER (PARTITION BY repository_name, event_type ORDER BY window_start) AS stretch
        FROM regular
    ), tilings AS (
        SELECT repository_name, event_type, stretch, min(window_start) AS earliest, max(window_end) AS latest,
            sum(event_count) AS events
        FROM numbered GROUP BY repository_name, event_type, stretch, minute(window_start) % 5
    )
    SELECT repository_name, event_type, min(earliest) AS stretch_start, max(latest) AS stretch_end,
        sum(events)::BIGINT AS stored_total, (5 * max(events) - sum(events))::BIGINT AS missing_at_least
    FROM tilings GROUP BY repository_name, event_type, stretch HAVING missing_at_least > 0
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift: the fields found in messages, and which of them decoding drops or misreads."""
    return drift.detect_schema_drift(read_table(spark, data_dir, "event_messages"))


MESSAGE_SCHEMA_DRIFT_SQL = f"""
    WITH {DECODED_MESSAGES_CTE}, declared(field_name, expected) AS (
        VALUES ('id', 'string'), ('type', 'string'), ('repo_id', 'integer'), ('repo_name', 'string'),
            ('actor_login', 'string'), ('created_at', 'string')
    ), fields AS (
        SELECT appended_at, field.key AS field_name,
            CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(field.type)
                WHEN field.type <> 'DOUBLE' AND try_cast(field.value AS BIGINT) IS NOT NULL THEN 'integer'
                ELSE 'number' END AS kind
        FROM message_objects, json_each(object) AS field
        QUALIFY row_number() OVER (PARTITION BY topic_partition, message_offset, field.key ORDER BY field.id DESC) = 1
        UNION ALL
        SELECT appended_at, field_name, 'missing'
        FROM message_objects JOIN declared ON NOT list_contains(json_keys(object), field_name)
    )
    SELECT appended_at::DATE AS appended_date, field_name, kind, count(*) AS messages,
        CASE WHEN expected IS NULL THEN 'undeclared' WHEN kind IN ('null', 'missing') THEN 'absent'
            WHEN kind = expected THEN 'as_declared' ELSE 'wrong_kind' END AS status
    FROM fields LEFT JOIN declared USING (field_name) GROUP BY ALL
"""


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how much archived data each candidate watermark delay would have dropped as late."""
    return sizing.simulate_watermark_drops(read_table(spark, data_dir, "flat_events"))


WATERMARK_SIZING_SQL = f"""
    WITH delays AS (SELECT unnest([1, 5, 10, 30, 60]) AS delay_minutes), timed AS (
        SELECT arrival_id, created_time,
            max(created_time) OVER (ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM (SELECT arrival_id, {EVENT_TIME} AS created_time FROM flat_events)
    ), losses AS (
        SELECT delay_minutes, arrival_id, count(*) FILTER (window_end <= newest - to_minutes(delay_minutes)) AS lost
        FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS delay_minutes FROM {explode_windows("timed")}) GROUP BY ALL
    )
    SELECT delay_minutes, count(lost) AS events, count(*) FILTER (lost BETWEEN 1 AND 4) AS partly_late,
        count(*) FILTER (lost = 5) AS fully_late, coalesce(sum(lost), 0)::BIGINT AS lost_windows
    FROM delays LEFT JOIN losses USING (delay_minutes) GROUP BY ALL
"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that the watermark drops from at least one activity window, given one-minute micro-batches."""
    return sizing.find_late_messages(read_table(spark, data_dir, "event_messages"))


LATE_MESSAGES_SQL = f"""
    WITH {batched_messages_cte("date_trunc('minute', appended_at)")}
    SELECT topic_partition, message_offset, created_time, watermark, count(*) AS lost_windows
    FROM {explode_windows("batched")} WHERE window_end <= watermark GROUP BY ALL
"""


def dedup_horizon_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each duplicate's distance from its first arrival and whether a 1,000-ID cache would detect it."""
    return sizing.compute_duplicate_distances(
        read_table(spark, data_dir, "flat_events")
    )


DEDUP_HORIZON_SIZING_SQL = """
    WITH marked AS (
        SELECT *, arrival_id = min(arrival_id) OVER (PARTITION BY id) AS is_first FROM flat_events WHERE id <> ''
    ), counted AS (SELECT *, count(*) FILTER (is_first) OVER (ORDER BY arrival_id) AS ids_so_far FROM marked)
    SELECT arrival_id, id, (epoch_us(received_at) - epoch_us(first(received_at) OVER copies)) / 1e6 AS wait_seconds,
        ids_so_far - first(ids_so_far) OVER copies AS ids_between, ids_between >= 1000 AS beyond_horizon
    FROM counted WINDOW copies AS (PARTITION BY id ORDER BY arrival_id) QUALIFY NOT is_first
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency between event time and arrival time."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "flat_events"))


SORTED_DELAYS_SQL = f"""
    SELECT received_date, list(delay ORDER BY delay) AS delays
    FROM (
        SELECT received_at::DATE AS received_date, (epoch_us(received_at) - epoch_us({EVENT_TIME})) / 1e6 AS delay
        FROM flat_events
    )
    WHERE delay IS NOT NULL GROUP BY received_date
"""
