"""Queries that run the streaming jobs over a stored log until all input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.jobs.dashboard import View, read_dashboard, read_page
from forgetide.plans.common_sql import (
    FIRST_SEEN_EVENTS_CTE,
    IS_MAIN_TYPE,
    IS_WINDOW_OPEN,
    KEY_COLUMNS,
    UPSERTED_ACTIVITY_CTE,
    VALID_MESSAGES_CTE,
    batched_messages_cte,
    explode_windows,
    union_panels,
    window_counts,
)
from forgetide.plans.table import copy_activity
from forgetide.schemas import ACTIVITY_SCHEMA, MAIN_TYPES
from forgetide.session import new_scratch_path
from forgetide.sources.dataset import read_table, stream_table, table_path
from forgetide.sources.layout import HOURLY_ACTIVITY_LAYOUT, TableLayout
from forgetide.sources.message_log import FileLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.sources.state_table import open_table
from forgetide.streaming import activity, bursts, conversions, live_tables, sessions
from forgetide.streaming.job import AVAILABLE_NOW, Job
from forgetide.streaming.replay import replay_by_day
from forgetide.streaming.reports import start_reports
from forgetide.streaming.system import start_pipeline


def stream_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the activity aggregation job over the full log and return the resulting activity table."""
    scratch_dir = new_scratch_path(spark, "counting")
    table = ParquetTable(spark, f"{scratch_dir}/activity", HOURLY_ACTIVITY_LAYOUT)
    activity.start_activity(
        _open_message_log(spark, data_dir),
        table,
        f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
        quarantine=f"{scratch_dir}/quarantine",
    ).wait()
    return table.read()


STREAM_ACTIVITY_SQL = f"WITH {VALID_MESSAGES_CTE} {window_counts('valid_messages')}"


def stream_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, aggregation and reporting over the polled pages and return the activity table."""
    scratch_dir = new_scratch_path(spark, "system")
    table = ParquetTable(spark, f"{scratch_dir}/activity", HOURLY_ACTIVITY_LAYOUT)
    start_pipeline(
        stream_table(spark, data_dir, "api_polls"),
        FileLog(spark, f"{scratch_dir}/log"),
        table,
        reports=f"{scratch_dir}/reports",
        quarantine=f"{scratch_dir}/quarantine",
        checkpoint=f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
        start="earliest",
    ).wait()
    return table.read()


STREAM_END_TO_END_SQL = f"""
    WITH {FIRST_SEEN_EVENTS_CTE} {window_counts("first_sightings", where="type IS NOT NULL AND repo_name IS NOT NULL")}
"""


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in daily batches so that the watermark drops late messages, and return the activity table."""
    scratch_dir = new_scratch_path(spark, "daily-counting")
    table = ParquetTable(spark, f"{scratch_dir}/activity", HOURLY_ACTIVITY_LAYOUT)
    _replay_messages_by_day(data_dir, activity.start_activity, table, scratch_dir)
    return table.read()


STREAM_LATE_DATA_SQL = f"WITH {batched_messages_cte('appended_at::DATE')} {window_counts('batched', where=IS_WINDOW_OPEN)}"


def stream_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in daily batches and return each batch's updated keys with their running totals."""
    scratch_dir = new_scratch_path(spark, "update-log")
    updates_table = ParquetTable(
        spark, f"{scratch_dir}/updates", activity.UPDATE_LOG_LAYOUT
    )
    _replay_messages_by_day(
        data_dir, activity.start_update_log, updates_table, scratch_dir
    )
    return updates_table.read().select(
        F.to_date("last_appended_at").alias("batch_date"), *ACTIVITY_SCHEMA.names
    )


STREAM_UPDATE_LOG_SQL = f"""
    WITH {batched_messages_cte("appended_at::DATE")}, increments AS (
        SELECT batch AS batch_date, window_start, window_end, repo_name AS repository_name, type AS event_type,
            count(*) AS added
        FROM {explode_windows("batched")} WHERE {IS_WINDOW_OPEN} GROUP BY ALL
    )
    SELECT batch_date, {KEY_COLUMNS},
        (sum(added) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY batch_date))::BIGINT AS event_count
    FROM increments
"""


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final counts for the windows that the watermark has closed by the end of the log."""
    scratch_dir = new_scratch_path(spark, "closed-windows")
    output_path = f"{scratch_dir}/windows"
    activity.start_closed_windows(
        _open_message_log(spark, data_dir),
        output_path,
        f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
    ).wait()
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(output_path)


STREAM_CLOSED_WINDOWS_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT * FROM ({window_counts("valid_messages")})
    WHERE window_end <= (SELECT max(created_time) FROM valid_messages) - INTERVAL 10 MINUTE
"""


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into a copy of the activity table and return the union of the refreshed panels."""
    scratch_dir = new_scratch_path(spark, "live-reports")
    updates = stream_table(spark, data_dir, "activity_updates")
    table = copy_activity(spark, data_dir, scratch_dir, HOURLY_ACTIVITY_LAYOUT)
    start_reports(
        updates,
        table,
        f"{scratch_dir}/reports",
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
    ).wait()
    return read_dashboard(spark, f"{scratch_dir}/reports")


STREAM_REPORTS_SQL = f"WITH {UPSERTED_ACTIVITY_CTE} {union_panels('upserted')}"


def live_dashboard_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed updates into a copy of the activity table and return a full dashboard page.

    The view is filtered to the last hour, the main event types and repositories matching ``api|core``.
    """
    scratch_dir = new_scratch_path(spark, "live-page")
    table = copy_activity(spark, data_dir, scratch_dir, HOURLY_ACTIVITY_LAYOUT)
    sources = [
        read_table(spark, data_dir, name).dropna()
        for name in ("repository_activity", "activity_updates")
    ]
    latest_window_end = (
        sources[0]
        .unionByName(sources[1].drop("batch_id"))
        .agg(F.max("window_end"))
        .first()[0]
    )
    view = View(
        MAIN_TYPES,
        "api|core",
        lookback="1 hour",
        now=latest_window_end,
        whole_page=True,
    )
    updates = stream_table(spark, data_dir, "activity_updates")
    start_reports(
        updates,
        table,
        f"{scratch_dir}/page",
        f"{scratch_dir}/checkpoint",
        AVAILABLE_NOW,
        view,
    ).wait()
    return read_page(spark, f"{scratch_dir}/page").select(
        "panel", *ACTIVITY_SCHEMA.names, "repositories", "position"
    )


LIVE_DASHBOARD_PAGE_SQL = f"""
    WITH {UPSERTED_ACTIVITY_CTE}, shown AS (
        SELECT * FROM upserted
        WHERE {IS_MAIN_TYPE} AND regexp_matches(repository_name, 'api|core', 'i')
            AND window_start >= (SELECT max(window_end) FROM upserted) - INTERVAL 1 HOUR
    )
    SELECT 'listing' AS panel, * FROM shown
    UNION ALL BY NAME SELECT DISTINCT 'type_options' AS panel, event_type FROM upserted
    UNION ALL BY NAME SELECT DISTINCT 'repository_options' AS panel, repository_name FROM upserted
    UNION ALL BY NAME
    SELECT 'kpi' AS panel, max(window_end) AS window_end, coalesce(sum(event_count), 0)::BIGINT AS event_count,
        count(DISTINCT repository_name) AS repositories
    FROM shown HAVING EXISTS (FROM upserted)
    UNION ALL BY NAME
    SELECT 'top' AS panel, repository_name, sum(event_count)::BIGINT AS event_count,
        row_number() OVER (ORDER BY sum(event_count) DESC, repository_name)::INTEGER AS position
    FROM shown GROUP BY repository_name QUALIFY position <= 10
    UNION ALL BY NAME
    SELECT 'types' AS panel, event_type, sum(event_count)::BIGINT AS event_count FROM shown GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'timeline' AS panel, window_end, event_type, sum(event_count)::BIGINT AS event_count FROM shown GROUP BY ALL
"""


def stream_repository_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's current name, latest activity and event count as of the end of the log."""
    return _run_stream_to_table(
        spark,
        data_dir,
        live_tables.start_repository_state,
        live_tables.REPOSITORY_STATE_LAYOUT,
    )


STREAM_REPOSITORY_STATE_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT repo_id, last(repo_name ORDER BY created_time, topic_partition, message_offset) AS current_name,
        last(type ORDER BY created_time, topic_partition, message_offset) AS last_type,
        min(created_time) AS first_event, max(created_time) AS last_event, count(*) AS event_count
    FROM valid_messages WHERE repo_id IS NOT NULL GROUP BY repo_id
"""


def stream_window_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by event count for each hour of the log."""
    return _run_stream_to_table(
        spark,
        data_dir,
        live_tables.start_hourly_leaders,
        live_tables.HOURLY_LEADERS_LAYOUT,
    )


STREAM_WINDOW_LEADERS_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY event_count DESC, repository_name)::INTEGER AS position,
        repository_name, event_count
    FROM (
        SELECT date_trunc('hour', created_time) AS hour_start, repo_name AS repository_name, count(*) AS event_count
        FROM valid_messages GROUP BY ALL
    )
    QUALIFY position <= 10
"""


def stream_approx_window_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sliding window's event count and approximate distinct counts of actors and repositories."""
    return _run_stream_to_table(
        spark,
        data_dir,
        live_tables.start_window_audience,
        live_tables.WINDOW_AUDIENCE_LAYOUT,
    )


EXACT_WINDOW_AUDIENCE_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT window_start, window_end, count(*) AS event_count, count(DISTINCT actor_login) AS actors,
        count(DISTINCT repo_name) AS repositories
    FROM {explode_windows("valid_messages")} GROUP BY ALL
"""


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per run of consecutive sliding windows that each have ten or more events for a repository."""
    return _run_stream_to_table(
        spark, data_dir, bursts.start_burst_alerts, bursts.BURST_ALERTS_LAYOUT
    )


STREAM_BURST_ALERTS_SQL = f"""
    WITH {VALID_MESSAGES_CTE}, busy AS (
        SELECT repo_name, window_start, window_end, count(*) AS total,
            window_start - to_minutes(row_number() OVER (PARTITION BY repo_name ORDER BY window_start)) AS episode
        FROM {explode_windows("valid_messages")} GROUP BY repo_name, window_start, window_end HAVING count(*) >= 10
    )
    SELECT repo_name AS repository_name, min(window_start) AS burst_start, max(window_end) AS burst_end,
        max(total) AS peak_count
    FROM busy GROUP BY repo_name, episode
"""


def stream_actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's sessions, including open ones. An inactivity gap of over 30 minutes ends a session."""
    return _run_stream_to_table(
        spark, data_dir, sessions.start_actor_sessions, sessions.ACTOR_SESSIONS_LAYOUT
    )


STREAM_ACTOR_SESSIONS_SQL = f"""
    WITH {VALID_MESSAGES_CTE}, paused AS (
        SELECT *, created_time > lag(created_time) OVER (PARTITION BY actor_login ORDER BY created_time)
            + INTERVAL 30 MINUTE AS after_pause
        FROM valid_messages WHERE actor_login <> ''
    ), numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor_login ORDER BY created_time) AS session
        FROM paused
    )
    SELECT actor_login, min(created_time) AS first_event, max(created_time) AS last_event, count(*) AS event_count,
        count(DISTINCT repo_name) AS repositories
    FROM numbered GROUP BY actor_login, session
"""


def stream_watch_to_fork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each watch event to the same actor's forks of that repository within the next hour."""
    return _run_stream_to_table(
        spark, data_dir, conversions.start_watch_to_fork, conversions.CONVERSIONS
    )


STREAM_WATCH_TO_FORK_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT DISTINCT actor_login, repo_name AS repository_name, watch.created_time AS watched_at,
        fork.created_time AS forked_at, date_diff('second', watch.created_time, fork.created_time) AS seconds_between
    FROM valid_messages AS watch JOIN valid_messages AS fork USING (actor_login, repo_name)
    WHERE watch.type = 'WatchEvent' AND fork.type = 'ForkEvent' AND actor_login <> ''
        AND seconds_between BETWEEN 0 AND 3600
"""


def _open_message_log(spark: SparkSession, data_dir: str) -> FileLog:
    return FileLog(spark, table_path(data_dir, "event_messages"))


def _replay_messages_by_day(
    data_dir: str, start: Callable[..., Job], table: ParquetTable, scratch_dir: str
) -> None:
    def start_job(source_path: str, after_batch: activity.AfterBatchCallback) -> Job:
        return start(
            FileLog(table.spark, source_path),
            table,
            f"{scratch_dir}/checkpoint",
            after_batch=after_batch,
        )

    replay_by_day(
        read_table(table.spark, data_dir, "event_messages"),
        "appended_at",
        scratch_dir,
        start_job,
    )


def _run_stream_to_table(
    spark: SparkSession, data_dir: str, start: Callable[..., Job], layout: TableLayout
) -> DataFrame:
    scratch_dir = new_scratch_path(spark, "live-table")
    table = open_table(spark, f"{scratch_dir}/table", layout)
    start(
        _open_message_log(spark, data_dir),
        table,
        f"{scratch_dir}/checkpoint",
        trigger=AVAILABLE_NOW,
    ).wait()
    return table.read()
