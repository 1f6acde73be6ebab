"""Dashboard and BI queries over the activity table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.jobs.dashboard import read_dashboard, refresh_dashboard
from forgetide.operators import reports, trends, views
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.reports import Search
from forgetide.operators.saved_filters import compute_saved_filter_kpis
from forgetide.operators.windows import window_weighted_activity
from forgetide.plans.common_sql import (
    IS_MAIN_TYPE,
    IS_TUMBLING_WINDOW,
    KEY_COLUMNS,
    VALID_MESSAGES_CTE,
    union_panels,
    window_counts,
)
from forgetide.schemas import FORK, MAIN_TYPES, WATCH
from forgetide.session import new_scratch_path
from forgetide.sources.dataset import read_table

_SEARCH = "api|core"
_MATCHES_SEARCH = f"regexp_matches(repository_name, '{_SEARCH}', 'i')"
_LAST_HOUR = f"""
    SELECT {KEY_COLUMNS}, event_count FROM repository_activity
    QUALIFY window_start >= max(window_end) OVER () - INTERVAL 1 HOUR
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four unfiltered dashboard panels from one snapshot and read back their union."""
    output_path = new_scratch_path(spark, "dashboard")
    refresh_dashboard(_read_activity(spark, data_dir), output_path)
    return read_dashboard(spark, output_path)


DASHBOARD_REFRESH_SQL = union_panels("repository_activity")


def recent_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard panels for the last hour of data, as shown in BI reports."""
    activity = _read_activity(spark, data_dir)
    output_path = new_scratch_path(spark, "recent-dashboard")
    refresh_dashboard(
        reports.filter_recent_activity(activity, now=_get_latest_window_end(activity)),
        output_path,
    )
    return read_dashboard(spark, output_path)


RECENT_DASHBOARD_SQL = f"WITH recent AS ({_LAST_HOUR}) {union_panels('recent')}"


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the main event types, with display labels for the KPI cards."""
    return reports.with_kpi_labels(
        reports.compute_kpis(
            reports.filter_event_types(_read_activity(spark, data_dir), MAIN_TYPES)
        )
    )


DASHBOARD_KPIS_SQL = f"""
    SELECT *, format('{{:,}}', total_events) AS events_label,
        format('{{:,}}', total_repositories) AS repositories_label,
        coalesce(strftime(latest_update, '%H:%M:%S'), 'N/A') AS latest_label
    FROM (
        SELECT coalesce(sum(event_count), 0)::BIGINT AS total_events,
            coalesce(sum(event_count) FILTER ({IS_TUMBLING_WINDOW}), 0)::BIGINT AS events_once,
            count(DISTINCT repository_name) AS total_repositories, max(window_end) AS latest_update
        FROM repository_activity WHERE {IS_MAIN_TYPE}
    )
"""


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted event types and repository names available as filter options."""
    return reports.get_filter_options(_read_activity(spark, data_dir))


FILTER_OPTIONS_SQL = """
    SELECT *, row_number() OVER (PARTITION BY kind ORDER BY item) AS position
    FROM (
        SELECT 'event_type' AS kind, event_type AS item FROM repository_activity
        UNION SELECT 'repository', repository_name FROM repository_activity
    )
"""


def search_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository totals for three searches: a regex, the same text as a literal, and an accented word."""
    searches = [Search(".js"), Search(".js", literal=True), Search("étoli")]
    return reports.search_totals(_read_activity(spark, data_dir), searches)


SEARCH_REPOSITORIES_SQL = r"""
    SELECT search_no, repository_name, sum(event_count)::BIGINT AS event_count
    FROM repository_activity
    JOIN (VALUES (1, '.js'), (2, '\.js'), (3, 'étoli')) AS searches(search_no, pattern)
        ON regexp_matches(repository_name, pattern, 'i')
    GROUP BY ALL
"""


def activity_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List activity for the main event types in repositories matching ``api|core``, numbered newest first."""
    main_type_activity = reports.filter_event_types(
        _read_activity(spark, data_dir), MAIN_TYPES
    )
    return reports.build_activity_listing(
        reports.search_repositories(main_type_activity, _SEARCH)
    )


ACTIVITY_LISTING_SQL = f"""
    SELECT row_number() OVER (ORDER BY window_start DESC, repository_name, event_type, window_end) AS position,
        {KEY_COLUMNS}, event_count, format('{{:,}}', event_count) AS count_label
    FROM repository_activity WHERE {IS_MAIN_TYPE} AND {_MATCHES_SEARCH}
"""


def repository_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository totals, both summed over all windows as on the dashboard and counting each event once."""
    return reports.repository_totals(_read_activity(spark, data_dir))


REPOSITORY_TOTALS_SQL = f"""
    SELECT repository_name, sum(event_count)::BIGINT AS event_count,
        coalesce(sum(event_count) FILTER ({IS_TUMBLING_WINDOW}), 0)::BIGINT AS events_once
    FROM repository_activity GROUP BY repository_name
"""


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by watch and fork events."""
    return reports.top_repositories(
        reports.filter_event_types(_read_activity(spark, data_dir), [WATCH, FORK])
    )


TOP_REPOSITORIES_SQL = """
    SELECT row_number() OVER (ORDER BY sum(event_count) DESC, repository_name)::INTEGER AS position,
        repository_name, sum(event_count)::BIGINT AS event_count
    FROM repository_activity WHERE event_type IN ('WatchEvent', 'ForkEvent')
    GROUP BY repository_name QUALIFY position <= 10
"""


def top_repositories_in_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's top ten repositories by windowed event count directly from the message log."""
    return reports.top_repositories(
        window_weighted_activity(
            decode_valid_events(read_table(spark, data_dir, "event_messages"))
        )
    )


TOP_REPOSITORIES_IN_LOG_SQL = f"""
    WITH {VALID_MESSAGES_CTE}
    SELECT row_number() OVER (ORDER BY sum(event_count) DESC, repository_name)::INTEGER AS position,
        repository_name, sum(event_count)::BIGINT AS event_count
    FROM ({window_counts("valid_messages")}) GROUP BY repository_name QUALIFY position <= 10
"""


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event type's total and share across repositories matching ``api|core``."""
    return reports.event_type_shares(
        reports.search_repositories(_read_activity(spark, data_dir), _SEARCH)
    )


EVENT_TYPE_SHARES_SQL = f"""
    SELECT *, event_count / nullif(sum(event_count) OVER (), 0) AS share
    FROM (
        SELECT event_type, sum(event_count)::BIGINT AS event_count
        FROM repository_activity WHERE {_MATCHES_SEARCH} GROUP BY event_type
    )
"""


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of the main event types, numbered in plotting order."""
    return reports.ordered_timeline(
        reports.filter_event_types(_read_activity(spark, data_dir), MAIN_TYPES)
    )


ACTIVITY_TIMELINE_SQL = f"""
    SELECT window_end, event_type, sum(event_count)::BIGINT AS event_count,
        row_number() OVER (ORDER BY window_end, event_type) AS position
    FROM repository_activity WHERE {IS_MAIN_TYPE} GROUP BY window_end, event_type
"""


def timeline_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled, per-minute timeline for each event type, with a 15-minute moving average."""
    return trends.gap_filled_timeline(_read_activity(spark, data_dir))


TIMELINE_FILLED_SQL = """
    WITH totals AS (
        SELECT event_type, window_end, sum(event_count)::BIGINT AS total FROM repository_activity
        WHERE window_end = window_start + INTERVAL 5 MINUTE AND window_end = date_trunc('minute', window_end)
        GROUP BY ALL
    ), grid AS (
        SELECT event_type, unnest(generate_series(earliest, latest, INTERVAL 1 MINUTE)) AS window_end
        FROM (
            SELECT DISTINCT event_type, min(window_end) OVER () AS earliest, max(window_end) OVER () AS latest
            FROM totals
        )
    )
    SELECT event_type, window_end, coalesce(total, 0) AS event_count,
        avg(coalesce(total, 0)) OVER (PARTITION BY event_type ORDER BY window_end ROWS 14 PRECEDING) AS moving_average
    FROM grid LEFT JOIN totals USING (event_type, window_end)
"""


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten repositories by event growth in the last 24 hours of data over the previous 24."""
    return trends.trending_repositories(_read_activity(spark, data_dir))


TRENDING_REPOSITORIES_SQL = f"""
    WITH aged AS (
        SELECT *, (epoch_us(max(window_end) OVER ()) - epoch_us(window_end)) // 86400000000 AS days_ago
        FROM repository_activity
    ), totals AS (
        SELECT repository_name, coalesce(sum(event_count) FILTER (days_ago = 0), 0)::BIGINT AS current_events,
            coalesce(sum(event_count) FILTER (days_ago = 1), 0)::BIGINT AS previous_events,
            current_events - previous_events AS growth
        FROM aged WHERE {IS_TUMBLING_WINDOW} GROUP BY repository_name
    )
    SELECT row_number() OVER (ORDER BY growth DESC, repository_name)::INTEGER AS position, *
    FROM totals WHERE growth > 0 QUALIFY position <= 10
"""


def saved_filter_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and top repository for each saved dashboard filter."""
    return compute_saved_filter_kpis(
        _read_activity(spark, data_dir),
        read_table(spark, data_dir, "dashboard_filters"),
    )


SAVED_FILTER_DASHBOARDS_SQL = """
    WITH filters AS (
        SELECT *, try(regexp_matches('', coalesce(search_text, ''))) IS NOT NULL AS valid FROM dashboard_filters
    ), totals AS (
        SELECT repository_name, event_type, sum(event_count) AS total, max(window_end) AS latest
        FROM repository_activity GROUP BY ALL
    ), kept AS (
        SELECT filter_id, repository_name, sum(total) AS total, max(latest) AS latest
        FROM filters JOIN totals ON (event_types IS NULL OR list_contains(event_types, event_type))
            AND try(regexp_matches(repository_name, coalesce(search_text, ''), 'i'))
        WHERE valid GROUP BY ALL
    )
    SELECT filter_id, valid, coalesce(sum(total), 0)::BIGINT AS total_events,
        count(repository_name) AS total_repositories, max(latest) AS latest_update,
        first(repository_name ORDER BY total DESC, repository_name) AS top_repository
    FROM filters LEFT JOIN kept USING (filter_id) GROUP BY ALL
"""


def sql_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the BI KPIs with Spark SQL on the ``repository_activity`` view."""
    views.register_views(_read_activity(spark, data_dir))
    return views.sql_kpis(spark)


SQL_KPIS_SQL = """
    SELECT count(DISTINCT repository_name) AS total_repositories, sum(event_count)::BIGINT AS total_events,
        max(window_end) AS latest_update
    FROM repository_activity
"""


def sql_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the last hour of data for BI tools with Spark SQL on the ``repository_activity`` view."""
    activity = _read_activity(spark, data_dir)
    views.register_views(activity)
    return views.sql_recent_activity(spark, now=_get_latest_window_end(activity))


SQL_RECENT_ACTIVITY_SQL = _LAST_HOUR


def _read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repository_activity")


def _get_latest_window_end(activity: DataFrame) -> datetime | None:
    return activity.agg(F.max("window_end")).first()[0]
