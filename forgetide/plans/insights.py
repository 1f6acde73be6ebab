"""Analytics queries on repositories, owners and actors in the event archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.jobs import summaries
from forgetide.operators import actors, repositories, sketches, trends
from forgetide.operators.events import get_valid_first_arrivals
from forgetide.plans.common_sql import VALID_FIRST_ARRIVALS_CTE, EVENT_TIME
from forgetide.schemas import PUSH
from forgetide.session import new_scratch_path
from forgetide.sources.dataset import read_table
from forgetide.sources.parquet_table import ParquetTable


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a repository had at least five times its hourly average over the previous 24 hours."""
    return trends.detect_hourly_bursts(
        _read_valid_events(spark, data_dir, "repo_name", "created_time")
    )


ACTIVITY_BURSTS_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, hourly AS (
        SELECT repo_name AS repository_name, date_trunc('hour', created_time) AS hour_start, count(*) AS event_count
        FROM countable GROUP BY ALL
    ), compared AS (
        SELECT *, coalesce(sum(event_count) OVER (
            PARTITION BY repository_name ORDER BY hour_start
            RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
        ), 0) AS day_before
        FROM hourly
    )
    SELECT repository_name, hour_start, event_count, day_before / 24 AS baseline FROM compared
    WHERE event_count >= 10 AND 24 * event_count >= 5 * day_before
        AND hour_start >= (SELECT min(hour_start) FROM hourly) + INTERVAL 24 HOUR
"""


def repository_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each repository's name history (SCD Type 2), with one row per validity period."""
    events = _read_valid_events(
        spark, data_dir, "repo_id", "repo_name", "created_time", "arrival_id"
    )
    return repositories.build_name_history(events)


REPOSITORY_NAME_HISTORY_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, marked AS (
        SELECT *, repo_name IS DISTINCT FROM
            lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_time, arrival_id) AS is_renamed
        FROM countable WHERE repo_id IS NOT NULL AND repo_name <> ''
    ), numbered AS (
        SELECT *, count(*) FILTER (is_renamed) OVER (PARTITION BY repo_id ORDER BY created_time, arrival_id) AS run
        FROM marked
    )
    SELECT repo_id, run::INTEGER AS version, repo_name, min(created_time) AS valid_from,
        lead(min(created_time)) OVER (PARTITION BY repo_id ORDER BY run) AS valid_to, count(*) AS event_count
    FROM numbered GROUP BY repo_id, run, repo_name
"""


def repository_totals_across_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored activity by each repository's current name."""
    activity = read_table(spark, data_dir, "repository_activity")
    return repositories.totals_by_current_name(
        activity, read_table(spark, data_dir, "flat_events")
    )


REPOSITORY_TOTALS_ACROSS_RENAMES_SQL = f"""
    WITH sightings AS (
        SELECT * FROM flat_events WHERE repo_id IS NOT NULL AND repo_name <> '' AND {EVENT_TIME} IS NOT NULL
    ), bearers AS (
        SELECT repo_name AS repository_name, last(repo_id ORDER BY created_at, arrival_id) AS repo_id
        FROM sightings GROUP BY repo_name
    ), latest AS (
        SELECT repo_id, last(repo_name ORDER BY created_at, arrival_id) AS latest_name FROM sightings GROUP BY repo_id
    )
    SELECT coalesce(latest_name, repository_name) AS current_name, count(DISTINCT repository_name) AS stored_names,
        sum(event_count)::BIGINT AS event_count
    FROM repository_activity LEFT JOIN bearers USING (repository_name) LEFT JOIN latest USING (repo_id) GROUP BY ALL
"""


def owner_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, repositories and actors by owner and event type, with owner subtotals and a grand total."""
    return repositories.owner_rollup(
        _read_valid_events(spark, data_dir, "repo_name", "type", "actor_login")
    )


OWNER_ROLLUP_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}
    SELECT CASE grouping(owner, type) WHEN 0 THEN 'owner_type' WHEN 1 THEN 'owner' ELSE 'all' END AS level,
        owner, type AS event_type, count(*) AS event_count, count(DISTINCT repo_name) AS repositories,
        count(DISTINCT nullif(actor_login, '')) AS actors
    FROM (SELECT *, split_part(repo_name, '/', 1) AS owner FROM countable) GROUP BY ROLLUP (owner, type)
"""


def repository_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily repository summary table and return its contents."""
    table = ParquetTable(
        spark, new_scratch_path(spark, "daily-profiles"), summaries.DAILY_PROFILES
    )
    summaries.store_daily_profiles(read_table(spark, data_dir, "flat_events"), table)
    return table.read()


REPOSITORY_DAILY_PROFILE_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}
    SELECT repo_name AS repository_name, created_time::DATE AS event_date, count(*) AS event_count,
        count(*) FILTER (type = 'PushEvent') AS pushes, count(*) FILTER (type = 'WatchEvent') AS watches,
        count(*) FILTER (type = 'ForkEvent') AS forks, count(*) FILTER (type = 'CreateEvent') AS creates,
        event_count - pushes - watches - forks - creates AS other_events,
        count(DISTINCT nullif(actor_login, '')) AS actors,
        count(*) FILTER (ends_with(actor_login, '[bot]')) AS bot_events
    FROM countable GROUP BY repository_name, event_date
"""


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of actors."""
    return actors.cohort_retention(
        _read_valid_events(spark, data_dir, "actor_login", "created_time")
    )


ACTOR_RETENTION_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, cohorts AS (
        SELECT actor_login, min(created_time)::DATE AS cohort_date,
            count(*) OVER (PARTITION BY min(created_time)::DATE) AS cohort_size
        FROM countable WHERE actor_login <> '' GROUP BY actor_login
    )
    SELECT cohort_date, (created_time::DATE - cohort_date)::INTEGER AS days_since,
        count(DISTINCT actor_login) AS active_actors, cohort_size, active_actors / cohort_size AS retention
    FROM countable JOIN cohorts USING (actor_login) GROUP BY cohort_date, days_since, cohort_size
"""


def contribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's actors at each funnel stage: watch, then fork, then pull request activity."""
    is_funnel_event = F.col("type").isin(*actors.FUNNEL_TYPES)
    events = _read_valid_events(
        spark,
        data_dir,
        "repo_name",
        "actor_login",
        "type",
        "created_time",
        where=is_funnel_event,
    )
    return actors.contribution_funnel(events)


CONTRIBUTION_FUNNEL_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, watched AS (
        SELECT repo_name, actor_login, min(created_time) AS watched_at FROM countable
        WHERE type = 'WatchEvent' AND actor_login <> '' GROUP BY ALL
    ), forked AS (
        SELECT repo_name, actor_login, min(created_time) AS forked_at
        FROM countable JOIN watched USING (repo_name, actor_login)
        WHERE type = 'ForkEvent' AND created_time >= watched_at GROUP BY ALL
    ), contributed AS (
        SELECT repo_name, actor_login, min(created_time) AS contributed_at
        FROM countable JOIN forked USING (repo_name, actor_login)
        WHERE type = 'PullRequestEvent' AND created_time >= forked_at GROUP BY ALL
    )
    SELECT repo_name AS repository_name, count(*) AS watchers, count(forked_at) AS forkers,
        count(contributed_at) AS contributors
    FROM watched LEFT JOIN forked USING (repo_name, actor_login) LEFT JOIN contributed USING (repo_name, actor_login)
    GROUP BY ALL
"""


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's pushes are among its top contributors."""
    pushes = _read_valid_events(
        spark, data_dir, "repo_name", "actor_login", "type", where=F.col("type") == PUSH
    )
    return actors.push_concentration(pushes)


CONTRIBUTOR_CONCENTRATION_SQL = f"""
    WITH {VALID_FIRST_ARRIVALS_CTE}, pushers AS (
        SELECT repo_name, actor_login, count(*) AS own, sum(count(*)) OVER (PARTITION BY repo_name) AS total,
            sum(count(*)) OVER (PARTITION BY repo_name ORDER BY count(*) DESC, actor_login) - count(*) AS above
        FROM countable WHERE type = 'PushEvent' AND actor_login <> '' GROUP BY repo_name, actor_login
    )
    SELECT repo_name AS repository_name, sum(own)::BIGINT AS pushes, count(*) AS pushers,
        first(actor_login ORDER BY above) AS top_actor, max(own) / sum(own) AS top_share,
        count(*) FILTER (2 * above < total) AS actors_for_half
    FROM pushers GROUP BY repo_name
"""


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and rolling 7-day distinct repositories and actors."""
    table = ParquetTable(
        spark, new_scratch_path(spark, "reach"), summaries.REACH_SKETCHES
    )
    summaries.store_reach_sketches(read_table(spark, data_dir, "flat_events"), table)
    return sketches.estimate_rolling_reach(table.read())


EXACT_REACH_SQL = f"""
    WITH dated AS (SELECT *, ({EVENT_TIME})::DATE AS day, unnest(range(7))::INTEGER AS age FROM flat_events)
    SELECT day + age AS event_date, count(DISTINCT repo_name) FILTER (age = 0) AS repositories,
        count(DISTINCT actor_login) FILTER (age = 0) AS actors, count(DISTINCT repo_name) AS repositories_7d,
        count(DISTINCT actor_login) AS actors_7d
    FROM dated WHERE day IS NOT NULL GROUP BY ALL HAVING min(age) = 0
"""


def approx_heavy_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories with at least 0.5% of all archived rows (heavy hitters) and estimate their row counts."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "flat_events"))


def _read_valid_events(
    spark: SparkSession, data_dir: str, *columns: str, where: Column | None = None
) -> DataFrame:
    return get_valid_first_arrivals(
        read_table(spark, data_dir, "flat_events"), *columns, where=where
    )
