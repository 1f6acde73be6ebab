"""A SQL view over the activity table, and the two datasets that BI tools query from it."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from forgetide.config import duration_seconds
from forgetide.operators.reports import LOOKBACK, window_date
from forgetide.schemas import ACTIVITY_SCHEMA

ACTIVITY_VIEW = "repository_activity"

# Filter on window_date as well to enable partition pruning; Spark does not infer it from the window_start filter.
_RECENT_ACTIVITY_SQL = f"""
    SELECT * EXCEPT (window_date)
    FROM {ACTIVITY_VIEW}
    WHERE window_date >= CAST(:cutoff AS DATE) AND window_start >= CAST(:cutoff AS TIMESTAMP_NTZ)
"""

_KPI_SQL = f"""
    WITH per_repository AS (
        SELECT sum(event_count) AS events, max(window_end) AS latest FROM {ACTIVITY_VIEW} GROUP BY repository_name
    )
    SELECT count(*) AS total_repositories, sum(events) AS total_events, max(latest) AS latest_update
    FROM per_repository
"""


def register_views(activity: DataFrame) -> None:
    """Register activity rows, including ``window_date``, as the ``repository_activity`` temporary view."""
    activity.select(
        *ACTIVITY_SCHEMA.names, window_date(activity).alias("window_date")
    ).createOrReplaceTempView(ACTIVITY_VIEW)


def sql_recent_activity(
    spark: SparkSession, lookback: str = LOOKBACK, now: datetime | None = None
) -> DataFrame:
    """Query the view for windows starting at or after ``now`` (default: the current time) minus ``lookback``."""
    now = now or datetime.now(timezone.utc)
    if now.tzinfo is not None:
        now = now.astimezone(timezone.utc).replace(tzinfo=None)
    cutoff = now - timedelta(seconds=duration_seconds(lookback))
    return spark.sql(_RECENT_ACTIVITY_SQL, {"cutoff": cutoff.isoformat()})


def sql_kpis(spark: SparkSession) -> DataFrame:
    """Compute KPIs from the view. Following SQL semantics, the sum over an empty table is null."""
    return spark.sql(_KPI_SQL)
