"""Filters and panels for the activity dashboard.

Sliding windows overlap, so summing ``event_count`` counts an event once per window that contains it: five
times with the default settings. Ranks and shares are unaffected. ``events_once`` is the actual event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec, duration_seconds
from forgetide.functions.text import format_count, matches_search, get_regex_error
from forgetide.functions.time import (
    add_seconds,
    format_clock_time,
    descending_time_key,
    time_literal,
    utc_now,
)
from forgetide.operators.ordering import top_k, with_row_number
from forgetide.operators.windows import is_tumbling_window
from forgetide.schemas import ACTIVITY_SCHEMA
from forgetide.session import materialize

TOP_REPOSITORIES = 10
LOOKBACK = "1 hour"
PANEL_KEYS = ("repository_name", "window_end", "event_type")


@dataclass(frozen=True)
class Search:
    """A case-insensitive search within repository names. ``pattern`` is a regex unless ``literal`` is set."""

    pattern: str
    literal: bool = False

    def condition(self, spark: SparkSession) -> Column:
        """Return the search predicate. Raise ``ValueError`` for an invalid pattern before any data is read."""
        regex_error = None if self.literal else get_regex_error(spark, self.pattern)
        if regex_error:
            raise ValueError(f"cannot search for {self.pattern!r}: {regex_error}")
        return matches_search("repository_name", self.pattern, self.literal)


def filter_event_types(activity: DataFrame, types: Sequence[str] | None) -> DataFrame:
    """Filter to the given event types. None keeps all rows, and an empty list keeps none."""
    return (
        activity if types is None else activity.filter(F.col("event_type").isin(*types))
    )


def search_repositories(
    activity: DataFrame, pattern: str | None, literal: bool = False
) -> DataFrame:
    """Filter to the repositories that match a :class:`Search`. An empty pattern keeps all rows."""
    return (
        activity.filter(Search(pattern, literal).condition(activity.sparkSession))
        if pattern
        else activity
    )


def build_filter_condition(
    spark: SparkSession, types: Sequence[str] | None, pattern: str | None
) -> Column:
    """Combine the event type filter and the repository search into one predicate."""
    type_condition = F.lit(True) if types is None else F.col("event_type").isin(*types)
    return (
        type_condition & Search(pattern).condition(spark) if pattern else type_condition
    )


def search_totals(activity: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return totals per search (numbered from 1) and matching repository. Each search is evaluated once per name."""
    matches = [
        F.when(search.condition(activity.sparkSession), search_no)
        for search_no, search in enumerate(searches, 1)
    ]
    return (
        activity.groupBy("repository_name")
        .agg(_total())
        .select(
            F.explode(F.array(*matches)).alias("search_no"),
            "repository_name",
            "event_count",
        )
        .filter(F.col("search_no").isNotNull())
    )


def filter_recent_activity(
    activity: DataFrame, lookback: str = LOOKBACK, now: datetime | None = None
) -> DataFrame:
    """Keep the windows that start at or after ``now`` minus ``lookback``. ``now`` defaults to the current UTC time."""
    cutoff = add_seconds(
        utc_now() if now is None else time_literal(now), -duration_seconds(lookback)
    )
    return activity.filter(
        (window_date(activity) >= F.to_date(cutoff)) & (F.col("window_start") >= cutoff)
    )


def window_date(activity: DataFrame) -> Column:
    """Return the date of ``window_start``, using the partition column if present to enable partition pruning."""
    if "window_hour" in activity.columns:
        return F.substring_index("window_hour", "T", 1).cast("date")
    return (
        F.col("window_date")
        if "window_date" in activity.columns
        else F.to_date("window_start")
    )


def has_activity(activity: DataFrame) -> bool:
    return not activity.isEmpty()


def event_types(activity: DataFrame) -> DataFrame:
    return activity.select("event_type").distinct()


def repositories(activity: DataFrame) -> DataFrame:
    return activity.select("repository_name").distinct()


def get_filter_options(activity: DataFrame) -> DataFrame:
    """Return the available filter values: ``kind``, ``item`` and its ``position`` in code point order."""
    types = event_types(activity).select(
        F.lit("event_type").alias("kind"), F.col("event_type").alias("item")
    )
    names = repositories(activity).select(
        F.lit("repository").alias("kind"), F.col("repository_name").alias("item")
    )
    return with_row_number(materialize(types.unionByName(names)), ["item"], ["kind"])


def compute_kpis(activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS) -> DataFrame:
    """Return one row of KPIs. For empty input, the counts are 0 and ``latest_update`` is null."""
    repo_totals = activity.groupBy("repository_name").agg(
        _total(), _sum_tumbling_counts(spec), F.max("window_end").alias("window_end")
    )
    return repo_totals.agg(
        F.zeroifnull(F.sum("event_count")).alias("total_events"),
        F.zeroifnull(F.sum("events_once")).alias("events_once"),
        F.count("*").alias("total_repositories"),
        F.max("window_end").alias("latest_update"),
    )


def with_kpi_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted card labels to the output of :func:`compute_kpis`."""
    return kpis.withColumns(
        {
            "events_label": format_count("total_events"),
            "repositories_label": format_count("total_repositories"),
            "latest_label": format_clock_time("latest_update"),
        }
    )


def repository_totals(
    activity: DataFrame, spec: WindowSpec = DEFAULT_WINDOWS
) -> DataFrame:
    """Return ``event_count`` and ``events_once`` per repository name."""
    return activity.groupBy("repository_name").agg(_total(), _sum_tumbling_counts(spec))


def top_repositories(activity: DataFrame, k: int = TOP_REPOSITORIES) -> DataFrame:
    """Return the top ``k`` repositories by event count, breaking ties by name."""
    totals = activity.groupBy("repository_name").agg(_total())
    return top_k(totals, [F.desc("event_count"), "repository_name"], k)


def event_type_totals(activity: DataFrame) -> DataFrame:
    return activity.groupBy("event_type").agg(_total())


def event_type_shares(activity: DataFrame) -> DataFrame:
    """Return each event type's total and its ``share`` of all events; the share is null if the grand total is 0."""
    totals = event_type_totals(activity)
    return totals.withColumn(
        "share", F.try_divide("event_count", totals.agg(_total()).scalar())
    )


def timeline(activity: DataFrame) -> DataFrame:
    """Sum event counts per window end and event type. Windows without activity produce no rows."""
    return activity.groupBy("window_end", "event_type").agg(_total())


def ordered_timeline(activity: DataFrame) -> DataFrame:
    """Return :func:`timeline` in plotting order, with each point's ``position``."""
    return with_row_number(
        materialize(timeline(activity)), ["window_end", "event_type"]
    )


def build_activity_listing(activity: DataFrame) -> DataFrame:
    """Build the dashboard's activity listing: latest window first, with a ``position`` and a ``count_label``."""
    order = [
        descending_time_key("window_start"),
        "repository_name",
        "event_type",
        "window_end",
    ]
    return with_row_number(materialize(activity), order).select(
        "position",
        *ACTIVITY_SCHEMA.names,
        format_count("event_count").alias("count_label"),
    )


def panel_totals(activity: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the input of :func:`build_panels` in one pass: totals per repository, and per window end and type.

    Extra ``group_cols`` produce partial aggregates that can be stored separately and combined by :func:`merge_totals`.
    """
    grouping_sets = [
        [*group_cols, "repository_name"],
        [*group_cols, "window_end", "event_type"],
    ]
    return activity.groupingSets(grouping_sets, *group_cols, *PANEL_KEYS).agg(_total())


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy(*PANEL_KEYS).agg(_total())


def build_panels(totals: DataFrame, k: int = TOP_REPOSITORIES) -> dict[str, DataFrame]:
    """Build the four dashboard panels, keyed by name, from the output of :func:`panel_totals`."""
    is_repo_total = F.col("repository_name").isNotNull()
    return {
        "kpi": totals.agg(
            F.zeroifnull(F.sum(F.when(is_repo_total, F.col("event_count")))).alias(
                "total_events"
            ),
            F.count("repository_name").alias("total_repositories"),
            F.max("window_end").alias("latest_update"),
        ),
        "top": top_k(
            totals.filter(is_repo_total).select("repository_name", "event_count"),
            [F.desc("event_count"), "repository_name"],
            k,
        ),
        "types": event_type_shares(totals.filter(~is_repo_total)),
        "timeline": totals.filter(~is_repo_total).select(
            "window_end", "event_type", "event_count"
        ),
    }


def build_page_lists(
    options_df: DataFrame, listing_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the dashboard's sorted filter options and its activity listing (latest first), keyed by name."""
    return {
        "type_options": event_types(options_df).dropna().orderBy("event_type"),
        "repository_options": repositories(options_df)
        .dropna()
        .orderBy("repository_name"),
        "listing": listing_df.orderBy(
            F.desc("window_start"), "repository_name", "event_type", "window_end"
        ),
    }


def _total() -> Column:
    return F.sum("event_count").alias("event_count")


def _sum_tumbling_counts(spec: WindowSpec) -> Column:
    return F.sum(
        F.when(is_tumbling_window(spec), F.col("event_count")).otherwise(0)
    ).alias("events_once")
