"""Dashboard KPIs for all saved filters, computed in one pass over the activity table."""

from __future__ import annotations

from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forgetide.functions.text import matches_search, get_regex_error
from forgetide.schemas import BOOLEAN, LONG, STRING, TIMESTAMP_NTZ, make_schema
from forgetide.session import create_empty_df, materialize

FILTERS_PER_PASS = 128

_RESULT = make_schema(
    filter_id=LONG,
    valid=BOOLEAN,
    total_events=LONG,
    total_repositories=LONG,
    latest_update=TIMESTAMP_NTZ,
    top_repository=STRING,
)


def compute_saved_filter_kpis(activity: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs and the top repository for each saved filter.

    A filter with an invalid search regex has ``valid`` set to false and matches no rows.

    Activity is pre-aggregated to one row per repository and event type. Filters are then embedded in the plan
    as literals, in batches of ``FILTERS_PER_PASS``, so each regex is compiled once and matching needs no join.
    """
    totals = activity.groupBy("repository_name", "event_type").agg(
        F.sum("event_count").alias("event_count"),
        F.max("window_end").alias("window_end"),
    )
    filter_iter = filters.toLocalIterator()
    results = []
    while batch := list(islice(filter_iter, FILTERS_PER_PASS)):
        if not results and len(batch) == FILTERS_PER_PASS:
            totals = materialize(totals)
        results.append(_evaluate_filter_batch(totals, filters, batch))
    return (
        reduce(DataFrame.unionByName, results)
        if results
        else create_empty_df(activity.sparkSession, _RESULT)
    )


def _evaluate_filter_batch(
    totals: DataFrame, filters: DataFrame, batch: list[Row]
) -> DataFrame:
    valid_filters = [
        row
        for row in batch
        if not get_regex_error(totals.sparkSession, row.search_text or "")
    ]
    matched_ids = F.array(
        *[
            F.when(_build_saved_filter_condition(row), row.filter_id)
            for row in valid_filters
        ]
    ).cast("array<bigint>")
    kpis = (
        totals.withColumn("filter_id", F.explode(matched_ids))
        .filter(F.col("filter_id").isNotNull())
        .groupBy("filter_id", "repository_name")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.max("window_end").alias("window_end"),
        )
        .groupBy("filter_id")
        .agg(
            F.sum("event_count").alias("total_events"),
            F.count("*").alias("total_repositories"),
            F.max("window_end").alias("latest_update"),
            F.min_by(
                "repository_name", F.struct(-F.col("event_count"), "repository_name")
            ).alias("top_repository"),
        )
    )
    filter_id = F.col("filter_id")
    return (
        filters.filter(filter_id.isin([row.filter_id for row in batch]))
        .select(
            filter_id,
            filter_id.isin([row.filter_id for row in valid_filters]).alias("valid"),
        )
        .join(kpis, "filter_id", "left")
        .fillna(0, ["total_events", "total_repositories"])
    )


def _build_saved_filter_condition(saved_filter: Row) -> Column:
    condition = F.lit(True)
    if saved_filter.event_types is not None:
        condition = F.col("event_type").isin(
            [name for name in saved_filter.event_types if name is not None]
        )
    return (
        condition & matches_search("repository_name", saved_filter.search_text)
        if saved_filter.search_text
        else condition
    )
