"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest

from forgetide.jobs.summaries import REACH_SKETCHES, store_reach_sketches
from forgetide.operators.sketches import estimate_total_reach
from forgetide.plans import insights, monitoring, streams
from forgetide.sources.parquet_table import ParquetTable
from tests.support import archive, query_duckdb, at, make_event, collect_sorted_rows


@pytest.fixture(params=["large_feed", "awkward_feed"])
def feed(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key):
    return {row[key]: row for row in rows}


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_approx_reach_is_within_tolerance(spark, feed):
    exact = index_by_key(query_duckdb(feed, insights.EXACT_REACH_SQL), "event_date")
    estimated = index_by_key(insights.approx_reach(spark, feed).collect(), "event_date")
    assert estimated.keys() == exact.keys()
    for column in ("repositories", "actors", "repositories_7d", "actors_7d"):
        assert all(
            is_within_tolerance(estimated[day][column], exact[day][column], 0.05, 3)
            for day in exact
        )


def test_stored_sketches_merge_over_date_range(spark, tmp_path):
    day_actor_pairs = [(1, "ana"), (2, "ana"), (2, ""), (2, None), (3, "bo")]
    table = ParquetTable(spark, str(tmp_path / "reach"), REACH_SKETCHES)
    store_reach_sketches(
        archive(
            spark,
            [
                make_event(at("12:00", f"2024-01-0{day}"), actor=login)
                for day, login in day_actor_pairs
            ],
        ),
        table,
    )
    assert collect_sorted_rows(
        estimate_total_reach(table.read().filter("event_date < '2024-01-03'"))
    ) == [(1, 2)]


def test_approx_heavy_hitters_are_within_tolerance(spark, feed):
    count_rows = query_duckdb(
        feed,
        "SELECT repo_name, count(*) AS n FROM flat_events WHERE repo_name IS NOT NULL GROUP BY ALL",
    )
    exact = {row["repo_name"]: row["n"] for row in count_rows}
    total = sum(exact.values())
    estimated = dict(insights.approx_heavy_repositories(spark, feed).collect())
    assert estimated.keys() >= {
        name for name, count in exact.items() if count >= 0.005 * total
    }
    for name, count in estimated.items():
        assert exact[name] >= 0.004 * total and abs(count - exact[name]) <= max(
            0.001 * total, 1
        )


def test_approx_delay_quantiles_are_within_rank_error(spark, feed):
    exact = query_duckdb(feed, monitoring.SORTED_DELAYS_SQL)
    estimated = index_by_key(
        monitoring.approx_delay_quantiles(spark, feed).collect(), "received_date"
    )
    assert estimated.keys() == {row["received_date"] for row in exact}
    for day, delays in (row.values() for row in exact):
        count = len(delays)
        assert estimated[day].row_count == count
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count), count)
            assert (
                delays[min_rank - 1] <= estimated[day][column] <= delays[max_rank - 1]
            )


def test_approx_window_audience_is_within_tolerance(spark, feed):
    exact = index_by_key(
        query_duckdb(feed, streams.EXACT_WINDOW_AUDIENCE_SQL), "window_start"
    )
    estimated = index_by_key(
        streams.stream_approx_window_actors(spark, feed).collect(), "window_start"
    )

    def get_fraction_within_tolerance(rel_tol):
        within_tolerance = [
            all(
                is_within_tolerance(
                    estimated[start][column], exact[start][column], rel_tol, 2
                )
                for column in ("actors", "repositories")
            )
            for start in exact
        ]
        return sum(within_tolerance) / len(within_tolerance)

    assert estimated.keys() == exact.keys()
    assert all(
        estimated[start].event_count == exact[start]["event_count"] for start in exact
    )
    assert (
        get_fraction_within_tolerance(0.05) >= 0.99
        and get_fraction_within_tolerance(0.2) == 1
    )
