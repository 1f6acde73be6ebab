"""Tests for windowed counts and the dashboard reports built on them."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgetide import WindowSpec
from forgetide.operators import reports, saved_filters, views
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.windows import (
    is_tumbling_window,
    flatten_window,
    window_activity,
    with_watermark,
)
from forgetide.schemas import DASHBOARD_FILTER_SCHEMA, PUSH, WATCH
from tests.support import (
    create_activity_df,
    at,
    make_event,
    create_df,
    create_messages_df,
    collect_sorted_rows,
    window,
)

EVENTS = [
    make_event("12:00:00"),
    make_event("12:04:59"),
    make_event("12:05:00"),
    make_event("12:00:30", "beta/ui", WATCH),
]


@pytest.fixture(scope="module")
def counted(spark):
    return create_activity_df(
        spark,
        collect_sorted_rows(
            window_activity(decode_valid_events(create_messages_df(spark, EVENTS)))
        ),
    )


def test_window_start_is_inclusive_and_end_is_exclusive(counted):
    assert collect_sorted_rows(counted.filter("repository_name = 'acme/api'")) == [
        *[window(f"11:{minute}", 1) for minute in range(56, 60)],
        *[window(f"12:0{minute}", 2) for minute in range(5)],
        window("12:05", 1),
    ]


def test_windows_are_tumbling_when_slide_equals_duration(spark):
    tumbling_df = window_activity(
        decode_valid_events(create_messages_df(spark, EVENTS)),
        WindowSpec(slide="5 minutes"),
    )
    assert collect_sorted_rows(tumbling_df) == [
        window("12:00", 2),
        window("12:00", 1, "beta/ui", WATCH),
        window("12:05", 1),
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 10_000), min_size=1),
    st.sampled_from([1, 7, 60]),
    st.integers(1, 6),
)
def test_window_overlap_multiplies_total_but_not_unique_event_count(
    spark, seconds, slide, overlap
):
    spec = WindowSpec(f"{slide * overlap} seconds", f"{slide} seconds")
    messages_df = create_messages_df(
        spark,
        [make_event(at("00:00") + timedelta(seconds=second)) for second in seconds],
    )
    kpis = reports.compute_kpis(
        window_activity(decode_valid_events(messages_df), spec), spec
    ).first()
    assert (kpis.total_events, kpis.events_once) == (
        overlap * len(seconds),
        len(seconds),
    )


@pytest.mark.parametrize(
    "duration, slide", [("5 minutes", "2 minutes"), ("3 minutes", "7 seconds")]
)
def test_block_preaggregation_matches_streaming_windows(spark, duration, slide):
    spec = WindowSpec(duration, slide)
    timestamps_near_epoch = [
        datetime(1970, 1, 1) + timedelta(seconds=n * abs(n)) for n in range(-40, 40)
    ]
    events_df = decode_valid_events(
        create_messages_df(
            spark, [make_event(timestamp) for timestamp in timestamps_near_epoch]
        )
    )
    expected = collect_sorted_rows(
        flatten_window(
            with_watermark(events_df, spec).groupBy(spec.column("created_time")).count()
        )
    )
    assert (
        collect_sorted_rows(
            window_activity(events_df, spec),
            "window_start",
            "window_end",
            "event_count",
        )
        == expected
    )


def test_is_tumbling_window_requires_duration_divisible_by_slide(spark):
    with pytest.raises(ValueError, match="tile"):
        is_tumbling_window(WindowSpec(slide="2 minutes"))


def test_dashboard_panel_aggregates(counted):
    assert collect_sorted_rows(
        reports.with_kpi_labels(reports.compute_kpis(counted))
    ) == [(20, 4, 2, at("12:10"), "20", "2", "12:10:00")]
    assert collect_sorted_rows(reports.repository_totals(counted)) == [
        ("acme/api", 15, 3),
        ("beta/ui", 5, 1),
    ]
    assert collect_sorted_rows(reports.event_type_shares(counted)) == [
        (PUSH, 15, 0.75),
        (WATCH, 5, 0.25),
    ]
    assert reports.timeline(counted).count() == 15


def test_empty_activity_kpis_are_zero_in_dashboard_and_null_in_sql(spark):
    empty_df = create_activity_df(spark, [])
    assert not reports.has_activity(empty_df)
    assert collect_sorted_rows(
        reports.with_kpi_labels(reports.compute_kpis(empty_df))
    ) == [(0, 0, 0, None, "0", "0", "N/A")]
    views.register_views(empty_df)
    assert collect_sorted_rows(views.sql_kpis(spark)) == [(0, None, None)]


def test_share_is_null_when_total_is_zero(spark):
    assert collect_sorted_rows(
        reports.event_type_shares(create_activity_df(spark, [window("12:00", 0)]))
    ) == [(PUSH, 0, None)]


@pytest.mark.parametrize(
    "types, rows", [(None, 15), ([], 0), ([WATCH], 5), (["watchevent"], 0)]
)
def test_type_filter(counted, types, rows):
    assert reports.filter_event_types(counted, types).count() == rows


@pytest.mark.parametrize(
    "pattern, rows", [(None, 15), ("", 15), ("^BETA", 5), ("api|ui", 15), (" ", 0)]
)
def test_search(counted, pattern, rows):
    assert reports.search_repositories(counted, pattern).count() == rows


def test_search_rejects_invalid_regex_unless_literal(counted):
    with pytest.raises(ValueError, match="cannot search"):
        reports.search_repositories(counted, "(api")
    assert reports.search_repositories(counted, "(api", literal=True).isEmpty()


def test_ranking_breaks_ties_by_code_point(spark):
    tied_df = create_activity_df(
        spark,
        [window("12:00", 1, name) for name in ("a", "Z", "é", "b")]
        + [window("12:00", 2, "z")],
    )
    assert collect_sorted_rows(reports.top_repositories(tied_df, k=3)) == [
        (1, "z", 2),
        (2, "Z", 1),
        (3, "a", 1),
    ]


def test_activity_listing_and_filter_options_are_sorted(counted):
    listing_rows = reports.build_activity_listing(counted.repartition(3)).collect()
    assert [row.position for row in listing_rows] == list(range(1, 16))
    assert [row.window_start for row in listing_rows] == sorted(
        (row.window_start for row in listing_rows), reverse=True
    )
    assert [row.item for row in reports.get_filter_options(counted).collect()] == [
        PUSH,
        WATCH,
        "acme/api",
        "beta/ui",
    ]


def test_lookback_includes_cutoff_and_has_no_upper_bound(spark):
    rows = [window("11:59", 1), window("12:00", 2), window("14:00", 3)]
    views.register_views(create_activity_df(spark, rows))
    assert (
        collect_sorted_rows(views.sql_recent_activity(spark, now=at("13:00")))
        == rows[1:]
    )
    assert (
        collect_sorted_rows(views.sql_recent_activity(spark, "61 minutes", at("13:00")))
        == rows
    )
    assert (
        collect_sorted_rows(
            reports.filter_recent_activity(
                create_activity_df(spark, rows), now=at("13:00")
            )
        )
        == rows[1:]
    )


def test_lookback_is_relative_to_current_time_by_default(spark):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    activity_df = create_activity_df(
        spark, [(now - timedelta(minutes=age), now, "a", PUSH, age) for age in (30, 90)]
    )
    views.register_views(activity_df)
    assert collect_sorted_rows(views.sql_recent_activity(spark), "event_count") == [
        (30,)
    ]
    assert collect_sorted_rows(
        reports.filter_recent_activity(activity_df), "event_count"
    ) == [(30,)]


def test_saved_filter_kpis_are_correct_across_multiple_passes(
    spark, counted, monkeypatch
):
    monkeypatch.setattr(saved_filters, "FILTERS_PER_PASS", 2)
    filters_df = create_df(
        spark,
        [(1, None, None), (2, [WATCH], "UI"), (3, None, "(api")],
        DASHBOARD_FILTER_SCHEMA,
    )
    assert collect_sorted_rows(
        saved_filters.compute_saved_filter_kpis(counted, filters_df)
    ) == [
        (1, True, 20, 2, at("12:10"), "acme/api"),
        (2, True, 5, 1, at("12:05"), "beta/ui"),
        (3, False, 0, 0, None, None),
    ]
