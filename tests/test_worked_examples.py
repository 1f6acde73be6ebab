"""Test named queries against hand-computed results, and streaming queries with pre-epoch timestamps."""

import json
from datetime import date, timedelta

import pytest

from forgetide.plans.catalog import QUERIES, get_reference_sql
from forgetide.schemas import FORK, PUSH, WATCH
from tests.feeds import write_feed
from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    make_event,
    make_message_rows,
    to_api_event,
    make_poll,
    collect_sorted_rows,
    window,
)

FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_feed(tmp_path, tables))


def make_received_rows(*arrivals):
    return [
        {
            "arrival_id": arrival_id,
            "received_at": at("13:00", f"2024-01-0{day}"),
            **to_api_event(flat_event),
        }
        for arrival_id, (day, flat_event) in enumerate(arrivals)
    ]


def test_daily_quality(answer):
    first_day = [
        make_event("12:00", id="1"),
        make_event("12:00", id="1"),
        make_event("12:00", kind=None, id=""),
    ]
    second_day = [
        make_event("12:00", None, actor=None, id="1", repo_id=None),
        make_event("12:00", "", id="2", created_at="noon"),
    ]
    raw_events = make_received_rows(
        *[(1, row) for row in first_day], *[(2, row) for row in second_day]
    )
    assert collect_sorted_rows(
        answer("event_quality_daily", raw_events=raw_events)
    ) == [
        (FIRST, 3, 1, 1, 0, 0, 0, 0, 1),
        (SECOND, 2, 0, 0, 1, 1, 1, 1, 1),
    ]


def test_search_totals(answer):
    counts = [
        ("12:00", 1, "a/x.JS"),
        ("12:01", 2, "a/x.JS"),
        ("12:00", 4, "ÉTOLI/njs"),
        ("12:00", 8, "js/none"),
    ]
    matches_df = answer(
        "search_repositories", repository_activity=[window(*row) for row in counts]
    )
    assert collect_sorted_rows(matches_df) == [
        (1, "a/x.JS", 3),
        (1, "ÉTOLI/njs", 4),
        (2, "a/x.JS", 3),
        (3, "ÉTOLI/njs", 4),
    ]


def test_poll_health(answer):
    outcomes = [(200, 10), (200, 9), (403, 0), (None, None), (502, None)]
    polls = [
        make_poll(n, None, status, rate_remaining=remaining)
        for n, (status, remaining) in enumerate(outcomes)
    ]
    health_df = answer(
        "poll_health",
        api_polls=[*polls, make_poll(360, []), make_poll(6, None, None, poller=2)],
    )
    assert collect_sorted_rows(health_df) == [
        (1, at("12:00"), 5, 2, 1, 1, 1, 2, 0),
        (1, at("13:00"), 1, 1, 0, 0, 0, 0, None),
        (2, at("12:00"), 1, 0, 0, 1, 0, 0, None),
    ]


def test_recent_dashboard_looks_back_one_hour_from_latest_window(answer):
    rows = [
        window("11:04", 100),
        window("11:05", 1),
        window("12:00", 3, "beta/ui", FORK),
    ]
    assert collect_sorted_rows(
        answer("recent_dashboard", repository_activity=rows)
    ) == [
        ("kpi", "all", at("12:05"), 4, 2, None, None),
        ("timeline", FORK, at("12:05"), 3, None, None, None),
        ("timeline", PUSH, at("11:10"), 1, None, None, None),
        ("top", "acme/api", None, 1, None, 2, None),
        ("top", "beta/ui", None, 3, None, 1, None),
        ("types", FORK, None, 3, None, None, 0.75),
        ("types", PUSH, None, 1, None, None, 0.25),
    ]


def test_top_repositories_in_log_counts_each_valid_message_in_five_windows(answer):
    events = [make_event("12:00", name) for name in ("b", "b", "a", "c", "c", None)] + [
        make_event("12:00", "a", kind=None)
    ]
    top_df = answer("top_repositories_in_log", event_messages=make_message_rows(events))
    assert collect_sorted_rows(top_df) == [(1, "b", 10), (2, "c", 10), (3, "a", 5)]


def test_stream_dedup_expires_id_after_one_day_of_inactivity(answer):
    days_by_id = {"steady": (1, 1, 2, 3, 4), "back": (1, 3), "": (1,)}
    arrivals = [
        (day, make_event("12:00", id=event_id, actor=f"day {day}"))
        for event_id in days_by_id
        for day in days_by_id[event_id]
    ]
    deduplicated_df = answer("stream_dedup", raw_events=make_received_rows(*arrivals))
    assert collect_sorted_rows(deduplicated_df, "id", "actor_login") == [
        ("back", "day 1"),
        ("back", "day 3"),
        ("steady", "day 1"),
    ]


def test_payload_that_closes_json_wrapper_is_rejected(answer):
    # Both payloads are deliberately malformed.
    value = f"{json.dumps(make_event('12:00'))},null] junk".encode()
    body = f"{json.dumps([{'id': '1'}])},null]"
    tables = {
        "event_messages": make_message_rows([value]),
        "api_polls": [make_poll(1, body)],
    }
    assert collect_sorted_rows(answer("rejected_messages", **tables), "reason") == [
        ("unreadable",)
    ]
    assert answer("raw_page_scan", **tables).isEmpty()


def test_schema_drift_distinguishes_json_types(answer):
    payload = rb"""{"id": "x", "\u0069d": 7, "Type": true, "repo_id": 9223372036854775807, "repo_name": null,
        "actor_login": "", "created_at": [], "whole": 1.0, "power": 1e2, "huge": 9223372036854775808, "": {"a": 1}}"""
    drift_df = answer(
        "message_schema_drift",
        event_messages=make_message_rows([payload, payload, b"[]", b"{} {}"]),
    )
    assert collect_sorted_rows(
        drift_df.select("appended_date", "messages").distinct()
    ) == [(FIRST, 2)]
    assert collect_sorted_rows(drift_df, "field_name", "kind", "status") == [
        ("", "object", "undeclared"),
        ("Type", "boolean", "undeclared"),
        ("actor_login", "string", "as_declared"),
        ("created_at", "array", "wrong_kind"),
        ("huge", "number", "undeclared"),
        ("id", "integer", "wrong_kind"),
        ("power", "number", "undeclared"),
        ("repo_id", "integer", "as_declared"),
        ("repo_name", "null", "absent"),
        ("type", "missing", "absent"),
        ("whole", "number", "undeclared"),
    ]


def test_inconsistent_window_range_can_span_midnight(answer):
    inconsistent_rows = [
        window("23:57", 2),
        window("23:58", 2),
        window("00:01", 1, day="2024-01-02"),
    ]
    consistent_rows = [
        window(f"00:{minute:02}", 3, day="2024-01-02") for minute in range(6, 11)
    ]
    ten_minute_row = window("23:59", 9, minutes=10)
    ranges_df = answer(
        "activity_damaged_stretches",
        repository_activity=[*inconsistent_rows, *consistent_rows, ten_minute_row],
    )
    assert collect_sorted_rows(ranges_df) == [
        ("acme/api", PUSH, at("23:57"), at("00:06", "2024-01-02"), 5, 5)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_activity",
        "stream_update_log",
        "stream_closed_windows",
        "stream_window_leaders",
        "stream_burst_alerts",
        "stream_actor_sessions",
        "stream_watch_to_fork",
    ],
)
def test_streaming_queries_count_pre_epoch_events(answer, tmp_path, name):
    start_times = [at("12:00", "0001-01-01"), at("23:58", "1969-12-31"), at("12:00")]
    events = [
        make_event(start + timedelta(seconds=20 * n), kind=[WATCH, FORK][n % 2])
        for start in start_times
        for n in range(12)
    ]
    rows = answer(name, event_messages=make_message_rows(events)).toArrow().to_pylist()
    assert "datetime.datetime(1, 1, 1" in str(rows)
    assert_same_rows(rows, query_duckdb(str(tmp_path), get_reference_sql(name)))
