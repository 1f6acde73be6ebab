"""Edge-case tests for the repository, actor and trend reports."""

import pytest

from forgetide.operators import actors, repositories, trends
from forgetide.operators.events import with_event_time
from forgetide.schemas import FORK, PULL_REQUEST, PUSH, WATCH
from tests.support import (
    create_activity_df,
    archive,
    at,
    make_event,
    collect_sorted_rows,
    window,
)

NEXT_DAY = "2024-01-02"


@pytest.fixture
def events(spark):
    return lambda *rows: with_event_time(archive(spark, rows))


def test_reverting_to_previous_name_creates_new_version(events):
    observations = [
        ("12:03", "old"),
        ("12:00", "old"),
        ("12:01", "old"),
        ("12:01", "Old"),
        ("12:02", ""),
    ]
    history_df = repositories.build_name_history(
        events(
            *[make_event(*observation) for observation in observations],
            make_event("09:00", repo_id=2),
        )
    )
    assert collect_sorted_rows(history_df) == [
        (1, 1, "old", at("12:00"), at("12:01"), 2),
        (1, 2, "Old", at("12:01"), at("12:03"), 1),
        (1, 3, "old", at("12:03"), None, 1),
        (2, 1, "acme/api", at("09:00"), None, 1),
    ]


def test_reused_name_resolves_to_most_recent_repository(spark):
    observations = [
        ("10:00", "first", 1),
        ("11:00", "second", 1),
        ("12:00", "third", 1),
        ("13:00", "first", 2),
    ]
    events_df = archive(
        spark,
        [
            make_event(time, name, repo_id=repo_id)
            for time, name, repo_id in observations
        ],
    )
    activity_rows = [
        window("12:00", 10**n, name)
        for n, name in enumerate(["first", "second", "third", "unseen"])
    ]
    totals_df = repositories.totals_by_current_name(
        create_activity_df(spark, activity_rows), events_df
    )
    assert collect_sorted_rows(totals_df) == [
        ("first", 1, 1),
        ("third", 2, 110),
        ("unseen", 1, 1_000),
    ]


def test_rollup_counts_distinct_repositories_and_actors(events):
    rows = [
        make_event("12:00", "a/x"),
        make_event("12:00", "a/x", FORK),
        make_event("12:00", "a/y/z", actor=""),
        make_event("12:00", "b"),
    ]
    rollup_df = repositories.owner_rollup(events(*rows))
    assert collect_sorted_rows(
        rollup_df.filter("level <> 'owner_type'").drop("event_type")
    ) == [
        ("all", None, 4, 3, 1),
        ("owner", "a", 3, 2, 1),
        ("owner", "b", 1, 1, 1),
    ]


def test_funnel_steps_count_only_in_order(events):
    steps_by_actor = {
        "all at once": [
            (WATCH, "10:00"),
            (FORK, "10:00"),
            (FORK, "10:00"),
            (PULL_REQUEST, "10:00"),
        ],
        "forked first": [(FORK, "09:00"), (WATCH, "10:00"), (PULL_REQUEST, "11:00")],
        "forked last": [
            (FORK, "09:00"),
            (WATCH, "10:00"),
            (PULL_REQUEST, "11:00"),
            (FORK, "12:00"),
        ],
        "never watched": [(FORK, "09:00"), (PULL_REQUEST, "11:00")],
    }
    rows = [
        make_event(time, kind=event_type, actor=actor)
        for actor, steps in steps_by_actor.items()
        for event_type, time in steps
    ]
    assert collect_sorted_rows(actors.contribution_funnel(events(*rows))) == [
        ("acme/api", 3, 2, 1)
    ]


def test_push_concentration_50_percent_threshold_is_inclusive(events):
    rows = [
        make_event("12:00", repo, actor=actor)
        for repo in ("bbaacdef", "bbaacdefg")
        for actor in repo
    ]
    assert collect_sorted_rows(actors.push_concentration(events(*rows))) == [
        ("bbaacdef", 8, 6, "a", 2 / 8, 2),
        ("bbaacdefg", 9, 7, "a", 2 / 9, 3),
    ]


def test_retention_counts_distinct_actors_per_day(events):
    rows = [
        make_event("00:00"),
        make_event("23:59:59", actor="bo"),
        *[make_event(at("08:00", "2024-01-03"))] * 2,
    ]
    assert collect_sorted_rows(
        actors.cohort_retention(events(*rows)).drop("cohort_date")
    ) == [(0, 2, 2, 1.0), (2, 1, 2, 0.5)]


def test_burst_requires_one_day_of_history_and_five_times_baseline_mean(events):
    previous_day_counts = {"just": 48, "not quite": 49}
    rows = [
        make_event("12:00", name)
        for name, count in previous_day_counts.items()
        for _ in range(count)
    ]
    rows += [
        make_event(at("12:00", NEXT_DAY), name) for name in previous_day_counts
    ] * 10
    assert collect_sorted_rows(trends.detect_hourly_bursts(events(*rows))) == [
        ("just", at("12:00", NEXT_DAY), 10, 2.0)
    ]


def test_moving_average_includes_zero_filled_gaps(spark):
    rows = [window("12:00", 6), window("12:03", 3), window("12:20", 99, minutes=10)]
    timeline_df = trends.gap_filled_timeline(
        create_activity_df(spark, rows), average_over=3
    )
    expected_points = [
        ("12:05", 6, 6.0),
        ("12:06", 0, 3.0),
        ("12:07", 0, 2.0),
        ("12:08", 3, 1.0),
    ]
    assert collect_sorted_rows(timeline_df) == [
        (PUSH, at(end), count, average) for end, count, average in expected_points
    ]


def test_trending_includes_only_repositories_with_positive_growth(spark):
    daily_counts = {"up": (1, 5), "flat": (4, 4), "down": (9, 1)}
    rows = [
        window("12:00", previous_count, name)
        for name, (previous_count, _) in daily_counts.items()
    ]
    rows += [
        window("12:00", current_count, name, day=NEXT_DAY)
        for name, (_, current_count) in daily_counts.items()
    ]
    assert collect_sorted_rows(
        trends.trending_repositories(create_activity_df(spark, rows))
    ) == [(1, "up", 5, 1, 4)]
