"""Tests for the smaller streaming tables across micro-batches, restarts and replays."""

import random
from datetime import timedelta

import pytest

from forgetide.jobs.dashboard import read_panel
from forgetide.plans import streams
from forgetide.schemas import ACTIVITY_UPDATE_SCHEMA, FORK, PUSH, WATCH
from forgetide.sources.files import stream_parquet
from forgetide.sources.parquet_table import ParquetTable
from forgetide.sources.state_table import open_table
from forgetide.streaming import bursts, conversions, live_tables, sessions
from forgetide.streaming.job import AVAILABLE_NOW
from forgetide.streaming.reports import start_reports
from tests.feeds import write_feed
from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    make_event,
    append_parquet_file,
    make_message_rows,
    collect_sorted_rows,
    window,
)


@pytest.fixture
def follow(spark, topic, checkpoint, tmp_path, crash):
    """Run a job batch by batch, inject a crash after the last batch is written, then restart to replay it."""

    def run_batches(start_job, layout, *batches, write_method="upsert", **settings):
        table = open_table(spark, str(tmp_path / "table"), layout)
        with start_job(topic, table, checkpoint, **settings) as job:
            for batch in batches[:-1]:
                topic.send(*batch)
                job.catch_up()

        def run_once():
            start_job(
                topic, table, checkpoint, trigger=AVAILABLE_NOW, **settings
            ).wait()

        topic.send(*batches[-1])
        crash(run_once, after=(table, write_method))
        run_once()
        return table.read()

    return run_batches


def test_out_of_order_event_is_counted_without_overwriting_repo_name(follow):
    state_df = follow(
        live_tables.start_repository_state,
        live_tables.REPOSITORY_STATE_LAYOUT,
        [
            make_event("12:00:00", repo="new/name", kind=FORK),
            make_event("12:00:00", repo_id=None),
        ],
        [make_event("01:00:00", repo="old/name")],
    )
    assert collect_sorted_rows(state_df) == [
        (1, "new/name", FORK, at("01:00"), at("12:00"), 2)
    ]


def test_new_leader_evicts_lowest_ranked_from_top_k(follow):
    leaders_df = follow(
        live_tables.start_hourly_leaders,
        live_tables.HOURLY_LEADERS_LAYOUT,
        [
            make_event("11:59:00", repo="z"),
            *(make_event("12:00:00", repo=name) for name in "aabbc"),
        ],
        [make_event("12:01:00", repo="c")] * 2,
        k=2,
    )
    assert collect_sorted_rows(leaders_df) == [
        (at("11:00"), 1, "z", 1),
        (at("12:00"), 1, "c", 3),
        (at("12:00"), 2, "a", 2),
    ]


def test_window_audience_accumulates_across_batches(follow):
    audience_df = follow(
        live_tables.start_window_audience,
        live_tables.WINDOW_AUDIENCE_LAYOUT,
        [make_event("12:00:00"), make_event("12:00:10", actor=None)],
        [make_event("12:00:20"), make_event("12:00:30", repo="", actor="")],
    )
    assert (
        collect_sorted_rows(audience_df, "event_count", "actors", "repositories")
        == [(4, 2, 2)] * 5
    )


def test_burst_between_two_alerts_merges_them(follow):
    alerts_df = follow(
        bursts.start_burst_alerts,
        bursts.BURST_ALERTS_LAYOUT,
        [
            make_event("12:00:00"),
            make_event("12:07:00"),
            make_event("12:00:00", repo="beta/ui"),
        ]
        * 2,
        [make_event("12:03:00")] * 2,
        threshold=2,
    )
    assert collect_sorted_rows(alerts_df) == [
        ("acme/api", at("11:56"), at("12:12"), 4),
        ("beta/ui", at("11:56"), at("12:05"), 2),
    ]


def test_event_between_two_sessions_merges_them_across_midnight(follow):
    after_midnight = at("00:20", "2024-01-02")
    sessions_df = follow(
        sessions.start_actor_sessions,
        sessions.ACTOR_SESSIONS_LAYOUT,
        [
            make_event("23:20:00"),
            make_event(after_midnight),
            make_event("23:20:00", actor="bo"),
            make_event("23:20:00", actor=""),
        ],
        [make_event("23:50:00", repo="beta/ui"), make_event("23:50:01", actor="bo")],
        watermark="1 hour",
    )
    assert collect_sorted_rows(sessions_df) == [
        ("ana", at("23:20"), after_midnight, 3, 2),
        ("bo", at("23:20"), at("23:20"), 1, 1),
        ("bo", at("23:50:01"), at("23:50:01"), 1, 1),
    ]


def test_state_compacts_open_sessions_per_repository_and_evicts_closed_sessions(
    spark, follow, checkpoint
):
    bot_events = [
        make_event(
            at("00:00") + timedelta(minutes=20 * n), repo=f"r{n % 2}", actor="ci[bot]"
        )
        for n in range(63)
    ]
    sessions_df = follow(
        sessions.start_actor_sessions,
        sessions.ACTOR_SESSIONS_LAYOUT,
        [*bot_events[:30], make_event("09:30:00")],
        bot_events[30:],
    )
    assert collect_sorted_rows(sessions_df) == [
        ("ana", at("09:30"), at("09:30"), 1, 1),
        ("ci[bot]", at("00:00"), at("20:40"), 63, 2),
    ]
    state_df = ParquetTable(
        spark, f"{checkpoint}/open_visits", sessions.OPEN_VISITS_LAYOUT
    ).scan(["1"])
    expected = [
        (at("00:00"), "r0", 31),
        (at("00:00"), "r1", 31),
        (at("20:30"), "r0", 1),
    ]
    assert (
        collect_sorted_rows(state_df, "window_start", "repo_name", "event_count")
        == expected
    )


def test_watch_to_fork_join_ignores_arrival_order(follow):
    matches_df = follow(
        conversions.start_watch_to_fork,
        conversions.CONVERSIONS,
        [make_event("12:35:00", kind=FORK), make_event("12:29:59", kind=FORK)],
        [make_event("12:30:00", kind=WATCH)] * 2,
        [
            make_event("13:30:00", kind=FORK),
            make_event("13:30:01", kind=FORK),
            make_event("13:00:00", kind=FORK, actor="bo"),
        ],
        write_method="insert_missing",
    )
    assert collect_sorted_rows(matches_df, "forked_at", "seconds_between") == [
        (at("12:35"), 300),
        (at("13:30"), 3600),
    ]


@pytest.mark.parametrize(
    "start, layout, specification",
    [
        (
            bursts.start_burst_alerts,
            bursts.BURST_ALERTS_LAYOUT,
            streams.STREAM_BURST_ALERTS_SQL,
        ),
        (
            sessions.start_actor_sessions,
            sessions.ACTOR_SESSIONS_LAYOUT,
            streams.STREAM_ACTOR_SESSIONS_SQL,
        ),
        (
            live_tables.start_hourly_leaders,
            live_tables.HOURLY_LEADERS_LAYOUT,
            streams.STREAM_WINDOW_LEADERS_SQL,
        ),
    ],
    ids=["bursts", "sessions", "leaders"],
)
def test_results_are_independent_of_batch_boundaries_within_watermark(
    follow, tmp_path, start, layout, specification
):
    rng = random.Random(3)
    events = [
        make_event(
            at("22:30") + timedelta(seconds=12 * i - rng.randrange(500)),
            repo=rng.choice(["hot", f"r{rng.randrange(25)}"]),
            actor=f"a{rng.randrange(rng.choice([2, 150]))}",
        )
        for i in range(900)
    ]
    result_df = follow(
        start, layout, events[:300], events[300:450], events[450:460], events[460:]
    )
    expected = query_duckdb(
        write_feed(tmp_path, {"event_messages": make_message_rows(events)}),
        specification,
    )
    assert_same_rows([row.asDict() for row in result_df.collect()], expected)


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_redelivered_stale_update_does_not_overwrite_newer_update(
    spark, checkpoint, tmp_path, horizon
):
    table = ParquetTable(spark, str(tmp_path / "activity"))
    output_path = str(tmp_path / "reports")

    def process_updates(*updates):
        append_parquet_file(tmp_path / "updates", updates, ACTIVITY_UPDATE_SCHEMA)
        stream_df = stream_parquet(
            spark, str(tmp_path / "updates"), ACTIVITY_UPDATE_SCHEMA
        )
        start_reports(
            stream_df, table, output_path, checkpoint, AVAILABLE_NOW, horizon=horizon
        ).wait()
        return collect_sorted_rows(read_panel(spark, output_path, "types"))

    assert process_updates((1, *window("12:00", 9)), (2, *window("12:00", 3))) == [
        (PUSH, 3, 1.0)
    ]
    after_redelivery = process_updates(
        (1, *window("12:00", 9)),
        (3, *window("12:00", 1, kind=FORK)),
        (3, *window("12:00", 1, repo=None)),
    )
    assert after_redelivery == [(FORK, 1, 0.25), (PUSH, 3, 0.75)]
