"""Tests for the batch jobs. Jobs are rerun to check that they are idempotent."""

import pytest
from forgetide.jobs import archive as archive_jobs
from forgetide.jobs import summaries
from forgetide.jobs.dashboard import View, read_dashboard, refresh_dashboard
from forgetide.operators.sketches import estimate_total_reach
from forgetide.schemas import ACTIVITY_UPDATE_SCHEMA, PUSH, WATCH
from forgetide.sources.message_log import FileLog
from forgetide.sources.parquet_table import ParquetTable
from tests.support import (
    create_activity_df,
    archive,
    at,
    make_event,
    create_messages_df,
    collect_sorted_rows,
    window,
)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


def test_refresh_overwrites_all_panels(spark, tmp_path):
    activity_df = create_activity_df(
        spark, [window("12:00", 3), window("12:01", 1, "beta/ui", WATCH)]
    )
    output_path = str(tmp_path)
    assert refresh_dashboard(
        activity_df, output_path, View(types=[PUSH, WATCH], search="API")
    )
    assert collect_sorted_rows(read_dashboard(spark, output_path)) == [
        ("kpi", "all", at("12:05"), 3, 1, None, None),
        ("timeline", PUSH, at("12:05"), 3, None, None, None),
        ("top", "acme/api", None, 3, None, 1, None),
        ("types", PUSH, None, 3, None, None, 1.0),
    ]
    assert refresh_dashboard(activity_df, output_path, View(search="nothing"))
    assert collect_sorted_rows(read_dashboard(spark, output_path)) == [
        ("kpi", "all", None, 0, 0, None, None)
    ]


def test_refresh_logs_no_data_for_empty_table(spark, tmp_path, caplog):
    assert not refresh_dashboard(create_activity_df(spark, []), str(tmp_path))
    assert "no data yet" in caplog.text


def test_refresh_rejects_output_path_with_unrelated_data(spark, tmp_path):
    (tmp_path / "top").mkdir()
    with pytest.raises(ValueError, match="already in use"):
        refresh_dashboard(
            create_activity_df(spark, [window("12:00", 1)]), str(tmp_path)
        )


def test_merge_topic_inserts_only_new_ids(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), archive_jobs.CLEAN_ARCHIVE)
    archive_jobs.start_archive(
        archive(spark, [make_event("12:00", "kept", id="1")]), table
    )
    messages_df = create_messages_df(
        spark,
        [
            make_event("12:00", name, id=event_id)
            for event_id, name in (("1", "other"), ("2", "first"), ("2", "second"))
        ],
    )
    for _ in range(2):
        archive_jobs.merge_topic(messages_df, table)
        assert collect_sorted_rows(table.read(), "id", "repo_name", "origin") == [
            ("1", "kept", "archive"),
            ("2", "first", "topic"),
        ]


def test_replay_publishes_oldest_event_first(spark, tmp_path):
    events = [
        make_event("11:00", id="0", created_at="?"),
        make_event("12:01", id="9"),
        make_event("12:01", id="10"),
        make_event("12:00"),
    ]
    log = FileLog(spark, str(tmp_path))
    archive_jobs.replay_archive(archive(spark, events), log)
    assert collect_sorted_rows(log.read(), "message_offset", "key") == [
        (0, b"e3"),
        (1, b"10"),
        (2, b"9"),
        (3, b"0"),
    ]


def test_split_messages_quarantines_invalid_records(spark, tmp_path):
    output_path = str(tmp_path / "split")
    archive_jobs.split_messages(
        create_messages_df(spark, [make_event("12:00"), b"\xff made-up junk"]),
        output_path,
    )
    assert collect_sorted_rows(
        archive_jobs.read_valid(spark, output_path), "created_time"
    ) == [(at("12:00"),)]
    assert collect_sorted_rows(
        archive_jobs.read_rejected(spark, output_path), "value"
    ) == [(b"\xff made-up junk",)]


def test_summaries_overwrite_only_dates_in_input(spark, tmp_path):
    profiles_table = ParquetTable(
        spark, str(tmp_path / "profiles"), summaries.DAILY_PROFILES
    )
    reach_table = ParquetTable(spark, str(tmp_path / "reach"), summaries.REACH_SKETCHES)
    second_day = at("12:00", "2024-01-02")
    first_run = [make_event("12:00", actor="ana"), make_event(second_day, actor="gone")]
    second_run = [
        make_event(second_day, actor=login) for login in ("ana", "ci[bot]", "ci[bot]")
    ]
    for events in (first_run, second_run):
        summaries.store_daily_profiles(archive(spark, events), profiles_table)
        summaries.store_reach_sketches(archive(spark, events), reach_table)
    assert collect_sorted_rows(
        profiles_table.read(), "event_count", "actors", "bot_events"
    ) == [(1, 1, 0), (3, 2, 2)]
    assert collect_sorted_rows(estimate_total_reach(reach_table.read())) == [(1, 2)]
