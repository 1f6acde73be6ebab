"""Tests for the audits and sizing reports, using inputs small enough to verify by hand."""

import pytest

from forgetide.operators import audits, polls, sizing
from forgetide.operators.messages import decode_valid_events
from forgetide.schemas import MESSAGE_SCHEMA, POLL_SCHEMA
from forgetide.sources.dataset import read_table
from forgetide.sources.message_log import FileLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.activity import start_activity
from forgetide.streaming.replay import replay_by_day
from tests.support import (
    create_activity_df,
    archive,
    at,
    make_event,
    create_df,
    make_poll,
    collect_sorted_rows,
    window,
)


def make_poll_body(*ids):
    return [{"id": event_id} for event_id in ids]


def test_duplicate_id_within_page_counts_as_new_once(spark):
    rows = [
        make_poll(1, make_poll_body("a", "a", "", None)),
        make_poll(2, make_poll_body("b", "a"), poller=2),
        make_poll(3, make_poll_body("c"), 502),
    ]
    result_df = polls.count_events_per_poll(create_df(spark, rows, POLL_SCHEMA)).drop(
        "polled_at"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 4, 2, 1, 1),
        (2, 2, 0, 1, 1),
        (3, 0, 0, 0, 0),
    ]


def test_coverage_gap_spans_failed_polls_and_ignores_other_pollers(spark):
    rows = [
        make_poll(1, make_poll_body("a")),
        make_poll(2, make_poll_body("b", "a", "")),
        make_poll(3, None, status=None),
        make_poll(4, make_poll_body("")),
        make_poll(5, make_poll_body("z", "b"), poller=2),
        make_poll(6, make_poll_body("z", "")),
    ]
    assert collect_sorted_rows(
        polls.find_coverage_gaps(create_df(spark, rows, POLL_SCHEMA))
    ) == [(6, 1, 2, at("12:00:20"), at("12:01:00"), 2)]


def test_rate_limit_backoff_waits_for_reset_up_to_cap(spark):
    noon_epoch = 1_704_110_400
    reset_times = [noon_epoch - 100, noon_epoch + 40, noon_epoch + 3_600, None]
    rows = [
        make_poll(poll_id, None, status=403, rate_reset=reset_time)
        for poll_id, reset_time in enumerate(reset_times)
    ]
    backoffs_df = polls.compute_rate_limit_backoffs(
        create_df(spark, [*rows, make_poll(9, [])], POLL_SCHEMA)
    )
    assert collect_sorted_rows(backoffs_df, "poll_id", "pause_seconds") == [
        (0, 2),
        (1, 32),
        (2, 120),
        (3, 0),
    ]
    assert collect_sorted_rows(backoffs_df, "poll_id", "wait_seconds") == [
        (0, 2),
        (1, 32),
        (2, 3_582),
        (3, 0),
    ]


@pytest.mark.parametrize("block", [1, 4, 1_000])
def test_finds_offset_gaps_within_and_across_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(audits, "OFFSETS_PER_BLOCK", block)
    partition_offsets = [
        (0, 3),
        (0, 4),
        (0, 6),
        (0, 7),
        (0, 20),
        (1, 5),
        (2, 9),
        (2, 10),
    ]
    gaps_df = audits.find_offset_gaps(
        create_df(
            spark,
            [(*pair, at("12:00"), None, None) for pair in partition_offsets],
            MESSAGE_SCHEMA,
        )
    )
    assert collect_sorted_rows(gaps_df.drop("before_at", "after_at")) == [
        (0, 5, 5, 1),
        (0, 8, 19, 12),
    ]


def test_unpublished_event_is_pending_until_topic_advances_past_it(spark):
    events_df = archive(
        spark,
        [
            make_event("12:00", id=event_id)
            for event_id in ("once", "twice", "lost", "pending")
        ],
    )
    keys = [b"once", b"twice", b"twice", b"Lost", None]
    messages_df = create_df(
        spark,
        [(0, offset, at("13:00:02"), key, None) for offset, key in enumerate(keys)],
        MESSAGE_SCHEMA,
    )
    statuses = dict(
        collect_sorted_rows(
            audits.audit_published_events(events_df, messages_df), "id", "status"
        )
    )
    assert statuses == {
        "once": "published",
        "twice": "repeated",
        "lost": "lost",
        "pending": "pending",
    }


def test_reconciliation_classifies_mismatches_in_overlapping_range(spark):
    events = [
        make_event("12:00", repo=name) for name in ("missing", "under", "over", "right")
    ] * 2
    stored_rows = [
        window("12:00", count, name)
        for name, count in {"extra": 1, "under": 1, "over": 3, "right": 2}.items()
    ]
    ignored_rows = [
        window("11:59", 9, "too/early"),
        window("12:00", 9, "too/long", minutes=10),
    ]
    mismatches_df = audits.reconcile_activity(
        archive(spark, events), create_activity_df(spark, stored_rows + ignored_rows)
    )
    expected = [(status, status) for status in ("extra", "missing", "over", "under")]
    assert collect_sorted_rows(mismatches_df, "repository_name", "status") == expected


def test_longer_watermark_delay_drops_fewer_windows(spark):
    events_df = archive(
        spark,
        [
            make_event("12:13:00"),
            make_event("12:00:40"),
            make_event("11:50:00"),
            make_event("12:00", created_at=""),
        ],
    )
    drops_df = sizing.simulate_watermark_drops(events_df, [1, 10, 60])
    assert collect_sorted_rows(drops_df) == [
        (1, 3, 0, 2, 10),
        (10, 3, 1, 1, 8),
        (60, 3, 0, 0, 0),
    ]


def test_late_messages_account_for_all_activity_job_drops(
    spark, awkward_feed, checkpoint, tmp_path
):
    messages_df = read_table(spark, awkward_feed, "event_messages")
    table = ParquetTable(spark, str(tmp_path / "table"))

    def start_job(source_path, after_batch):
        return start_activity(
            FileLog(spark, source_path), table, checkpoint, after_batch=after_batch
        )

    job = replay_by_day(messages_df, "appended_at", str(tmp_path), start_job)
    dropped_count = sum(
        row.lost_windows
        for row in sizing.find_late_messages(messages_df, "1 day").collect()
    )
    stored_count = sum(row.event_count for row in table.read().collect())
    assert (
        dropped_count > 0
        and stored_count + dropped_count == 5 * decode_valid_events(messages_df).count()
    )
    assert (
        len(job.reports("activity"))
        == messages_df.selectExpr("to_date(appended_at)").distinct().count()
    )


def test_duplicate_distance_counts_only_new_ids(spark):
    events_df = archive(
        spark,
        [
            make_event("12:00", id=event_id)
            for event_id in ("a", "b", "b", "", "a", "c", "a")
        ],
    )
    duplicates_df = sizing.compute_duplicate_distances(events_df, remembered_ids=2)
    assert collect_sorted_rows(duplicates_df) == [
        (20, "b", 1.0, 0, False),
        (40, "a", 4.0, 1, False),
        (60, "a", 6.0, 2, True),
    ]
