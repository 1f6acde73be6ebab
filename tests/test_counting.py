"""Micro-batch tests for the counting job. Each run resumes from the same checkpoint and processes new messages."""

import logging

import pytest
from pyspark.errors import StreamingQueryException

from forgetide import WindowSpec
from forgetide.schemas import ACTIVITY_SCHEMA
from forgetide.sources.database import JdbcTable, get_jdbc_url
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.activity import (
    UPDATE_LOG_LAYOUT,
    start_activity,
    start_closed_windows,
    start_update_log,
)
from forgetide.streaming.job import AVAILABLE_NOW
from tests.support import make_event, collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "activity"))


@pytest.fixture
def count(topic, table, checkpoint):
    def run(**settings):
        return (
            start_activity(topic, table, checkpoint, trigger=AVAILABLE_NOW, **settings)
            .wait()
            .reports("activity")
        )

    return run


def counts(activity_df):
    return {
        f"{start:%H:%M}": count
        for start, count in collect_sorted_rows(
            activity_df, "window_start", "event_count"
        )
    }


def test_late_event_counts_only_in_open_windows(topic, table, checkpoint):
    with start_activity(topic, table, checkpoint) as job:
        for time in ("12:00:30", "12:13:00", "12:00:40", "11:50:00"):
            topic.send(make_event(time))
            job.catch_up()

    closed_windows = {"11:56": 1, "11:57": 1, "11:58": 1}
    open_windows = {"11:59": 2, "12:00": 2}
    assert counts(table.read()) == {
        **closed_windows,
        **open_windows,
        **{f"12:{minute:02}": 1 for minute in range(9, 14)},
    }
    batch_metrics = [
        (batch.rows_written, batch.late_rows, batch.evicted_rows)
        for batch in job.reports("activity")
    ]
    assert batch_metrics == [(5, 0, 0), (5, 0, 0), (2, 3, 3), (0, 5, 0)]


def test_restart_restores_counts_and_watermark_without_reprocessing(
    topic, table, count
):
    topic.send(make_event("12:00:30"), make_event("12:13:00"))
    count()
    topic.send(make_event("12:00:40"))
    assert [batch.rows_read for batch in count()] == [1]
    assert [counts(table.read())[start] for start in ("11:58", "11:59")] == [1, 2]
    assert count() == []


def test_batch_replay_after_post_write_failure_is_idempotent(topic, table, count):
    def fail(_affected_partitions):
        raise OSError("the reports are out of reach")

    topic.send(make_event("12:00:30"))
    count()
    topic.send(make_event("12:00:40"))
    with pytest.raises(StreamingQueryException, match="out of reach"):
        count(after_batch=fail)
    assert [batch.batch_id for batch in count()] == [1]
    assert set(counts(table.read()).values()) == {2}


def test_quarantines_invalid_messages_and_counts_valid_ones(
    spark, topic, table, count, tmp_path
):
    # The first value is deliberately truncated.
    topic.send(b'{"type": ', make_event("12:00:30"), make_event("12:00:30", repo=None))
    count(quarantine=str(tmp_path / "quarantine"))
    assert sum(counts(table.read()).values()) == 5
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantined_df, "message_offset", "reason") == [
        (0, "unreadable"),
        (2, "no_repository"),
    ]
    assert quarantined_df.filter("message_offset = 0").first().value == b'{"type": '


def test_latest_starting_offset_applies_only_to_first_run(topic, table, count):
    topic.send(make_event("12:00:30", repo="old/news"))
    count(start="latest")
    topic.send(make_event("12:00:40"))
    count(start="latest")
    assert set(collect_sorted_rows(table.read(), "repository_name")) == {("acme/api",)}


def test_job_continues_after_source_data_loss(topic, table, count, monkeypatch):
    def fail_upsert(_df):
        raise OSError("the table is out of reach")

    topic.send(make_event("12:00:30", repo="lost/one"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(table, "upsert", fail_upsert)
        count()
    topic.send(make_event("12:00:40"))
    min(topic.folder.iterdir()).unlink()
    count()
    assert set(collect_sorted_rows(table.read(), "repository_name")) == {("acme/api",)}


def test_checkpoint_rejects_different_window_spec(topic, table, count):
    topic.send(make_event("12:00:30"))
    count(spec=WindowSpec("10 minutes", "10 minutes"))
    assert counts(table.read()) == {"12:00": 1}
    with pytest.raises(ValueError, match="belongs to a job with"):
        count()


def test_writes_counts_to_jdbc_and_logs_each_batch(
    spark, topic, checkpoint, tmp_path, caplog
):
    jdbc_table = JdbcTable(spark, get_jdbc_url(spark, str(tmp_path / "database")))
    with caplog.at_level(logging.INFO, "forgetide"), start_activity(
        topic, jdbc_table, checkpoint
    ) as job:
        for time in ("12:00:30", "12:01:00"):
            topic.send(make_event(time))
            job.catch_up()
    assert counts(jdbc_table.read()) == {
        "11:56": 1,
        "11:57": 2,
        "11:58": 2,
        "11:59": 2,
        "12:00": 2,
        "12:01": 1,
    }
    assert caplog.text.count("rows_written=5") == 2


def test_update_log_records_totals_for_changed_keys_idempotently(
    spark, topic, checkpoint, tmp_path, crash
):
    updates = ParquetTable(spark, str(tmp_path / "updates"), UPDATE_LOG_LAYOUT)

    def run():
        start_update_log(
            topic,
            updates,
            checkpoint,
            WindowSpec("5 minutes", "5 minutes"),
            AVAILABLE_NOW,
        ).wait()

    topic.send(make_event("12:00:30"), make_event("12:00:30", repo="beta/ui"))
    run()
    topic.send(make_event("12:01:00"))
    crash(run, after=(updates, "replace_partitions"))
    run()
    logged_rows = collect_sorted_rows(
        updates.read(), "batch_id", "repository_name", "event_count"
    )
    assert logged_rows == [(0, "acme/api", 1), (0, "beta/ui", 1), (1, "acme/api", 2)]


def test_two_jobs_can_alternate_writes_to_one_update_log(spark, topic, tmp_path):
    updates = ParquetTable(spark, str(tmp_path / "updates"), UPDATE_LOG_LAYOUT)
    for job_name in ("first", "second", "first"):
        topic.send(make_event("12:00:30"))
        start_update_log(
            topic,
            updates,
            str(tmp_path / job_name),
            WindowSpec("5 minutes", "5 minutes"),
            AVAILABLE_NOW,
        ).wait()
    assert collect_sorted_rows(updates.read(), "batch_id", "event_count") == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_later_run_finalizes_open_windows(spark, topic, checkpoint, tmp_path):
    output = tmp_path / "closed"

    def run():
        start_closed_windows(
            topic, str(output), checkpoint, trigger=AVAILABLE_NOW
        ).wait()
        return collect_sorted_rows(
            spark.read.schema(ACTIVITY_SCHEMA).parquet(str(output)), "event_count"
        )

    topic.send(make_event("12:00:30"), make_event("12:13:00"))
    assert run() == [(1,)] * 3
    mtimes = {path: path.stat().st_mtime_ns for path in output.glob("*.parquet")}
    topic.send(make_event("12:00:40"), make_event("12:15:00"))
    assert run() == [(1,)] * 3 + [(2,)] * 2
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
