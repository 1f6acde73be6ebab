"""Tests for ingestion, both standalone and as the first stage of the full pipeline."""

import pytest

from forgetide.jobs.archive import replay_archive
from forgetide.jobs.dashboard import read_panel
from forgetide.operators.messages import decode_messages
from forgetide.schemas import POLL_SCHEMA, RAW_EVENT_SCHEMA
from forgetide.sources.files import stream_parquet
from forgetide.sources.message_log import FileLog
from forgetide.sources.pages import read_polls
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.ingest import start_event_ingest, start_ingest
from forgetide.streaming.job import AVAILABLE_NOW, DEFAULT_MICRO_BATCH
from forgetide.streaming.system import start_pipeline
from tests.support import (
    archive,
    at,
    make_event,
    append_parquet_file,
    to_api_event,
    make_poll,
    collect_sorted_rows,
)


@pytest.fixture
def log(spark, tmp_path):
    return FileLog(spark, str(tmp_path / "log"))


@pytest.fixture
def landed(tmp_path):
    (tmp_path / "landed").mkdir()
    return tmp_path / "landed"


@pytest.fixture
def polls(spark, landed):
    return read_polls(spark, str(landed), streaming=True)


def make_api_page(*ids, **fields):
    return [
        to_api_event(make_event("12:00:30", id=event_id, **fields)) for event_id in ids
    ]


def read_published_column(log, column="id"):
    return [
        row[column]
        for row in decode_messages(log.read())
        .orderBy("topic_partition", "message_offset")
        .collect()
    ]


@pytest.mark.parametrize("horizon", [None, "1 hour"])
def test_deduplicates_ids_and_publishes_each_page_oldest_first(
    landed, polls, log, checkpoint, horizon
):
    # The third body is deliberately truncated.
    first_batch = [
        make_poll(2, make_api_page("a", "c", "")),
        make_poll(1, make_api_page("c", None, "b")),
        make_poll(3, '[{"id"'),
        make_poll(4, None, status=403),
    ]
    with start_ingest(polls, log, checkpoint, DEFAULT_MICRO_BATCH, horizon) as job:
        for batch in (
            first_batch,
            [make_poll(5, make_api_page("d", "a"))],
            [make_poll(6, make_api_page("d"))],
        ):
            append_parquet_file(landed, batch, POLL_SCHEMA)
            job.catch_up()

    assert read_published_column(log) == ["b", "c", "a", "d"]
    assert read_published_column(log, "key") == [b"b", b"c", b"a", b"d"]
    assert [batch.rows_written for batch in job.reports("ingest")] == [3, 1, 0]
    assert job.reports("ingest")[0].observed["pages"] == {
        "failed_polls": 1,
        "unreadable_pages": 1,
    }


def test_dedup_state_survives_restart_and_replay_is_idempotent(
    spark, landed, log, checkpoint, crash
):
    def write_raw_events(*arrivals):
        rows = [
            {
                "arrival_id": arrival_id,
                "received_at": at(arrival_time),
                **make_api_page(event_id, actor=actor)[0],
            }
            for arrival_id, arrival_time, event_id, actor in arrivals
        ]
        append_parquet_file(landed, rows, RAW_EVENT_SCHEMA)

    def run():
        start_event_ingest(
            stream_parquet(spark, str(landed), RAW_EVENT_SCHEMA),
            log,
            checkpoint,
            AVAILABLE_NOW,
        ).wait()

    write_raw_events((1, "12:00:09", "x", "second"), (2, "12:00:01", "x", "first"))
    crash(run, after=(log, "publish"))
    run()
    write_raw_events((3, "12:00:00", "x", "third"), (4, "12:00:20", "y", "new"))
    run()
    assert read_published_column(log, "actor_login") == ["first", "new"]


def test_id_is_evicted_when_unseen_for_full_horizon_period(
    landed, polls, log, checkpoint
):
    arrivals = [
        ("10:59", "aa"),
        ("11:30", "a"),
        ("13:00", "ab"),
        ("12:59", "b"),
        ("13:01", "c"),
    ]
    with start_ingest(
        polls, log, checkpoint, DEFAULT_MICRO_BATCH, horizon="1 hour"
    ) as job:
        for poll_id, (poll_time, ids) in enumerate(arrivals):
            append_parquet_file(
                landed,
                [make_poll(poll_id, make_api_page(*ids), polled_at=at(poll_time))],
                POLL_SCHEMA,
            )
            job.catch_up()
    assert read_published_column(log) == ["a", "b", "a", "c"]
    assert [batch.evicted_rows for batch in job.reports("ingest")] == [0, 0, 1, 2, 0]


def test_dedup_horizon_applies_to_backlog(landed, polls, log, checkpoint):
    append_parquet_file(
        landed,
        [
            make_poll(n, make_api_page("a"), polled_at=at(poll_time))
            for n, poll_time in enumerate(["10:59", "11:30", "13:00"])
        ],
        POLL_SCHEMA,
    )
    start_ingest(polls, log, checkpoint, AVAILABLE_NOW, horizon="1 hour").wait()
    assert read_published_column(log) == ["a", "a"]


def test_no_data_loss_when_another_publisher_writes_between_runs(
    spark, landed, polls, log, checkpoint
):
    append_parquet_file(landed, [make_poll(1, make_api_page("a"))], POLL_SCHEMA)
    start_ingest(polls, log, checkpoint, AVAILABLE_NOW).wait()
    replay_archive(archive(spark, [make_event("11:00", id="old")]), log)
    append_parquet_file(landed, [make_poll(2, make_api_page("c", "b"))], POLL_SCHEMA)
    start_ingest(polls, log, checkpoint, AVAILABLE_NOW).wait()
    assert read_published_column(log) == ["a", "old", "b", "c"]


def test_pipeline_end_to_end_from_pages_to_dashboard(
    spark, landed, polls, log, checkpoint, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "activity"))
    reports_path = str(tmp_path / "reports")
    quarantine_path = str(tmp_path / "quarantine")

    def start(trigger):
        return start_pipeline(
            polls,
            log,
            table,
            reports_path,
            quarantine_path,
            checkpoint,
            trigger=trigger,
        )

    append_parquet_file(
        landed,
        [
            make_poll(1, make_api_page("2", "1")),
            make_poll(2, make_api_page("3", repo=None)),
        ],
        POLL_SCHEMA,
    )
    start(AVAILABLE_NOW).wait()
    assert collect_sorted_rows(read_panel(spark, reports_path, "top")) == [
        (1, "acme/api", 10)
    ]

    with start(DEFAULT_MICRO_BATCH) as job:
        append_parquet_file(
            landed, [make_poll(3, make_api_page("4", "2", repo="beta/ui"))], POLL_SCHEMA
        )
        job.catch_up()
    assert collect_sorted_rows(read_panel(spark, reports_path, "kpi")) == [
        (15, 2, at("12:05"))
    ]
    assert collect_sorted_rows(
        spark.read.parquet(quarantine_path), "key", "reason"
    ) == [(b"3", "no_repository")]
    assert not spark.streams.active
