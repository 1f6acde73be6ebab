"""End-to-end tests for CLI commands, chained as in typical workflows."""

from datetime import datetime, timedelta, timezone

import pytest

from forgetide.cli import parse_arguments
from forgetide.jobs.dashboard import read_panel
from forgetide.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_UPDATE_SCHEMA,
    ARCHIVED_EVENT_SCHEMA,
    FORK,
    POLL_SCHEMA,
    PUSH,
    RAW_EVENT_SCHEMA,
)
from forgetide.sources.panels import read_panels
from forgetide.sources.parquet_table import open_activity_table
from tests.support import (
    make_archive_rows,
    at,
    make_event,
    append_parquet_file,
    to_api_event,
    make_poll,
    collect_sorted_rows,
    window,
)


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that turns each keyword argument into a path option under tmp_path."""

    def run(*argv, **folders):
        options = [
            f"--{option.replace('_', '-')}={tmp_path / folder}"
            for option, folder in folders.items()
        ]
        args = parse_arguments([*argv, *options])
        args.command(spark, args)

    return run


def test_invalid_window_is_rejected_before_session_starts(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(
            ["backfill", "--archive=a", "--table=t", "--quarantine=q", "--slide=1 hour"]
        )
    assert "would skip events" in capsys.readouterr().err


def test_run_writes_table_queryable_with_sql(spark, command, tmp_path, capsys):
    append_parquet_file(
        tmp_path / "pages",
        [make_poll(1, [to_api_event(make_event("12:00:30", id="1"))])],
        POLL_SCHEMA,
    )
    command(
        "run",
        "--once",
        pages="pages",
        log="log",
        table="table",
        output="out",
        quarantine="bad",
        checkpoint="run",
    )
    assert collect_sorted_rows(read_panel(spark, str(tmp_path / "out"), "top")) == [
        (1, "acme/api", 5)
    ]
    assert open_activity_table(spark, str(tmp_path / "table")).partitions() == {
        "2024-01-01T11",
        "2024-01-01T12",
    }

    command(
        "sql",
        "SELECT window_date, sum(event_count) AS n FROM repository_activity GROUP BY 1",
        table="table",
    )
    assert "|2024-01-01 |5  |" in capsys.readouterr().out


def test_run_starts_from_latest_offset_and_writes_filtered_panels(
    spark, command, tmp_path
):
    append_parquet_file(
        tmp_path / "old",
        make_archive_rows([make_event("12:10", "skipped/api")]),
        ARCHIVED_EVENT_SCHEMA,
    )
    command("replay", archive="old", log="log")
    events = [
        make_event("12:10"),
        make_event("12:10", kind=FORK),
        make_event("12:10", "beta/ui"),
        make_event("09:00"),
    ]
    append_parquet_file(
        tmp_path / "pages",
        [
            make_poll(
                1, [to_api_event({**row, "id": str(n)}) for n, row in enumerate(events)]
            )
        ],
        POLL_SCHEMA,
    )
    view_options = (
        "--types",
        PUSH,
        "--search=API",
        "--lookback=1 hour",
        "--now=2024-01-01T12:30",
        "--slide=5 minutes",
    )
    command(
        "run",
        "--once",
        *view_options,
        pages="pages",
        log="log",
        table="t",
        output="out",
        quarantine="q",
        checkpoint="c",
    )
    panels = read_panels(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(panels["listing"]) == [
        window("12:10", 1)
    ] and collect_sorted_rows(panels["top"]) == [(1, "acme/api", 1)]
    assert collect_sorted_rows(panels["repository_options"]) == [
        ("acme/api",),
        ("beta/ui",),
    ]


def test_stages_run_as_standalone_jobs(spark, command, tmp_path):
    append_parquet_file(
        tmp_path / "pages",
        [make_poll(1, [to_api_event(make_event("12:00:30", id="1"))])],
        POLL_SCHEMA,
    )
    raw_event = {
        "arrival_id": 1,
        "received_at": at("12:30"),
        **to_api_event(make_event("12:30:00", id="2")),
    }
    append_parquet_file(tmp_path / "raw", [raw_event], RAW_EVENT_SCHEMA)
    command("ingest", "--once", pages="pages", log="log", checkpoint="ingest")
    command("publish", "--once", events="raw", log="log", checkpoint="publish")
    command(
        "count",
        "--once",
        "--slide=5 minutes",
        log="log",
        table="table",
        quarantine="bad",
        checkpoint="count",
    )
    command(
        "close",
        "--once",
        "--slide=5 minutes",
        log="log",
        output="closed",
        checkpoint="close",
    )
    command(
        "live",
        "repository-state",
        "--once",
        log="log",
        output="state",
        checkpoint="live",
    )

    def read_rows(folder, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / folder)), *columns)

    assert read_rows("table", *ACTIVITY_SCHEMA.names) == [
        window("12:00", 1),
        window("12:30", 1),
    ]
    assert read_rows("closed") == [window("12:00", 1)]
    assert read_rows("state", "event_count") == [(2,)]


def test_table_maintenance(spark, command, tmp_path):
    later_day = "2024-01-09"
    append_parquet_file(
        tmp_path / "rows", [window("12:00", 1), window("12:05", 1)], ACTIVITY_SCHEMA
    )
    append_parquet_file(
        tmp_path / "updates", [(1, *window("12:05", 4))], ACTIVITY_UPDATE_SCHEMA
    )
    append_parquet_file(
        tmp_path / "archive",
        make_archive_rows([make_event(at("08:00", later_day))]),
        ARCHIVED_EVENT_SCHEMA,
    )
    command("load", rows="rows", table="table")
    command("upsert", updates="updates", table="table", quarantine="bad-updates")
    command(
        "backfill",
        "--slide=5 minutes",
        archive="archive",
        table="table",
        quarantine="bad-events",
    )
    command(
        "retain",
        "--catalog-name=detailed_activity",
        table="table",
        hourly_table="hourly",
    )
    assert spark.table("detailed_activity").count() == 1
    assert collect_sorted_rows(
        open_activity_table(spark, str(tmp_path / "table")).read()
    ) == [window("08:00", 1, day=later_day)]
    assert collect_sorted_rows(
        open_activity_table(spark, str(tmp_path / "hourly")).read()
    ) == [window("12:00", 5, minutes=60)]


def test_dashboard_filters(spark, command, tmp_path):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    keys = [("acme/api", PUSH), ("acme/api", FORK), ("beta/ui", PUSH)]
    rows = [
        window("12:00", 100),
        *((now - timedelta(minutes=5), now, *key, 2) for key in keys),
    ]
    append_parquet_file(
        tmp_path / "updates", [(1, *row) for row in rows], ACTIVITY_UPDATE_SCHEMA
    )
    filters = ("--types", PUSH, "--search=API")
    command(
        "reports",
        "--once",
        *filters,
        updates="updates",
        table="table",
        output="all",
        checkpoint="reports",
    )
    command("dashboard", *filters, "--lookback=1 hour", table="table", output="recent")
    assert collect_sorted_rows(read_panel(spark, str(tmp_path / "all"), "top")) == [
        (1, "acme/api", 102)
    ]
    assert collect_sorted_rows(read_panel(spark, str(tmp_path / "recent"), "top")) == [
        (1, "acme/api", 2)
    ]


def test_archive_commands(spark, command, tmp_path):
    append_parquet_file(
        tmp_path / "old",
        make_archive_rows([make_event("12:00", id="1")]),
        ARCHIVED_EVENT_SCHEMA,
    )
    append_parquet_file(
        tmp_path / "new",
        make_archive_rows(
            [make_event("12:00", id="1"), make_event("12:01", id="2", kind=None)]
        ),
        ARCHIVED_EVENT_SCHEMA,
    )
    command("replay", archive="new", log="log")
    command("merge", archive="old", log="log", output="merged")
    command("split", log="log", output="split")
    command("summarize", archive="new", output="daily")

    def read_rows(folder, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / folder)), *columns)

    assert read_rows("merged", "id", "origin") == [("1", "archive"), ("2", "topic")]
    assert read_rows("split", "id", "status") == [("1", "valid"), ("2", "rejected")]
    assert read_rows("daily/profiles", "event_count") == [(1,)]


def test_named_query_result_can_be_saved(spark, command, sample_feed, tmp_path):
    command("query", "top_repositories", f"--data={sample_feed}", save="top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
