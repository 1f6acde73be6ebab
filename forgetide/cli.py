"""Command-line interface: ``python -m forgetide COMMAND``, or ``spark-submit`` with the package's ``__main__.py``."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.jobs import activity as activity_jobs
from forgetide.jobs import archive as archive_jobs
from forgetide.jobs import summaries
from forgetide.jobs.dashboard import View, refresh_dashboard
from forgetide.operators.reports import TOP_REPOSITORIES
from forgetide.operators.views import register_views
from forgetide.plans.catalog import QUERIES, describe_queries
from forgetide.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_UPDATE_SCHEMA,
    ARCHIVED_EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
)
from forgetide.session import build_session
from forgetide.sources.database import JdbcTable
from forgetide.sources.files import stream_parquet
from forgetide.sources.layout import ACTIVITY_LAYOUT, HOURLY_ACTIVITY_LAYOUT, Table
from forgetide.sources.message_log import START_POSITIONS, MessageLog, open_log
from forgetide.sources.pages import PAGE_FORMATS, read_polls
from forgetide.sources.parquet_table import ParquetTable, open_activity_table
from forgetide.sources.state_table import open_table
from forgetide.streaming import activity, bursts, conversions, live_tables, sessions
from forgetide.streaming.ingest import POLL_INTERVAL, start_event_ingest, start_ingest
from forgetide.streaming.job import AVAILABLE_NOW, Trigger, processing_time_trigger
from forgetide.streaming.reports import REFRESH_INTERVAL, start_reports
from forgetide.streaming.system import start_pipeline

# Read credentials from environment variables to keep them out of process listings.
_CREDENTIALS = {"user": "FORGETIDE_DB_USER", "password": "FORGETIDE_DB_PASSWORD"}

_TABLE_LAYOUTS = {"day": ACTIVITY_LAYOUT, "hour": HOURLY_ACTIVITY_LAYOUT}

_LIVE_TABLES = {
    "update-log": (activity.start_update_log, activity.UPDATE_LOG_LAYOUT),
    "repository-state": (
        live_tables.start_repository_state,
        live_tables.REPOSITORY_STATE_LAYOUT,
    ),
    "hourly-leaders": (
        live_tables.start_hourly_leaders,
        live_tables.HOURLY_LEADERS_LAYOUT,
    ),
    "window-audience": (
        live_tables.start_window_audience,
        live_tables.WINDOW_AUDIENCE_LAYOUT,
    ),
    "burst-alerts": (bursts.start_burst_alerts, bursts.BURST_ALERTS_LAYOUT),
    "actor-sessions": (sessions.start_actor_sessions, sessions.ACTOR_SESSIONS_LAYOUT),
    "watch-to-fork": (conversions.start_watch_to_fork, conversions.CONVERSIONS),
}

_OPTIONS = {
    "--pages": dict(
        required=True, help="folder in which the poller lands its responses"
    ),
    "--page-format": dict(
        choices=PAGE_FORMATS,
        default="parquet",
        help="a table of polls, or one page per file",
    ),
    "--events": dict(
        required=True, help="folder in which parsed, nested events land as Parquet"
    ),
    "--log": dict(
        required=True, help="the message log: a folder, or kafka://host:port/topic"
    ),
    "--log-option": dict(
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a Spark source option",
    ),
    "--start": dict(
        choices=START_POSITIONS,
        help="where a new checkpoint begins in the log (%(default)s)",
    ),
    "--table": dict(required=True, help="the activity table: a folder, or a JDBC URL"),
    "--partition-by": dict(
        choices=list(_TABLE_LAYOUTS),
        help="for a new folder: hour in streaming jobs, else day",
    ),
    "--catalog-name": dict(
        help="keep a table in a folder registered under this name, for readers that use SQL"
    ),
    "--whole-dates": dict(
        action="store_true",
        help="the archive has all events of its dates, even of rolled-up ones",
    ),
    "--hourly-table": dict(required=True, help="folder of the table of hourly totals"),
    "--detailed-days": dict(
        type=int,
        default=activity_jobs.DETAILED_DAYS,
        help="dates kept before the latest one",
    ),
    "--archive": dict(required=True, help="Parquet archive of flat events"),
    "--rows": dict(required=True, help="Parquet files of activity rows"),
    "--updates": dict(
        required=True, help="Parquet files of running counts with their batch_id"
    ),
    "--data": dict(
        required=True, help="folder with one NAME.parquet per stage of the feed"
    ),
    "--output": dict(required=True, help="folder for the results"),
    "--save": dict(
        help="new folder for the whole result; without it the first rows are printed"
    ),
    "--quarantine": dict(
        required=True, help="folder for the input that cannot be used, with the reason"
    ),
    "--checkpoint": dict(required=True, help="folder from which the job resumes"),
    "--window": dict(
        default=DEFAULT_WINDOWS.duration, help="length of a window (%(default)s)"
    ),
    "--slide": dict(
        default=DEFAULT_WINDOWS.slide,
        help="time between the starts of two windows (%(default)s)",
    ),
    "--watermark": dict(
        default=DEFAULT_WINDOWS.watermark,
        help="how long a window waits for events (%(default)s)",
    ),
    "--interval": dict(help="time between two batches"),
    "--once": dict(action="store_true", help="work through what is there, then stop"),
    "--horizon": dict(
        help="how long state is remembered, such as '2 days'; without it, for good"
    ),
    "--types": dict(nargs="*", help="event types to show; without it, all"),
    "--search": dict(
        default="", help="regular expression for repository names, ignoring case"
    ),
    "--lookback": dict(
        help="show only the windows that started this recently, such as '1 hour'"
    ),
    "--now": dict(
        type=datetime.fromisoformat,
        help="the UTC time from which to look back; without it, the clock",
    ),
    "--panels-only": dict(
        action="store_true",
        help="leave out the filter options and the listing of the shown rows",
    ),
    "--top": dict(
        type=int, default=TOP_REPOSITORIES, help="length of the ranking (%(default)s)"
    ),
    "kind": dict(choices=list(_LIVE_TABLES)),
    "statement": dict(help="SQL over the view repository_activity"),
    "name": dict(
        choices=list(QUERIES), metavar="NAME", help="one of the queries below"
    ),
}

_PAGE_OPTIONS = ("--pages", "--page-format")
_LOG_OPTIONS = ("--log", "--log-option")
_TABLE_OPTIONS = ("--table", "--partition-by", "--catalog-name")
_VIEW_OPTIONS = (
    "--output",
    "--types",
    "--search",
    "--lookback",
    "--now",
    "--top",
    "--panels-only",
)
_WINDOW_OPTIONS = ("--window", "--slide")
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--once")
_COUNT_OPTIONS = (
    *_LOG_OPTIONS,
    "--start",
    *_TABLE_OPTIONS,
    *_STREAM_OPTIONS,
    *_WINDOW_OPTIONS,
    "--watermark",
    "--quarantine",
)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate events from polled pages and publish them to the message log."""
    polls = read_polls(spark, args.pages, args.page_format, streaming=True)
    start_ingest(
        polls,
        _open_message_log(spark, args),
        args.checkpoint,
        _get_trigger(args, POLL_INTERVAL),
        args.horizon,
    ).wait()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate already parsed, nested events and publish them to the message log."""
    events = stream_parquet(spark, args.events, RAW_EVENT_SCHEMA)
    trigger = _get_trigger(args, POLL_INTERVAL)
    start_event_ingest(
        events, _open_message_log(spark, args), args.checkpoint, trigger, args.horizon
    ).wait()


def count(spark: SparkSession, args: Namespace) -> None:
    """Count the log's messages in sliding windows and keep the activity table up to date."""
    message_log = _open_message_log(spark, args)
    table = _table(spark, args)
    activity.start_activity(
        message_log,
        table,
        args.checkpoint,
        args.spec,
        _get_trigger(args),
        args.quarantine,
        args.start,
    ).wait()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, windowed aggregation and the dashboard refresh together."""
    start_pipeline(
        read_polls(spark, args.pages, args.page_format, streaming=True),
        _open_message_log(spark, args),
        _table(spark, args),
        reports=args.output,
        quarantine=args.quarantine,
        checkpoint=args.checkpoint,
        spec=args.spec,
        trigger=_get_trigger(args, POLL_INTERVAL),
        horizon=args.horizon,
        view=_view(args),
        start=args.start,
    ).wait()


def reports(spark: SparkSession, args: Namespace) -> None:
    """Upsert a stream of running counts and refresh the dashboard after each batch."""
    updates = stream_parquet(spark, args.updates, ACTIVITY_UPDATE_SCHEMA)
    table = _table(spark, args)
    trigger = _get_trigger(args, REFRESH_INTERVAL)
    start_reports(
        updates, table, args.output, args.checkpoint, trigger, _view(args), args.horizon
    ).wait()


def live(spark: SparkSession, args: Namespace) -> None:
    """Stream the message log into one of the smaller live tables, using its default settings."""
    start_job, layout = _LIVE_TABLES[args.kind]
    table = open_table(spark, args.output, layout)
    start_job(
        _open_message_log(spark, args),
        table,
        args.checkpoint,
        trigger=_get_trigger(args),
        start=args.start,
    ).wait()


def close(spark: SparkSession, args: Namespace) -> None:
    """Append each window's final counts once the watermark has closed it."""
    message_log = _open_message_log(spark, args)
    activity.start_closed_windows(
        message_log,
        args.output,
        args.checkpoint,
        args.spec,
        _get_trigger(args),
        args.start,
    ).wait()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard from one snapshot of the activity table."""
    refresh_dashboard(_table(spark, args).scan(), args.output, _view(args))


def load(spark: SparkSession, args: Namespace) -> None:
    """Validate and load activity rows, creating the table if it does not exist."""
    activity_jobs.load_activity(
        spark.read.schema(ACTIVITY_SCHEMA).parquet(args.rows), _table(spark, args)
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge stored batches of running counts into the activity table."""
    updates = spark.read.schema(ACTIVITY_UPDATE_SCHEMA).parquet(args.updates)
    activity_jobs.apply_updates(updates, _table(spark, args), args.quarantine)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the activity table from the archive, correcting counts for lost and late events."""
    events = _read_archive(spark, args)
    table = _table(spark, args)
    activity_jobs.backfill_activity(
        events, table, args.quarantine, args.spec, args.whole_dates
    )


def retain(spark: SparkSession, args: Namespace) -> None:
    """Roll up a Parquet table's old windows into hourly totals and print the directories no longer in use."""
    table = open_activity_table(spark, args.table, catalog_name=args.catalog_name)
    hourly_table = ParquetTable(spark, args.hourly_table)
    for directory in activity_jobs.roll_up_old_windows(
        table, hourly_table, args.detailed_days, args.spec
    ):
        print(directory)


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Store daily repository profiles and reach sketches for the dates that the archive covers."""
    events = _read_archive(spark, args)
    summaries.store_daily_profiles(
        events, ParquetTable(spark, f"{args.output}/profiles", summaries.DAILY_PROFILES)
    )
    summaries.store_reach_sketches(
        events, ParquetTable(spark, f"{args.output}/reach", summaries.REACH_SKETCHES)
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the archive to a message log, oldest event first."""
    archive_jobs.replay_archive(
        _read_archive(spark, args), _open_message_log(spark, args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the archive and the message log into a table deduplicated by event id, preferring archived events."""
    table = ParquetTable(spark, args.output, archive_jobs.CLEAN_ARCHIVE)
    archive_jobs.start_archive(_read_archive(spark, args), table)
    archive_jobs.merge_topic(_open_message_log(spark, args).read(), table)


def split(spark: SparkSession, args: Namespace) -> None:
    """Decode the message log and write valid events and rejected messages (with reasons) to a new directory."""
    archive_jobs.split_messages(_open_message_log(spark, args).read(), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the activity table."""
    register_views(_table(spark, args).scan())
    _save_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a stored copy of the feed."""
    _save_or_show(QUERIES[args.name](spark, args.data), args)


_COMMANDS = {
    ingest: (*_PAGE_OPTIONS, *_LOG_OPTIONS, *_STREAM_OPTIONS, "--horizon"),
    publish: ("--events", *_LOG_OPTIONS, *_STREAM_OPTIONS, "--horizon"),
    count: _COUNT_OPTIONS,
    run: (*_PAGE_OPTIONS, *_COUNT_OPTIONS, *_VIEW_OPTIONS, "--horizon"),
    reports: (
        "--updates",
        *_TABLE_OPTIONS,
        *_STREAM_OPTIONS,
        *_VIEW_OPTIONS,
        "--horizon",
    ),
    live: ("kind", *_LOG_OPTIONS, "--start", *_STREAM_OPTIONS, "--output"),
    close: (
        *_LOG_OPTIONS,
        "--start",
        *_STREAM_OPTIONS,
        *_WINDOW_OPTIONS,
        "--watermark",
        "--output",
    ),
    dashboard: ("--table", *_VIEW_OPTIONS),
    load: ("--rows", *_TABLE_OPTIONS),
    upsert: ("--updates", *_TABLE_OPTIONS, "--quarantine"),
    backfill: (
        "--archive",
        *_TABLE_OPTIONS,
        *_WINDOW_OPTIONS,
        "--quarantine",
        "--whole-dates",
    ),
    retain: (
        "--table",
        "--catalog-name",
        *_WINDOW_OPTIONS,
        "--hourly-table",
        "--detailed-days",
    ),
    summarize: ("--archive", "--output"),
    replay: ("--archive", *_LOG_OPTIONS),
    merge: ("--archive", *_LOG_OPTIONS, "--output"),
    split: (*_LOG_OPTIONS, "--output"),
    sql: ("statement", "--table", "--save"),
    query: ("name", "--data", "--save"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, validating window settings before a Spark session starts."""
    parser = ArgumentParser(
        prog="forgetide", description="Analytics for the activity feed of a code host."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog=describe_queries() if command is query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(
            command=command, start="latest" if command is run else "earliest"
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    if "window" in args:
        try:
            args.spec = WindowSpec(
                args.window,
                args.slide,
                getattr(args, "watermark", DEFAULT_WINDOWS.watermark),
            )
        except ValueError as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgetide").setLevel(logging.INFO)
    args.command(build_session(f"forgetide {args.command.__name__}"), args)


def _open_message_log(spark: SparkSession, args: Namespace) -> MessageLog:
    return open_log(spark, args.log, dict(args.log_option))


def _table(spark: SparkSession, args: Namespace) -> Table:
    if not args.table.startswith("jdbc:"):
        partitioning = getattr(args, "partition_by", None) or (
            "hour" if "checkpoint" in args else "day"
        )
        return open_activity_table(
            spark,
            args.table,
            _TABLE_LAYOUTS[partitioning],
            getattr(args, "catalog_name", None),
        )
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIALS.items()
        if env_var in os.environ
    }
    return JdbcTable(spark, args.table, properties=credentials)


def _view(args: Namespace) -> View:
    return View(
        args.types,
        args.search,
        args.lookback,
        args.now,
        args.top,
        whole_page=not args.panels_only,
    )


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(ARCHIVED_EVENT_SCHEMA).parquet(args.archive)


def _get_trigger(args: Namespace, default_interval: str = "0 seconds") -> Trigger:
    return (
        AVAILABLE_NOW
        if args.once
        else processing_time_trigger(args.interval or default_interval)
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
