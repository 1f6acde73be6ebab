"""Test data builders and helpers for inspecting results. All names and events in the tests are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forgetide import schemas
from forgetide.sources.dataset import TABLE_SCHEMAS, table_path
from forgetide.sources.message_log import FileLog

DAY = "2024-01-01"


def at(time_of_day, day=DAY):
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def format_timestamp(timestamp):
    return f"{timestamp.isoformat()}Z"


def create_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Fields missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted_rows(df, *columns):
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_event(event_time, repo="acme/api", kind=schemas.PUSH, actor="ana", **fields):
    """Build a flattened event. ``event_time`` is a datetime or a time-of-day string on ``DAY``."""
    created_at = format_timestamp(
        at(event_time) if isinstance(event_time, str) else event_time
    )
    return {
        "type": kind,
        "repo_id": 1,
        "repo_name": repo,
        "actor_login": actor,
        "created_at": created_at,
        **fields,
    }


def to_api_event(flat_event):
    """Convert a flattened event to the nested format returned by the API."""
    return {
        "id": flat_event.get("id"),
        "type": flat_event["type"],
        "repo": {"id": flat_event["repo_id"], "name": flat_event["repo_name"]},
        "actor": {"login": flat_event["actor_login"]},
        "created_at": flat_event["created_at"],
    }


def make_archive_rows(events):
    """Build archive rows in the given order, generating a unique id for each event that does not specify one."""
    return [
        {
            "arrival_id": 10 * i,
            "received_at": at("13:00") + timedelta(seconds=i),
            "id": f"e{i}",
            **event,
        }
        for i, event in enumerate(events)
    ]


def archive(spark, events):
    return create_df(spark, make_archive_rows(events), schemas.ARCHIVED_EVENT_SCHEMA)


def make_message_rows(values, first_offset=0):
    """Build one message row per value. Each value is an event dict, raw bytes or None."""
    payloads = [
        json.dumps(value).encode() if isinstance(value, dict) else value
        for value in values
    ]
    return [
        (0, offset, at("13:00") + timedelta(seconds=offset), None, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def create_messages_df(spark, values):
    return create_df(spark, make_message_rows(values), schemas.MESSAGE_SCHEMA)


def make_poll(poll_id, body, status=200, poller=1, **fields):
    """Build a poll record. ``body`` is a list to serialize as JSON, or raw text. Higher ids get later timestamps."""
    return {
        "poll_id": poll_id,
        "poller_id": poller,
        "polled_at": at("12:00") + timedelta(seconds=10 * poll_id),
        "status_code": status,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }


def window(start, count, repo="acme/api", kind=schemas.PUSH, day=DAY, minutes=5):
    """Build an activity row for one time window."""
    return (
        at(start, day),
        at(start, day) + timedelta(minutes=minutes),
        repo,
        kind,
        count,
    )


def create_activity_df(spark, rows):
    return create_df(spark, rows, schemas.ACTIVITY_SCHEMA)


def append_parquet_file(directory, rows, schema):
    """Atomically add a Parquet file to a directory that a streaming query may be reading."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(create_arrow_table(rows, schema), directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)


class FakeTopic(FileLog):
    """A file-backed message log that tests can publish to directly."""

    def __init__(self, spark, folder):
        super().__init__(spark, str(folder))
        self.ensure()
        self.folder = folder
        self.sent = 0

    def send(self, *values):
        append_parquet_file(
            self.folder, make_message_rows(values, self.sent), schemas.MESSAGE_SCHEMA
        )
        self.sent += len(values)


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the feed tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring order and comparing floats to 12 significant digits."""

    def to_multiset(rows):
        return Counter(
            frozenset(
                (name, f"{value:.12g}" if isinstance(value, float) else value)
                for name, value in row.items()
            )
            for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(map(dict, extra))[:3]}, missing: {list(map(dict, missing))[:3]}"
