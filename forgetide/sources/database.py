"""JDBC-backed activity table for serving many concurrent readers."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forgetide.schemas import ACTIVITY_SCHEMA, ACTIVITY_KEY, LONG, STRING, TIMESTAMP_NTZ
from forgetide.session import is_local_mode
from forgetide.sources.files import StoragePath
from forgetide.sources.layout import ACTIVITY_LAYOUT

DATABASE_SETTING = "spark.forgetide.database.url"
TABLE_SETTING = "spark.forgetide.database.table"
ROWS_PER_TRANSACTION = 1_000_000

_ALL = "1 = 1"
_DATE = "CAST(window_start AS DATE)"
_COLUMNS = ", ".join(ACTIVITY_SCHEMA.names)
_KEY = ", ".join(ACTIVITY_KEY)
_TEXT_COLUMNS = [field.name for field in ACTIVITY_SCHEMA if field.dataType == STRING]
_INDEXES = {"by_time": "window_start DESC", "by_repository": "repository_name"}
_ROWS_PER_STATEMENT = 10_000
_READING = {"preferTimestampNTZ": "true", "fetchsize": str(_ROWS_PER_STATEMENT)}

# Disable Derby's log file in the working directory, and size the page cache for the upper levels of three indexes.
_EMBEDDED_DEFAULTS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "4000",
}


class DatabaseError(RuntimeError):
    """Raised when a SQL statement fails. ``state`` holds the SQLSTATE code."""

    def __init__(self, message: str, state: str | None) -> None:
        super().__init__(message)
        self.state = state


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL. ``pads_text`` is true if string comparisons ignore trailing spaces."""

    jdbc_class: str
    text_type: str
    pads_text: bool
    already_exists_state: str
    merge_template: str

    def create_table(self, name: str, keyed: bool = True) -> str:
        sql_types = {TIMESTAMP_NTZ: "TIMESTAMP", STRING: self.text_type, LONG: "BIGINT"}
        columns = [
            f"{field.name} {sql_types[field.dataType]} NOT NULL"
            for field in ACTIVITY_SCHEMA
        ]
        return f"CREATE TABLE {name} ({', '.join([*columns, f'PRIMARY KEY ({_KEY})'] if keyed else columns)})"

    def merge(self, name: str, staging: str, part: str = _ALL) -> str:
        """Build the upsert statement. ``part`` is a predicate on the staging table, aliased as ``s``."""
        return self.merge_template.format(target=name, staging=staging, part=part)


DIALECTS = {
    # DISTINCT removes duplicate rows written by a task that ran twice.
    "postgresql": Dialect(
        jdbc_class="org.postgresql.Driver",
        text_type="TEXT",
        pads_text=False,
        already_exists_state="42P07",
        merge_template=(
            f"INSERT INTO {{target}} AS t ({_COLUMNS}) SELECT DISTINCT {_COLUMNS} FROM {{staging}} s WHERE {{part}} "
            f"ON CONFLICT ({_KEY}) DO UPDATE SET event_count = excluded.event_count "
            "WHERE t.event_count <> excluded.event_count"
        ),
    ),
    "derby": Dialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        text_type="VARCHAR(32672)",
        pads_text=True,
        already_exists_state="X0Y32",
        merge_template=(
            f"MERGE INTO {{target}} t USING {{staging}} s ON {' AND '.join(f't.{c} = s.{c}' for c in ACTIVITY_KEY)} "
            "WHEN MATCHED AND {part} THEN UPDATE SET event_count = s.event_count "
            "WHEN NOT MATCHED AND {part} THEN "
            f"INSERT ({_COLUMNS}) VALUES ({', '.join(f's.{c}' for c in ACTIVITY_SCHEMA.names)})"
        ),
    ),
}


def get_jdbc_url(spark: SparkSession, embedded_in: str) -> str:
    """Return the configured JDBC URL, falling back to an embedded Derby database in the ``embedded_in`` directory.

    An embedded database is only visible to the process that opens it, so a cluster must configure an external one.
    """
    url = spark.conf.get(DATABASE_SETTING, None)
    if url:
        return url
    database_uri = urlparse(StoragePath(spark, embedded_in).uri)
    if not is_local_mode(spark) or database_uri.scheme != "file":
        raise RuntimeError(
            f"set {DATABASE_SETTING} to the JDBC URL of a database that all executors can reach"
        )
    for name, value in _EMBEDDED_DEFAULTS.items():
        spark._jvm.System.getProperties().putIfAbsent(name, value)
    return f"jdbc:derby:{database_uri.path};create=true"


class JdbcTable:
    """The activity table, accessed over JDBC. ``properties`` holds the credentials and other connection settings.

    Executors write to a staging table in parallel, using at most ``connections`` connections. A single set-based
    statement then merges it in one transaction, so each batch becomes visible atomically. Loads larger than
    ``ROWS_PER_TRANSACTION`` rows are instead merged by time range, with one transaction per range.
    """

    layout = ACTIVITY_LAYOUT

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str = "repository_activity",
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ) -> None:
        dialect_match = re.match(r"jdbc:(\w+):", url)
        if dialect_match is None or dialect_match[1] not in DIALECTS:
            raise ValueError(
                f"the URL must start with one of {[f'jdbc:{dialect}:' for dialect in DIALECTS]}"
            )
        if not re.fullmatch(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain table name")
        self.spark = spark
        self.name = name
        self.dialect = DIALECTS[dialect_match[1]]
        # Strip the URL parameters, because the address appears in error messages and is stored in checkpoints.
        self.address = f"{re.split('[?;]', url)[0]}#{name}"
        self._url = url
        self._properties = dict(properties or {})
        self._connections = connections

    def ensure(self) -> None:
        """Create the table and its time and repository indexes, skipping any that already exist."""
        prefix = self.name.rpartition(".")[2]
        index_ddls = [
            f"CREATE INDEX {prefix}_{suffix} ON {self.name} ({cols})"
            for suffix, cols in _INDEXES.items()
        ]
        for statement in (self.dialect.create_table(self.name), *index_ddls):
            try:
                self.execute(statement)
            except DatabaseError as error:
                if error.state != self.dialect.already_exists_state:
                    raise

    def upsert(self, rows: DataFrame) -> set[str]:
        """Upsert ``rows``, overwriting existing counts, and return the affected dates. Keys must be unique."""
        staging = f"{self.name}_staging_{uuid.uuid4().hex[:12]}"
        self.execute(self.dialect.create_table(staging, keyed=False))
        try:
            # Force a shuffle so that the connection limit does not also cap the parallelism of the upstream stage.
            df = self._to_stored(rows).repartition(self._connections, *ACTIVITY_KEY)
            options = self._options(dbtable=staging, batchsize=_ROWS_PER_STATEMENT)
            df.sortWithinPartitions(*ACTIVITY_KEY).write.format("jdbc").options(
                **options
            ).mode("append").save()
            counts = self._ask(
                f"SELECT {_DATE} d, COUNT(*) n FROM {staging} GROUP BY {_DATE}"
            )
            for part in self._time_ranges(
                staging,
                _ALL,
                math.ceil(sum(n for _, n in counts) / ROWS_PER_TRANSACTION),
            ):
                self.execute(self.dialect.merge(self.name, staging, part))
            return {str(day) for day, _ in counts}
        finally:
            self.execute(f"DROP TABLE {staging}")

    def read(self, since: date | None = None) -> DataFrame:
        """Read all rows, or those on or after ``since``, in parallel by ``window_start`` range."""
        return self._fetch(
            _ALL if since is None else f"s.window_start >= {_start_of_day_sql(since)}"
        )

    def versions(self) -> dict[str, str]:
        """Return a fingerprint per date: the row count and event count checksums, computed in the database."""
        aggs = "COUNT(*) n, SUM(event_count) total, SUM(event_count * (event_count + LENGTH(repository_name))) spread"
        daily_stats = self._ask(
            f"SELECT {_DATE} d, {aggs} FROM {self.name} GROUP BY {_DATE}"
        )
        return {str(day): " ".join(map(str, stats)) for day, *stats in daily_stats}

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given date partitions (all by default), including the ``window_date`` column."""
        date_predicates = [
            f"s.window_start >= {_start_of_day_sql(day)} AND s.window_start < {_start_of_day_sql(day + timedelta(days=1))}"
            for day in map(date.fromisoformat, partitions or ())
        ]
        rows = self._fetch(
            _ALL
            if partitions is None
            else f"({' OR '.join(date_predicates or ['1 = 0'])})"
        )
        return rows.withColumn(self.layout.partition, F.expr(self.layout.partition_by))

    def execute(self, statement: str) -> None:
        """Execute a statement in its own transaction, rolling back on failure."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError as error:
                connection.rollback()
                cause = error.java_exception
                raise DatabaseError(
                    f"{self.address}: {cause.getMessage()}", cause.getSQLState()
                ) from error

    def _fetch(self, predicate: str) -> DataFrame:
        ranges = self._time_ranges(self.name, predicate, self._connections)
        options = self._options(**_READING)
        stored_df = self.spark.read.jdbc(
            self._url, f"{self.name} s", predicates=ranges, properties=options
        )
        return self._from_stored(stored_df)

    def _time_ranges(self, table: str, predicate: str, count: int) -> list[str]:
        """Split ``predicate`` into ``count`` predicates covering equal time ranges of ``table``, aliased as ``s``."""
        if count <= 1:
            return [predicate]
        [(earliest, latest)] = self._ask(
            f"SELECT MIN(window_start) earliest, MAX(window_start) latest FROM {table} s WHERE {predicate}"
        )
        if earliest == latest:
            return [predicate]
        boundaries = [
            f"CAST('{earliest + (latest - earliest) / count * n}' AS TIMESTAMP)"
            for n in range(1, count)
        ]
        lower_bounds = [
            _ALL,
            *[f"s.window_start >= {boundary}" for boundary in boundaries],
        ]
        upper_bounds = [
            *[f"s.window_start < {boundary}" for boundary in boundaries],
            _ALL,
        ]
        return [
            " AND ".join([predicate, *bounds])
            for bounds in zip(lower_bounds, upper_bounds, strict=True)
        ]

    def _ask(self, query: str) -> list[Row]:
        """Push ``query`` down to the database and collect the result, which is expected to be small."""
        return (
            self.spark.read.format("jdbc")
            .options(**self._options(query=query, **_READING))
            .load()
            .collect()
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.update(self._properties)
        # JARs added with --jars or --packages are only visible to the context class loader.
        driver_class = (
            jvm.Thread.currentThread()
            .getContextClassLoader()
            .loadClass(self.dialect.jdbc_class)
        )
        connection = driver_class.newInstance().connect(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def _options(self, **options: str | int) -> dict[str, str | int]:
        return {
            **self._properties,
            "url": self._url,
            "driver": self.dialect.jdbc_class,
            **options,
        }

    def _to_stored(self, rows: DataFrame) -> DataFrame:
        """If the dialect ignores trailing spaces, append a ``|`` sentinel to strings ending in a space or ``|``."""
        rows = rows.select(*ACTIVITY_SCHEMA.names)
        if not self.dialect.pads_text:
            return rows
        return rows.withColumns(
            {name: F.regexp_replace(name, r"([ |])\z", "$1|") for name in _TEXT_COLUMNS}
        )

    def _from_stored(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(
            *[
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in ACTIVITY_SCHEMA
            ]
        )
        if not self.dialect.pads_text:
            return rows
        return rows.withColumns(
            {name: F.regexp_replace(name, r"\|\z", "") for name in _TEXT_COLUMNS}
        )


def _start_of_day_sql(day: date) -> str:
    return f"CAST('{day} 00:00:00' AS TIMESTAMP)"
