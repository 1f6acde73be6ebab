"""Table layouts and the storage-agnostic table interface."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from forgetide.schemas import ACTIVITY_SCHEMA, ACTIVITY_KEY, DATE, STRING


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, primary key, partitioning and sort order within partitions.

    ``partition_by`` is the SQL expression that computes the ``partition`` column. ``rebalance`` shuffles rows into
    evenly sized files; disable it for rows that were just grouped by the key. The shuffle distributes each
    partition's rows across ``clusters`` buckets by the first sort column. ``version`` optionally lists columns
    whose values increase with every update to a row.
    """

    schema: StructType
    key: tuple[str, ...]
    partition: str
    partition_by: str
    sort_by: tuple[str, ...]
    partition_type: DataType = DATE
    rebalance: bool = True
    clusters: int = 64
    version: tuple[str, ...] = ()


ACTIVITY_LAYOUT = TableLayout(
    ACTIVITY_SCHEMA,
    key=ACTIVITY_KEY,
    partition="window_date",
    partition_by="to_date(window_start)",
    sort_by=("repository_name", "window_start"),
)

# Hourly partitions for streaming writes, so each micro-batch rewrites the current hour instead of the whole day.
HOURLY_ACTIVITY_LAYOUT = replace(
    ACTIVITY_LAYOUT,
    partition="window_hour",
    partition_by="concat(to_date(window_start), 'T', lpad(hour(window_start), 2, '0'))",
    partition_type=STRING,
    clusters=1,
)


def partition_date(value: str) -> date:
    """Parse the date from a daily or hourly partition value."""
    return date.fromisoformat(value.partition("T")[0])


class Table(Protocol):
    """Storage-agnostic interface to a table with a primary key."""

    spark: SparkSession
    layout: TableLayout
    address: str

    def ensure(self) -> None:
        """Create the table if it does not exist."""

    def read(self, since: date | None = None) -> DataFrame:
        """Read all rows, or those on or after ``since``. Raises if the table cannot be read."""

    def versions(self) -> dict[str, str]:
        """Return a version string for each partition, which changes when its rows change."""

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column."""

    def upsert(self, rows: DataFrame) -> set[str]:
        """Upsert ``rows``, replacing existing rows with matching keys. Keys must be unique within ``rows``.

        Returns the affected partitions and raises on failure. The operation is idempotent, so it is safe to retry.
        """
