"""A keyed table stored as partitioned Parquet files."""

from __future__ import annotations

import hashlib
from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forgetide.session import create_empty_df, is_local_mode, session_settings
from forgetide.sources.files import SEALED_MARKER, StoragePath, StagingDir
from forgetide.sources.layout import (
    ACTIVITY_LAYOUT,
    HOURLY_ACTIVITY_LAYOUT,
    TableLayout,
)

_DROPPED_MARKER = "_DROPPED"
_STAGING_DIR = "_staging"
_PUBLISHED_MARKER = "_PUBLISHED"
_RETAINED_DIR = "_kept"
_CLOSED = "closed"

# With a single cluster per partition, extra tasks add parallelism without producing more files.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
_DRIVER_LISTING_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


class IncompleteWriteError(OSError):
    """Raised when a write is in progress or was interrupted. The next write or ``ensure`` call completes it."""


class ParquetTable:
    """A Parquet table that is updated by overwriting only the affected partitions.

    Supports a single writer at a time. Readers get either a consistent snapshot or a retryable error. If
    ``catalog_name`` is set, the table is also kept registered as an external table for SQL access.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = ACTIVITY_LAYOUT,
        catalog_name: str | None = None,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.catalog_name = catalog_name
        self._folder = StoragePath(spark, path)
        self.address = self._folder.uri
        data_fields = [
            field for field in layout.schema if field.name != layout.partition
        ]
        self._schema = StructType(
            [*data_fields, StructField(layout.partition, layout.partition_type)]
        )
        self._content = f"a table of {self._schema.simpleString()}"

    def exists(self) -> bool:
        """Return whether the directory contains a table with this layout."""
        return self._folder.content() == self._content

    def ensure(self) -> None:
        """Create the table if it is missing; otherwise validate its schema and recover any interrupted write."""
        self._folder.claim(self._content)
        self._prepare_write()
        self._update_catalog()

    def partitions(self) -> set[str]:
        """Return the partition values as strings, without reading any data."""
        if not self.exists():
            raise FileNotFoundError(
                f"there is no table of {self._schema.simpleString()} at {self.address}"
            )
        if self._unfinished_writes():
            raise IncompleteWriteError(f"a write to {self.address} has not finished")
        return self._partitions_in(self._folder) - self._partitions_in(
            self._folder, f"/{_DROPPED_MARKER}"
        )

    def versions(self) -> dict[str, str]:
        """Return a digest of each partition's file names. It acts as a version because writes never reuse names."""
        files = groupby(
            self._folder.find(f"{self._partition_name('*')}/part-*"),
            lambda path: path.partition("/")[0],
        )
        digests = {
            name: hashlib.sha256(str(list(paths)).encode()).hexdigest()[:16]
            for name, paths in files
        }
        return {
            value: digests.get(self._partition_name(value), "")
            for value in self.partitions()
        }

    def folder_of(self, partition: str) -> StoragePath:
        return self._folder / self._partition_name(partition)

    def read(self, since: date | str | None = None) -> DataFrame:
        """Read the table, pruning partitions dated before ``since``."""
        return self._snapshot(str(since or "")).select(*self.layout.schema.names)

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column so filters can prune on it."""
        if partitions is None:
            return self._snapshot()
        if not partitions:
            return create_empty_df(self.spark, self._schema)
        return self._read(self._folder, *map(self._partition_path, sorted(partitions)))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys. The rows must not belong to a dropped partition."""
        self._write(self._with_partition(df), self._folder)
        self._update_catalog()

    def insert_missing(self, df: DataFrame, since: date | str | None = None) -> None:
        """Append the rows of ``df`` whose keys are not in the table. Reads only key columns and rewrites nothing.

        ``since`` is an optional lower bound on the dates in ``df``, used to prune the key lookup.
        """
        key_cols = list(self.layout.key)
        self.append(df.join(self.read(since).select(key_cols), key_cols, "left_anti"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` with its rows."""
        self._prepare_write()
        self._publish(self._with_partition(df))
        self._update_catalog()

    def upsert(
        self, df: DataFrame, retract: DataFrame | None = None, reopen: bool = False
    ) -> set[str]:
        """Upsert ``df``, which must have unique keys, and return the affected partitions.

        ``retract`` holds existing rows to delete because new rows supersede them under another key or partition.
        ``df`` is materialized once in a staging directory, from which new partitions are moved into the table.
        Writing to a closed partition fails before the table is modified, unless ``reopen`` is set.
        """
        active_partitions = self._prepare_write()
        staging = StagingDir(self._folder / _STAGING_DIR)
        try:
            self._write(self._with_partition(df), staging)
            affected_partitions = self._partitions_in(staging)
            if retract is not None and active_partitions:
                affected_partitions |= self._partitions_of(retract)
            new_partitions = affected_partitions - self._partitions_in(self._folder)
            if not reopen:
                self._refuse_closed(
                    affected_partitions - new_partitions - active_partitions
                )
            for name in map(self._partition_name, new_partitions):
                (staging / name).move_to(self._folder / name)
            if affected_partitions - new_partitions:
                self._rewrite(affected_partitions & active_partitions, staging, retract)
        except Exception:
            if not staging.is_sealed():
                staging.discard()
            raise
        staging.discard()
        self._update_catalog()
        return affected_partitions

    def drop_partitions(
        self, values: Collection[str], close: bool = False
    ) -> list[str]:
        """Soft-delete partitions and return their directories, whose data can then be cleaned up.

        As with any external table, the files are not deleted. A ``_DROPPED`` marker flags each directory for cleanup.
        With ``close``, the partitions reject new rows for as long as the marker exists.
        """
        partition_paths = [
            self._partition_path(value)
            for value in sorted(self.partitions() & set(values))
        ]
        for path in partition_paths:
            StoragePath(self.spark, f"{path}/{_DROPPED_MARKER}").create_text(
                _CLOSED if close else ""
            )
        self._update_catalog()
        return partition_paths

    def _snapshot(self, since: str = "") -> DataFrame:
        """Return a consistent snapshot, raising if a write overlaps Spark's eager file listing."""
        initial_versions = self.versions()
        df = self.scan([value for value in initial_versions if value >= since])
        if self.versions() != initial_versions:
            raise IncompleteWriteError(
                f"{self.address} changed while its files were listed"
            )
        return df

    def _refuse_closed(self, dropped: set[str]) -> None:
        if closed := sorted(
            value
            for value in dropped
            if (self.folder_of(value) / _DROPPED_MARKER).read_text() == _CLOSED
        ):
            raise ValueError(
                f"{self.address} has closed {closed}; only all of a partition's rows may bring it back"
            )

    def _rewrite(
        self, partitions: set[str], staging: StagingDir, retract: DataFrame | None
    ) -> None:
        """Stage the retained rows of ``partitions`` alongside the new rows, then publish both.

        A partition overwrite is not atomic, but the full contents are staged before it starts. If the job fails
        partway through, the next write recovers from the staging directory.
        """
        key_cols = list(self.layout.key)
        replaced_keys = self._read(staging).select(key_cols)
        if retract is not None:
            replaced_keys = replaced_keys.unionByName(retract.select(key_cols))
        staged = self._partitions_in(staging)
        # A delete-only partition has no new rows, so it must be overwritten with its retained rows instead.
        for values, target_dir in (
            (partitions & staged, staging / _RETAINED_DIR),
            (partitions - staged, staging),
        ):
            if values:
                self._write(
                    self.scan(values).join(replaced_keys, key_cols, "left_anti"),
                    target_dir,
                )
        staging.seal()
        self._finish(staging)
        if empty_partitions := partitions - self._partitions_in(staging):
            self.drop_partitions(empty_partitions)

    def _finish(self, staging: StoragePath) -> None:
        """Overwrite the partitions with the new rows, then move the retained files in to avoid writing them twice."""
        if not (staging / _PUBLISHED_MARKER).exists():
            self._publish(self._read(staging))
            (staging / _PUBLISHED_MARKER).create_text()
        retained_dir = staging / _RETAINED_DIR
        for path in retained_dir.find("*/part-*"):
            (retained_dir / path).move_to(self._folder / path)

    def _unfinished_writes(self) -> list[StoragePath]:
        staging_root = self._folder / _STAGING_DIR
        sealed_dirs = [
            staging_root / name for name in staging_root.children(f"*/{SEALED_MARKER}")
        ]
        return [
            path
            for path in sealed_dirs
            if not (path / _PUBLISHED_MARKER).exists()
            or path.find(f"{_RETAINED_DIR}/*/part-*")
        ]

    def _prepare_write(self) -> set[str]:
        """Recover interrupted writes from staging and return the table's partitions."""
        for staging in self._unfinished_writes():
            self._finish(staging)
        return self.partitions()

    def _publish(self, df: DataFrame) -> None:
        self._write(df, self._folder, "overwrite")

    def _write(
        self, df: DataFrame, target_dir: StoragePath, mode: str = "append"
    ) -> None:
        """Write rows clustered by partition and leading sort column, so lookups can skip most Parquet pages.

        Rebalancing coalesces small clusters into one file and splits oversized ones, including those of hot keys.
        """
        partition_col = self.layout.partition
        sort_cols = self.layout.sort_by
        if self.layout.rebalance:
            cluster_id = F.pmod(F.hash(sort_cols[0]), F.lit(self.layout.clusters))
            df = df.withColumn("_cluster", cluster_id).hint(
                "rebalance", partition_col, "_cluster"
            )
        writer = (
            df.select(*self._schema.names)
            .sortWithinPartitions(partition_col, *sort_cols)
            .write.partitionBy(partition_col)
        )
        with session_settings(
            self.spark, _SMALL_WRITE_CONF if self.layout.clusters == 1 else {}
        ):
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(
                target_dir.path
            )

    def _read(self, base_dir: StoragePath, *paths: str) -> DataFrame:
        with session_settings(
            self.spark, _DRIVER_LISTING_CONF if is_local_mode(self.spark) else {}
        ):
            return (
                self.spark.read.schema(self._schema)
                .option("basePath", base_dir.path)
                .parquet(*paths or [base_dir.path])
            )

    def _update_catalog(self) -> None:
        if self.catalog_name is None:
            return
        table_name = self.catalog_name
        partition_col = self.layout.partition
        location = self.address.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({partition_col}) LOCATION '{location}'"
        )
        self.spark.catalog.recoverPartitions(table_name)
        if dropped := self._partitions_in(self._folder, f"/{_DROPPED_MARKER}"):
            partition_specs = ", ".join(
                f"PARTITION ({partition_col} = '{value}')" for value in sorted(dropped)
            )
            self.spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS {partition_specs}")

    def _with_partition(self, df: DataFrame) -> DataFrame:
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.layout.schema]
        )
        return typed_df.withColumn(
            self.layout.partition, F.expr(self.layout.partition_by)
        )

    def _partition_name(self, value: str) -> str:
        return f"{self.layout.partition}={value}"

    def _partition_path(self, value: str) -> str:
        return f"{self._folder.path}/{self._partition_name(value)}"

    def _partitions_of(self, df: DataFrame) -> set[str]:
        partitions_df = (
            self._with_partition(df)
            .select(F.col(self.layout.partition).cast("string"))
            .distinct()
        )
        return {value for (value,) in partitions_df.collect()}

    def _partitions_in(self, base_dir: StoragePath, glob_suffix: str = "") -> set[str]:
        return {
            name.partition("=")[2]
            for name in base_dir.children(f"{self.layout.partition}=*{glob_suffix}")
        }


def open_activity_table(
    spark: SparkSession,
    path: str,
    default_layout: TableLayout = HOURLY_ACTIVITY_LAYOUT,
    catalog_name: str | None = None,
) -> ParquetTable:
    """Open the activity table at ``path``, detecting its layout. Uses ``default_layout`` if no table exists yet."""
    known_layouts = (ACTIVITY_LAYOUT, HOURLY_ACTIVITY_LAYOUT)
    layout = next(
        (
            layout
            for layout in known_layouts
            if ParquetTable(spark, path, layout).exists()
        ),
        default_layout,
    )
    return ParquetTable(spark, path, layout, catalog_name)
