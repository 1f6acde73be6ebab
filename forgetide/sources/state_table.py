"""A merge-on-read table for updates spread across the key space, where partitioning cannot keep rewrites small."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forgetide.schemas import STRING
from forgetide.sources.layout import TableLayout
from forgetide.sources.parquet_table import ParquetTable

MIN_BYTES_TO_FOLD = 1 << 20
MAX_CHANGE_FILES = 256

_BASE, _CHANGES = "base", "changes"


class MergeOnReadTable:
    """A table where upserts append rows and reads return the row with the highest ``layout.version`` per key.

    The changes tier is compacted into the base tier once it is as large as the base, which keeps amortized write
    amplification constant. Until then, the changes tier is compacted on its own whenever it has too many files.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark, self.layout = spark, layout
        tiered_schema = StructType(
            [*layout.schema, StructField(layout.partition, STRING)]
        )
        self._tiers = ParquetTable(spark, path, replace(layout, schema=tiered_schema))
        self.address = self._tiers.address

    def ensure(self) -> None:
        self._tiers.ensure()

    def read(self) -> DataFrame:
        rows = self._tiers.read().drop(self.layout.partition)
        return (
            self._latest(rows)
            if any(f"={_CHANGES}/" in path for path in rows.inputFiles())
            else rows
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys. This operation is idempotent."""
        tiers = self._tiers.partitions()
        if _CHANGES not in tiers:
            self._tiers.upsert(self._in_tier(rows, _CHANGES if tiers else _BASE))
            return
        self._tiers.append(self._in_tier(rows, _CHANGES))
        changes_dir, base_dir = map(self._tiers.folder_of, (_CHANGES, _BASE))
        if changes_dir.size() >= max(base_dir.size(), MIN_BYTES_TO_FOLD):
            self._merge_changes(into=_BASE)
        elif len(changes_dir.find("part-*")) > MAX_CHANGE_FILES:
            self._merge_changes(into=_CHANGES)

    def _merge_changes(self, into: str) -> None:
        changes_df = self._tiers.scan([_CHANGES])
        self._tiers.upsert(
            self._in_tier(self._latest(changes_df), into), retract=changes_df
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*self.layout.schema.names), F.struct(*self.layout.version)
        )
        return (
            rows.groupBy(*self.layout.key).agg(latest_row.alias("row")).select("row.*")
        )

    def _in_tier(self, rows: DataFrame, tier: str) -> DataFrame:
        return rows.withColumn(self.layout.partition, F.lit(tier))


def open_table(
    spark: SparkSession, path: str, layout: TableLayout
) -> ParquetTable | MergeOnReadTable:
    """Return a ``MergeOnReadTable`` if the layout has version columns, otherwise a ``ParquetTable``."""
    return (MergeOnReadTable if layout.version else ParquetTable)(spark, path, layout)
