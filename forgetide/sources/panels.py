"""Storage for dashboard panels, as small Parquet tables that any front end can render.

Refreshes rotate through a fixed set of slots, ``slot-N/PANEL``. A refresh is committed by writing a numbered marker
to its ``kpi`` directory, and readers use the highest committed number. This gives them a consistent snapshot both
during a refresh and after a failed one. An opened snapshot is retained for two more refreshes.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgetide.schemas import (
    ACTIVITY_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from forgetide.session import run_concurrently
from forgetide.sources.files import StoragePath

PANEL_SCHEMAS: Mapping[str, StructType] = {
    "kpi": make_schema(
        total_events=LONG, total_repositories=LONG, latest_update=TIMESTAMP_NTZ
    ),
    "top": make_schema(position=INT, repository_name=STRING, event_count=LONG),
    "types": make_schema(event_type=STRING, event_count=LONG, share=DOUBLE),
    "timeline": make_schema(
        window_end=TIMESTAMP_NTZ, event_type=STRING, event_count=LONG
    ),
    "type_options": make_schema(event_type=STRING),
    "repository_options": make_schema(repository_name=STRING),
    "listing": ACTIVITY_SCHEMA,
}

_NUM_SLOTS = 3
_COMMIT_MARKER_PREFIX = "kpi/_REFRESH-"
_REFRESH_NUMBER_WIDTH = 12


def write_panels(
    spark: SparkSession, path: str, panels: Mapping[str, DataFrame]
) -> None:
    """Write ``panels`` under ``path`` and commit them as the latest refresh."""
    base_dir = StoragePath(spark, path)
    base_dir.claim("dashboard panels")
    refresh_number = _latest(base_dir) + 1
    slot_dir = _slot_path(base_dir, refresh_number)
    writes = [
        partial(panel.write.parquet, f"{slot_dir.path}/{name}", "overwrite")
        for name, panel in panels.items()
    ]
    run_concurrently(spark, *writes)
    _commit_marker_path(base_dir, refresh_number).create_text(" ".join(panels))


def read_panels(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the panels from the latest committed refresh, keyed by name."""
    base_dir = StoragePath(spark, path)
    if not (refresh_number := _latest(base_dir)):
        raise FileNotFoundError(f"no dashboard has been written to {path}")
    slot_dir = _slot_path(base_dir, refresh_number).path
    names = _commit_marker_path(base_dir, refresh_number).read_text().split()
    return {
        name: spark.read.schema(PANEL_SCHEMAS[name]).parquet(f"{slot_dir}/{name}")
        for name in names
    }


def _latest(base_dir: StoragePath) -> int:
    return max(
        (
            int(path[-_REFRESH_NUMBER_WIDTH:])
            for path in base_dir.find(
                f"slot-*/{_COMMIT_MARKER_PREFIX}{'?' * _REFRESH_NUMBER_WIDTH}"
            )
        ),
        default=0,
    )


def _slot_path(base_dir: StoragePath, refresh_number: int) -> StoragePath:
    return base_dir / f"slot-{refresh_number % _NUM_SLOTS}"


def _commit_marker_path(base_dir: StoragePath, refresh_number: int) -> StoragePath:
    return (
        _slot_path(base_dir, refresh_number)
        / f"{_COMMIT_MARKER_PREFIX}{refresh_number:0{_REFRESH_NUMBER_WIDTH}d}"
    )
