"""Refresh the dashboard, either once or after every streaming micro-batch."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.functions.time import utc_now
from forgetide.operators import reports
from forgetide.schemas import ACTIVITY_SCHEMA, LONG, STRING, TIMESTAMP_NTZ, make_schema
from forgetide.session import cached, materialize
from forgetide.sources.layout import TableLayout, Table
from forgetide.sources.panels import read_panels, write_panels
from forgetide.sources.parquet_table import ParquetTable

logger = logging.getLogger(__name__)

_TOTALS_SCHEMA = make_schema(
    repository_name=STRING,
    window_end=TIMESTAMP_NTZ,
    event_type=STRING,
    event_count=LONG,
)

# Source partitions recomputed together share one ``shelf`` partition. Recomputing exactly that set overwrites it.
_PARTITION_TOTALS = TableLayout(
    StructType(
        [
            *make_schema(
                shelf=STRING, part=STRING, version=STRING, counted_at=TIMESTAMP_NTZ
            ),
            *_TOTALS_SCHEMA,
        ]
    ),
    key=("shelf", "part", *reports.PANEL_KEYS),
    partition="shelf",
    partition_by="shelf",
    partition_type=STRING,
    sort_by=("part",),
    rebalance=False,
)

_KPI_NAMES = {
    "total_events": "event_count",
    "total_repositories": "repositories",
    "latest_update": "window_end",
}


@dataclass(frozen=True)
class View:
    """Dashboard filters and display settings. ``lookback`` is relative to ``now`` (default: the current time).

    A view has four panels. ``whole_page`` adds the options for both filters and a listing of the filtered rows.
    """

    types: Sequence[str] | None = None
    search: str = ""
    lookback: str | None = None
    now: datetime | None = None
    top: int = reports.TOP_REPOSITORIES
    whole_page: bool = False

    def shown(self, activity: DataFrame) -> DataFrame:
        filtered = reports.search_repositories(
            reports.filter_event_types(activity, self.types), self.search
        )
        return (
            reports.filter_recent_activity(filtered, self.lookback, self.now)
            if self.lookback
            else filtered
        )


def refresh_dashboard(activity: DataFrame, output: str, view: View = View()) -> bool:
    """Overwrite the panels under ``output`` with a mutually consistent set.

    Returns False, and leaves all panels empty, if there is no data yet.
    """
    return _write_page(activity, output, view, options=activity)


class LiveDashboard:
    """Refresh the panels incrementally after each micro-batch, avoiding a full table scan.

    Per-partition totals are persisted in ``state_path`` along with their source version. A refresh recomputes only
    the partitions whose version has changed, regardless of which job changed them and even after a restart. Totals
    of unchanged partitions are compacted into one aggregate. With a lookback, the filtered rows are instead read
    from the few partitions in that window.
    """

    # Maximum number of unchanged partitions that may accumulate before compaction.
    _LOOSE_PARTITIONS = 4

    def __init__(
        self, table: Table, output: str, state_path: str, view: View = View()
    ) -> None:
        self._table = table
        self._output = output
        self._view = view
        self._totals = ParquetTable(table.spark, state_path, _PARTITION_TOTALS)
        self._totals.ensure()
        latest = (
            self._totals.read()
            .groupBy("part")
            .agg(F.max_by(F.struct("version", "shelf"), "counted_at"))
            .collect()
        )
        self._counted = {part: state.version for part, state in latest}
        self._shelves = {part: state.shelf for part, state in latest}
        self._folded: dict[str, str] = {}
        self._fold = self._stored_totals([])

    def refresh(self, upserted_parts: Collection[str] = ()) -> None:
        """Refresh the panels after an upsert to ``upserted_parts``, picking up any other table changes too."""
        view = self._view
        filters = json.dumps([self._view.types, self._view.search])
        versions = {
            part: f"{version} {filters}"
            for part, version in self._table.versions().items()
        }
        changed = {
            part: v
            for part, v in versions.items()
            if part in upserted_parts or self._counted.get(part) != v
        }
        with cached(self._recount(changed)) as recomputed:
            if changed:
                group_id = hashlib.sha256(str(sorted(changed)).encode()).hexdigest()[
                    :16
                ]
                self._totals.replace_partitions(
                    recomputed.withColumns(
                        {"shelf": F.lit(group_id), "counted_at": utc_now()}
                    )
                )
                self._shelves |= dict.fromkeys(changed, group_id)
            self._counted = versions
            unchanged = self._totals_of(
                {part: v for part, v in versions.items() if part not in changed}
            )
            with cached(
                reports.merge_totals(
                    unchanged.union(recomputed.select(*_TOTALS_SCHEMA.names))
                )
            ) as totals:
                activity = self._table.scan(
                    versions if view.lookback or view.whole_page else ()
                )
                filtered_totals = (
                    None
                    if view.lookback
                    else totals.filter(F.col("event_count").isNotNull())
                )
                _write_page(
                    activity, self._output, view, options=totals, totals=filtered_totals
                )

    def _recount(self, versions: Mapping[str, str]) -> DataFrame:
        """Recompute partition totals. Filtered-out keys get a null total so they still appear in the filter options."""
        part = F.col(self._table.layout.partition).cast("string")
        count = F.when(
            reports.build_filter_condition(
                self._table.spark, self._view.types, self._view.search
            ),
            F.col("event_count"),
        )
        activity = self._table.scan(versions).withColumns(
            {"part": part, "event_count": count}
        )
        version = F.from_json(F.lit(json.dumps(versions)), "map<string, string>")[
            F.col("part")
        ]
        return reports.panel_totals(activity, "part").withColumn("version", version)

    def _totals_of(self, unchanged: dict[str, str]) -> DataFrame:
        is_cache_valid = self._folded.items() <= unchanged.items()
        if (
            not is_cache_valid
            or len(unchanged) - len(self._folded) > self._LOOSE_PARTITIONS
        ):
            self._fold, self._folded = (
                materialize(reports.merge_totals(self._stored_totals(unchanged))),
                unchanged,
            )
        return self._fold.unionByName(
            self._stored_totals(unchanged.keys() - self._folded.keys())
        )

    def _stored_totals(self, parts: Collection[str]) -> DataFrame:
        predicate = F.concat_ws("/", "shelf", "part").isin(
            [f"{self._shelves[part]}/{part}" for part in parts]
        )
        return (
            self._totals.scan({self._shelves[part] for part in parts})
            .filter(predicate)
            .select(*_TOTALS_SCHEMA.names)
        )


def read_panel(spark: SparkSession, output: str, name: str) -> DataFrame:
    return read_panels(spark, output)[name]


def read_page(spark: SparkSession, output: str) -> DataFrame:
    """Union all panels from one refresh into a single DataFrame. Columns missing from a ``panel`` are null."""
    panels = [
        panel.withColumnsRenamed(_KPI_NAMES).withColumn("panel", F.lit(name))
        for name, panel in read_panels(spark, output).items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )


def read_dashboard(spark: SparkSession, output: str) -> DataFrame:
    """Return :func:`read_page` with a single ``item`` column holding the repository, event type or ``all``."""
    item = F.coalesce("repository_name", "event_type", F.lit("all")).alias("item")
    page = read_page(spark, output)
    return page.select(
        "panel", item, "window_end", "event_count", "repositories", "position", "share"
    )


def _write_page(
    activity: DataFrame,
    output: str,
    view: View,
    options: DataFrame,
    totals: DataFrame | None = None,
) -> bool:
    """Build and write the panels, and return whether there is any data.

    ``options`` contains every repository name and event type in the table. ``totals`` optionally provides
    precomputed totals for the filtered rows.
    """
    with ExitStack() as stack:
        filtered = view.shown(activity).select(*ACTIVITY_SCHEMA.names)
        if view.whole_page:
            filtered = stack.enter_context(cached(filtered))
        if totals is None:
            totals = stack.enter_context(cached(reports.panel_totals(filtered)))
        panels = reports.build_panels(totals, view.top)
        if view.whole_page:
            panels |= reports.build_page_lists(options, filtered)
        has_data = totals.count() > 0 or reports.has_activity(options)
        if not has_data:
            logger.warning("no data yet: the activity table is empty")
            panels = {name: panel.limit(0) for name, panel in panels.items()}
        write_panels(activity.sparkSession, output, panels)
    return has_data
