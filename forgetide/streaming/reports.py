"""Refresh the dashboard from a stream of running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgetide.config import duration_seconds
from forgetide.functions.time import from_stream_time, to_stream_time
from forgetide.jobs.dashboard import LiveDashboard, View
from forgetide.operators.updates import latest_counts
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.layout import Table
from forgetide.streaming.job import (
    Job,
    Trigger,
    processing_time_trigger,
    start_update_stream,
)

REFRESH_INTERVAL = "5 seconds"


def start_reports(
    updates_df: DataFrame,
    table: Table,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = processing_time_trigger(REFRESH_INTERVAL),
    view: View = View(),
    horizon: str | None = None,
) -> Job:
    """Upsert streaming activity updates into ``table`` and rewrite the panels in ``output_dir`` after each batch.

    The state store holds the latest update per key, so a redelivered stale update cannot overwrite a newer one.
    ``horizon`` sets a watermark to bound that state: windows ending that long before the latest stop accepting updates.
    """
    query_checkpoint = Checkpoint(
        table.spark,
        checkpoint_dir,
        output=table.address,
        closes_windows=horizon is not None,
    )
    table.ensure()
    if horizon is None:
        counts_df = latest_counts(updates_df)
    else:
        stream_time_df = updates_df.withColumn(
            "window_end", to_stream_time("window_end")
        )
        counts_df = latest_counts(
            stream_time_df.withWatermark(
                "window_end", f"{duration_seconds(horizon)} seconds"
            )
        )
        counts_df = counts_df.withColumn("window_end", from_stream_time("window_end"))

    dashboard = LiveDashboard(table, output_dir, f"{checkpoint_dir}/panel_totals", view)
    return start_update_stream(
        "reports",
        counts_df,
        lambda df, _: dashboard.refresh(table.upsert(df)),
        query_checkpoint,
        trigger,
    )
