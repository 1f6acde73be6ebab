"""Run the end-to-end pipeline as one job: API pages, message log, windowed counts, activity table, dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.jobs.dashboard import LiveDashboard, View
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.layout import Table
from forgetide.sources.message_log import MessageLog
from forgetide.streaming.activity import start_activity
from forgetide.streaming.ingest import POLL_INTERVAL, start_ingest
from forgetide.streaming.job import AVAILABLE_NOW, Job, Trigger, processing_time_trigger


def start_pipeline(
    polls_df: DataFrame,
    log: MessageLog,
    table: Table,
    reports: str,
    quarantine: str,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = processing_time_trigger(POLL_INTERVAL),
    horizon: str | None = None,
    view: View = View(),
    start: str = "latest",
) -> Job:
    """Start ingestion and aggregation, and refresh ``view`` under ``reports`` after each aggregated batch.

    The two stages share only the log, and each resumes from its own directory under ``checkpoint``. With
    ``start="latest"``, the first run skips existing messages and restarts skip nothing. With ``AVAILABLE_NOW``,
    aggregation waits for ingestion to finish, since it would otherwise stop at the offsets available at startup.
    """
    log.ensure()
    dashboard = LiveDashboard(table, reports, f"{checkpoint}/panel_totals", view)

    def start_aggregation(query_trigger: Trigger) -> Job:
        return start_activity(
            log,
            table,
            f"{checkpoint}/counting",
            spec,
            query_trigger,
            quarantine,
            start,
            dashboard.refresh,
        )

    if start == "latest":
        # Checkpoint the log's end offsets before ingestion advances them.
        Checkpoint(log.spark, checkpoint).remember(
            "has_position", lambda: bool(start_aggregation(AVAILABLE_NOW).wait())
        )
    ingest_job = start_ingest(polls_df, log, f"{checkpoint}/ingest", trigger, horizon)
    if trigger == AVAILABLE_NOW:
        ingest_job.wait()
    return ingest_job.along_with(lambda: start_aggregation(trigger))
