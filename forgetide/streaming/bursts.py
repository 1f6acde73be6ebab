"""Burst alerts for repositories whose sliding-window event count stays at or above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.functions.time import add_seconds
from forgetide.operators.episodes import sessionize
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.windows import flatten_window, with_watermark
from forgetide.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from forgetide.session import cached
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.layout import TableLayout
from forgetide.sources.message_log import MessageLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.job import (
    DEFAULT_MICRO_BATCH,
    Job,
    Trigger,
    start_update_stream,
)

BURST_MIN_EVENTS = 10

# Partition by end date so that alerts that can still be extended are in the latest partitions.
BURST_ALERTS_LAYOUT = TableLayout(
    make_schema(
        repository_name=STRING,
        burst_start=TIMESTAMP_NTZ,
        burst_end=TIMESTAMP_NTZ,
        peak_count=LONG,
    ),
    key=("repository_name", "burst_start"),
    partition="end_date",
    partition_by="to_date(burst_end)",
    sort_by=("repository_name", "burst_start"),
)


def start_burst_alerts(
    log: MessageLog,
    alerts: ParquetTable,
    checkpoint: str,
    threshold: int = BURST_MIN_EVENTS,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Maintain a ``BURST_ALERTS_LAYOUT`` table with one row per burst.

    A burst is a run of consecutive windows with at least ``threshold`` events each. An ongoing burst extends its
    alert, and a burst that bridges the gap between two alerts merges them.
    """
    job_checkpoint = Checkpoint(
        log.spark,
        checkpoint,
        log=log.address,
        output=alerts.address,
        windows=spec.shape,
        threshold=threshold,
    )
    alerts.ensure()
    burst_windows = flatten_window(
        with_watermark(decode_valid_events(log.stream(job_checkpoint, start)), spec)
        .groupBy(
            spec.column("created_time"), F.col("repo_name").alias("repository_name")
        )
        .agg(F.count("*").alias("peak_count"))
        .filter(F.col("peak_count") >= threshold)
    ).withColumnsRenamed({"window_start": "burst_start", "window_end": "burst_end"})

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            _merge_burst_alerts(alerts, batch_df, spec)

    return start_update_stream(
        "burst_alerts", burst_windows, merge_batch, job_checkpoint, trigger
    )


def _merge_burst_alerts(
    alerts: ParquetTable, burst_windows: DataFrame, spec: WindowSpec
) -> None:
    """Sessionize the windows with the existing alerts they could extend, and upsert the result idempotently."""
    # Consecutive windows overlap, so the gap between them is negative.
    gap_seconds = spec.slide_seconds - spec.duration_seconds
    cutoff = burst_windows.agg(
        add_seconds(F.min("burst_start"), -gap_seconds).cast("string")
    ).first()[0]
    if cutoff is None:
        return
    existing_df = alerts.read(since=cutoff.split()[0]).filter(
        F.col("burst_end") >= F.lit(cutoff).cast(TIMESTAMP_NTZ)
    )
    merged_df = (
        sessionize(
            burst_windows.unionByName(existing_df),
            "repository_name",
            "burst_start",
            "burst_end",
            gap_seconds,
        )
        .groupBy("repository_name", "episode_start", "episode_end")
        .agg(F.max("peak_count").alias("peak_count"))
        .withColumnsRenamed(
            {"episode_start": "burst_start", "episode_end": "burst_end"}
        )
    )
    alerts.upsert(merged_df, retract=existing_df)
