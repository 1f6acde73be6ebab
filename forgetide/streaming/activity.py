"""Aggregate the message log into windowed counts, written as an upserted table, a change log or finalized rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.operators.messages import rejected_messages, decode_valid_events
from forgetide.operators.windows import streaming_window_activity
from forgetide.schemas import (
    ACTIVITY_KEY,
    ACTIVITY_UPDATE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from forgetide.sources.checkpoint import Checkpoint, resolve_batch_number
from forgetide.sources.layout import TableLayout, Table
from forgetide.sources.message_log import MessageLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.streaming.job import (
    DEFAULT_MICRO_BATCH,
    Job,
    Trigger,
    start_append_stream,
    start_update_stream,
)

# Called at the end of each batch with the partitions that the batch wrote to.
AfterBatchCallback = Callable[[set[str]], None]

UPDATE_LOG_LAYOUT = TableLayout(
    StructType(
        ACTIVITY_UPDATE_SCHEMA.fields
        + make_schema(last_appended_at=TIMESTAMP_NTZ, entry=STRING).fields
    ),
    key=("batch_id", *ACTIVITY_KEY),
    partition="entry",
    partition_by="entry",
    partition_type=STRING,
    sort_by=("repository_name", "window_start"),
)


def start_activity(
    log: MessageLog,
    table: Table,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    quarantine: str | None = None,
    start: str = "earliest",
    after_batch: AfterBatchCallback | None = None,
) -> Job:
    """Count messages per window, repository and type, and upsert each batch's updated counts into ``table``.

    Counts are running totals that overwrite the stored values, so replaying a batch is idempotent. Invalid
    messages are excluded; if ``quarantine`` is set, a second query writes them there.
    """
    job_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=table.address, windows=spec.shape
    )
    table.ensure()
    messages = log.stream(job_checkpoint, start)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        affected_partitions = table.upsert(batch_df)
        if after_batch is not None:
            after_batch(affected_partitions)

    job = start_update_stream(
        "activity",
        streaming_window_activity(decode_valid_events(messages), spec),
        upsert_batch,
        job_checkpoint,
        trigger,
    )
    if quarantine is None:
        return job
    rejected_df = rejected_messages(messages)
    return job.along_with(
        lambda: start_append_stream(
            "quarantine", rejected_df, quarantine, job_checkpoint, trigger
        )
    )


def start_update_log(
    log: MessageLog,
    updates: ParquetTable,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
    after_batch: AfterBatchCallback | None = None,
) -> Job:
    """Write each batch's updated keys and their running totals to an ``UPDATE_LOG_LAYOUT`` table.

    ``last_appended_at`` is the log append time of the latest message in a total. Each batch is written to its own
    partition, which is overwritten on replay.
    """
    job_checkpoint = Checkpoint(
        log.spark,
        checkpoint,
        log=log.address,
        output=updates.address,
        windows=spec.shape,
    )
    updates.ensure()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_number, entry = resolve_batch_number(
            job_checkpoint.batch_name(batch_id), updates.partitions()
        )
        updates.replace_partitions(
            batch_df.withColumns(
                {"batch_id": F.lit(batch_number), "entry": F.lit(entry)}
            )
        )
        if after_batch is not None:
            after_batch({entry})

    events = decode_valid_events(log.stream(job_checkpoint, start))
    counts = streaming_window_activity(
        events, spec, F.max("appended_at").alias("last_appended_at")
    )
    return start_update_stream(
        "update_log", counts, write_batch, job_checkpoint, trigger
    )


def start_closed_windows(
    log: MessageLog,
    output_path: str,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Write each window's final counts to ``output_path`` once the watermark closes it. The output is append-only."""
    job_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=output_path, windows=spec.shape
    )
    counts = streaming_window_activity(
        decode_valid_events(log.stream(job_checkpoint, start)), spec
    )
    return start_append_stream(
        "closed_windows", counts, output_path, job_checkpoint, trigger
    )
