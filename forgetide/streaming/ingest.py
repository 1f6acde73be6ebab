"""Deduplicate feed events and publish them to the message log.

Deduplication runs as a separate job, decoupled from the windowed aggregation by the log. In a combined query, it
would drop a late event entirely, even if some of the event's windows were still open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.config import WindowSpec, duration_seconds
from forgetide.functions.time import from_stream_time, period_index, to_stream_time
from forgetide.operators.events import flatten_events, drop_missing_ids
from forgetide.operators.messages import encode_messages
from forgetide.operators.pages import explode_page_events, poll_arrival_order
from forgetide.schemas import EVENT_FIELDS
from forgetide.session import cached
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.message_log import MessageLog
from forgetide.streaming.job import (
    Job,
    Trigger,
    processing_time_trigger,
    start_update_stream,
)

POLL_INTERVAL = "10 seconds"


def start_ingest(
    polls: DataFrame,
    log: MessageLog,
    checkpoint: str,
    trigger: Trigger = processing_time_trigger(POLL_INTERVAL),
    horizon: str | None = None,
) -> Job:
    """Deduplicate and publish events from a stream of polls in first-seen order, oldest first within each page.

    Failed polls and malformed pages are skipped and counted in the batch reports.
    """
    new_events = deduplicate_stream(
        explode_page_events(polls), poll_arrival_order(), "polled_at", horizon
    )
    return _start_publishing(new_events, log, checkpoint, trigger, horizon)


def start_event_ingest(
    raw_events: DataFrame,
    log: MessageLog,
    checkpoint: str,
    trigger: Trigger = processing_time_trigger(POLL_INTERVAL),
    horizon: str | None = None,
    after_batch: Callable[[], None] | None = None,
) -> Job:
    """Deduplicate and publish a stream of parsed, nested events in arrival order."""
    new_events = deduplicate_stream(
        flatten_events(raw_events),
        F.struct("received_at", "arrival_id"),
        "received_at",
        horizon,
    )
    return _start_publishing(new_events, log, checkpoint, trigger, horizon, after_batch)


def deduplicate_stream(
    events: DataFrame, order_by: Column, arrival_col: str, horizon: str | None = None
) -> DataFrame:
    """Deduplicate a stream by id, adding ``order_by`` as the ``sighting`` column. Requires update output mode.

    Uses an aggregation instead of ``dropDuplicates`` so that duplicates are combined before the shuffle and the
    first record by ``order_by`` is kept. Without a ``horizon``, ids stay in state indefinitely.

    With a ``horizon``, ``arrival_col`` is bucketed into periods of that length, and an id expires after a full period
    with no occurrences. Expiry is independent of processing time, so a backlog gives the same result as a live run.
    It is also independent of event time, so no event is dropped for its age. However, input must be less than one
    horizon out of order; anything beyond that is reported as late.
    """
    occurrences = drop_missing_ids(events)
    group_keys = ["id"]
    payload = F.struct(*[name for name in EVENT_FIELDS if name != "id"])
    if horizon is not None:
        horizon_seconds = duration_seconds(horizon)
        watermarked_df = occurrences.withColumn(
            "clock", to_stream_time(arrival_col)
        ).withWatermark("clock", "0 seconds")
        occurrences = watermarked_df.withColumn(
            "window",
            WindowSpec(f"{3 * horizon_seconds} seconds", horizon).column("clock"),
        )
        group_keys.append("window")
        # Only the window whose middle period contains the record can emit it. The other two just track the id.
        first_period = period_index(from_stream_time("window.start"), horizon_seconds)
        payload = F.when(
            period_index(arrival_col, horizon_seconds) == first_period + 1, payload
        )
    record = F.struct(order_by.alias("sighting"), payload.alias("content"))
    # The batch timestamp is checkpointed, so it is stable on replay. An id is new if it has only one batch timestamp.
    return (
        occurrences.select(
            *group_keys, record.alias("seen"), F.current_timestamp().alias("batch")
        )
        .groupBy(*group_keys)
        .agg(
            F.min("seen").alias("first"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter(F.col("is_new") & F.col("first.content").isNotNull())
        .select("id", "first.content.*", "first.sighting")
    )


def _start_publishing(
    new_events: DataFrame,
    log: MessageLog,
    checkpoint: str,
    trigger: Trigger,
    horizon: str | None,
    after_batch: Callable[[], None] | None = None,
) -> Job:
    job_checkpoint = Checkpoint(
        log.spark,
        checkpoint,
        output=log.address,
        horizon=horizon and duration_seconds(horizon),
    )
    log.ensure()

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition, so deduplication state is committed even with nothing to publish.
            if batch_df.count():
                log.publish(
                    batch_df.orderBy("sighting"), job_checkpoint.batch_name(batch_id)
                )
        if after_batch is not None:
            after_batch()

    return start_update_stream(
        "ingest", encode_messages(new_events), publish_batch, job_checkpoint, trigger
    )
