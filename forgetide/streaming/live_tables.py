"""Small tables updated incrementally from the message log: repository state, hourly leaders and audience per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.ordering import top_k_per_group
from forgetide.operators.reports import TOP_REPOSITORIES
from forgetide.operators.sketches import distinct_sketch
from forgetide.operators.windows import flatten_window, with_watermark
from forgetide.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, make_schema
from forgetide.session import cached
from forgetide.sources.checkpoint import Checkpoint
from forgetide.sources.layout import TableLayout
from forgetide.sources.message_log import MessageLog
from forgetide.sources.parquet_table import ParquetTable
from forgetide.sources.state_table import MergeOnReadTable
from forgetide.streaming.job import (
    DEFAULT_MICRO_BATCH,
    Job,
    Trigger,
    start_update_stream,
)

REPOSITORY_STATE_LAYOUT = TableLayout(
    make_schema(
        repo_id=LONG,
        current_name=STRING,
        last_type=STRING,
        first_event=TIMESTAMP_NTZ,
        last_event=TIMESTAMP_NTZ,
        event_count=LONG,
    ),
    key=("repo_id",),
    partition="tier",
    partition_by="tier",
    partition_type=STRING,
    sort_by=("repo_id",),
    version=("last_event", "event_count"),
)

HOURLY_LEADERS_LAYOUT = TableLayout(
    make_schema(
        hour_start=TIMESTAMP_NTZ, position=INT, repository_name=STRING, event_count=LONG
    ),
    key=("hour_start", "position"),
    partition="hour_date",
    partition_by="to_date(hour_start)",
    sort_by=("hour_start", "position"),
)

WINDOW_AUDIENCE_LAYOUT = TableLayout(
    make_schema(
        window_start=TIMESTAMP_NTZ,
        window_end=TIMESTAMP_NTZ,
        event_count=LONG,
        actors=LONG,
        repositories=LONG,
    ),
    key=("window_start",),
    partition="window_date",
    partition_by="to_date(window_start)",
    sort_by=("window_start",),
)


def start_repository_state(
    log: MessageLog,
    table: MergeOnReadTable,
    checkpoint: str,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Maintain a ``REPOSITORY_STATE_LAYOUT`` table of each repository's current name, last activity and event count.

    There is no watermark, so late messages are always counted, but only a more recent event updates the name.
    """
    job_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=table.address
    )
    table.ensure()
    state_df = (
        decode_valid_events(log.stream(job_checkpoint, start), "repo_id")
        .filter(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            F.max(
                F.struct(
                    "created_time",
                    "topic_partition",
                    "message_offset",
                    "repo_name",
                    "type",
                )
            ).alias("latest"),
            F.min("created_time").alias("first_event"),
            F.count("*").alias("event_count"),
        )
        .withColumns(
            {
                "current_name": F.col("latest.repo_name"),
                "last_type": F.col("latest.type"),
                "last_event": F.col("latest.created_time"),
            }
        )
    )
    return start_update_stream(
        "repository_state",
        state_df,
        lambda batch_df, _: table.upsert(batch_df),
        job_checkpoint,
        trigger,
    )


def start_hourly_leaders(
    log: MessageLog,
    table: ParquetTable,
    checkpoint: str,
    k: int = TOP_REPOSITORIES,
    watermark: str = DEFAULT_WINDOWS.watermark,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Maintain an ``HOURLY_LEADERS_LAYOUT`` table of the top ``k`` repositories per hour by event count.

    Counts only increase, so an hour's new top ``k`` can be computed from its stored top ``k`` and the updated counts.
    The table is keyed by hour and position, so an upsert overwrites the repository that previously held each rank.
    """
    job_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=table.address, leaders=k
    )
    table.ensure()
    hourly_spec = WindowSpec("1 hour", "1 hour", watermark)
    counts = flatten_window(
        with_watermark(
            decode_valid_events(log.stream(job_checkpoint, start)), hourly_spec
        )
        .groupBy(
            hourly_spec.column("created_time"),
            F.col("repo_name").alias("repository_name"),
        )
        .agg(F.count("*").alias("event_count"))
    ).select(
        F.col("window_start").alias("hour_start"), "repository_name", "event_count"
    )

    def get_top_k(candidates: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates, ["hour_start"], [F.desc("event_count"), "repository_name"], k
        )

    def upsert_rankings(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(get_top_k(batch_df)) as batch_top_k:
            min_date = batch_top_k.agg(F.to_date(F.min("hour_start"))).first()[0]
            if min_date is None:
                return
            candidates = (
                batch_top_k.unionByName(
                    table.read(since=min_date).join(
                        batch_top_k, "hour_start", "left_semi"
                    )
                )
                .groupBy("hour_start", "repository_name")
                .agg(F.max("event_count").alias("event_count"))
            )
            table.upsert(get_top_k(candidates))

    return start_update_stream(
        "hourly_leaders", counts, upsert_rankings, job_checkpoint, trigger
    )


def start_window_audience(
    log: MessageLog,
    table: ParquetTable,
    checkpoint: str,
    spec: WindowSpec = DEFAULT_WINDOWS,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Maintain a ``WINDOW_AUDIENCE_LAYOUT`` table of event, distinct actor and distinct repository counts per window.

    Distinct counts are HyperLogLog estimates, so each window's state size is bounded regardless of event volume.
    """
    job_checkpoint = Checkpoint(
        log.spark, checkpoint, log=log.address, output=table.address, windows=spec.shape
    )
    table.ensure()
    audience_df = flatten_window(
        with_watermark(
            decode_valid_events(log.stream(job_checkpoint, start), "actor_login"), spec
        )
        .groupBy(spec.column("created_time"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("actor_login")).alias("actors"),
            F.hll_sketch_estimate(distinct_sketch("repo_name")).alias("repositories"),
        )
    )
    return start_update_stream(
        "window_audience",
        audience_df,
        lambda batch_df, _: table.upsert(batch_df),
        job_checkpoint,
        trigger,
    )
