"""Streaming detection of watch-to-fork conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, WindowSpec, duration_seconds
from forgetide.functions.codec import may_contain_any
from forgetide.functions.text import has_text
from forgetide.functions.time import epoch_seconds, from_epoch_seconds
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.windows import flatten_window, with_watermark
from forgetide.schemas import FORK, LONG, STRING, TIMESTAMP_NTZ, WATCH, make_schema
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

CONVERSIONS = TableLayout(
    make_schema(
        actor_login=STRING,
        repository_name=STRING,
        watched_at=TIMESTAMP_NTZ,
        forked_at=TIMESTAMP_NTZ,
        seconds_between=LONG,
    ),
    key=("actor_login", "repository_name", "watched_at", "forked_at"),
    partition="watch_date",
    partition_by="to_date(watched_at)",
    sort_by=("repository_name", "watched_at"),
)

PAIRS_PER_SHARE = 100_000


def start_watch_to_fork(
    log: MessageLog,
    matches: ParquetTable,
    checkpoint: str,
    within: str = "1 hour",
    watermark: str = DEFAULT_WINDOWS.watermark,
    trigger: Trigger = DEFAULT_MICRO_BATCH,
    start: str = "earliest",
) -> Job:
    """Maintain a ``CONVERSIONS`` table of watch-to-fork matches.

    Each watch is paired with the same actor's forks of that repository up to ``within`` later. The events may
    arrive in either order, and duplicate messages have no effect.

    A stream-stream join would shuffle every duplicate of a message to the same task. Instead, watch and fork times
    are aggregated into sets of epoch seconds per actor, repository and window of twice ``within``. Partial
    aggregation removes duplicates before the shuffle, and each set is bounded to one entry per second of its window.
    """
    seconds = duration_seconds(within)
    spec = WindowSpec(f"{2 * seconds} seconds", within, watermark)
    job_checkpoint = Checkpoint(
        log.spark,
        checkpoint,
        log=log.address,
        output=matches.address,
        windows=spec.shape,
    )
    matches.ensure()

    events = (
        decode_valid_events(
            log.stream(job_checkpoint, start).filter(
                may_contain_any("value", WATCH, FORK)
            ),
            "actor_login",
        )
        .filter(F.col("type").isin(WATCH, FORK) & has_text("actor_login"))
        .withColumn("second", epoch_seconds("created_time"))
    )
    event_times = flatten_window(
        with_watermark(events, spec)
        .groupBy(
            spec.column("created_time"),
            "actor_login",
            F.col("repo_name").alias("repository_name"),
        )
        .agg(
            F.collect_set(F.when(F.col("type") == WATCH, F.col("second"))).alias(
                "watches"
            ),
            F.collect_set(F.when(F.col("type") == FORK, F.col("second"))).alias(
                "forks"
            ),
        )
        .filter((F.size("watches") > 0) & (F.size("forks") > 0))
    )

    def append_matches(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            min_date = batch_df.agg(
                F.to_date(F.min("window_start")).cast("string")
            ).first()[0]
            if min_date is not None:
                matches.insert_missing(
                    _match_watches_to_forks(batch_df, seconds), since=min_date
                )

    return start_update_stream(
        "watch_to_fork", event_times, append_matches, job_checkpoint, trigger
    )


def _match_watches_to_forks(event_times: DataFrame, seconds: int) -> DataFrame:
    """Pair each watch with the forks that occur up to ``seconds`` later.

    A watch is matched only in the window whose first half contains it, as that window covers all its matching forks.
    """
    watch_time = F.col("watch")
    fork_time = F.col("fork")
    first_half_watches = F.filter(
        "watches", lambda ts: ts < epoch_seconds("window_start") + seconds
    )
    return (
        _salt_hot_windows(
            event_times.withColumn("watches", first_half_watches).filter(
                F.size("watches") > 0
            )
        )
        .withColumn("watch", F.explode("watches"))
        .withColumn(
            "fork",
            F.explode(
                F.filter(
                    "forks", lambda ts: ts.between(watch_time, watch_time + seconds)
                )
            ),
        )
        .select(
            "actor_login",
            "repository_name",
            from_epoch_seconds(watch_time).alias("watched_at"),
            from_epoch_seconds(fork_time).alias("forked_at"),
            (fork_time - watch_time).alias("seconds_between"),
        )
    )


def _salt_hot_windows(event_times: DataFrame) -> DataFrame:
    """Reduce skew by spreading watches across tasks in chunks of about ``PAIRS_PER_SHARE`` candidate pairs."""
    chunk_size = F.ceil(PAIRS_PER_SHARE / F.size("forks")).cast("int")
    chunks = event_times.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("watches"), chunk_size))
    )
    chunks = chunks.withColumn(
        "watches", F.slice(F.sort_array("watches"), F.col("first"), chunk_size)
    )
    # Chunks are small until exploded into pairs, so set the partition count to stop AQE coalescing them into one task.
    num_partitions = int(
        event_times.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return chunks.repartition(
        num_partitions, "actor_login", "repository_name", "window_start", "first"
    )
