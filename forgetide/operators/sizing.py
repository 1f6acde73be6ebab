"""Metrics on historical data for sizing the state of the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.config import DEFAULT_WINDOWS, MINUTE, WindowSpec, duration_seconds
from forgetide.functions.time import (
    add_seconds,
    epoch_seconds,
    floor_time,
    parse_event_time,
    seconds_between,
)
from forgetide.operators.events import drop_missing_ids
from forgetide.operators.messages import decode_valid_events
from forgetide.operators.ordering import (
    preceding_max,
    preceding_sum,
    with_preceding_aggregates,
)
from forgetide.operators.skew import HotKeys, salted_join
from forgetide.session import materialize

CANDIDATE_DELAYS_MINUTES = (1, 5, 10, 30, 60)
DEDUP_CACHE_SIZE = 1_000


def simulate_watermark_drops(
    archive: DataFrame,
    delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES,
    spec: WindowSpec = DEFAULT_WINDOWS,
) -> DataFrame:
    """Count the rows each watermark delay would drop from some or all of their windows, replayed in arrival order."""
    event_times = archive.select(
        "arrival_id", epoch_seconds(parse_event_time("created_at")).alias("second")
    )
    events = with_preceding_aggregates(
        event_times, ["arrival_id"], newest=preceding_max(F.col("second"))
    ).dropna(subset=["second"])

    def build_drop_metrics(delay_minutes: int) -> Column:
        num_expired, num_windows = _count_expired_windows(
            F.col("second"), F.col("newest") - delay_minutes * MINUTE, spec
        )
        return F.struct(
            F.lit(delay_minutes).alias("delay_minutes"),
            F.count("*").alias("events"),
            F.count_if((num_expired > 0) & (num_expired < num_windows)).alias(
                "partly_late"
            ),
            F.count_if(num_expired == num_windows).alias("fully_late"),
            F.zeroifnull(F.sum(num_expired)).alias("lost_windows"),
        )

    return events.agg(
        F.array(*map(build_drop_metrics, delays_minutes)).alias("losses")
    ).select(F.inline("losses"))


def find_late_messages(
    messages: DataFrame,
    trigger_interval: str = "1 minute",
    spec: WindowSpec = DEFAULT_WINDOWS,
) -> DataFrame:
    """Find late messages that the counting job drops from some or all windows at the given ``trigger_interval``.

    Each row has the ``watermark`` set by earlier micro-batches and its number of expired windows (``lost_windows``).
    """
    batch = floor_time("appended_at", duration_seconds(trigger_interval)).alias("batch")
    events = materialize(
        decode_valid_events(messages).select(
            batch, "topic_partition", "message_offset", "created_time"
        )
    )
    batches = materialize(
        events.groupBy("batch").agg(F.max("created_time").alias("newest"))
    )
    batch_watermark = add_seconds("newest", -duration_seconds(spec.watermark))
    watermarks = with_preceding_aggregates(
        batches, ["batch"], watermark=preceding_max(batch_watermark)
    ).drop("newest")
    num_expired, _ = _count_expired_windows(
        epoch_seconds("created_time"), epoch_seconds("watermark"), spec
    )
    return (
        salted_join(events, watermarks, "batch")
        .drop("batch")
        .withColumn("lost_windows", num_expired)
        .filter(num_expired > 0)
    )


def compute_duplicate_distances(
    archive: DataFrame, remembered_ids: int = DEDUP_CACHE_SIZE
) -> DataFrame:
    """Compute each duplicate's distance from its id's first arrival, in seconds and in intervening new ids.

    A duplicate is ``beyond_horizon`` if a deduplication cache of the last ``remembered_ids`` new ids would miss it.
    """
    events = drop_missing_ids(archive).select("id", "arrival_id", "received_at")
    duplicate_ids = (
        events.groupBy("id")
        .agg(
            F.min("arrival_id").alias("first_arrival"),
            F.min_by("received_at", "arrival_id").alias("first_received"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    hot_ids = HotKeys.of(events, "id")
    # Ids that occur only once just contribute to the running count of new ids, so their values are nulled out.
    arrivals = materialize(
        hot_ids.join(events, duplicate_ids, "left").select(
            "arrival_id",
            F.when(F.col("copies").isNotNull(), F.col("id")).alias("id"),
            F.when(
                F.col("arrival_id") > F.col("first_arrival"),
                seconds_between("first_received", "received_at"),
            ).alias("wait_seconds"),
        )
    )
    is_first = F.col("wait_seconds").isNull()
    occurrences = materialize(
        with_preceding_aggregates(
            arrivals, ["arrival_id"], ids_before=preceding_sum(is_first.cast("long"))
        ).dropna(subset=["id"])
    )
    first_occurrences = occurrences.filter(is_first).select(
        "id", (F.col("ids_before") + 1).alias("ids_up_to_first")
    )
    ids_between = F.col("ids_before") - F.col("ids_up_to_first")
    return hot_ids.join(occurrences.filter(~is_first), first_occurrences).select(
        "arrival_id",
        "id",
        "wait_seconds",
        ids_between.alias("ids_between"),
        (ids_between >= remembered_ids).alias("beyond_horizon"),
    )


def _count_expired_windows(
    event_time: Column, watermark: Column, spec: WindowSpec
) -> tuple[Column, Column]:
    """Count an event's windows that end at or before the watermark, and its total windows. Times are epoch seconds."""

    def last_closed_index(time: Column) -> Column:
        return F.floor((time - spec.duration_seconds) / spec.slide_seconds)

    num_windows = F.floor(event_time / spec.slide_seconds) - last_closed_index(
        event_time
    )
    return (
        F.least(
            F.greatest(
                last_closed_index(watermark) - last_closed_index(event_time), F.lit(0)
            ),
            num_windows,
        ),
        num_windows,
    )
