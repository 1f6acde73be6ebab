"""A seasonal forecast of hourly event counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgetide.config import HOUR
from forgetide.functions.time import add_seconds
from forgetide.schemas import (
    DOUBLE,
    LONG,
    MAIN_TYPES,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from forgetide.session import create_empty_df, materialize

FORECAST_SCHEMA = make_schema(
    hour_start=TIMESTAMP_NTZ, event_type=STRING, actual=LONG, predicted=DOUBLE
)

# Each type's daily seasonality is smoothed towards a prior pooled across types, weighted as this many events.
_SEASONALITY_PRIOR_EVENTS = 5_000
_SATURDAY = 5


def forecast_hourly_events(
    events: DataFrame, day: date | None = None, types: Sequence[str] = MAIN_TYPES
) -> DataFrame:
    """Return ``predicted`` and ``actual`` event counts per type and hour of ``day``, training only on earlier days.

    ``day`` defaults to the latest event's date, which makes the result a backtest. A prediction is the product of
    the type's daily mean, a weekday or weekend factor, and the hour's share of daily events.
    """
    hourly = materialize(
        events.groupBy(
            F.to_date("created_time").alias("date"),
            F.hour("created_time").alias("hour"),
            F.when(F.col("type").isin(*types), F.col("type")).alias("event_type"),
        ).count()
    )
    first_day, last_day = hourly.agg(F.min("date"), F.max("date")).first()
    if first_day is None:
        return create_empty_df(events.sparkSession, FORECAST_SCHEMA)
    day = day or last_day
    training_days = [
        first_day + timedelta(n)
        for n in range(min((day - first_day).days, (last_day - first_day).days + 1))
    ]
    is_weekend = day.weekday() >= _SATURDAY
    num_similar_days = sum(
        (training_day.weekday() >= _SATURDAY) == is_weekend
        for training_day in training_days
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    is_training = F.col("date") < F.lit(day)
    counts = hourly.groupBy("event_type", "hour").agg(
        count_where(is_training).alias("seen"),
        count_where(
            is_training & ((F.weekday("date") >= _SATURDAY) == is_weekend)
        ).alias("seen_alike"),
        count_where(F.col("date") == F.lit(day)).alias("actual"),
    )
    # From here on there are 24 rows per type.
    grid = (
        events.sparkSession.range(0, 24, numPartitions=1)
        .select(
            F.col("id").cast("int").alias("hour"),
            F.explode(F.lit(list(types))).alias("event_type"),
        )
        .join(counts, ["event_type", "hour"], "left")
        .fillna(0)
    )
    type_total = F.sum("seen").over(Window.partitionBy("event_type"))
    grid = grid.withColumns(
        {
            "pooled": F.sum("seen").over(Window.partitionBy("hour")),
            "pooled_alike": F.sum("seen_alike").over(Window.partitionBy("hour")),
        }
    )
    pooled_total, similar_days_total = (
        F.sum(name).over(Window.partitionBy("event_type"))
        for name in ("pooled", "pooled_alike")
    )
    pooled_share = F.try_divide("pooled", pooled_total)
    hour_share = (F.col("seen") + _SEASONALITY_PRIOR_EVENTS * pooled_share) / (
        type_total + _SEASONALITY_PRIOR_EVENTS
    )
    day_share = (
        F.try_divide(similar_days_total, pooled_total) / num_similar_days
        if num_similar_days
        else F.lit(1 / max(len(training_days), 1))
    )
    return grid.select(
        add_seconds(F.lit(day).cast("timestamp_ntz"), F.col("hour") * HOUR).alias(
            "hour_start"
        ),
        "event_type",
        "actual",
        F.zeroifnull(type_total * day_share * hour_share).alias("predicted"),
    )
