"""Readers for a stored feed dataset, with one Parquet file or directory (``<name>.parquet``) per pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgetide import schemas
from forgetide.sources.files import stream_parquet

TABLE_SCHEMAS = {
    "api_polls": schemas.POLL_SCHEMA,
    "raw_events": schemas.RAW_EVENT_SCHEMA,
    "event_messages": schemas.MESSAGE_SCHEMA,
    "flat_events": schemas.ARCHIVED_EVENT_SCHEMA,
    "repository_activity": schemas.ACTIVITY_SCHEMA,
    "activity_updates": schemas.ACTIVITY_UPDATE_SCHEMA,
    "dashboard_filters": schemas.DASHBOARD_FILTER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
