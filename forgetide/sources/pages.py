"""Reader for raw API responses landed in storage by a poller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgetide.functions.codec import decode_utf8
from forgetide.functions.time import from_instant
from forgetide.operators.pages import HTTP_OK
from forgetide.schemas import POLL_SCHEMA

PAGE_FORMATS = ("parquet", "json")


def read_polls(
    spark: SparkSession,
    path: str,
    page_format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read API polls as a batch or streaming DataFrame.

    ``parquet`` reads a table of full responses. ``json`` reads a directory with one page per file: each file becomes
    a successful poll timestamped with the file's modification time, with a ``poll_id`` hashed from its path.
    """
    if page_format not in PAGE_FORMATS:
        raise ValueError(
            f"pages come as {' or '.join(PAGE_FORMATS)}, not as {page_format!r}"
        )
    reader = (spark.readStream if streaming else spark.read).option(
        "recursiveFileLookup", "true"
    )
    if page_format == "parquet":
        return reader.schema(POLL_SCHEMA).parquet(path)
    return reader.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("poll_id"),
        F.lit(0).cast("long").alias("poller_id"),
        from_instant("_metadata.file_modification_time").alias("polled_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.lit(None).cast("int").alias("rate_remaining"),
        F.lit(None).cast("long").alias("rate_reset"),
        decode_utf8("value").alias("body"),
    )
