"""Message log between ingestion and aggregation, backed by Kafka or, without a broker, by a directory."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgetide.functions.time import from_instant, utc_now
from forgetide.schemas import MESSAGE_SCHEMA
from forgetide.sources.checkpoint import Checkpoint, resolve_batch_number
from forgetide.sources.files import StoragePath, StagingDir, stream_parquet

START_POSITIONS = ("earliest", "latest")
PARTITIONS_PER_SEGMENT = 1_000_000

# Require acks from all in-sync replicas, and retry failed sends up to 5 times with a 500 ms backoff.
_KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "500",
}


class MessageLog(Protocol):
    """Interface for publishing and consuming keyed messages. Reads conform to ``schemas.MESSAGE_SCHEMA``."""

    spark: SparkSession
    address: str

    def ensure(self) -> None:
        """Ensure that the log can be read as a stream before anything is published."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Append the ``key`` and ``value`` columns of ``messages``, which must already be sorted in publish order.

        ``batch_name`` is an idempotency key: it must be stable across retries and unique across batches and publishers.
        """

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, checkpoint: Checkpoint, start: str = "earliest") -> DataFrame:
        """Read the log as a stream without failing on data loss. ``start`` only applies to a new checkpoint."""


class FileLog:
    """Parquet-backed message log that supports one publisher at a time.

    Each task writing a segment creates a new partition with offsets starting at 0, so the log is ordered by
    partition and offset. A segment is committed with a single rename and named after its batch, so replaying
    a batch does not publish duplicates and multiple publishers can write sequentially.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stream_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = StoragePath(spark, path)
        self._stream_options = {"ignoreMissingFiles": "true", **(stream_options or {})}
        self.address = self._folder.uri

    def ensure(self) -> None:
        if not self._folder.exists():
            self._folder.make_folder()

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        segment_number, target = self._segment(batch_name)
        if target.exists():
            return
        task_id = F.spark_partition_id().cast("long")
        partition_id = F.when(task_id < PARTITIONS_PER_SEGMENT, task_id).otherwise(
            F.raise_error("too many tasks for one segment")
        )
        staging_dir = StagingDir(self._folder / "_staging")
        try:
            messages.select(
                (partition_id + segment_number * PARTITIONS_PER_SEGMENT).alias(
                    "topic_partition"
                ),
                # The lower 33 bits of this ID are the row index within the Spark partition.
                (F.monotonically_increasing_id() % 2**33).alias("message_offset"),
                utc_now().alias("appended_at"),
                "key",
                "value",
            ).write.parquet(staging_dir.path)
            staging_dir.move_to(target)
        finally:
            staging_dir.discard()

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self._folder.path)
        )

    def read_segment(self, batch_name: str) -> DataFrame:
        """Read one published batch, adding each message's 1-based ``position`` within it."""
        messages = self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self._segment(batch_name)[1].path
        )
        # The global window and the broadcast handle one row per partition, so at most PARTITIONS_PER_SEGMENT rows.
        prior_count = F.sum("count").over(Window.orderBy("topic_partition")) - F.col(
            "count"
        )
        start_positions = (
            messages.groupBy("topic_partition")
            .count()
            .select("topic_partition", (prior_count + 1).alias("position"))
        )
        joined_df = messages.join(F.broadcast(start_positions), "topic_partition")
        return joined_df.withColumn(
            "position", F.col("position") + F.col("message_offset")
        )

    def stream(self, checkpoint: Checkpoint, start: str = "earliest") -> DataFrame:
        _validate_start_position(start)
        messages = stream_parquet(
            self.spark, self._folder.path, MESSAGE_SCHEMA, **self._stream_options
        )
        skip_until = checkpoint.remember(
            "skip_until", lambda: self._last_append() if start == "latest" else None
        )
        if skip_until is None:
            return messages
        return messages.filter(
            F.col("appended_at") > F.lit(skip_until).cast("timestamp_ntz")
        )

    def _segment(self, batch_name: str) -> tuple[int, StoragePath]:
        entries = [
            name.removeprefix("segment-") for name in self._folder.children("segment-*")
        ]
        segment_number, entry = resolve_batch_number(batch_name, entries)
        return segment_number, self._folder / f"segment-{entry}"

    def _last_append(self) -> str | None:
        return self.read().agg(F.max("appended_at").cast("string")).first()[0]


class KafkaTopic:
    """Kafka-backed message log. Requires the ``spark-sql-kafka-0-10`` package.

    Messages are keyed by event ID, so a high-volume repository does not cause partition skew. Spark's Kafka sink
    provides at-least-once delivery: a batch replayed after a crash may be published again.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._topic = topic
        self._options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.address = f"kafka:{topic}"

    def write_options(self) -> dict[str, str]:
        return {"topic": self._topic, **_KAFKA_PRODUCER_OPTIONS, **self._options}

    def read_options(self, start: str = "earliest") -> dict[str, str]:
        _validate_start_position(start)
        return {
            "subscribe": self._topic,
            "startingOffsets": start,
            "failOnDataLoss": "false",
            **self._options,
        }

    def ensure(self) -> None:
        """No-op: topics are created by the broker or its administrator."""

    def next_segment(self) -> int:
        return 0

    def publish(self, messages: DataFrame, segment: int) -> None:
        messages.select("key", "value").write.format("kafka").options(
            **self.write_options()
        ).save()

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, checkpoint: Checkpoint, start: str = "earliest") -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("offset").alias("message_offset"),
        from_instant("timestamp").alias("appended_at"),
        "key",
        "value",
    )


def open_log(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> MessageLog:
    """Open the log at ``kafka://host:port[,host:port]/topic`` or a directory. ``options`` go to the Spark source."""
    if not address.startswith("kafka://"):
        return FileLog(spark, address, options)
    servers, _, topic = address.removeprefix("kafka://").partition("/")
    if not servers or not topic:
        raise ValueError(f"{address!r} does not have the form kafka://host:port/topic")
    return KafkaTopic(spark, servers, topic, options)


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(
            f"a stream starts at the {' or the '.join(START_POSITIONS)} message, not at {start!r}"
        )
