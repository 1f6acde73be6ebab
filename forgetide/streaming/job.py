"""Utilities for starting and awaiting streaming queries and reporting their batch metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from forgetide.config import duration_seconds
from forgetide.session import is_local_mode, session_settings
from forgetide.sources.checkpoint import Checkpoint

logger = logging.getLogger(__name__)

Trigger = Mapping[str, Any]

# Process all available input, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}
# Start each micro-batch as soon as the previous one finishes, until the job is stopped.
DEFAULT_MICRO_BATCH: Trigger = {"processingTime": "0 seconds"}

_ROWS_OUT = "rows_out"
_POLL_SECONDS = 1

# Applied unless overridden in the session. RocksDB stores state on disk, so it can exceed the heap size.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the number of state rows would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Commit only the keys changed by each batch. State snapshots are uploaded in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Update-mode queries emit nothing without input, so no-data batches are disabled. With a single stateful
# operator, Spark filters late rows using the current watermark instead of the previous batch's, which makes
# the counts independent of restarts or idle periods between batches.
_UPDATE_MODE_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}


def processing_time_trigger(interval: str) -> Trigger:
    return {"processingTime": f"{duration_seconds(interval)} seconds"}


@dataclass(frozen=True)
class BatchReport:
    """Metrics for a single micro-batch.

    ``late_rows`` counts the keys that received messages after their window closed, not the messages themselves.
    ``evicted_rows`` counts the keys evicted from state because the watermark passed them.
    """

    query: str
    batch_id: int
    rows_read: int
    rows_written: int
    late_rows: int
    evicted_rows: int
    observed: Mapping[str, Mapping[str, int]]

    @classmethod
    def of(cls, query_name: str, progress: StreamingQueryProgress) -> BatchReport:
        observed_metrics = {
            name: row.asDict() for name, row in progress.observedMetrics.items()
        }
        return cls(
            query_name,
            progress.batchId,
            rows_read=progress.numInputRows,
            rows_written=observed_metrics.pop(_ROWS_OUT, {}).get("rows", 0),
            late_rows=sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
            evicted_rows=sum(
                operator.numRowsRemoved for operator in progress.stateOperators
            ),
            observed=observed_metrics,
        )


class Job:
    """A group of named streaming queries that run and stop together. Exiting a ``with`` block stops them."""

    def __init__(self, queries: Mapping[str, StreamingQuery] | None = None) -> None:
        self.queries = dict(queries or {})
        self._last_logged: dict[str, int] = {}

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.stop()

    def along_with(self, start_job: Callable[[], Job]) -> Job:
        """Start additional queries as part of this job. If they fail to start, stop the running ones."""
        try:
            self.queries.update(start_job().queries)
        except BaseException:
            self.stop()
            raise
        return self

    def wait(self) -> Job:
        """Block until all queries terminate, logging each batch. If one fails, stop the others and raise."""
        with self:
            while not all(
                [
                    query.awaitTermination(_POLL_SECONDS)
                    for query in self.queries.values()
                ]
            ):
                self._log_new_batches()
        return self

    def catch_up(self) -> None:
        """Block until all currently available input has been processed."""
        for query in self.queries.values():
            # Call twice: the first call may be unblocked by a source poll that began before the latest input arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        self._log_new_batches()

    def stop(self) -> None:
        for query in self.queries.values():
            if query.isActive:
                query.stop()
        self._log_new_batches()

    def reports(self, query_name: str) -> list[BatchReport]:
        """Return reports for the recently executed batches of the given query."""
        executed_batches = [
            progress
            for progress in self.queries[query_name].recentProgress
            if "addBatch" in progress.durationMs
        ]
        return [BatchReport.of(query_name, progress) for progress in executed_batches]

    def _log_new_batches(self) -> None:
        if not logger.isEnabledFor(logging.INFO):
            return
        for name, query in self.queries.items():
            last_logged_id = self._last_logged.get(name, -1)
            last_progress = query.lastProgress
            if last_progress is None or last_progress.batchId <= last_logged_id:
                continue
            for report in self.reports(name):
                if report.batch_id > last_logged_id:
                    logger.info("%s", report)
                    self._last_logged[name] = report.batch_id


def with_row_count(df: DataFrame, name: str = _ROWS_OUT) -> DataFrame:
    """Record the row count as the ``rows`` metric of the observation ``name``, without an extra scan."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


def start_update_stream(
    name: str,
    df: DataFrame,
    write_fn: Callable[[DataFrame, int], None],
    checkpoint: Checkpoint,
    trigger: Trigger,
) -> Job:
    """Start an update-mode query that passes each batch's updated rows to ``write_fn``, which must be idempotent.

    An error in ``write_fn`` fails the batch, which is replayed on restart.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming disables AQE. Re-enable it so the sink's batch joins and writes can handle skew.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            write_fn(batch_df, batch_id)

    writer = (
        with_row_count(df).writeStream.outputMode("update").foreachBatch(write_batch)
    )
    return _start_query(
        df.sparkSession, name, writer, checkpoint, trigger, _UPDATE_MODE_CONF
    )


def start_append_stream(
    name: str, df: DataFrame, output_path: str, checkpoint: Checkpoint, trigger: Trigger
) -> Job:
    """Start a query that appends rows to a Parquet directory. Spark's file sink commits each batch exactly once."""
    writer = (
        with_row_count(df)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_path)
    )
    return _start_query(df.sparkSession, name, writer, checkpoint, trigger, {})


def _start_query(
    spark: SparkSession,
    name: str,
    writer: DataStreamWriter,
    checkpoint: Checkpoint,
    trigger: Trigger,
    required_conf: Mapping[str, str],
) -> Job:
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    # A query copies the session configuration when it starts.
    with session_settings(spark, {**unset_defaults, **required_conf}):
        return Job(
            {
                name: writer.option("checkpointLocation", checkpoint.of_query(name))
                .trigger(**trigger)
                .start()
            }
        )
