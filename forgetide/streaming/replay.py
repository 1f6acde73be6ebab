"""Replay historical data through a streaming job to backtest its settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgetide.sources.files import StoragePath
from forgetide.streaming.job import Job


class Replay:
    """Stage rows under the new directory ``base_dir`` and release them to a stream one partition at a time.

    Each partition (an installment) may contain any number of files. It forms a single micro-batch as long as it
    is released while no stream is polling for input.
    """

    def __init__(self, rows: DataFrame, partition_expr: Column, base_dir: str) -> None:
        self._held = StoragePath(rows.sparkSession, f"{base_dir}/held")
        self.source = StoragePath(rows.sparkSession, f"{base_dir}/released")
        rows.withColumn("installment", partition_expr).write.partitionBy(
            "installment"
        ).parquet(self._held.path)
        self.source.make_folder()
        self.installments = [
            name.partition("=")[2] for name in self._held.children("installment=*")
        ]

    def release(self, installment: str | None) -> None:
        """Move an installment's files, if it has any, into ``source``."""
        if installment in self.installments:
            (self._held / f"installment={installment}").move_to(
                self.source / installment
            )


def replay_by_day(
    rows: DataFrame,
    arrival_col: str,
    base_dir: str,
    start_job: Callable[[str, Callable], Job],
) -> Job:
    """Replay rows through a job in date order, one micro-batch per ``arrival_col`` date, then stop the job.

    ``start_job`` receives the source directory and a callback that it must invoke after each batch.

    Each date is released as the last step of the previous batch, so the job never reads a partial day, even on an
    object store, where directory moves are not atomic.
    """
    replay = Replay(rows, F.to_date(arrival_col), base_dir)
    days = iter(replay.installments)

    def release_next(_changed_partitions: object = None) -> None:
        replay.release(next(days, None))

    release_next()
    with start_job(replay.source.path, release_next) as job:
        job.catch_up()
    return job
