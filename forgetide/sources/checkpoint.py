"""Checkpoint directory management for streaming jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

from forgetide.sources.files import StoragePath

# Increment whenever the semantics of stored state change, so that jobs do not resume from incompatible state.
_STATE_VERSION = 2


class Checkpoint:
    """Stores Spark's offsets and state for each of a job's queries, plus metadata recorded on the first run.

    Resuming with ``settings`` that differ from the first run raises an error: the state would be incompatible with
    different windows, and a different target table would be missing all previously written data.
    """

    def __init__(
        self, spark: SparkSession, path: str, **settings: str | int | None
    ) -> None:
        self._folder = StoragePath(spark, path)
        settings["state_version"] = _STATE_VERSION
        stored_settings = self.remember("settings", lambda: settings)
        if stored_settings != settings:
            raise ValueError(
                f"the checkpoint {path} belongs to a job with {stored_settings}, not {settings}"
            )

    def of_query(self, query_name: str) -> str:
        return f"{self._folder.path}/{query_name}"

    def batch_name(self, batch_id: int) -> str:
        """Return a batch name that is stable across replays and unique across jobs."""
        return f"{self._job}-{batch_id}"

    @cached_property
    def _job(self) -> str:
        return self.remember("job", lambda: uuid.uuid4().hex)

    def remember(self, key: str, default_factory: Callable[[], Any]) -> Any:
        """Return the value stored under ``key``. On first use, compute it with ``default_factory`` and persist it."""
        metadata_file = self._folder / f"{key}.json"
        if metadata_file.exists():
            return json.loads(metadata_file.read_text())
        value = default_factory()
        metadata_file.create_text(json.dumps(value))
        return value


def resolve_batch_number(batch_name: str, entries: Collection[str]) -> tuple[int, str]:
    """Return a batch's number and entry name in a sequence shared across jobs. A new batch gets the next number."""
    batch_numbers = {
        name: int(number)
        for number, _, name in (entry.partition("-") for entry in sorted(entries))
    }
    number = batch_numbers.get(batch_name, max(batch_numbers.values(), default=-1) + 1)
    return number, f"{number:010d}-{batch_name}"
