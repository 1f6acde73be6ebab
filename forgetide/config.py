"""Window settings, validated before any data is read."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgetide.functions.time import STREAM_SHIFT_SECONDS

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNIT_SECONDS = {
    "second": 1,
    "minute": MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": 7 * DAY,
}
_DURATION_TERM_PATTERN = rf"([0-9]+)\s+({'|'.join(_UNIT_SECONDS)})s?"


def duration_seconds(text: str) -> int:
    """Parse a duration such as ``5 minutes`` or ``1 hour 30 minutes`` into seconds."""
    normalized = str(text).strip().lower()
    if not re.fullmatch(
        rf"{_DURATION_TERM_PATTERN}(\s+{_DURATION_TERM_PATTERN})*", normalized
    ):
        raise ValueError(
            f"{text!r} is not a duration; write, for example, '5 minutes' or '1 hour 30 minutes'"
        )
    return sum(
        int(amount) * _UNIT_SECONDS[unit]
        for amount, unit in re.findall(_DURATION_TERM_PATTERN, normalized)
    )


@dataclass(frozen=True)
class WindowSpec:
    """Half-open windows of ``duration`` that start at every multiple of ``slide`` since the epoch.

    In streaming queries, a window stays open until the maximum event time is ``watermark`` past the window's end.
    """

    duration: str = "5 minutes"
    slide: str = "1 minute"
    watermark: str = "10 minutes"

    def __post_init__(self) -> None:
        if self.duration_seconds == 0 or self.slide_seconds == 0:
            raise ValueError("the window and its slide must be longer than zero")
        if self.slide_seconds > self.duration_seconds:
            raise ValueError(
                f"a slide of {self.slide} would skip events between windows of {self.duration}"
            )
        duration_seconds(self.watermark)

    @property
    def duration_seconds(self) -> int:
        return duration_seconds(self.duration)

    @property
    def slide_seconds(self) -> int:
        return duration_seconds(self.slide)

    @property
    def shape(self) -> str:
        """Canonical string for the duration and slide, identical for specs that define the same windows."""
        return f"{self.duration_seconds} s every {self.slide_seconds} s"

    def column(self, stream_time: Column | str) -> Column:
        """Return a ``window`` struct (``start``, ``end``); grouping by it assigns a row to each window it falls in."""
        intervals = (
            self.duration_seconds,
            self.slide_seconds,
            STREAM_SHIFT_SECONDS % self.slide_seconds,
        )
        return F.window(stream_time, *[f"{seconds} seconds" for seconds in intervals])


DEFAULT_WINDOWS = WindowSpec()
