"""UTC timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format``, ``timestampdiff`` and casts convert ``TIMESTAMP_NTZ`` values through the session
time zone, which shifts those that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are UTC with second precision, formatted as YYYY-MM-DDTHH:MM:SSZ. Year 0 is invalid.
_EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"

# The initial watermark is the Unix epoch and drops older events, so streams shift timestamps forward by 2,000 years.
STREAM_SHIFT_SECONDS = 730_485 * 24 * 60 * 60


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def parse_event_time(text: Column | str) -> Column:
    """Parse an event timestamp; return null for fractional seconds, offsets, invalid dates or any other format."""
    return F.when(
        _to_column(text).rlike(_EVENT_TIME_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def time_literal(dt: datetime | None) -> Column:
    """Convert a Python datetime to a literal that supports predicate pushdown. Naive datetimes are treated as UTC."""
    if dt is not None and dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(None if dt is None else dt.isoformat()).cast("timestamp_ntz")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (_to_column(timestamp) - _epoch()).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    return F.timestamp_add("SECOND", seconds, _epoch())


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), timestamp)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast("double")


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key that orders timestamps from newest to oldest."""
    return _epoch() - _to_column(timestamp)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / period_seconds)


def floor_time(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its period."""
    return from_epoch_seconds(period_index(timestamp, period_seconds) * period_seconds)


def to_stream_time(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to a shifted, timezone-aware timestamp with second precision for watermarking."""
    return F.timestamp_seconds(epoch_seconds(timestamp) + STREAM_SHIFT_SECONDS)


def from_stream_time(instant: Column | str) -> Column:
    return from_epoch_seconds(F.unix_seconds(instant) - STREAM_SHIFT_SECONDS)


def from_instant(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def utc_now() -> Column:
    return from_instant(F.current_timestamp())


def format_clock_time(timestamp: Column | str) -> Column:
    """Format a timestamp as 24-hour ``HH:MM:SS``, or ``N/A`` if it is null."""
    formatted = F.format_string(
        "%02d:%02d:%02d", F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )
    return F.when(_to_column(timestamp).isNull(), "N/A").otherwise(formatted)
