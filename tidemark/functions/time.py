"""Time expressions: epoch conversion, pattern parsing, window bounds, local days.

Window arithmetic is done on integer epoch units so bounds are exact; columns are
turned into timestamps only at the edges.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ts(c: str | Column) -> Column:
    """Epoch seconds (long) to a UTC timestamp."""
    return F.timestamp_seconds(col_of(c))


def millis_to_ts(c: str | Column) -> Column:
    """Epoch milliseconds (long) to a UTC timestamp."""
    return F.timestamp_millis(col_of(c))


def ts_to_micros(c: str | Column) -> Column:
    return F.unix_micros(col_of(c))


def micros_to_ts(c: str | Column) -> Column:
    return F.timestamp_micros(col_of(c))


def floor_to(c: str | Column, step: int) -> Column:
    """Largest multiple of ``step`` not above the value (works for negatives)."""
    c = col_of(c)
    return c - F.pmod(c, F.lit(step))


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC of a fixed offset such as ``+08:00``."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def local_date(epoch_seconds: str | Column, offset: str = "+08:00") -> Column:
    """Calendar date of an epoch-seconds value in a fixed-offset zone such as ``+08:00``.

    Pure arithmetic on the epoch value, so the session time zone plays no part.
    """
    shifted = col_of(epoch_seconds) + offset_seconds(offset)
    return F.date_from_unix_date(F.floor(shifted / 86400).cast("int"))


def utc_date(epoch_seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return local_date(epoch_seconds, "+00:00")


def hour_start(epoch_seconds: str | Column) -> Column:
    """Start of the UTC hour holding an epoch-seconds value, as a timestamp."""
    return seconds_to_ts(floor_to(col_of(epoch_seconds), 3600))


def parse_time(c: str | Column, pattern: str) -> Column:
    """Parse text with a datetime pattern; null when it does not match (never fails the job)."""
    return F.try_to_timestamp(col_of(c), F.lit(pattern))


def format_time(c: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(col_of(c), pattern)
