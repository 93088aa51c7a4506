"""Timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000


def window_start(instant: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    if seconds <= 0:
        raise ValueError(f"a window must last at least one second, not {seconds}")
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def window_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the tumbling window that contains the timestamp, from 0 at the epoch."""
    return floor(unix_seconds(instant) / seconds)


def add_seconds(instant: Column | str, seconds: int) -> Column:
    """Add the given number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)


def utc_stamp(instant: Column | str) -> Column:
    """Format a timestamp as `yyyyMMddHHmmss` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("SECOND", unix_seconds(instant), epoch)
    return translate(utc_ntz.cast("string"), "-: ", "")
