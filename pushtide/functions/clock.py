"""Timestamp arithmetic in UTC, independent of the session and system time zones.

A *tick* is one 60-second batch, identified by the minute at which it starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    unix_seconds,
)

SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
TICK_SECONDS = MINUTE
MICROS_PER_SECOND = 1_000_000


def floor_time(time: Column | str, interval_seconds: int) -> Column:
    """Truncate `time` to the start of its UTC interval of the given length."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(interval_seconds * MICROS_PER_SECOND))
    )


def tick_of(time: Column | str) -> Column:
    """Return the start of the tick that contains `time`."""
    return floor_time(time, TICK_SECONDS)


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to `time`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def format_utc(time: Column | str, pattern: str) -> Column:
    """Format `time` as a UTC string. `date_format` would use the session time zone."""
    return to_csv(struct(time), {"timeZone": "UTC", "timestampFormat": pattern})


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))
