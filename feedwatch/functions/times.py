"""Differences between wall-clock (TIMESTAMP_NTZ) times that ignore the session time zone.

Spark resolves TIMESTAMP_NTZ arithmetic through the session time zone, so a
span that crosses a daylight-saving change there gains or loses an hour.
Poll times are wall clock; reading them as UTC keeps every span exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, read as UTC."""
    return F.unix_micros(F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
        F.date_part(F.lit("SECOND"), ts), F.lit("UTC")))


def minutes_between(start: Column, end: Column) -> Column:
    """Fractional minutes from start to end (negative when end is earlier)."""
    return (wall_clock_micros(end) - wall_clock_micros(start)).cast("double") / F.lit(60_000_000.0)


def utc_wall_clock(ts: Column) -> Column:
    """An instant (TIMESTAMP) as wall-clock time in UTC, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
