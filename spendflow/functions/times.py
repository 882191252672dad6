"""Times read and written in UTC whatever the session time zone.

Spark formats, parses and truncates timestamps in the session time zone.
Every time this library writes or reads as text is UTC, so these helpers
shift by the session zone explicitly: formatting renders the UTC wall
clock, parsing reads text as UTC, and dates and hours are UTC ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_utc_wall_clock(ts: Column) -> Column:
    """The instant whose session-zone wall clock equals ``ts``'s UTC wall clock."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def format_utc(ts: Column, pattern: str) -> Column:
    """``ts`` as text in UTC, e.g. ``format_utc(ts, "HH:mm:ss")``."""
    return F.date_format(_as_utc_wall_clock(ts), pattern)


def parse_utc(text: Column, pattern: str) -> Column:
    """Text in ``pattern`` read as a UTC time; null when it does not parse."""
    return F.from_utc_timestamp(F.try_to_timestamp(text, F.lit(pattern)), F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(_as_utc_wall_clock(ts))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
