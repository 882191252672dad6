"""Display labels as column expressions: times (UTC), money, uptime, bubble sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendflow.functions.times import format_utc

# Text forms of a time: full timestamp, dashboard clock, archive file stamp.
FULL = "yyyy-MM-dd HH:mm:ss"
CLOCK = "HH:mm:ss"
STAMP = "yyyyMMdd_HHmmss"


def full_time(ts: Column) -> Column:
    return format_utc(ts, FULL)


def clock(ts: Column) -> Column:
    return format_utc(ts, CLOCK)


def stamp(ts: Column) -> Column:
    return format_utc(ts, STAMP)


def asctime(ts: Column) -> Column:
    """C ``asctime`` text, e.g. 'Mon Mar  2 09:30:00 2026' (day padded with a space)."""
    return F.concat(
        format_utc(ts, "EEE MMM "),
        F.lpad(format_utc(ts, "d"), 2, " "),
        format_utc(ts, " HH:mm:ss yyyy"),
    )


def yuan_label(amount: Column) -> Column:
    """'¥' and the amount rounded half up to whole yuan, with thousands separators."""
    return F.concat(F.lit("¥"), F.format_number(F.round(amount, 0), 0))


def uptime_label(seconds: Column) -> Column:
    """Elapsed seconds as zero-padded HH:MM:SS; hours run past 24 and are never cut."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("long"),
        F.floor((seconds % 3600) / 60).cast("long"),
        (seconds % 60).cast("long"),
    )


def bubble_size(amount: Column, divisor: float = 1000.0, low: float = 10.0, high: float = 50.0) -> Column:
    """Map bubble size: amount / divisor clamped to [low, high], as double."""
    scaled = amount.cast("double") / F.lit(float(divisor))
    return F.greatest(F.lit(low), F.least(scaled, F.lit(high)))
