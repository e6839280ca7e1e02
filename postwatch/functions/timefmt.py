"""Time parsing, UTC bucketing and latency formatting as column expressions.

Buckets are computed from epoch seconds, so minutes and days are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one creation-time form the source sends: weekday, month, day, time,
# offset, year, as in 'Mon Mar 02 08:15:03 +0000 2026'.
CREATED_AT_FORM = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(raw: Column) -> Column:
    """The UTC instant of a creation-time string; null for any other form."""
    return F.when(
        raw.rlike(CREATED_AT_FORM),
        F.try_to_timestamp(F.substring(raw, 5, 64), F.lit(CREATED_AT_PATTERN)),
    )


def floor_seconds(ts: Column, step: int) -> Column:
    """`ts` truncated to a multiple of `step` seconds since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / step) * step)


def to_second(ts: Column) -> Column:
    return floor_seconds(ts, 1)


def to_minute(ts: Column) -> Column:
    return floor_seconds(ts, 60)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def format_hms(seconds: Column, wrap_days: bool = False) -> Column:
    """Render a latency in seconds as `HH:MM:SS` of total hours.

    Hours have at least two digits and grow as needed (90000 s is `25:00:00`);
    a negative value gets one leading `-`; null stays null. `wrap_days=True`
    keeps only the hours within the day, as older stores did.
    """
    magnitude = F.abs(seconds)
    hours = F.floor(magnitude / 3600)
    if wrap_days:
        hours = F.pmod(hours, F.lit(24))
    text = F.format_string(
        "%02d:%02d:%02d",
        hours.cast("long"),
        F.floor(F.pmod(magnitude, F.lit(3600)) / 60).cast("long"),
        F.pmod(magnitude, F.lit(60)).cast("long"),
    )
    return F.when(seconds.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(seconds < 0, F.lit("-")).otherwise(F.lit("")), text)
    )
