"""Date and time helpers. All use UTC, regardless of the session or system time zone."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Supported timestamp range (years 1 to 9999) as inclusive bounds in epoch seconds.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)

_ISO_DATE_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def time_cutoff(as_of: datetime, hours: float) -> datetime:
    """Return the UTC datetime ``hours`` before ``as_of``."""
    return as_utc(as_of) - timedelta(hours=hours)


def ceil_epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to epoch seconds, rounding up.

    Comparing ``blocktime`` with this value, instead of converting the column, allows predicate
    pushdown to the Parquet scan.
    """
    return math.ceil(as_utc(dt).timestamp())


def block_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the supported range."""
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def block_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return utc_day(block_timestamp(seconds))


def utc_day_starts(start: Column, end: Column, margin: int = 0) -> Column:
    """Return an array with the start of each UTC day overlapping a range, all in epoch seconds.

    Bounds are clamped so out-of-range times collapse into one day, then widened by ``margin``.
    """
    lower = F.lit(_EPOCH_SECONDS_RANGE[0] - 1)
    upper = F.lit(_EPOCH_SECONDS_RANGE[1] + 1)
    start, end = (F.least(F.greatest(bound, lower), upper) for bound in (start, end))
    start, end = start - margin, end + margin
    return F.sequence(
        start - F.pmod(start, SECONDS_PER_DAY), end, F.lit(SECONDS_PER_DAY)
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 datetime as a timestamp, defaulting to UTC. Invalid input returns null.

    The format is validated first because a cast alone would also accept a bare year or time of day.
    """
    with_seconds = F.regexp_replace(text, r"^(.{10}[T ]\d\d:\d\d)(?!:)", "$1:00")
    return (
        F.when(with_seconds.rlike(f"{_ISO_DATE_TIME}{_ISO_ZONE}$"), with_seconds)
        .when(
            with_seconds.rlike(f"{_ISO_DATE_TIME}$"), F.concat(with_seconds, F.lit("Z"))
        )
        .try_cast("timestamp")
    )
