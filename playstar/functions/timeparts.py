"""Calendar parts of zoneless timestamps.

Every function here works on the wall-clock value of a TIMESTAMP_NTZ, so the
result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Epoch milliseconds that still map to a year between 1 and 9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock TIMESTAMP_NTZ, milliseconds kept.

    Values outside years 1-9999 give NULL instead of failing.
    """
    ms = ms.cast("bigint")
    ok = ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)
    return F.when(ok, F.timestamp_add("MILLISECOND", ms, _epoch()))


def timestamp_to_epoch_ms(ts: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def hour(ts: Column) -> Column:
    return F.hour(ts)


def day(ts: Column) -> Column:
    return F.dayofmonth(ts)


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(ts)


def month(ts: Column) -> Column:
    return F.month(ts)


def year(ts: Column) -> Column:
    """Calendar year, not the year of the ISO week."""
    return F.year(ts)


def weekday(ts: Column) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(ts) - 1


def calendar_day(ts: Column) -> Column:
    """Date of the wall-clock value."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def time_parts(ts: Column) -> list[Column]:
    """The six parts of the time dimension, in table order."""
    return [
        hour(ts).alias("hour"),
        day(ts).alias("day"),
        iso_week(ts).alias("week"),
        month(ts).alias("month"),
        year(ts).alias("year"),
        weekday(ts).alias("weekday"),
    ]
