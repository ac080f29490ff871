"""Timestamp functions.

Event times are ``timestamp_ntz`` values holding UTC wall-clock time, so every
calendar part below is computed on the wall-clock value and does not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


# Epoch milliseconds of the first and last instants of the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62135596800000, 253402300799999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds (a bigint) to a zone-less timestamp, keeping milliseconds.

    Adding the interval to the NTZ epoch avoids the session-zone shift that
    ``timestamp_millis(...).cast('timestamp_ntz')`` would apply.  Values outside
    the years 1 to 9999 give NULL.
    """
    in_range = _col(millis).between(FIRST_MILLIS, LAST_MILLIS)
    return F.timestamp_add("MILLISECOND", F.when(in_range, _col(millis)), F.expr(_EPOCH_NTZ))


def timestamp_to_epoch_millis(ts: Column | str) -> Column:
    """Inverse of :func:`epoch_millis_to_timestamp`."""
    return F.timestamp_diff("MILLISECOND", F.expr(_EPOCH_NTZ), _col(ts))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def iso_week_text(ts: Column | str) -> Column:
    """ISO-8601 week number as text without leading zero ('1' to '53')."""
    return F.weekofyear(_col(ts)).cast("string")


def weekday_sunday_zero(ts: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6 (an int)."""
    return F.dayofweek(_col(ts)) - 1


def iso_week_year(ts: Column | str) -> Column:
    """The ISO-8601 week-numbering year (2018-12-31 belongs to 2019)."""
    return F.year(F.date_add(F.to_date(_col(ts)), 3 - ((F.dayofweek(_col(ts)) + 5) % 7)))


def week_monday(ts: Column | str) -> Column:
    """Monday date of the ISO week containing ``ts``."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def calendar_parts(ts: Column | str, year_name: str = "year") -> list[Column]:
    """hour, day, week, month, year and weekday columns of the time dimension."""
    t = _col(ts)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        iso_week_text(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias(year_name),
        weekday_sunday_zero(t).cast("string").alias("weekday"),
    ]


def wall_clock_instant(ts: Column | str) -> Column:
    """A zoned TIMESTAMP for the same instant as a UTC wall-clock NTZ value.

    Streaming watermarks and windows need zoned timestamps; interpreting the
    wall clock as UTC keeps minute and hour windows on wall-clock boundaries
    whatever the session time zone is.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts)))


def instant_to_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`: back to a zone-less UTC wall-clock value."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
