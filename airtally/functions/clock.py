"""Date and time expressions for local wall-clock timestamps.

Stations report local times without a time zone, stored as ``timestamp_ntz``. Several Spark
functions, including ``date_trunc`` and ``timestampdiff``, convert these values through the session
time zone, which shifts them around daylight saving transitions. This module avoids that conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss]``, returning null for other formats or invalid timestamps."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def day_number(time: Column | str) -> Column:
    """Return the number of calendar days since the Unix epoch."""
    return F.unix_date(F.to_date(time))


def hour_number(time: Column | str) -> Column:
    """Return the number of whole wall-clock hours since the Unix epoch."""
    return day_number(time) * 24 + F.hour(time)


def hour_start(epoch_hour: Column | str) -> Column:
    """Convert an ``hour_number`` value to the timestamp at the start of that hour."""
    return F.expr(_EPOCH) + F.make_dt_interval(hours=epoch_hour)


def month_start(time: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(F.to_date(time), "month")


def week_start(time: Column | str) -> Column:
    """Return the Monday of the ISO week."""
    return F.trunc(F.to_date(time), "week")


def iso_year(time: Column | str) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), time)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


_CALENDAR_PARTS = {
    "year": F.year,
    "iso_year": iso_year,
    "month": F.month,
    "week": F.weekofyear,
    "week_start": week_start,
    "day": F.dayofyear,
    "hour": F.hour,
}


def calendar(*parts: str, time: str = "measured_at") -> list[Column]:
    """Extract the named calendar parts. ``week`` is the ISO week and ``day`` the day of year."""
    return [_CALENDAR_PARTS[part](time).alias(part) for part in parts]
