"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def count_periods(duration: timedelta, period: timedelta) -> int:
    """Return the number of periods in ``duration``, which must be a positive multiple of ``period``."""
    count, remainder = divmod(duration, period)
    if remainder or count < 1:
        raise ValueError(f"{duration} is not a positive multiple of {period}")
    return count


def window_index(instant: Column, period: timedelta) -> Column:
    """Return the index of the half-open tumbling window containing ``instant``, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / count_periods(period, timedelta(seconds=1)))


def window_start(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the window with the given index."""
    return timestamp_seconds(index * count_periods(period, timedelta(seconds=1)))


def floor_time(instant: Column, period: timedelta) -> Column:
    """Truncate ``instant`` to the start of its window."""
    return window_start(window_index(instant, period), period)


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(window_index(instant, DAY).cast("int"))


def in_year(day: Column, year: int) -> Column:
    """Check whether a date falls in ``year``, using a range filter to allow predicate pushdown."""
    return (day >= lit(date(year, 1, 1))) & (day < lit(date(year + 1, 1, 1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal, for timestamps with or without a time zone."""
    return (end - start).cast("decimal(18,6)")
