"""Calendar and wall-clock arithmetic.

Ledger timestamps are timezone-naive, and these functions never use the session time zone,
so daylight saving transitions do not affect the results.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    month,
    second,
    trunc,
    year,
)

Clock = Callable[[], datetime]


def day(value: date | None) -> Column:
    """Return a nullable date literal."""
    return lit(value).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the wall-clock time of ``timestamp``."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_start(as_of: date | None, month_offset: Column | int = 0) -> Column:
    """Return the first day of the month that is ``month_offset`` months after ``as_of``."""
    return add_months(trunc(day(as_of), "month"), month_offset)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down to an integer."""
    return floor(seconds_between(start, end) * 1000).cast("long")


def minute_of_day(timestamp: Column | str) -> Column:
    return hour(timestamp) * 60 + minute(timestamp)


def floor_timestamp(timestamp: Column, window_seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window, aligned to midnight each day."""
    second_of_day = minute_of_day(timestamp) * 60 + second(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(
        secs=second_of_day - second_of_day % window_seconds
    )
