"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_timestamp`` convert to the session time zone
first, which shifts times that fall in a DST transition. These helpers avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, datediff, hour, lit, make_dt_interval, pmod

TimestampLike = str | date

SECONDS_PER_DAY = 86_400


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal from an ISO string, a date (at midnight) or a naive datetime."""
    return lit(str(value)).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def start_of_week(timestamp: Column, anchor: TimestampLike) -> Column:
    """Return the first day of the timestamp's week. Weeks start on the weekday of ``anchor``."""
    day = to_calendar_date(timestamp)
    return date_sub(
        day, pmod(datediff(day, to_calendar_date(timestamp_literal(anchor))), lit(7))
    )


def time_since_midnight(clock_time: Column) -> Column:
    """Convert an ``HH:mm:ss`` time of day to an interval, or null if it is malformed."""
    return clock_time.try_cast("interval hour to second")


def subtract_seconds(timestamp: Column, seconds: Column) -> Column:
    """Subtract ``seconds`` from a timestamp."""
    return timestamp - seconds.cast("bigint").cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded toward negative infinity."""
    delta = end - start
    whole_seconds = delta.cast("bigint")
    return whole_seconds - (delta < whole_seconds.cast("interval second")).cast(
        "bigint"
    )
