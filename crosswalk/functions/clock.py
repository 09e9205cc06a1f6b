"""Date and time arithmetic on timezone-naive timestamps.

All timestamps are stored as ``timestamp_ntz``. Built-ins such as ``date_trunc`` and ``timestampdiff`` convert these
through the session time zone, which shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    expr,
    hour,
    lit,
    make_dt_interval,
    trunc,
)

from crosswalk.settings import DateRange

END_OF_DAY = datetime.max.time()


def time_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return expr(f"DATE '{day.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal in whole seconds, to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL '{duration // timedelta(seconds=1)}' SECOND")


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date part of a timestamp."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def is_in_date_range(timestamp_col: str, date_range: DateRange) -> Column:
    """Check whether a timestamp is in the inclusive date range, using a predicate that can be pushed down to the scan."""
    if None in date_range:
        return lit(False)
    return col(timestamp_col).between(
        time_literal(date_range.start),
        time_literal(datetime.combine(date_range.end, END_OF_DAY)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp_col: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    return call_function(
        "div", timestamp_col - time_literal(datetime.min), interval_literal(bucket_size)
    )


def utc_to_local(timestamp_col: Column | str, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return convert_timezone(lit("UTC"), lit(time_zone), timestamp_col)
