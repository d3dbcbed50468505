"""Date, timestamp and delivery deadline expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    make_timestamp,
    month,
    row_number,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from airtrust.schema import DELIVERY_SLA_HOURS

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_sequence(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. A reversed range gives null, not a descending sequence."""
    return when(
        start <= end, transform(sequence(unix_date(start), unix_date(end)), _as_date)
    )


def _as_date(day_number: Column) -> Column:
    return date_from_unix_date(day_number.cast("int"))


def in_date_range(day: Column, start: date | None, end: date | None) -> Column:
    """Check whether a date is within an inclusive range. A bound of ``None`` leaves that side unbounded."""
    on_or_after_start = (
        lit(True) if start is None else day >= lit(start.isoformat()).cast("date")
    )
    on_or_before_end = (
        lit(True) if end is None else day <= lit(end.isoformat()).cast("date")
    )
    return on_or_after_start & on_or_before_end


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def time_bucket(timestamp: Column | str, seconds: float) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _as_date(time_bucket(timestamp, SECONDS_PER_DAY))


def date_in_zone(timestamp: Column | str, timezone: Column) -> Column:
    """Return the local date of a timestamp in the given time zone."""
    return utc_date(from_utc_timestamp(timestamp, timezone))


def add_hours(timestamp: Column | str, hours: Column | float) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + (lit(hours) * (SECONDS_PER_HOUR * 1e6)).cast("bigint")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def local_midnight(day: Column, timezone: Column | str) -> Column:
    """Return the start-of-day timestamp for a date in the given time zone."""
    zero = lit(0)
    return make_timestamp(year(day), month(day), F.day(day), zero, zero, zero, timezone)


def delivery_deadline(file_date: Column | str, timezone: Column | str) -> Column:
    """Return a daily file's SLA deadline, measured from local midnight at the end of its date."""
    return add_hours(
        local_midnight(date_add(file_date, 1), timezone), DELIVERY_SLA_HOURS
    )


def daily_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window partitioned by ``keys`` and ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date("local_date"))


def streak_id(keys: Sequence[str]) -> Column:
    """Return a group ID for consecutive dates (gaps and islands). Requires at most one row per key and date."""
    return unix_date("local_date") - row_number().over(daily_window(keys))
