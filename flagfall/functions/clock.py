"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and ``unix_seconds`` first convert a ``timestamp_ntz`` to the session time
zone, which shifts timestamps that fall in a daylight saving time gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_timestamp,
    when,
    year,
)

from flagfall.functions.columns import as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
HOURS_OF_DAY = range(24)
EPOCH = datetime(1970, 1, 1)

# Using year 1 as the origin keeps offsets non-negative, so truncation always rounds down.
_ORIGIN = datetime.min
_EPOCH_SECONDS = (EPOCH - _ORIGIN) // timedelta(seconds=1)


def load_time(timestamp: datetime | None = None) -> datetime:
    """Return ``timestamp`` (default: current UTC time) as a naive load timestamp truncated to seconds."""
    return (timestamp or datetime.now(UTC)).replace(microsecond=0, tzinfo=None)


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would apply the Python process's time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01 (not the Unix epoch).

    For a ``timestamp_ntz``, ``unix_timestamp`` is a single integer division, but it rounds up before 1970.
    Only those timestamps fall back to subtraction, which allocates calendar objects for every row.
    """
    time = as_column(time)
    fallback_seconds = (time - timestamp_ntz_lit(_ORIGIN)).cast("bigint")
    return when(
        time >= timestamp_ntz_lit(EPOCH), unix_timestamp(time) + _EPOCH_SECONDS
    ).otherwise(fallback_seconds)


def clock_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return (
        (as_column(time) - timestamp_ntz_lit(_ORIGIN)).cast("decimal(18,6)")
        * MICROS_PER_SECOND
    ).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert seconds since 0001-01-01 to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return timestamp_add("SECOND", seconds, timestamp_ntz_lit(_ORIGIN))


def cut_to_seconds(time: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_epoch_seconds(to_epoch_seconds(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Count the second boundaries crossed from start to end; 0.9 s to 1.1 s counts as one."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def calendar_date(time: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def midnight_of(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return calendar_date(time).cast("timestamp_ntz")


def month_of(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(calendar_date(time), "month")


def year_month_key(time: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer, such as 202411."""
    return year(calendar_date(time)) * 100 + month(calendar_date(time))


def in_date_range(time: Column | str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. ``date.min`` and ``date.max`` mean unbounded."""
    time, in_range = as_column(time), lit(True)
    if first_day > date.min:
        in_range &= time >= timestamp_ntz_lit(
            datetime.combine(first_day, datetime.min.time())
        )
    if last_day < date.max:
        in_range &= time <= timestamp_ntz_lit(
            datetime.combine(last_day, datetime.max.time())
        )
    return in_range


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from start to end, ignoring the day of month."""
    start_date = calendar_date(start)
    end_date = calendar_date(end)
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
