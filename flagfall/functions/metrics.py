"""Per-trip metrics and the aggregates shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, hour, rint, try_divide, when

from flagfall.functions.clock import calendar_date, month_of, seconds_between
from flagfall.functions.numbers import integer_divide, whole
from flagfall.schema import DROPOFF, PICKUP


def _rounded_quotient(dividend: Column, divisor: int, decimals: int) -> Column:
    """Divide a non-negative integer and round half up, using integer arithmetic so ties are exact."""
    scale = 10**decimals
    return integer_divide(dividend * scale + divisor // 2, divisor) / scale


def trip_seconds() -> Column:
    """Return the trip duration in wall-clock seconds."""
    return seconds_between(PICKUP, DROPOFF)


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes, rounded to two decimals."""
    return _rounded_quotient(seconds, 60, decimals=2)


def speed_mph(miles: Column, seconds: Column) -> Column:
    """Return the speed in whole mph, using hours rounded to six decimals; null for a zero-second trip."""
    return whole(try_divide(miles, _rounded_quotient(seconds, 3600, decimals=6)), "int")


def tip_ratio_pct(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare, rounded to two decimals; null if either is zero or null.

    Values near a tie are first rounded to six decimals so floating-point error cannot decide the result.
    Other values round unambiguously and can skip the slow decimal arithmetic.
    """
    percent = 100 * tip / fare
    basis_points = rint(percent * 100)
    is_unambiguous = F.abs(percent * 100 - basis_points) < 0.49
    rounded = when(is_unambiguous & (basis_points != 0), basis_points / 100).otherwise(
        F.round(F.round(percent, 6), 2)
    )
    return when((tip != 0) & (fare != 0), rounded)


def reported_speed() -> Column:
    """Return the speed that reports average, in mph, from the stored rounded duration; null if it is zero."""
    return try_divide("trip_distance", "trip_duration") * 60


def pickup_month() -> Column:
    """Return the ``pickup_month`` grouping column."""
    return month_of(PICKUP).alias("pickup_month")


def trip_day() -> Column:
    """Return the ``trip_day`` grouping column; trips spanning midnight use their pickup date."""
    return calendar_date(PICKUP).alias("trip_day")


def trip_hour() -> Column:
    """Return the ``trip_hour`` grouping column, the pickup hour of day."""
    return hour(PICKUP).alias("trip_hour")


def total_trips() -> Column:
    """Return the ``total_trips`` aggregate, which includes duplicate rows."""
    return count("*").alias("total_trips")


def total_revenue() -> Column:
    """Return the ``total_revenue`` aggregate."""
    return F.sum("total_amount").alias("total_revenue")


def avg_trip_distance() -> Column:
    """Return the ``avg_trip_distance`` aggregate."""
    return avg("trip_distance").alias("avg_trip_distance")


def avg_speed_mph() -> Column:
    """Return the ``avg_speed_mph`` aggregate, the unweighted mean of trip speeds."""
    return avg(reported_speed()).alias("avg_speed_mph")
