"""Reports on weekly demand patterns and daily trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    try_divide,
    weekday,
    when,
)

from flagfall.functions.clock import month_of
from flagfall.functions.metrics import (
    reported_speed,
    total_revenue,
    total_trips,
    trip_day,
    trip_hour,
)
from flagfall.functions.numbers import share_of_group_total

DAYS_PER_WEEK = 7
# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364


def weekday_hour_patterns(trips: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and average speed by weekday (Monday = 1) and hour."""
    hourly_stats = trips.groupBy(trip_day(), trip_hour()).agg(
        total_trips(),
        total_revenue(),
        F.sum(reported_speed()).alias("speed_sum"),
        count(reported_speed()).alias("timed_trips"),
    )
    return (
        hourly_stats.groupBy(
            (weekday("trip_day") + 1).alias("trip_weekday"), "trip_hour"
        )
        .agg(
            F.sum("total_trips").alias("total_trips"),
            count("*").alias("active_days"),
            F.sum("total_revenue").alias("total_revenue"),
            try_divide(F.sum("speed_sum"), F.sum("timed_trips")).alias("avg_speed_mph"),
        )
        .select(
            "trip_weekday",
            "trip_hour",
            "total_trips",
            "active_days",
            "total_revenue",
            share_of_group_total("total_trips", "trip_weekday").alias("weekday_share"),
            "avg_speed_mph",
        )
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Compute daily totals, a 7-day moving average, month-to-date revenue and prior-week and prior-year ratios.

    Each day's totals are exploded to the later dates that depend on them. This keeps offsets in calendar
    days even when some days have no trips, and avoids a global sort.
    """

    def get_lagged_metric(name: str, days_ago: int) -> Column:
        return F.max(when(col("days_ago") == days_ago, col(name)))

    current_trips = get_lagged_metric("total_trips", 0)
    month_to_date_window = Window.partitionBy(month_of("trip_day")).orderBy("trip_day")
    return (
        trips.groupBy(trip_day())
        .agg(total_trips(), total_revenue())
        .withColumn(
            "days_ago", explode(lit([*range(DAYS_PER_WEEK + 1), YOY_OFFSET_DAYS]))
        )
        .groupBy(date_add("trip_day", "days_ago").alias("trip_day"))
        .agg(
            current_trips.alias("total_trips"),
            get_lagged_metric("total_revenue", 0).alias("total_revenue"),
            (
                F.sum(when(col("days_ago") < DAYS_PER_WEEK, col("total_trips")))
                / DAYS_PER_WEEK
            ).alias("trips_7d_avg"),
            (current_trips / get_lagged_metric("total_trips", DAYS_PER_WEEK)).alias(
                "week_ratio"
            ),
            (current_trips / get_lagged_metric("total_trips", YOY_OFFSET_DAYS)).alias(
                "year_ratio"
            ),
        )
        .filter(col("total_trips").isNotNull())
        .select(
            "trip_day",
            "total_trips",
            "total_revenue",
            "trips_7d_avg",
            F.sum("total_revenue")
            .over(month_to_date_window)
            .alias("revenue_month_to_date"),
            "week_ratio",
            "year_ratio",
        )
    )
