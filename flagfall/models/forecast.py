"""Top-down forecasting of daily pickups per zone.

Daily counts for a single zone are too noisy to extrapolate. The citywide total is forecast instead, using medians
for robustness to days with incomplete data, and then allocated by each zone's recent share of that weekday.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    lit,
    median,
    try_divide,
    weekday,
    zeroifnull,
)

from flagfall.functions.metrics import trip_day
from flagfall.functions.numbers import share_of_group_total, sum_or_zero
from flagfall.sources.literals import build_date_spine
from flagfall.sources.scratch import materialize
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, Warehouse

# Shrinkage strength: at this many trips per weekday, a zone's weekday pattern has the same weight as the city's.
_PRIOR_TRIPS = 300


class RecencyConfig(NamedTuple):
    """Lookback windows for the citywide weekday pattern and level, and the decay half-life for zone history."""

    pattern_weeks: int = 26
    level_weeks: int = 4
    half_life_days: int = 120


def _city_forecast(
    history: DataFrame, start: date, history_start: date, recency: RecencyConfig
) -> DataFrame:
    """Forecast ``city_trips`` per ``weekday`` as the median over ``pattern_weeks``, scaled to the recent level."""
    first_day = max(history_start, start - timedelta(weeks=recency.pattern_weeks))
    is_recent = col("trip_day") >= start - timedelta(weeks=recency.level_weeks)
    daily_totals = (
        build_date_spine(
            history.sparkSession, first_day, start - timedelta(days=1), "trip_day"
        )
        .join(
            history.groupBy("trip_day").agg(F.sum("trips").alias("trips")),
            "trip_day",
            "left",
        )
        .fillna(0, ["trips"])
        .withColumn("weekday", weekday("trip_day"))
        .withColumn("usual", median("trips").over(Window.partitionBy("weekday")))
    )
    level = (
        daily_totals.filter(is_recent)
        .agg(median(try_divide("trips", "usual")))
        .scalar()
    )
    return daily_totals.select(
        "weekday", (col("usual") * level).alias("city_trips")
    ).distinct()


def _zone_shares(history: DataFrame, start: date, half_life_days: int) -> DataFrame:
    """Compute each zone's ``share`` of citywide trips per ``weekday``, with last week's count as ``baseline_trips``."""
    age_days = datediff(lit(start), "trip_day")
    decayed_trips = col("trips") * F.pow(0.5, age_days / half_life_days)
    is_same_weekday = weekday("trip_day") == col("weekday")
    zone_totals = (
        history.withColumn("weekday", explode(lit(list(range(7)))))
        .groupBy("pu_location_id", "weekday")
        .agg(
            sum_or_zero(decayed_trips, is_same_weekday).alias("on_weekday"),
            F.sum(decayed_trips).alias("on_any_day"),
            sum_or_zero("trips", is_same_weekday & (age_days <= 7)).alias(
                "baseline_trips"
            ),
        )
    )
    window = Window.partitionBy("weekday")
    expected = col("on_any_day") * try_divide(
        F.sum("on_weekday").over(window), F.sum("on_any_day").over(window)
    )
    zone_weight = (
        col("on_any_day")
        * (col("on_weekday") + _PRIOR_TRIPS)
        / (expected + _PRIOR_TRIPS)
    )
    return zone_totals.withColumn("pull", zone_weight).withColumn(
        "share", share_of_group_total("pull", "weekday")
    )


def zone_demand_forecast(
    trips: DataFrame,
    start: date,
    days: int = 28,
    recency: RecencyConfig = RecencyConfig(),
) -> DataFrame:
    """Forecast daily pickups for each zone seen before ``start``, alongside actuals and a last-week baseline.

    Only pickups before ``start`` are used to compute the forecast.
    """
    daily = materialize(
        trips.groupBy("pu_location_id", trip_day()).agg(count("*").alias("trips")),
        "zone-days",
    )
    history = daily.filter(col("trip_day") < start)
    history_start = history.agg(F.min("trip_day")).first()[0] or start
    horizon = build_date_spine(
        trips.sparkSession, start, start + timedelta(days=days - 1), "trip_day"
    )
    return (
        _zone_shares(history, start, recency.half_life_days)
        .join(horizon.withColumn("weekday", weekday("trip_day")), "weekday")
        .join(_city_forecast(history, start, history_start, recency), "weekday", "left")
        .join(
            daily.filter(col("trip_day") >= start),
            ["pu_location_id", "trip_day"],
            "left",
        )
        .select(
            "pu_location_id",
            "trip_day",
            zeroifnull("trips").alias("actual_trips"),
            "baseline_trips",
            zeroifnull(col("share") * col("city_trips")).alias("forecast_trips"),
        )
    )


def save_forecast(
    warehouse: Warehouse,
    trips: DataFrame,
    start: date,
    days: int = 28,
    recency: RecencyConfig = RecencyConfig(),
) -> Table:
    """Overwrite the forecast table with the output of :func:`zone_demand_forecast`."""
    table = warehouse.table(FINAL, "zone_demand_forecast")
    table.replace(zone_demand_forecast(trips, start, days, recency))
    return table
