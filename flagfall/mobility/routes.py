"""Travel time and fare statistics per route. A route is an ordered pair of pickup and dropoff zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, when

from flagfall.functions.metrics import trip_seconds
from flagfall.functions.numbers import integer_divide
from flagfall.operators.joins import lookup_join
from flagfall.operators.quantiles import exact_quantiles
from flagfall.schema import PICKUP, ROUTE_KEY, TRIP_KEY
from flagfall.sources.scratch import materialize

DAY_PART_HOURS = 6


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the median and 90th percentile of observed trip seconds per route and six-hour day part."""
    day_part = integer_divide(hour(PICKUP), DAY_PART_HOURS).cast("int")
    durations = trips.select(
        *ROUTE_KEY, day_part.alias("day_part"), trip_seconds().alias("seconds")
    )
    quantiles = exact_quantiles(
        durations,
        [*ROUTE_KEY, "day_part"],
        "seconds",
        median_seconds=50,
        p90_seconds=90,
    )
    return quantiles.withColumnRenamed("group_rows", "total_trips")


def route_fare_outliers(
    trips: DataFrame, factor: float = 4.0, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare is above the route median times ``factor`` or below the median divided by it.

    Routes with fewer than ``min_trips`` trips or a non-positive median are skipped.
    """
    fare = col("fare_amount")
    median = col("median_fare")
    medians = (
        exact_quantiles(trips, ROUTE_KEY, "fare_amount", median_fare=50)
        .withColumnRenamed("group_rows", "route_trips")
        .filter((col("route_trips") >= min_trips) & (median > 0))
    )
    direction = when(fare > median * factor, "high").when(fare < median / factor, "low")
    return (
        lookup_join(trips, materialize(medians, "median-fares"), ROUTE_KEY)
        .select(
            *TRIP_KEY,
            *ROUTE_KEY,
            fare,
            "route_trips",
            median,
            direction.alias("direction"),
        )
        .filter(col("direction").isNotNull())
    )
