"""Quantiles, heavy hitters and sampled previews, computed with a stated error and bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from flagfall.functions.clock import HOURS_OF_DAY
from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import (
    pickup_month,
    total_trips,
    trip_hour,
    trip_seconds,
)
from flagfall.schema import ROUTE_KEY
from flagfall.sources.scratch import materialize

# Sized so that the average counter holds 1/16 of the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_HITTER = 16


def trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of distance, total amount and duration in seconds, per pickup month and overall.

    The overall rows have a null month. Each estimate is an observed value whose rank error is at most
    ``1 / accuracy`` of the group's trip count.
    """
    metrics = ("trip_distance", "total_amount", "seconds")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = [
        make_struct(
            metric=lit(metric),
            percentile=lit(percentile),
            total_trips="total_trips",
            estimate=col(metric)[i],
        )
        for metric in metrics
        for i, percentile in enumerate(percentiles)
    ]
    return (
        trips.select(
            pickup_month(),
            "trip_distance",
            "total_amount",
            trip_seconds().cast("double").alias("seconds"),
        )
        .rollup("pickup_month")
        .agg(
            total_trips(),
            *[
                percentile_approx(metric, probabilities, accuracy).alias(metric)
                for metric in metrics
            ],
        )
        .select("pickup_month", explode_structs(*estimates))
    )


def find_heavy_hitter_routes(
    trips: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Find the (route, hour) pairs that account for at least ``1 / inverse_support`` of all trips.

    The first pass hashes the pairs into a fixed number of counters. A heavy hitter's counter always reaches the
    threshold, and at most ``inverse_support`` counters can. The second pass counts only the pairs in those
    counters, so the results are exact without any task keeping a count for every pair.
    """
    group_columns = (*ROUTE_KEY, "trip_hour")
    counter_index = pmod(
        xxhash64(*group_columns), lit(inverse_support * _COUNTERS_PER_HEAVY_HITTER)
    )
    hashed_trips = trips.select(*ROUTE_KEY, trip_hour()).withColumn(
        "counter", counter_index
    )
    counters = materialize(hashed_trips.groupBy("counter").count(), "counters")
    total_count = lit(counters.agg(F.sum("count")).first()[0]).cast("bigint")
    meets_threshold = col("count") * inverse_support >= total_count
    return (
        hashed_trips.join(
            broadcast(counters.filter(meets_threshold)), "counter", "left_semi"
        )
        .groupBy(*group_columns)
        .count()
        .filter(meets_threshold)
        .select(
            *group_columns,
            col("count").alias("estimated_trips"),
            total_count.alias("all_trips"),
        )
    )


def hourly_preview(trips: DataFrame, seed: int, scale_factor: int = 10) -> DataFrame:
    """Estimate trips and revenue for all 24 hours from a Bernoulli sample with fraction ``1 / scale_factor``."""
    sample_totals = (
        trips.select(trip_hour(), "total_amount")
        .sample(fraction=1 / scale_factor, seed=seed)
        .groupBy("trip_hour")
        .agg(
            count("*").alias("sampled_trips"),
            F.sum("total_amount").alias("sampled_revenue"),
        )
    )
    hours = trips.sparkSession.tvf.explode(lit(list(HOURS_OF_DAY))).toDF("trip_hour")
    return (
        hours.join(sample_totals, "trip_hour", "left")
        .fillna(0)
        .select(
            "trip_hour",
            "sampled_trips",
            (col("sampled_trips") * scale_factor).alias("estimated_trips"),
            (col("sampled_revenue") * scale_factor).alias("estimated_revenue"),
        )
    )
