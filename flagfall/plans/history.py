"""Reconstruct the history that upserts overwrite: previous trip versions and previous daily totals.

Most keys are unique and bypass the per-key windows. Duplicate keys are first aggregated to one row per load,
so a key's window partition is bounded by the number of loads, however skewed the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from flagfall.functions.metrics import trip_day
from flagfall.functions.numbers import cents, cents_to_dollars, sum_or_zero
from flagfall.operators.loads import load_ts
from flagfall.operators.merge import split_unique_and_duplicates
from flagfall.schema import PICKUP, LOAD_TIMESTAMP, TRIP_KEY
from flagfall.sources.table import Table
from flagfall.sources.warehouse import STAGING, Warehouse

# Columns tracked for changes. Duplicates within a load resolve to the greatest row, compared in this column order.
VERSIONED_COLUMNS = ("total_amount", "fare_amount", "tip_amount", "trip_distance")


def trip_versions(trips_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per trip and sequence of loads with unchanged amounts."""
    key_window = Window.partitionBy(*TRIP_KEY).orderBy(LOAD_TIMESTAMP)
    unique_df, duplicates_df = split_unique_and_duplicates(
        trips_df.filter(col("vendor_id").isNotNull()), TRIP_KEY
    )
    single_version_df = unique_df.select(
        *TRIP_KEY,
        lit(1).alias("version_no"),
        *VERSIONED_COLUMNS,
        col(LOAD_TIMESTAMP).alias("valid_from"),
    )
    return (
        duplicates_df.groupBy(*TRIP_KEY, LOAD_TIMESTAMP)
        .agg(F.max(struct(*VERSIONED_COLUMNS)).alias("state"))
        .withColumn("unchanged", col("state").eqNullSafe(lag("state").over(key_window)))
        .filter(~col("unchanged"))
        .select(
            *TRIP_KEY,
            row_number().over(key_window).alias("version_no"),
            "state.*",
            col(LOAD_TIMESTAMP).alias("valid_from"),
            lead(LOAD_TIMESTAMP).over(key_window).alias("valid_to"),
        )
        .unionByName(single_version_df, allowMissingColumns=True)
        .withColumn("is_current", col("valid_to").isNull())
    )


def store_trip_versions(warehouse: Warehouse, trips_df: DataFrame) -> Table:
    """Overwrite the history table with the result of :func:`trip_versions`."""
    table = warehouse.table(STAGING, "trip_versions", PICKUP)
    table.replace(trip_versions(trips_df))
    return table


def daily_restatements(trips_df: DataFrame) -> DataFrame:
    """Return each day's trip count and revenue as of every load that affected that day.

    Instead of replaying loads, this computes each key's delta from its previous load
    and takes the running sum of those deltas per day.
    """
    key_window = Window.partitionBy(*TRIP_KEY).orderBy("load_ts")
    day_window = Window.partitionBy("trip_day").orderBy("load_ts")

    def compute_delta(metric: str):
        return (col(metric) - lag(metric, default=0).over(key_window)).alias(metric)

    unique_df, duplicates_df = split_unique_and_duplicates(trips_df, TRIP_KEY)
    return (
        duplicates_df.groupBy(*TRIP_KEY, load_ts())
        .agg(
            count("*").alias("trips"),
            sum_or_zero(cents("total_amount")).alias("revenue"),
        )
        .select(trip_day(), "load_ts", compute_delta("trips"), compute_delta("revenue"))
        .union(
            unique_df.select(
                trip_day(), load_ts(), lit(1), zeroifnull(cents("total_amount"))
            )
        )
        .groupBy("trip_day", "load_ts")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        .select(
            "trip_day",
            "load_ts",
            row_number().over(day_window).alias("revision"),
            F.sum("trips").over(day_window).alias("total_trips"),
            cents_to_dollars(F.sum("revenue").over(day_window)).alias("total_revenue"),
            col("trips").alias("trips_change"),
            cents_to_dollars("revenue").alias("revenue_change"),
        )
    )
