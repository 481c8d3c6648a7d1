"""Finalize daily metrics after a grace period and retain late-arriving trips.

Spark's built-in watermark is unsuitable: it silently drops late rows, and a single pickup dated
years in the future would close every day at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import calendar_date
from flagfall.functions.metrics import total_revenue, total_trips, trip_day
from flagfall.functions.numbers import sum_or_zero
from flagfall.operators.cleaning import conform_to_raw_schema, valid_trips
from flagfall.operators.joins import broadcast_if_few_entries
from flagfall.operators.loads import load_ts
from flagfall.schema import PICKUP, LOAD_TIMESTAMP
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, STAGING, Warehouse
from flagfall.streaming.runner import batch_sink

GRACE_DAYS = 7


def postings_table(warehouse: Warehouse) -> Table:
    """Return the append-only table of metrics per day and load. Postings to a closed day are flagged as late."""
    return warehouse.table(FINAL, "daily_postings")


def late_trips_table(warehouse: Warehouse) -> Table:
    """Return the table of trips that arrived after their day was closed."""
    return warehouse.table(STAGING, "late_trips")


def read_daily_metrics(warehouse: Warehouse) -> DataFrame:
    """Return on-time and late trip counts and revenue for every day, whether closed or open."""
    is_late = col("is_late")
    return (
        postings_table(warehouse)
        .read()
        .groupBy("trip_day")
        .agg(
            sum_or_zero("total_trips", ~is_late).alias("on_time_trips"),
            sum_or_zero("total_trips", is_late).alias("late_trips"),
            sum_or_zero("total_revenue", ~is_late).alias("on_time_revenue"),
            sum_or_zero("total_revenue", is_late).alias("late_revenue"),
        )
    )


def _new_postings(trips_df: DataFrame, postings: Table) -> DataFrame:
    """Aggregate the batch by day and load, adding a ``clock`` high-water mark: the latest pickup in earlier loads.

    A pickup later than its own load timestamp is invalid and does not advance the high-water mark.
    """
    metrics_df = trips_df.groupBy(trip_day(), load_ts()).agg(
        total_trips(),
        total_revenue(),
        F.max(when(col(PICKUP) <= col(LOAD_TIMESTAMP), col(PICKUP))).alias(
            "latest_pickup"
        ),
    )
    loads_df = metrics_df.select("load_ts", "latest_pickup")
    if postings.exists():
        loads_df = loads_df.union(postings.read().select(loads_df.columns))
    # This unpartitioned window only processes one row per load.
    prior_loads_window = Window.orderBy("load_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks_df = loads_df.groupBy("load_ts").agg(
        F.max(F.max("latest_pickup")).over(prior_loads_window).alias("clock")
    )
    return metrics_df.join(high_water_marks_df, "load_ts", "left")


def close_days(
    warehouse: Warehouse, raw: DataFrame, grace_days: int = GRACE_DAYS
) -> DataStreamWriter:
    """Aggregate valid trips by day. A trip is late if its day is over ``grace_days`` behind its load's high-water mark.

    Loads must arrive in load timestamp order; a micro-batch may contain several loads or part of one.
    """
    postings = postings_table(warehouse)
    late_trips = late_trips_table(warehouse)
    is_late = (datediff(calendar_date("clock"), "trip_day") > grace_days).eqNullSafe(
        True
    )
    join_condition = (calendar_date(PICKUP) == col("trip_day")) & (
        col(LOAD_TIMESTAMP) == col("load_ts")
    )

    def process_batch(trips_df: DataFrame, batch_id: str) -> None:
        written_partitions = postings.write(
            _new_postings(trips_df, postings).withColumn("is_late", is_late), batch_id
        )
        closed_days_df = broadcast_if_few_entries(
            postings.scan(written_partitions)
            .filter("is_late")
            .select("trip_day", "load_ts")
        )
        late_trips.write(
            trips_df.join(closed_days_df, join_condition, "left_semi"), batch_id
        )

    return batch_sink(
        warehouse, "close", valid_trips(conform_to_raw_schema(raw)), process_batch
    )
