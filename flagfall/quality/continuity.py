"""Continuity checks over time: gaps in daily coverage and month-over-month distribution drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_sub,
    expr,
    floor,
    least,
    lit,
    posexplode,
    row_number,
)

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import pickup_month, trip_day
from flagfall.sources.literals import build_date_spine


def coverage_gaps(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Find runs of consecutive days in the period with no trips or under half the median daily count.

    A gap suggests a missing or partially delivered file.
    """
    daily_counts = (
        build_date_spine(trips.sparkSession, first_day, last_day, "trip_day")
        .join(
            trips.groupBy(trip_day()).agg(count("*").alias("trips")), "trip_day", "left"
        )
        .fillna(0, ["trips"])
    )
    # These unpartitioned windows process only one row per day.
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    median_trips = expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY trips) OVER ()"
    ).cast("bigint")
    run_id = date_sub("trip_day", row_number().over(Window.orderBy("trip_day")))
    return (
        daily_counts.withColumn("usual_trips", median_trips)
        .filter((col("trips") == 0) | (col("trips") * 2 < col("usual_trips")))
        .withColumn("run", run_id)
        .groupBy("run")
        .agg(
            F.min("trip_day").alias("gap_start"),
            F.max("trip_day").alias("gap_end"),
            count("*").cast("int").alias("gap_days"),
            count_if(col("trips") == 0).cast("int").alias("empty_days"),
            F.sum("trips").alias("trips_found"),
            F.max("usual_trips").alias("usual_trips"),
        )
        .drop("run")
    )


def monthly_drift(trips: DataFrame) -> DataFrame:
    """Measure month-over-month drift in the vendor, payment type, pickup zone and distance distributions.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    features = {
        "vendor": col("vendor_id"),
        "payment": col("payment_type"),
        "pickup_zone": col("pu_location_id"),
        "miles": floor("trip_distance"),
    }
    # Emit each count twice: for its own month and as the baseline for the next month.
    current_and_baseline = explode_structs(
        make_struct(pickup_month="pickup_month", now="count", before=lit(0)),
        make_struct(
            pickup_month=add_months("pickup_month", 1), now=lit(0), before="count"
        ),
    )
    feature_window = Window.partitionBy("pickup_month", "feature")
    share_diff = F.abs(
        col("now") / col("month_trips") - col("before") / col("previous_trips")
    )
    return (
        trips.select(
            pickup_month(),
            posexplode(array(*features.values())).alias("position", "value"),
        )
        .groupBy("pickup_month", "position", "value")
        .count()
        .select(
            current_and_baseline,
            lit(list(features))[col("position")].alias("feature"),
            "value",
        )
        .groupBy("pickup_month", "feature", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .withColumns(
            {
                "month_trips": F.sum("now").over(feature_window),
                "previous_trips": F.sum("before").over(feature_window),
            }
        )
        .filter((col("month_trips") > 0) & (col("previous_trips") > 0))
        .groupBy("pickup_month", "feature", "month_trips", "previous_trips")
        .agg(
            least(F.sum(share_diff) / 2, lit(1.0)).alias("drift"),
            count_if(col("before") == 0).alias("new_values"),
        )
    )
