"""Data freshness checks per vendor. An outage at a small vendor may not show in citywide totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lead,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from flagfall.functions.clock import SECONDS_PER_HOUR, to_epoch_seconds
from flagfall.functions.columns import make_struct
from flagfall.functions.numbers import integer_divide
from flagfall.schema import PICKUP, LOAD_TIMESTAMP
from flagfall.sources.scratch import materialize


def _vendor_activity_gaps(trips: DataFrame) -> DataFrame:
    """For each vendor and hour with a pickup, estimate ``missed_trips`` until the vendor's next active hour.

    Gaps are measured in other vendors' trip volume, so a low-demand night does not look like an outage.
    The estimate assumes the vendor keeps its overall trip ratio to the other vendors.
    """
    vendor_hours = trips.groupBy(
        "vendor_id",
        integer_divide(to_epoch_seconds(PICKUP), SECONDS_PER_HOUR).alias("hour"),
    ).agg(
        count("*").alias("trips"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
        F.max(LOAD_TIMESTAMP).alias("last_load"),
    )
    vendor_hours = materialize(vendor_hours, "vendor-hours")
    # The unpartitioned citywide windows process only one row per hour.
    remaining_trips = F.sum(F.sum("trips")).over(Window.orderBy(desc("hour")))
    vendor_window = Window.partitionBy("vendor_id")
    city_totals = vendor_hours.groupBy("hour").agg(
        remaining_trips.alias("from_here_on"),
        (remaining_trips - F.sum("trips")).alias("later"),
        F.sum(F.sum("trips")).over(Window.partitionBy()).alias("all_trips"),
    )
    other_trips_in_gap = col("later") - lead("from_here_on", default=0).over(
        vendor_window.orderBy("hour")
    )
    vendor_total = F.sum("trips").over(vendor_window)
    return vendor_hours.join(city_totals, "hour").withColumns(
        {
            "next_pickup": lead("first_pickup").over(vendor_window.orderBy("hour")),
            "missed_trips": zeroifnull(
                other_trips_in_gap
                * try_divide(vendor_total, col("all_trips") - vendor_total)
            ),
        }
    )


def vendor_freshness(trips: DataFrame, tolerated_trips: float = 20) -> DataFrame:
    """Report each vendor's latest load, latest pickup and the activity gap with the most estimated missed trips.

    ``status`` is ``stale`` if more than ``tolerated_trips`` are missing since the latest pickup, and
    ``interrupted`` if an earlier gap exceeded that threshold. Pickups later than their load timestamp are ignored.
    """
    missed_trips = col("missed_trips")
    largest_gap = F.max(
        when(
            missed_trips > 0,
            make_struct(missed=missed_trips, start="last_pickup", end="next_pickup"),
        )
    )
    status = (
        when(max_by(missed_trips, "hour") > tolerated_trips, "stale")
        .when(F.max(missed_trips) > tolerated_trips, "interrupted")
        .otherwise("fresh")
    )
    return (
        _vendor_activity_gaps(
            trips.filter(
                col("vendor_id").isNotNull() & (col(PICKUP) <= col(LOAD_TIMESTAMP))
            )
        )
        .groupBy("vendor_id")
        .agg(
            F.sum("trips").alias("total_trips"),
            F.max("last_load").alias("last_load"),
            F.max("last_pickup").alias("last_pickup"),
            largest_gap["start"].alias("silent_from"),
            largest_gap["end"].alias("silent_until"),
            F.max(missed_trips).alias("missed_trips"),
            status.alias("status"),
        )
    )
