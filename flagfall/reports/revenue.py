"""Revenue reports by month, vendor, payment type and charge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    grouping_id,
    lit,
    try_divide,
    when,
)

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import pickup_month, total_revenue, total_trips
from flagfall.functions.numbers import (
    cents,
    cents_to_dollars,
    share_of_group_total,
    sum_or_zero,
)
from flagfall.schema import CHARGE_COLUMNS

TIP_BAND_WIDTH = 5
TOP_TIP_BAND = 50


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trip metrics by month, vendor and payment type, including all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (month 4, vendor 2, payment type 1) that distinguishes
    subtotals from null values. Trips are pre-aggregated so that the cube does not expand each one into eight rows.
    """
    dimensions = ("pickup_month", "vendor_id", "payment_type")
    pre_aggregated = trips.groupBy(pickup_month(), "vendor_id", "payment_type").agg(
        total_trips(), F.sum("trip_distance").alias("miles"), total_revenue()
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rollup_level"),
            F.sum("total_trips").alias("total_trips"),
            (F.sum("miles") / F.sum("total_trips")).alias("avg_trip_distance"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .select(
            "rollup_level",
            *dimensions,
            "total_trips",
            "avg_trip_distance",
            "total_revenue",
        )
    )


def revenue_by_charge(trips: DataFrame) -> DataFrame:
    """Break down monthly revenue into the nine charges, summing in cents to keep totals exact."""

    def build_charge_metrics(charge: str) -> Column:
        return make_struct(
            charge=lit(charge),
            charged_trips=count_if(col(charge) != 0),
            missing_trips=count("*") - count(charge),
            amount=cents_to_dollars(sum_or_zero(charge)),
            revenue_share=try_divide(sum_or_zero(charge), F.sum("total_amount")),
        )

    return (
        trips.select(
            pickup_month(),
            *[cents(name).alias(name) for name in (*CHARGE_COLUMNS, "total_amount")],
        )
        .groupBy("pickup_month")
        .agg(explode_structs(*map(build_charge_metrics, CHARGE_COLUMNS)))
    )


def tip_patterns(trips: DataFrame) -> DataFrame:
    """Compute the tip ratio distribution per payment type, in bands of five percentage points.

    Negative ratios go to band -5, and ratios of 50 or more to band 50. A null ratio gives a null band.
    """
    ratio = col("tip_ratio_pct")
    band = (
        when(ratio < 0, -TIP_BAND_WIDTH)
        .when(ratio >= TOP_TIP_BAND, TOP_TIP_BAND)
        .otherwise(floor(ratio / TIP_BAND_WIDTH) * TIP_BAND_WIDTH)
    )
    return (
        trips.groupBy("payment_type", band.cast("int").alias("tip_band"))
        .agg(
            total_trips(),
            avg(ratio).alias("avg_tip_ratio_pct"),
            avg("fare_amount").alias("avg_fare"),
        )
        .select(
            "payment_type",
            "tip_band",
            "total_trips",
            share_of_group_total("total_trips", "payment_type").alias("payment_share"),
            "avg_tip_ratio_pct",
            "avg_fare",
        )
    )
