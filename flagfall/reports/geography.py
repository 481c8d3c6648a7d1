"""Reports by zone, route and district.

Trips are aggregated by location ID before the lookup join and any ranking, so high-volume zones
do not cause data skew.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    rank,
    row_number,
    try_divide,
)

from flagfall.functions.clock import SECONDS_PER_HOUR, timestamp_ntz_lit
from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.metrics import (
    avg_trip_distance,
    pickup_month,
    total_revenue,
    total_trips,
)
from flagfall.functions.numbers import share_of_group_total, sum_or_zero
from flagfall.operators.cleaning import filter_plausible_durations
from flagfall.operators.zones import (
    CONGESTION,
    has_zone_kind,
    with_zone,
    with_zone_kinds,
)
from flagfall.schema import PICKUP, ROUTE_KEY

CONGESTION_FEE_START = datetime(2025, 1, 1)


def zone_monthly_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly metrics, trip share and rank per pickup zone. Zones with equal trip counts share a rank."""
    monthly_stats = trips.groupBy(pickup_month(), "pu_location_id").agg(
        total_trips(), avg_trip_distance(), total_revenue()
    )
    rank_window = Window.partitionBy("pickup_month").orderBy(desc("total_trips"))
    return with_zone(
        monthly_stats,
        zones,
        "pu_location_id",
        zone_name="zone_name",
        district="district",
    ).select(
        "pickup_month",
        "pu_location_id",
        "zone_name",
        "district",
        "total_trips",
        "avg_trip_distance",
        "total_revenue",
        share_of_group_total("total_trips", "pickup_month").alias("month_share"),
        rank().over(rank_window).alias("trip_rank"),
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes per month by trip count, breaking ties by ascending location IDs."""
    rank_window = Window.partitionBy("pickup_month").orderBy(
        desc("total_trips"), *ROUTE_KEY
    )
    return (
        trips.groupBy(pickup_month(), *ROUTE_KEY)
        .agg(total_trips(), total_revenue(), avg_trip_distance())
        .withColumn("route_rank", row_number().over(rank_window))
        .filter(col("route_rank") <= top_n)
        .transform(with_zone, zones, "pu_location_id", pickup_zone="zone_name")
        .transform(with_zone, zones, "do_location_id", dropoff_zone="zone_name")
        .select(
            "pickup_month",
            "route_rank",
            *ROUTE_KEY,
            "pickup_zone",
            "dropoff_zone",
            "total_trips",
            "total_revenue",
            "avg_trip_distance",
        )
    )


def district_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the district origin-destination matrix. Location IDs missing from the lookup map to a null district."""
    return (
        trips.groupBy(*ROUTE_KEY)
        .agg(total_trips(), F.sum("trip_distance").alias("miles"), total_revenue())
        .transform(with_zone, zones, "pu_location_id", from_district="district")
        .transform(with_zone, zones, "do_location_id", to_district="district")
        .groupBy("from_district", "to_district")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            count("*").alias("routes"),
            (F.sum("miles") / F.sum("total_trips")).alias("avg_trip_distance"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .withColumn(
            "origin_share", share_of_group_total("total_trips", "from_district")
        )
    )


def congestion_fee_impact(
    trips: DataFrame, zones: DataFrame, fee_start: datetime = CONGESTION_FEE_START
) -> DataFrame:
    """Compare speed before and after ``fee_start`` for trips starting or ending in the congestion area and all others.

    ``relative_ratio`` divides each group's speed ratio by the other group's to control for citywide changes.
    """
    in_congestion_area = has_zone_kind(CONGESTION)
    after_fee = col(PICKUP) >= timestamp_ntz_lit(fee_start)

    def avg_mph(condition: Column) -> Column:
        return try_divide(
            sum_or_zero("trip_distance", condition) * SECONDS_PER_HOUR,
            sum_or_zero("seconds", condition),
        )

    def speed_ratio(in_group: Column) -> Column:
        return avg_mph(in_group & after_fee) / avg_mph(in_group & ~after_fee)

    def build_metrics(name: str, in_group: Column) -> Column:
        return make_struct(
            zone_group=lit(name),
            trips_before=count_if(in_group & ~after_fee),
            trips_after=count_if(in_group & after_fee),
            mph_before=avg_mph(in_group & ~after_fee),
            mph_after=avg_mph(in_group & after_fee),
            speed_ratio=speed_ratio(in_group),
            relative_ratio=speed_ratio(in_group) / speed_ratio(~in_group),
            fee_collected=sum_or_zero("cbd_congestion_fee", in_group & after_fee),
        )

    return (
        with_zone_kinds(filter_plausible_durations(trips), zones)
        .agg(
            explode_structs(
                build_metrics(CONGESTION, in_congestion_area),
                build_metrics("other", ~in_congestion_area),
            )
        )
        .filter(col("trips_before") + col("trips_after") > 0)
    )
