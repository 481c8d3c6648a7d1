"""Fleet metrics: concurrent trips, net flow per zone and wait times.

Trips are pre-aggregated per second or hour before any window function runs, and each window covers about an
hour or a day. Window partition sizes are therefore bounded, however many trips share a zone or a timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from flagfall.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    HOURS_OF_DAY,
    to_epoch_seconds,
    from_epoch_seconds,
)
from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.numbers import integer_divide, sum_or_zero
from flagfall.schema import DROPOFF, PICKUP


def hourly_fleet_load(
    trips: DataFrame, max_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Compute active trips, occupied seconds and peak concurrency for each clock hour.

    A trip is active over the half-open interval [pickup, dropoff). Durations under one second or over
    ``max_seconds`` are excluded as timestamp errors. Trips are split at hour boundaries, so each hour is
    an independent sweep-line pass over start and end events.
    """
    start = col("start")
    end = col("end")
    hour = col("hour")
    hours = sequence(
        integer_divide(start, SECONDS_PER_HOUR),
        integer_divide(end - 1, SECONDS_PER_HOUR),
    )
    boundaries = explode_structs(
        make_struct(
            second=greatest(start - hour * SECONDS_PER_HOUR, lit(0)), change=lit(1)
        ),
        make_struct(
            second=least(end - hour * SECONDS_PER_HOUR, lit(SECONDS_PER_HOUR)),
            change=lit(-1),
        ),
    )
    return (
        trips.select(
            to_epoch_seconds(PICKUP).alias("start"),
            to_epoch_seconds(DROPOFF).alias("end"),
        )
        .select(
            start,
            end,
            explode(when((end - start).between(1, max_seconds), hours)).alias("hour"),
        )
        .select(hour, boundaries)
        .groupBy(hour, "second")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn(
            "under_way",
            F.sum("change").over(Window.partitionBy(hour).orderBy("second")),
        )
        .groupBy(hour)
        .agg(
            from_epoch_seconds(hour * SECONDS_PER_HOUR).alias("hour_start"),
            F.sum("starts").alias("active_trips"),
            F.sum(-col("change") * col("second")).alias("occupied_seconds"),
            F.max("under_way").alias("peak_concurrent"),
        )
        .drop("hour")
    )


def _to_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup and a dropoff event with ``location_id``, ``time`` and ``is_pickup``."""
    return trips.select(
        explode_structs(
            make_struct(location_id="pu_location_id", time=PICKUP, is_pickup=lit(True)),
            make_struct(
                location_id="do_location_id", time=DROPOFF, is_pickup=lit(False)
            ),
        )
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone for all 24 hours of the day, with a running total from midnight."""
    is_pickup = col("is_pickup")
    counts = try_element_at("by_hour", "trip_hour")
    return (
        _to_trip_events(trips)
        .groupBy("location_id", F.hour("time").alias("hour"))
        .agg(
            make_struct(
                pickups=count_if(is_pickup), dropoffs=count_if(~is_pickup)
            ).alias("counts")
        )
        .groupBy("location_id")
        .agg(map_from_entries(collect_list(struct("hour", "counts"))).alias("by_hour"))
        .withColumn("trip_hour", explode(lit(list(HOURS_OF_DAY))))
        .select(
            "location_id",
            "trip_hour",
            *[zeroifnull(counts[name]).alias(name) for name in ("pickups", "dropoffs")],
        )
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
        .withColumn(
            "running_inflow",
            F.sum("net_inflow").over(
                Window.partitionBy("location_id").orderBy("trip_hour")
            ),
        )
    )


def next_pickup_wait(trips: DataFrame, max_wait: int = SECONDS_PER_HOUR) -> DataFrame:
    """Aggregate the seconds from each dropoff to the zone's next strictly later pickup, by zone and hour of day.

    A dropoff is matched if the wait is at most ``max_wait``. The as-of join uses a descending window per zone
    and day. Pickups early in a day are replicated to the previous day's partition to match across midnight.
    """
    second = col("second")
    wait = col("wait")
    dropoffs = col("dropoffs")
    event_day = integer_divide(second, SECONDS_PER_DAY)
    lookahead = (
        Window.partitionBy("location_id", "day")
        .orderBy(second.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_matched = wait <= max_wait
    return (
        _to_trip_events(trips)
        .groupBy("location_id", to_epoch_seconds("time").alias("second"))
        .agg(
            bool_or("is_pickup").alias("has_pickup"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .withColumn(
            "day",
            explode(
                sequence(integer_divide(second - max_wait, SECONDS_PER_DAY), event_day)
            ),
        )
        .withColumn(
            "wait", F.min(when(col("has_pickup"), second)).over(lookahead) - second
        )
        .filter((col("day") == event_day) & (dropoffs > 0))
        .groupBy(
            "location_id",
            integer_divide(second % SECONDS_PER_DAY, SECONDS_PER_HOUR)
            .cast("int")
            .alias("dropoff_hour"),
        )
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            sum_or_zero(dropoffs, is_matched).alias("matched_dropoffs"),
            try_divide(
                sum_or_zero(wait * dropoffs, is_matched),
                sum_or_zero(dropoffs, is_matched),
            ).alias("avg_wait_seconds"),
            F.max(when(is_matched, wait)).alias("max_wait_seconds"),
        )
    )
