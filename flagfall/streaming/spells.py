"""Sessionize each zone's pickups into periods of continuous demand, stored as "spells".

``session_window`` would send all of a zone's trips to one task and needs a watermark to emit changes.
Instead, pickups are pre-aggregated into time slots as long as the maximum gap. Pickups in one slot always belong to
the same session, so sessions can be derived from the slots alone, and each zone has a fixed number of slots per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, timestamp_add
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import to_epoch_seconds, calendar_date, month_of
from flagfall.functions.metrics import total_revenue, total_trips
from flagfall.functions.numbers import integer_divide
from flagfall.operators.cleaning import conform_to_raw_schema, valid_trips
from flagfall.schema import PICKUP
from flagfall.sources.scratch import materialized
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, Warehouse
from flagfall.streaming.runner import batch_sink

MAX_GAP_SECONDS = 1800


def sessions_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per zone and session, partitioned by end month for matching against new pickups."""
    return warehouse.table(FINAL, "busy_spells", "spell_end")


def aggregate_pickup_slots(trips_df: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate pickups into one partial session per zone and time slot."""
    return (
        trips_df.groupBy(
            "pu_location_id",
            integer_divide(to_epoch_seconds(PICKUP), max_gap).alias("slot"),
        )
        .agg(
            F.min(PICKUP).alias("spell_start"),
            F.max(PICKUP).alias("spell_end"),
            total_trips(),
            total_revenue(),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame, max_gap: int) -> DataFrame:
    """Merge sessions in the same zone that overlap or are at most ``max_gap`` seconds apart."""
    zone_window = Window.partitionBy("pu_location_id").orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "breaks",
            col("spell_start") > timestamp_add("SECOND", lit(max_gap), max_prior_end),
        )
        .withColumn("spell", count_if("breaks").over(zone_window))
        .groupBy("pu_location_id", "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )
        .drop("spell")
    )


def _find_candidate_months(table: Table, slots_df: DataFrame, max_gap: int) -> set[int]:
    """Return the months with stored sessions that may merge with the slots, pruning sessions that ended too early."""
    bounds_df = slots_df.groupBy("pu_location_id", month_of("spell_start")).agg(
        timestamp_add("SECOND", lit(-max_gap), F.min("spell_start")).alias("earliest"),
        timestamp_add("SECOND", lit(max_gap), F.max("spell_end")).alias("latest"),
    )
    start_date = bounds_df.agg(
        greatest(calendar_date(F.min("earliest")), expr("DATE '0001-01-01'"))
    ).first()[0]
    overlaps_bounds = (col("spell_end") >= col("earliest")) & (
        col("spell_start") <= col("latest")
    )
    return set(
        table.rows_per_month(
            table.between(start_date)
            .join(bounds_df, "pu_location_id")
            .filter(overlaps_bounds)
        )
    )


def track_busy_spells(
    warehouse: Warehouse, raw: DataFrame, max_gap: int = MAX_GAP_SECONDS
) -> DataStreamWriter:
    """Maintain per-zone sessions in which consecutive pickups are at most ``max_gap`` seconds apart.

    A late pickup may bridge two stored sessions, in which case the merged session replaces both. Each micro-batch
    rewrites only the months containing its own pickups or the sessions they may merge with.
    """
    table = sessions_table(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with materialized(
            aggregate_pickup_slots(batch_df, max_gap), "slots"
        ) as sessions_df:
            months = set(table.rows_per_month(sessions_df))
            if months and table.exists():
                months |= _find_candidate_months(table, sessions_df, max_gap)
                sessions_df = sessions_df.unionByName(table.read(months))
            table.amend(batch_id, months, merge_sessions(sessions_df, max_gap))

    pickups_df = valid_trips(conform_to_raw_schema(raw)).select(
        "pu_location_id", PICKUP, "total_amount"
    )
    return batch_sink(warehouse, "spells", pickups_df, process_batch)
