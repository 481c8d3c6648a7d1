"""Maintain a materialized daily summary so readers can avoid the view's scan of staging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, when

from flagfall.functions.clock import midnight_of
from flagfall.functions.metrics import total_revenue, total_trips
from flagfall.schema import PICKUP, LOAD_TIMESTAMP, TRIP_KEY
from flagfall.sources.merges import upsert_summary
from flagfall.sources.table import Table
from flagfall.sources.warehouse import FINAL, STAGING, Warehouse


def summary_table(warehouse: Warehouse) -> Table:
    """Return the summary table: one row per pickup day, with the latest load timestamp of its trips as ``last_load``."""
    return warehouse.table(FINAL, "stored_daily_summary", "trip_date")


def _latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest ledger entry per trip key. Entries with a null vendor never match, so all are kept."""
    null_vendor_key = when(col("vendor_id").isNull(), col(LOAD_TIMESTAMP))
    latest_metrics = [
        max_by(name, LOAD_TIMESTAMP).alias(name)
        for name in ("total_trips", "miles", "total_revenue")
    ]
    return entries_df.groupBy(*TRIP_KEY, null_vendor_key).agg(
        *latest_metrics, F.max(LOAD_TIMESTAMP).alias("last_load")
    )


def refresh_daily_summary(
    warehouse: Warehouse, trips_df: DataFrame, run_id: str
) -> None:
    """Incrementally refresh the summary with the valid trips from one or more complete loads.

    A narrow, append-only ledger stores metrics per trip key and load.
    Only days present in ``trips_df`` are reaggregated from it. Idempotent per ``run_id``.
    """
    ledger_table = warehouse.table(STAGING, "summary_ledger", PICKUP)
    entries_df = trips_df.groupBy(*TRIP_KEY, LOAD_TIMESTAMP).agg(
        total_trips(), F.sum("trip_distance").alias("miles"), total_revenue()
    )
    written_partitions = ledger_table.write(entries_df, run_id)
    affected_months = {partition.month for partition in written_partitions}

    pickup_day = midnight_of(PICKUP)
    # Safe to broadcast: at most one row per calendar day.
    affected_days_df = broadcast(
        ledger_table.scan(written_partitions)
        .select(pickup_day.alias("touched"))
        .distinct()
    )
    daily_metrics_df = (
        _latest_entries(
            ledger_table.read(affected_months).join(
                affected_days_df, pickup_day == col("touched"), "left_semi"
            )
        )
        .groupBy(pickup_day.alias("trip_date"))
        .agg(
            F.sum("total_trips").alias("total_trips"),
            (F.sum("miles") / F.sum("total_trips")).alias("avg_trip_distance"),
            F.sum("total_revenue").alias("total_revenue"),
            F.max("last_load").alias("last_load"),
        )
    )
    upsert_summary(
        summary_table(warehouse), daily_metrics_df, ["trip_date"], affected_months
    )
