"""Archive old trips to reduce the data processed by jobs that rewrite or scan the live tables.

Loads still treat archived keys as already loaded, and reports still include archived trips.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from flagfall.functions.clock import month_of, timestamp_ntz_lit
from flagfall.functions.metrics import pickup_month
from flagfall.functions.numbers import sum_or_zero
from flagfall.plans.staging import stage_pending_loads
from flagfall.reports.views import define_views
from flagfall.schema import PICKUP
from flagfall.session import run_concurrently
from flagfall.sources.run_log import RunLog
from flagfall.sources.table import (
    BATCH_COLUMN,
    MONTH_COLUMN,
    Partition,
    Table,
    month_code,
)
from flagfall.sources.warehouse import RAW, STAGING, Warehouse


def _move_to_archive(
    live_table: Table, archive: Table, cutoff: datetime, run_log: RunLog, layer: str
) -> None:
    """Copy rows picked up before ``cutoff`` to the archive, then delete them from the live table.

    Both steps use only the partitions that existed when the move started.
    """
    is_before_cutoff = col(PICKUP) < timestamp_ntz_lit(cutoff)
    candidate_partitions = [
        partition
        for partition in live_table.partitions()
        if partition.month <= month_code(cutoff)
    ]
    candidate_partitions = [
        Partition(*partition)
        for partition in run_log.remember(f"list-{layer}", lambda: candidate_partitions)
    ]
    if archive.exists():
        archive.add_columns(live_table.schema)
    to_archive_df = (
        live_table.scan(candidate_partitions)
        .filter(is_before_cutoff)
        .drop(MONTH_COLUMN, BATCH_COLUMN)
    )
    run_log.once(
        f"copy-{layer}",
        lambda: archive.write(to_archive_df, run_log.name, clustered=True),
    )
    live_table.withdraw(is_before_cutoff, candidate_partitions)


def archive_trips(warehouse: Warehouse, cutoff: datetime) -> None:
    """Move rows picked up before ``cutoff`` from the raw and staging tables to their archives.

    Rows with a null pickup time stay in the live tables. An interrupted run leaves its trips
    double-counted until the next call, which first completes that run using its original cutoff.
    """
    with RunLog(warehouse, "archive") as run_log:
        run_cutoff = datetime.fromisoformat(
            run_log.remember("cutoff", cutoff.isoformat)
        )
        run_log.once("stage", lambda: stage_pending_loads(warehouse))
        live_tables = {RAW: warehouse.raw, STAGING: warehouse.staging}
        tasks = [
            partial(
                _move_to_archive,
                table,
                warehouse.archive(layer),
                run_cutoff,
                run_log,
                layer,
            )
            for layer, table in live_tables.items()
        ]
        run_concurrently(warehouse.spark, *tasks)
        define_views(warehouse)
    if run_cutoff != cutoff:
        archive_trips(warehouse, cutoff)


def archive_report(warehouse: Warehouse) -> DataFrame:
    """Return live and archived row counts for raw and staging by pickup month.

    Each month also includes the trip and revenue totals from the daily summary view.
    """
    tables = {
        "raw_live": warehouse.raw,
        "raw_archived": warehouse.archive(RAW),
        "staging_live": warehouse.staging,
        "staging_archived": warehouse.archive(STAGING),
    }
    view_columns = ("view_trips", "view_revenue")
    daily_df = warehouse.view("daily_summary").select(
        month_of("trip_date"), "total_trips", "total_revenue"
    )
    metrics_df = daily_df.toDF("pickup_month", *view_columns)
    for name, table in tables.items():
        counts_df = table.read().groupBy(pickup_month()).agg(count("*").alias(name))
        metrics_df = metrics_df.unionByName(counts_df, allowMissingColumns=True)
    return metrics_df.groupBy("pickup_month").agg(
        *[sum_or_zero(name).alias(name) for name in (*tables, *view_columns)]
    )
