"""Build and incrementally update the staging table.

Jobs read the warehouse's raw table unless an external source is passed as ``raw_df``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flagfall.functions.clock import to_epoch_seconds, year_month_key
from flagfall.functions.metrics import pickup_month
from flagfall.operators.cleaning import (
    conform_to_raw_schema,
    with_load_timestamp,
    to_staging,
)
from flagfall.operators.differences import diff_rows
from flagfall.operators.loads import filter_loaded_after
from flagfall.plans.raw_load import (
    import_raw,
    get_partitions_after,
    get_run_partitions,
    read_raw,
)
from flagfall.schema import PICKUP, LOAD_TIMESTAMP, TRIP_KEY
from flagfall.session import run_concurrently
from flagfall.sources.merges import upsert
from flagfall.sources.run_log import RunLog
from flagfall.sources.scratch import materialize
from flagfall.sources.table import BATCH_COLUMN, MONTH_COLUMN, Table, month_code
from flagfall.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_JOB, _START = "staging", "start"
# Sentinel watermarks: staging needs a full rebuild from raw, or exists but is empty.
_FROM_SCRATCH, _EMPTY = "scratch", "empty"


def _all_valid_rows(warehouse: Warehouse, raw_df: DataFrame | None) -> DataFrame:
    return to_staging(
        read_raw(warehouse) if raw_df is None else conform_to_raw_schema(raw_df)
    )


def replace_staging(
    warehouse: Warehouse,
    cleaned_df: DataFrame,
    audit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite the staging table with ``cleaned_df`` if it passes ``audit``.

    This supersedes any interrupted update. If the overwrite is interrupted, the next update rebuilds the table.
    """
    with RunLog(warehouse, _JOB, afresh=True) as run_log:
        run_log.remember(_START, lambda: _FROM_SCRATCH)
        warehouse.staging.replace(cleaned_df, clustered=True, audit=audit)
        warehouse.displaced.drop()


def build_staging(warehouse: Warehouse, raw_df: DataFrame | None = None) -> None:
    """Rebuild staging from all raw rows, shuffling only if a task has too many month partitions to write at once."""
    replace_staging(warehouse, _all_valid_rows(warehouse, raw_df))


def preview_rebuild(warehouse: Warehouse, raw_df: DataFrame | None = None) -> DataFrame:
    """Return the rows :func:`build_staging` would change; ``surplus`` counts copies added (negative if removed).

    A rebuild restores versions replaced by upserts and discards corrections and backfills, which are not in raw.
    """
    return diff_rows(
        _all_valid_rows(warehouse, raw_df), warehouse.staging.read(), PICKUP
    )


def bootstrap_warehouse(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Initialize a warehouse from an externally loaded raw table so monthly runs can continue from it."""
    if warehouse.raw.exists():
        raise FileExistsError(f"table {warehouse.raw.name} already exists")
    run_concurrently(
        warehouse.spark,
        lambda: import_raw(warehouse, raw_df),
        lambda: build_staging(warehouse, raw_df),
    )


def latest_stamp(table: Table) -> datetime | None:
    """Return the table's latest load timestamp to the second, scanning only data written since the last call."""

    def summarize_partitions(df: DataFrame) -> DataFrame:
        return df.groupBy(MONTH_COLUMN, BATCH_COLUMN).agg(
            to_epoch_seconds(F.max(LOAD_TIMESTAMP)).alias("latest")
        )

    partition_max_seconds = [
        summary["latest"] for summary in table.summaries("stamps", summarize_partitions)
    ]
    return max(
        (
            datetime.min + timedelta(seconds=seconds)
            for seconds in partition_max_seconds
            if seconds is not None
        ),
        default=None,
    )


def merge_into_staging(
    warehouse: Warehouse,
    trips_df: DataFrame,
    batch_id: str,
    *,
    latest_by: str | None = None,
    clustered: bool = False,
) -> None:
    """Upsert cleaned rows by trip key, saving the replaced rows for rollback."""
    staging_table = warehouse.staging
    displaced_table = warehouse.displaced
    upsert(
        staging_table,
        trips_df,
        TRIP_KEY,
        batch_id,
        latest_by=latest_by,
        clustered=clustered,
        displaced=displaced_table,
    )


def _get_start_watermark(warehouse: Warehouse) -> str:
    if not warehouse.staging.exists():
        return _FROM_SCRATCH
    watermark = max(
        filter(None, map(latest_stamp, warehouse.staged_tables())), default=None
    )
    return watermark.isoformat() if watermark else _EMPTY


def update_staging(
    warehouse: Warehouse, raw_df: DataFrame | None = None, *, refill_empty: bool = False
) -> None:
    """Upsert valid raw rows loaded after the staging watermark by trip key, or build staging if it is missing.

    An empty staging table has no watermark and stays empty unless ``refill_empty`` is set.
    The starting watermark is logged before writing: a partial write advances the table's latest load
    timestamp, so a retry that recomputed the watermark would skip the remaining rows.
    """
    with RunLog(warehouse, _JOB) as run_log:
        start_watermark = run_log.remember(
            _START, lambda: _get_start_watermark(warehouse)
        )
        if start_watermark == _FROM_SCRATCH or (
            start_watermark == _EMPTY and refill_empty
        ):
            build_staging(warehouse, raw_df)
        elif start_watermark == _EMPTY:
            logger.warning(
                "%s is empty and stays so until it is rebuilt", warehouse.staging.name
            )
        else:
            watermark = datetime.fromisoformat(start_watermark)
            if raw_df is not None or get_partitions_after(warehouse, watermark):
                incremental_df = (
                    read_raw(warehouse, after=watermark)
                    if raw_df is None
                    else filter_loaded_after(conform_to_raw_schema(raw_df), watermark)
                )
                merge_into_staging(
                    warehouse, to_staging(incremental_df), run_log.name, clustered=True
                )


def stage_load(warehouse: Warehouse, run_id: str) -> None:
    """Idempotently upsert the valid rows that ``run_id`` appended to raw, regardless of load timestamp."""
    trips_df = to_staging(
        conform_to_raw_schema(warehouse.raw.scan(get_run_partitions(warehouse, run_id)))
    )
    merge_into_staging(warehouse, trips_df, run_id, clustered=True)


def stage_pending_loads(warehouse: Warehouse) -> None:
    """Stage pending raw loads. Call before writing newer rows, which would advance the watermark past those loads."""
    if warehouse.raw.exists():
        update_staging(warehouse)


def backfill_months(
    warehouse: Warehouse,
    landed: DataFrame,
    months: Iterable[date],
    moment: datetime | None = None,
) -> DataFrame:
    """Overwrite the given pickup months in staging with the valid ``landed`` rows for those months.

    Other months are unchanged. Returns monthly row counts before and after, read from the stored table.
    """
    stage_pending_loads(warehouse)
    staging_table = warehouse.staging
    before_df = materialize(
        staging_table.read()
        .groupBy(pickup_month())
        .agg(count("*").alias("rows_before")),
        "backfill",
    )
    month_codes = {month_code(month) for month in months}
    staging_table.replace(
        to_staging(with_load_timestamp(conform_to_raw_schema(landed), moment)),
        month_codes,
    )
    warehouse.displaced.withdraw(year_month_key(PICKUP).isin(*month_codes))
    after_df = (
        staging_table.read()
        .groupBy(pickup_month())
        .agg(
            count("*").alias("rows_after"),
            F.sum("total_amount").alias("revenue_after"),
            F.max(LOAD_TIMESTAMP).alias("latest_stamp"),
        )
    )
    return before_df.join(after_df, "pickup_month", "full").fillna(
        0, ["rows_before", "rows_after", "revenue_after"]
    )
