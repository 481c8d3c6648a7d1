"""Upserts of trip corrections directly into staging, since the insert-only raw load would skip them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flagfall.operators.cleaning import (
    conform_to_raw_schema,
    is_valid,
    with_load_timestamp,
    to_staging,
)
from flagfall.operators.merge import deduplicate_by_key, mark_conflicts
from flagfall.plans.staging import merge_into_staging, stage_pending_loads
from flagfall.schema import PICKUP, RAW_KEY, ROUTE_KEY, LOAD_TIMESTAMP, TRIP_KEY
from flagfall.session import run_concurrently
from flagfall.sources.merges import append_new_records
from flagfall.sources.scratch import materialized, unique_suffix
from flagfall.sources.table import Table
from flagfall.sources.warehouse import STAGING, Warehouse


class MergeConflictError(RuntimeError):
    """Raised when a batch contains different rows for the same trip key, making the upsert ambiguous."""


def apply_corrections(
    warehouse: Warehouse,
    landed: DataFrame,
    moment: datetime | None = None,
    *,
    fail_on_conflict: bool = False,
) -> Table:
    """Upsert the valid ``landed`` rows into staging after removing exact duplicates.

    Rows with null or conflicting keys are written, with a ``reason``, to a quarantine table, which is returned.
    With ``fail_on_conflict``, a batch with conflicting keys raises :class:`MergeConflictError` instead.
    """
    corrections_df = with_load_timestamp(
        conform_to_raw_schema(landed).filter(is_valid()), moment
    ).distinct()
    quarantine_table = warehouse.table(STAGING, "corrections_set_aside", PICKUP)
    batch_name = f"corrections-{unique_suffix()}"
    reason = col("reason")
    with materialized(
        mark_conflicts(corrections_df, RAW_KEY), "corrections"
    ) as batch_df:
        if fail_on_conflict and (
            conflict_count := batch_df.filter(reason == "conflict").count()
        ):
            raise MergeConflictError(
                f"{conflict_count} rows share their trip key with a different row"
            )
        stage_pending_loads(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: append_new_records(
                quarantine_table, batch_df.filter(reason.isNotNull()), batch_name
            ),
            lambda: merge_into_staging(
                warehouse, to_staging(batch_df.filter(reason.isNull())), batch_name
            ),
        )
    return quarantine_table


def store_latest_trips(warehouse: Warehouse, trips: DataFrame) -> Table:
    """Store the most recently loaded row for each trip key, so the result can be merged without conflicts.

    Ties within a load are broken by highest total amount, distance and zone IDs. Rows with a null vendor are all kept.
    """
    latest_df = deduplicate_by_key(
        trips,
        TRIP_KEY,
        order=(LOAD_TIMESTAMP, "total_amount", "trip_distance", *ROUTE_KEY),
    )
    table = warehouse.table(STAGING, "latest_trips", PICKUP)
    table.replace(latest_df)
    return table
