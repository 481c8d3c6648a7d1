"""Roll back a bad load without a full rebuild."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, when

from flagfall.operators.joins import lookup_join
from flagfall.operators.loads import is_loaded_at
from flagfall.schema import TRIP_KEY
from flagfall.sources.merges import read_merge_candidates
from flagfall.sources.scratch import materialized, unique_suffix
from flagfall.sources.table import BATCH_COLUMN, MONTH_COLUMN
from flagfall.sources.warehouse import Warehouse


def _restore_replaced_rows(warehouse: Warehouse, load_timestamp: datetime) -> None:
    """Restore the most recently replaced rows for each key whose staging rows all come from this load."""
    staging_table = warehouse.staging
    batch_id = f"rollback-{unique_suffix()}"
    affected_months = staging_table.rows_per_month(
        staging_table.read().filter(is_loaded_at(load_timestamp))
    )
    replaced_df = warehouse.displaced.scan().filter(
        col(MONTH_COLUMN).isin(*affected_months) & ~is_loaded_at(load_timestamp)
    )
    keys_df = replaced_df.select(
        *TRIP_KEY, BATCH_COLUMN, lit(None).cast("boolean").alias("withdrawn")
    )
    for existing_df in read_merge_candidates(staging_table, replaced_df, batch_id):
        keys_df = keys_df.union(
            existing_df.select(*TRIP_KEY, lit(None), is_loaded_at(load_timestamp))
        )
    batch_to_restore = when(bool_and("withdrawn"), F.max(BATCH_COLUMN)).alias(
        BATCH_COLUMN
    )
    with materialized(
        keys_df.groupBy(*TRIP_KEY).agg(batch_to_restore).dropna(), "predecessors"
    ) as restore_keys_df:
        staging_table.write(
            lookup_join(
                replaced_df, restore_keys_df, [*TRIP_KEY, BATCH_COLUMN], "left_semi"
            ).drop(MONTH_COLUMN, BATCH_COLUMN),
            batch_id,
        )


def roll_back_load(warehouse: Warehouse, load_timestamp: datetime) -> None:
    """Delete a load's rows from staging and raw, and restore exactly the rows they replaced.

    Only partitions containing the load are rewritten. Every step is idempotent, so an interrupted rollback
    can be rerun. The monthly run ingests the load's files again once they are reissued.
    """
    warehouse.staging.require()
    if warehouse.displaced.exists():
        _restore_replaced_rows(warehouse, load_timestamp)
    for table in (warehouse.displaced, warehouse.staging, warehouse.raw):
        table.withdraw(is_loaded_at(load_timestamp))
