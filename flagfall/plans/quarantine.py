"""Build the staging table and write rejected rows to quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flagfall.functions.columns import all_not_null
from flagfall.operators.cleaning import (
    conform_to_raw_schema,
    rejected_trips,
    to_staging,
)
from flagfall.plans.staging import build_staging, replace_staging
from flagfall.quality.not_null import failed_columns, require_not_null
from flagfall.schema import NOT_NULL_COLUMNS, PICKUP
from flagfall.session import run_concurrently
from flagfall.sources.table import Table
from flagfall.sources.warehouse import STAGING, Warehouse


def build_staging_with_rejects(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Build staging and return a quarantine table of rejected raw rows with their rule violations."""
    quarantine_table = warehouse.table(STAGING, "rejected_trips", PICKUP)
    rejected_df = rejected_trips(conform_to_raw_schema(raw_df))
    run_concurrently(
        warehouse.spark,
        lambda: quarantine_table.replace(rejected_df),
        lambda: build_staging(warehouse, raw_df),
    )
    return quarantine_table


def validate_and_publish_staging(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Publish rows that pass all not-null tests to staging and return a quarantine table of the failures.

    Uses write-audit-publish: the tests run on the written files, and a failure leaves the existing table in place.
    """
    candidates_df = to_staging(conform_to_raw_schema(raw_df))
    has_required_values = all_not_null(NOT_NULL_COLUMNS)
    quarantine_table = warehouse.table(STAGING, "failed_trips", PICKUP)
    quarantine_table.replace(
        candidates_df.filter(~has_required_values).withColumn(
            "failed_columns", failed_columns()
        )
    )
    replace_staging(
        warehouse, candidates_df.filter(has_required_values), audit=require_not_null
    )
    return quarantine_table
