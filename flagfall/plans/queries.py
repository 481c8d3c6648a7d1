"""End-to-end maintenance jobs that run against a directory of input tables.

Jobs that write tables use a new scratch warehouse and read their results back from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.functions.clock import timestamp_ntz_lit
from flagfall.operators.cleaning import with_load_timestamp, to_staging
from flagfall.operators.loads import high_water_mark, load_group, is_loaded_at
from flagfall.plans import history
from flagfall.plans.archive import archive_report, archive_trips
from flagfall.plans.compaction import compact_raw
from flagfall.plans.corrections import apply_corrections, store_latest_trips
from flagfall.plans.extract import FIRST_MONTH, extract_plan
from flagfall.plans.quarantine import (
    build_staging_with_rejects,
    validate_and_publish_staging,
)
from flagfall.plans.raw_load import append_load, import_raw, load_raw, prepare_load
from flagfall.plans.repair import store_repaired_trips
from flagfall.plans.rollback import roll_back_load
from flagfall.plans.staging import (
    bootstrap_warehouse,
    backfill_months,
    build_staging,
    preview_rebuild,
    stage_load,
    update_staging,
)
from flagfall.plans.star import CODE_COLUMNS, facts_with_members, publish_star_schema
from flagfall.plans.stored_summary import refresh_daily_summary, summary_table
from flagfall.schema import (
    DROPOFF,
    FILE_NAME,
    PICKUP,
    ROUTE_KEY,
    LOAD_TIMESTAMP,
    TRIP_KEY,
)
from flagfall.session import run_concurrently
from flagfall.sources.dataset import (
    ALL_LAYOUTS,
    AS_OF,
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    TEXT_LAYOUT,
    Dataset,
)
from flagfall.sources.warehouse import Warehouse

# Inclusive date ranges for typical dashboard queries; None leaves that end unbounded.
DASHBOARD_PERIODS = {
    "day": (date(2024, 3, 10), date(2024, 3, 10)),
    "week": (date(2024, 12, 30), date(2025, 1, 5)),
    "quarter": (date(2024, 1, 1), date(2024, 3, 31)),
    "until": (None, date(2023, 10, 31)),
    "since": (date(2025, 2, 15), None),
}


def extract_month_plan(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    run_date: date = AS_OF.date(),
) -> DataFrame:
    """Return the monthly files expected by ``run_date``, each marked ``fetch`` or ``skip``."""
    return extract_plan(Dataset(spark, data_dir).file_listing(), first_month, run_date)


def raw_first_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = AS_OF
) -> DataFrame:
    """Run the initial raw load from the legacy and current files, inferring the schema from both."""
    warehouse = Warehouse.scratch(spark)
    load_raw(
        warehouse,
        Dataset(spark, data_dir)
        .landing_folder(LEGACY_LAYOUT, CURRENT_LAYOUT)
        .layouts(),
        loaded_at,
    )
    return warehouse.raw.read()


def raw_load_merge(
    spark: SparkSession, data_dir: str, loaded_at: datetime = AS_OF
) -> DataFrame:
    """Append new trips from all landed files and return the raw table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    layout_dfs, _ = run_concurrently(
        spark,
        lambda: dataset.landing_folder(*ALL_LAYOUTS).layouts(),
        lambda: import_raw(warehouse, dataset.raw()),
    )
    load_raw(warehouse, layout_dfs, loaded_at)
    return warehouse.raw.read()


def raw_schema_evolution(
    spark: SparkSession, data_dir: str, loaded_at: datetime = AS_OF
) -> DataFrame:
    """Load the current files into a legacy-schema raw table, adding their new columns and the load timestamp."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    import_raw(warehouse, dataset.table(LEGACY_LAYOUT).drop(FILE_NAME))
    load_raw(
        warehouse,
        [dataset.table(CURRENT_LAYOUT).drop(FILE_NAME)],
        loaded_at,
        evolve=True,
    )
    return warehouse.raw.read()


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after compaction has removed exact duplicates."""
    warehouse = Warehouse.scratch(spark)
    import_raw(warehouse, Dataset(spark, data_dir).raw())
    compact_raw(warehouse)
    return warehouse.raw.read()


def staging_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging table from all raw rows."""
    warehouse = Warehouse.scratch(spark)
    build_staging(warehouse, Dataset(spark, data_dir).raw())
    return warehouse.staging.read()


def staging_from_text_times(
    spark: SparkSession, data_dir: str, loaded_at: datetime = AS_OF
) -> DataFrame:
    """Build the staging table from input with uppercase column names and string timestamps."""
    warehouse = Warehouse.scratch(spark)
    build_staging(
        warehouse,
        with_load_timestamp(Dataset(spark, data_dir).table(TEXT_LAYOUT), loaded_at),
    )
    return warehouse.staging.read()


def staging_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    previous_run_times: Sequence[datetime] = (
        datetime(2024, 9, 15),
        datetime(2025, 1, 15),
    ),
) -> DataFrame:
    """Update staging incrementally from raw as of each previous run time, then from the full raw table."""
    raw_df = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    for run_time in previous_run_times:
        update_staging(
            warehouse, raw_df.filter(col(LOAD_TIMESTAMP) < timestamp_ntz_lit(run_time))
        )
    update_staging(warehouse, raw_df)
    return warehouse.staging.read()


def staging_rebuild_preview(
    spark: SparkSession,
    data_dir: str,
    previous_run_time: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Build staging as of ``previous_run_time``, update it, and return the rows a full refresh would change."""
    raw_df = Dataset(spark, data_dir).raw()
    warehouse = Warehouse.scratch(spark)
    build_staging(
        warehouse,
        raw_df.filter(col(LOAD_TIMESTAMP) < timestamp_ntz_lit(previous_run_time)),
    )
    update_staging(warehouse, raw_df)
    return preview_rebuild(warehouse, raw_df)


def corrections_upsert(
    spark: SparkSession, data_dir: str, loaded_at: datetime = AS_OF
) -> DataFrame:
    """Upsert trips from the current files and return the staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_staging(warehouse, dataset.raw())
    apply_corrections(warehouse, dataset.table(CURRENT_LAYOUT), loaded_at)
    return warehouse.staging.read()


def month_backfill(
    spark: SparkSession,
    data_dir: str,
    months: Iterable[date] = (date(2023, 11, 1), date(2024, 4, 1)),
    loaded_at: datetime = AS_OF,
) -> DataFrame:
    """Backfill ``months`` from the legacy files and return monthly staging row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build_staging(warehouse, dataset.raw())
    return backfill_months(warehouse, dataset.table(LEGACY_LAYOUT), months, loaded_at)


def dedupe_latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each trip key, with the key's row count before deduplication."""
    latest_table = store_latest_trips(
        Warehouse.scratch(spark), Dataset(spark, data_dir).trips()
    )
    return latest_table.read().select(
        *TRIP_KEY, LOAD_TIMESTAMP, "total_amount", "trip_distance", *ROUTE_KEY, "copies"
    )


def daily_summary_incremental(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Build the daily summary incrementally over ``num_runs`` runs, processing loads in timestamp order."""
    trips_df = Dataset(spark, data_dir).trips()
    warehouse = Warehouse.scratch(spark)
    group_index = load_group(trips_df, num_runs)
    for run_index in range(num_runs):
        refresh_daily_summary(
            warehouse, trips_df.filter(group_index == run_index), f"run{run_index}"
        )
    return summary_table(warehouse).read()


def daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each day's reported trip count and revenue."""
    return history.daily_restatements(Dataset(spark, data_dir).trips())


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip's amounts with its validity period."""
    return history.store_trip_versions(
        Warehouse.scratch(spark), Dataset(spark, data_dir).trips()
    ).read()


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows quarantined by a staging build, with their rule violations."""
    return build_staging_with_rejects(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw()
    ).read()


def rejected_trip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid trips whose invalid distance or dropoff time was imputed from the route median."""
    return store_repaired_trips(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw()
    ).read()


def failed_test_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that passed cleaning but were quarantined for failing a not-null test."""
    quarantine_table = validate_and_publish_staging(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw()
    )
    return quarantine_table.read().select(
        *TRIP_KEY, LOAD_TIMESTAMP, "total_amount", "failed_columns"
    )


def history_archive(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 15),
    loaded_at: datetime = AS_OF,
) -> DataFrame:
    """Archive, load late-arriving legacy files, archive again, and report where each month's rows are stored."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    bootstrap_warehouse(warehouse, dataset.raw())
    archive_trips(warehouse, cutoff)
    append_load(
        warehouse,
        prepare_load(warehouse, [dataset.table(LEGACY_LAYOUT)]),
        loaded_at,
        LEGACY_LAYOUT,
    )
    stage_load(warehouse, LEGACY_LAYOUT)
    archive_trips(warehouse, cutoff)
    return archive_report(warehouse)


def trip_star_schema(
    spark: SparkSession,
    data_dir: str,
    previous_run_time: datetime = datetime(2025, 1, 15),
) -> DataFrame:
    """Publish the star schema in two runs split at ``previous_run_time`` and return facts joined to dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    is_earlier_load = col(LOAD_TIMESTAMP) < timestamp_ntz_lit(previous_run_time)
    for run_id, load_filter in {
        "first": is_earlier_load,
        "second": ~is_earlier_load,
    }.items():
        publish_star_schema(
            warehouse,
            to_staging(dataset.raw().filter(load_filter)),
            dataset.zones(),
            run_id,
        )
    zone_columns = [
        f"{prefix}_{name}"
        for prefix in ("pu", "do")
        for name in ("zone_key", "location_id", "zone_name", "district")
    ]
    measures = (PICKUP, DROPOFF, "trip_distance", "total_amount")
    day_columns = ("day_key", "trip_day", "trip_weekday")
    return facts_with_members(warehouse).select(
        *measures, *day_columns, *zone_columns, "codes_key", *CODE_COLUMNS
    )
