"""Query entry points that run data quality tests and audits on a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.plans.extract import FIRST_MONTH
from flagfall.plans.staging import build_staging
from flagfall.quality import (
    charges,
    cleaning_effects,
    continuity,
    duplicates,
    expectations,
    freshness,
    landed_files,
    loads,
    not_null,
    reissues,
)
from flagfall.sources.dataset import (
    ALL_LAYOUTS,
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    TEXT_LAYOUT,
    Dataset,
)
from flagfall.sources.warehouse import Warehouse


def staging_not_null_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 16 not-null tests on the staging rows."""
    return not_null.not_null_report(Dataset(spark, data_dir).trips())


def staging_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test staging for accepted values, accepted ranges, zone referential integrity and trip key uniqueness."""
    dataset = Dataset(spark, data_dir)
    return expectations.expectation_report(dataset.trips(), dataset.zones())


def cleaning_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and amounts that each cleaning rule excludes from staging, per month and vendor."""
    return cleaning_effects.cleaning_rule_impact(Dataset(spark, data_dir).raw())


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, row count and pickup range of each file in the landing directory."""
    dataset = Dataset(spark, data_dir)
    return landed_files.file_inventory(
        dataset.file_listing(), dataset.landed(*ALL_LAYOUTS)
    )


def landing_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merged schema of all landed files."""
    return landed_files.schema_union_report(Dataset(spark, data_dir).layouts())


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each landed file and the raw table."""
    dataset = Dataset(spark, data_dir)
    return landed_files.schema_drift_report(
        dataset.table("raw_trips").schema, dataset.layouts()
    )


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trip timestamps delivered as formatted strings or epoch values."""
    return landed_files.parsed_trip_times(Dataset(spark, data_dir).table(TEXT_LAYOUT))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load of the current and legacy files."""
    dataset = Dataset(spark, data_dir)
    return reissues.merge_preview(
        dataset.raw(), dataset.landed(CURRENT_LAYOUT, LEGACY_LAYOUT)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections in the current files that the raw load would ignore."""
    dataset = Dataset(spark, data_dir)
    return reissues.ignored_corrections(dataset.raw(), dataset.landed(CURRENT_LAYOUT))


def reissued_month_diff(
    spark: SparkSession, data_dir: str, month: date = date(2025, 2, 1)
) -> DataFrame:
    """Compare a reissued monthly file with the raw table, per day."""
    dataset = Dataset(spark, data_dir)
    return reissues.reissued_month_diff(
        dataset.raw(), dataset.landed(CURRENT_LAYOUT), month
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, timing and rejected row counts of each load."""
    return loads.load_audit(Dataset(spark, data_dir).raw())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load's trips by arrival lag in months."""
    return loads.late_arrival_profile(Dataset(spark, data_dir).raw())


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and range of each raw column per load."""
    return loads.column_profile(Dataset(spark, data_dir).raw())


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate trip keys in the raw table."""
    return duplicates.duplicate_key_report(Dataset(spark, data_dir).raw())


def trip_key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that would remain ambiguous if the trip key included zones, distance and total amount."""
    return duplicates.trip_key_candidates(Dataset(spark, data_dir).raw())


def resent_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of near-duplicate trips with slightly different timestamps."""
    return duplicates.find_near_duplicate_trips(Dataset(spark, data_dir).trips())


def coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_MONTH,
    last_day: date = date(2025, 2, 28),
) -> DataFrame:
    """Find date ranges in the expected period with no trips or unusually low volume."""
    return continuity.coverage_gaps(
        Dataset(spark, data_dir).trips(), first_day, last_day
    )


def vendor_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's freshness status and largest activity gap."""
    return freshness.vendor_freshness(Dataset(spark, data_dir).trips())


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in trip feature distributions."""
    return continuity.monthly_drift(Dataset(spark, data_dir).trips())


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trip totals with the sum of their charges, per vendor and month."""
    return charges.fare_reconciliation(Dataset(spark, data_dir).trips())


def surcharge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each vendor's trips include the required tax and surcharges."""
    dataset = Dataset(spark, data_dir)
    return charges.surcharge_audit(dataset.trips(), dataset.zones())


def refund_netting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of refunded trips."""
    return charges.refund_netting(Dataset(spark, data_dir).raw())
