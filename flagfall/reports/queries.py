"""Query entry points that run the business reports on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.reports import calendar, geography, revenue
from flagfall.sources.dataset import Dataset


def weekday_hour_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report demand, speed and revenue by weekday and hour."""
    return calendar.weekday_hour_patterns(Dataset(spark, data_dir).trips())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily totals with week-over-week, month-to-date and year-over-year metrics."""
    return calendar.daily_trend(Dataset(spark, data_dir).trips())


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by month, vendor and payment type with all subtotals."""
    return revenue.revenue_cube(Dataset(spark, data_dir).trips())


def revenue_by_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fare, tips, tolls, tax and surcharges."""
    return revenue.revenue_by_charge(Dataset(spark, data_dir).trips())


def tip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tip ratio distribution for each payment type."""
    return revenue.tip_patterns(Dataset(spark, data_dir).trips())


def zone_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly metrics, trip share and rank per pickup zone."""
    dataset = Dataset(spark, data_dir)
    return geography.zone_monthly_summary(dataset.trips(), dataset.zones())


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes per month by trip count."""
    dataset = Dataset(spark, data_dir)
    return geography.top_routes(dataset.trips(), dataset.zones())


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, distance and revenue by origin and destination district."""
    dataset = Dataset(spark, data_dir)
    return geography.district_flows(dataset.trips(), dataset.zones())


def congestion_fee_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed inside and outside the congestion area before and after the fee took effect."""
    dataset = Dataset(spark, data_dir)
    return geography.congestion_fee_impact(dataset.trips(), dataset.zones())
