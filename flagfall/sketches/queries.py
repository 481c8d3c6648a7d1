"""Entry points for running the approximate reports on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.sketches import distinct, estimates
from flagfall.sources.dataset import Dataset
from flagfall.sources.warehouse import Warehouse


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of distance, duration and total amount, per month and overall."""
    return estimates.trip_quantiles(Dataset(spark, data_dir).trips())


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative counts of distinct trip keys and routes from stored sketches."""
    sketch_table = distinct.store_load_sketches(
        Warehouse.scratch(spark), Dataset(spark, data_dir).raw()
    )
    return distinct.estimate_distinct_counts(sketch_table.read())


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, hour) pairs whose share of all trips reaches the heavy-hitter threshold."""
    return estimates.find_heavy_hitter_routes(Dataset(spark, data_dir).trips())


def approx_hourly_preview(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Estimate hourly trip counts and revenue from a 10% sample."""
    return estimates.hourly_preview(Dataset(spark, data_dir).trips(), seed)
