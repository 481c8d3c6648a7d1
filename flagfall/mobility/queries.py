"""Entry points that run the route, fleet and network analyses on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagfall.mobility import fleet, network, routes
from flagfall.sources.dataset import Dataset


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th percentile travel time per route and day part."""
    return routes.route_travel_times(Dataset(spark, data_dir).trips())


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose fare is an outlier relative to the route median."""
    return routes.route_fare_outliers(Dataset(spark, data_dir).trips())


def hourly_fleet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active trips, occupied seconds and peak concurrency for each clock hour."""
    return fleet.hourly_fleet_load(Dataset(spark, data_dir).trips())


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net vehicle inflow per zone and hour of day."""
    return fleet.zone_net_flow(Dataset(spark, data_dir).trips())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on the wait between a dropoff and the next pickup in the same zone."""
    return fleet.next_pickup_wait(Dataset(spark, data_dir).trips())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank in the trip graph."""
    return network.zone_flow_rank(Dataset(spark, data_dir).trips())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between each pair of connected zones, based on route medians."""
    return network.zone_fastest_paths(Dataset(spark, data_dir).trips())


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas so that most trips start and end in the same area."""
    dataset = Dataset(spark, data_dir)
    return network.zone_service_areas(dataset.trips(), dataset.zones())
