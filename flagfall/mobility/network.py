"""Graph analysis of zones. Trips are aggregated into routes once, and the iterative algorithms run on those edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.operators.cleaning import filter_plausible_durations
from flagfall.operators.communities import find_communities
from flagfall.operators.graphs import symmetrize_edges, page_rank, shortest_paths
from flagfall.operators.quantiles import exact_quantiles
from flagfall.operators.zones import with_zone
from flagfall.sources.scratch import materialize


def _as_edges(trips: DataFrame) -> DataFrame:
    return trips.withColumnsRenamed({"pu_location_id": "src", "do_location_id": "dst"})


def _route_counts(trips: DataFrame) -> DataFrame:
    return materialize(
        _as_edges(trips).groupBy("src", "dst").agg(count("*").alias("weight")), "routes"
    )


def zone_flow_rank(trips: DataFrame, damping_factor: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, weighted by trip count, along with its inbound and outbound trip totals."""
    routes = _route_counts(trips)
    endpoints = explode_structs(
        make_struct(node="src", trips_out="weight", trips_in=lit(0)),
        make_struct(node="dst", trips_out=lit(0), trips_in="weight"),
    )
    traffic = (
        routes.select(endpoints)
        .groupBy("node")
        .agg(*[F.sum(name).alias(name) for name in ("trips_out", "trips_in")])
    )
    return (
        page_rank(routes, damping_factor)
        .join(traffic, "node")
        .withColumnRenamed("node", "location_id")
    )


def zone_fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path travel times between zones, along with the direct travel time where there is one.

    Edges are routes with at least ``min_trips`` trips of plausible duration, weighted by their median seconds.
    """
    inter_zone_trips = _as_edges(filter_plausible_durations(trips)).filter(
        col("src") != col("dst")
    )
    medians = exact_quantiles(inter_zone_trips, ["src", "dst"], "seconds", length=50)
    edges = materialize(
        medians.filter(col("group_rows") >= min_trips).drop("group_rows"), "legs"
    )
    return (
        shortest_paths(edges)
        .join(
            edges.withColumnRenamed("length", "direct_seconds"), ["src", "dst"], "left"
        )
        .withColumnsRenamed(
            {
                "src": "from_location_id",
                "dst": "to_location_id",
                "length": "travel_seconds",
                "hops": "legs",
            }
        )
    )


def zone_service_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into service areas by community detection. ``quality`` is the modularity over inter-zone trips.

    Communities are initialized from the districts, so the modularity is at least that of the districts.
    """
    routes = _route_counts(trips).filter(col("src") != col("dst"))
    degrees = (
        symmetrize_edges(routes)
        .groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("trip_ends"))
    )
    initial_communities = with_zone(degrees, zones, "node", district="district").select(
        "node", F.min("node").over(Window.partitionBy("district")).alias("community")
    )
    communities = find_communities(routes, initial_communities)
    return (
        communities.members()
        .join(degrees, "node")
        .select(
            col("node").alias("location_id"),
            F.min("node").over(Window.partitionBy("community")).alias("area_id"),
            "trip_ends",
            lit(communities.modularity).alias("quality"),
        )
    )
