"""Impute values for paid trips that cleaning rejects because of a single bad meter reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_add, when

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.operators.cleaning import (
    filter_plausible_durations,
    rejected_trips,
    cast_to_staging_types,
    valid_trips,
    with_metrics,
)
from flagfall.operators.joins import lookup_join
from flagfall.operators.quantiles import exact_quantiles
from flagfall.schema import DROPOFF, PICKUP, ROUTE_KEY, STAGING_SCHEMA
from flagfall.sources.table import Table
from flagfall.sources.warehouse import STAGING, Warehouse


def _route_medians(trips_df: DataFrame, min_trips: int) -> DataFrame:
    """Return the median distance and duration of each route with at least ``min_trips`` trips of plausible duration."""
    measures = {"usual_miles": "trip_distance", "usual_seconds": "seconds"}
    unpivoted_measures = explode_structs(
        *[
            make_struct(measure=lit(name), value=column)
            for name, column in measures.items()
        ]
    )
    return (
        exact_quantiles(
            filter_plausible_durations(trips_df).select(*ROUTE_KEY, unpivoted_measures),
            [*ROUTE_KEY, "measure"],
            "value",
            median=50,
        )
        .filter(col("group_rows") >= min_trips)
        .groupBy(*ROUTE_KEY)
        .agg(
            *[
                F.max(when(col("measure") == name, col("median"))).alias(name)
                for name in measures
            ]
        )
    )


def repaired_trips(raw_df: DataFrame, min_trips: int = 5) -> DataFrame:
    """Impute the distance or dropoff time of rejected trips from route medians and return them as staging rows.

    A trip qualifies if it has a positive fare and violates only the distance rule or only the time order rule.
    A trip that violates both was probably cancelled. ``estimated_column`` names the imputed column.
    """
    has_invalid_distance = col("reasons") == "distance"
    has_invalid_dropoff = col("reasons") == "time_order"
    candidates_df = cast_to_staging_types(rejected_trips(raw_df)).filter(
        (col("fare_amount") > 0)
        & col(PICKUP).isNotNull()
        & (has_invalid_distance | has_invalid_dropoff)
    )
    imputed_dropoff = timestamp_add(
        "SECOND", col("usual_seconds").cast("bigint"), col(PICKUP)
    )
    repaired_df = lookup_join(
        candidates_df, _route_medians(valid_trips(raw_df), min_trips), ROUTE_KEY
    ).withColumns(
        {
            "trip_distance": when(has_invalid_distance, col("usual_miles")).otherwise(
                col("trip_distance")
            ),
            DROPOFF: when(has_invalid_dropoff, imputed_dropoff).otherwise(col(DROPOFF)),
            "estimated_column": when(has_invalid_distance, "trip_distance").otherwise(
                DROPOFF
            ),
        }
    )
    return with_metrics(repaired_df).select(*STAGING_SCHEMA.names, "estimated_column")


def store_repaired_trips(warehouse: Warehouse, raw_df: DataFrame) -> Table:
    """Write :func:`repaired_trips` to a separate table so reports do not treat imputed values as measured."""
    table = warehouse.table(STAGING, "repaired_trips", PICKUP)
    table.replace(repaired_trips(raw_df))
    return table
