"""Zone attribute lookups by location ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

AIRPORT, CONGESTION = "airport", "congestion"


def with_zone(
    rows: DataFrame, zones: DataFrame, location_col: str, **attributes: str
) -> DataFrame:
    """Add zone attributes, specified as ``new_name="zones column"``. They are null for unmatched location IDs.

    No broadcast hint is used: Spark broadcasts the lookup table automatically as long as it is small enough.
    """
    columns = [col(source).alias(name) for name, source in attributes.items()]
    return rows.join(
        zones.select(col("location_id").alias(location_col), *columns),
        location_col,
        "left",
    )


def with_zone_kinds(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_kind`` and ``dropoff_kind``."""
    trips = with_zone(trips, zones, "pu_location_id", pickup_kind="zone_kind")
    return with_zone(trips, zones, "do_location_id", dropoff_kind="zone_kind")


def has_zone_kind(kind: str) -> Column:
    """Check whether the pickup or dropoff zone is of this kind; never null. Requires :func:`with_zone_kinds`."""
    return col("pickup_kind").eqNullSafe(kind) | col("dropoff_kind").eqNullSafe(kind)
