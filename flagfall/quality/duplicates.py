"""Detection of duplicate trip keys and near-duplicate trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    struct,
)

from flagfall.functions.clock import MICROS_PER_SECOND, clock_micros
from flagfall.operators.joins import lookup_join
from flagfall.operators.merge import repeated_keys
from flagfall.operators.proximity import with_proximity_group, drop_isolated_points
from flagfall.schema import (
    DETAIL_COLUMNS,
    DROPOFF,
    PICKUP,
    RAW_KEY,
    ROUTE_KEY,
    LOAD_TIMESTAMP,
    TRIP_COLUMNS,
)
from flagfall.sources.scratch import materialize

# Columns that could extend the trip key, ordered from least to most likely to change in a correction.
KEY_EXTENSIONS = ("pulocationid", "dolocationid", "trip_distance", "total_amount")


def filter_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Return rows whose non-null trip key occurs more than once, detected using only the key columns."""
    return lookup_join(raw, repeated_keys(raw, RAW_KEY), RAW_KEY, "left_semi")


def duplicate_key_report(raw: DataFrame) -> DataFrame:
    """Count the rows, versions and loads of each duplicate trip key. Multiple versions would break an upsert."""
    return (
        filter_duplicate_keys(raw)
        .groupBy(col("vendorid").alias("vendor_id"), PICKUP, DROPOFF)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct(struct(*DETAIL_COLUMNS)).alias("versions"),
            count_distinct(LOAD_TIMESTAMP).alias("loads"),
            F.min(LOAD_TIMESTAMP).alias("first_load"),
            F.max(LOAD_TIMESTAMP).alias("last_load"),
        )
        .withColumn("is_conflict", col("versions") > 1)
    )


def trip_key_candidates(
    raw: DataFrame, extensions: Sequence[str] = KEY_EXTENSIONS
) -> DataFrame:
    """Measure the uniqueness of the trip key and of the candidate keys formed by adding ``extensions`` cumulatively.

    ``ambiguous_keys`` counts keys with multiple versions, and ``surplus_versions`` counts versions beyond the
    first per key. Versions with different zones are likely distinct trips that the merges treat as one.
    """
    extension_count = len(extensions) - bit_count(grouping_id())
    candidate_keys = [
        [*RAW_KEY, *extensions[:count]] for count in range(len(extensions) + 1)
    ]
    versions = col("versions")
    key_names = lit([",".join(key) for key in candidate_keys])
    # Single-version placeholders give every candidate key an output row without affecting its counts.
    placeholders = raw.sparkSession.tvf.explode(key_names).withColumn(
        "versions", lit(1)
    )
    return (
        filter_duplicate_keys(raw)
        .select(*TRIP_COLUMNS)
        .distinct()
        .groupingSets(candidate_keys, *RAW_KEY, *extensions)
        .agg(
            key_names[extension_count].alias("key_columns"),
            F.count("*").alias("versions"),
        )
        .select("key_columns", "versions")
        .union(placeholders)
        .groupBy("key_columns")
        .agg(
            count_if(versions > 1).alias("ambiguous_keys"),
            F.sum(versions - 1).alias("surplus_versions"),
        )
    )


def find_near_duplicate_trips(
    trips: DataFrame, tolerance_seconds: int = 10
) -> DataFrame:
    """Group records on the same route whose pickup and dropoff times both match within ``tolerance_seconds``.

    A record is a distinct (pickup, dropoff) pair, regardless of vendor. Grouping is transitive, so a group can
    span far more than the tolerance. Only groups of at least two records are returned.
    """
    radius = tolerance_seconds * MICROS_PER_SECOND
    points = trips.select(
        *ROUTE_KEY,
        PICKUP,
        DROPOFF,
        clock_micros(PICKUP).alias("x"),
        clock_micros(DROPOFF).alias("y"),
    )
    records = materialize(
        drop_isolated_points(points, ROUTE_KEY, radius)
        .groupBy(*points.columns)
        .count(),
        "records",
    )
    earliest = F.min(struct(PICKUP, DROPOFF))
    return (
        with_proximity_group(records, ROUTE_KEY, radius)
        .groupBy(*ROUTE_KEY, "group")
        .agg(
            earliest[PICKUP].alias("first_pickup"),
            earliest[DROPOFF].alias("first_dropoff"),
            F.max(PICKUP).alias("last_pickup"),
            F.count("*").alias("records"),
            F.sum("count").alias("row_count"),
        )
        .filter(col("records") > 1)
        .drop("group")
    )
