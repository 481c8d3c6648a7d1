"""From raw rows to staging rows: the validity rules, the staging names and the derived figures.

Functions here expect the raw layer's columns (``schema.RAW_SCHEMA``); :func:`conform` provides them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flagfall.functions import metrics
from flagfall.functions.clock import cut_to_seconds, load_time, timestamp_ntz_lit
from flagfall.functions.columns import all_of, matching_condition_names
from flagfall.functions.numbers import whole
from flagfall.operators.alignment import align_to_schema
from flagfall.schema import (
    DROPOFF,
    PICKUP,
    RAW_SCHEMA,
    STAGING_NAMES,
    STAGING_SCHEMA,
    LOAD_TIMESTAMP,
)

# Trips outside these miles are meter faults.
MIN_DISTANCE = 0.1
MAX_DISTANCE = 100.0
# Trips outside these seconds stay in staging, but say nothing about travel times.
MIN_SECONDS = 60
MAX_SECONDS = 10_800


def conform_to_raw_schema(rows: DataFrame) -> DataFrame:
    """Trip rows of any file layout with the raw layer's names and types."""
    return align_to_schema(rows, RAW_SCHEMA)


def with_load_timestamp(rows: DataFrame, moment: datetime | None = None) -> DataFrame:
    """``rows`` marked with the time of their load, by default the present."""
    return rows.withColumn(LOAD_TIMESTAMP, timestamp_ntz_lit(load_time(moment)))


def validation_rules() -> dict[str, Column]:
    """What a trip must meet to reach staging, by name. A rule that is null is not met."""
    return {
        "fare": col("fare_amount") >= 0,
        "total": col("total_amount") >= 0,
        "time_order": col(PICKUP) < col(DROPOFF),
        "distance": col("trip_distance").between(MIN_DISTANCE, MAX_DISTANCE),
        "pickup_location": col("pulocationid").isNotNull(),
        "dropoff_location": col("dolocationid").isNotNull(),
    }


def is_valid() -> Column:
    """All rules as one filter, in a form that reaches the Parquet reader. It may be null."""
    return all_of(validation_rules().values())


def is_rejected() -> Column:
    """True for exactly the rows that :func:`is_valid` drops; never null."""
    return ~is_valid().eqNullSafe(True)


def rule_violations() -> dict[str, Column]:
    """For each rule, whether the row breaks it; never null."""
    return {name: ~rule.eqNullSafe(True) for name, rule in validation_rules().items()}


def rejected_trips(raw: DataFrame) -> DataFrame:
    """The raw rows that cleaning drops, with every rule they break in ``reasons``."""
    return raw.filter(is_rejected()).withColumn(
        "reasons", matching_condition_names(rule_violations())
    )


def cast_to_staging_types(raw: DataFrame) -> DataFrame:
    """Raw rows, valid or not, under the staging names and with whole counts and codes."""
    renamed = raw.withColumnsRenamed(STAGING_NAMES)
    return renamed.withColumns(
        {name: whole(name) for name in ("passenger_count", "ratecode_id")}
    )


def with_metrics(trips: DataFrame) -> DataFrame:
    """Add ``seconds`` and the derived staging columns. Those that a query does not use cost nothing."""
    seconds = col("seconds")
    return trips.withColumn("seconds", metrics.trip_seconds()).withColumns(
        {
            "trip_duration": metrics.duration_minutes(seconds),
            "trip_speed": metrics.speed_mph(col("trip_distance"), seconds),
            "tip_ratio_pct": metrics.tip_ratio_pct(
                col("tip_amount"), col("fare_amount")
            ),
        }
    )


def valid_trips(raw: DataFrame) -> DataFrame:
    """The valid rows with the staging columns; repeats stay. This is what reports and models read."""
    return with_metrics(cast_to_staging_types(raw.filter(is_valid()))).to(
        STAGING_SCHEMA
    )


def to_staging(raw: DataFrame) -> DataFrame:
    """The valid rows as the staging table stores them, which is stamped to the second."""
    return valid_trips(raw.withColumn(LOAD_TIMESTAMP, cut_to_seconds(LOAD_TIMESTAMP)))


def filter_plausible_durations(trips: DataFrame) -> DataFrame:
    """The valid trips whose length can be believed, with that length in ``seconds``."""
    return trips.withColumn("seconds", metrics.trip_seconds()).filter(
        col("seconds").between(MIN_SECONDS, MAX_SECONDS)
    )
