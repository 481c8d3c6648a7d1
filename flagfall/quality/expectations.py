"""Data quality tests for staging: accepted values, accepted ranges, zone referential integrity and key uniqueness.

Real feeds always contain some violations, so a test only warns until its failure rate exceeds a threshold.
Nulls do not fail these tests; the not-null tests cover them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from flagfall.functions.columns import all_not_null, explode_structs, make_struct
from flagfall.functions.numbers import sum_or_zero
from flagfall.operators.cleaning import MAX_SECONDS, MIN_SECONDS
from flagfall.operators.zones import with_zone
from flagfall.schema import ROUTE_KEY, TRIP_KEY

# The documented codes for each column.
ACCEPTED_VALUES = {
    "payment_type": (0, 1, 2, 3, 4),
    "ratecode_id": (1, 2, 3, 4, 5, 99),
    "store_and_fwd_flag": ("Y", "N"),
}
# Inclusive (min, max) bounds for plausible values.
ACCEPTED_RANGES = {
    "passenger_count": (1, 9),
    "trip_duration": (MIN_SECONDS / 60, MAX_SECONDS / 60),
    "trip_speed": (1, 90),
    "tip_ratio_pct": (0, 100),
}


def _row_tests(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Evaluate all row-level tests in a single pass."""
    failure_conditions: dict[str, Column] = {
        **{
            f"accepted_values_{name}": ~col(name).isin(*codes)
            for name, codes in ACCEPTED_VALUES.items()
        },
        **{
            f"accepted_range_{name}": ~col(name).between(*bounds)
            for name, bounds in ACCEPTED_RANGES.items()
        },
    }
    for location_col in ROUTE_KEY:
        trips = with_zone(
            trips, zones, location_col, **{f"listed_{location_col}": "location_id"}
        )
        failure_conditions[f"listed_zone_{location_col}"] = col(
            f"listed_{location_col}"
        ).isNull()
    results = [
        make_struct(
            test=lit(name), rows_checked=count("*"), failures=count_if(condition)
        )
        for name, condition in failure_conditions.items()
    ]
    return trips.agg(explode_structs(*results))


def _unique_key_test(trips: DataFrame) -> DataFrame:
    """Test trip key uniqueness, counting each row beyond the first per non-null key as a failure."""
    return (
        trips.groupBy(*TRIP_KEY)
        .count()
        .agg(
            lit("unique_trip_key").alias("test"),
            sum_or_zero("count").alias("rows_checked"),
            sum_or_zero(col("count") - 1, all_not_null(TRIP_KEY)).alias("failures"),
        )
    )


def expectation_report(
    trips: DataFrame, zones: DataFrame, tolerated_share: float = 0.01
) -> DataFrame:
    """Return one row per test with its ``failures`` and a ``status`` of ``pass``, ``warn`` or ``fail``."""
    failures = col("failures")
    status = when(failures == 0, "pass").when(
        failures <= col("rows_checked") * tolerated_share, "warn"
    )
    return (
        _row_tests(trips, zones)
        .union(_unique_key_test(trips))
        .withColumn("status", status.otherwise("fail"))
    )
