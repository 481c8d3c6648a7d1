"""Per-load audits of the raw table. Invalid and duplicate rows are included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    length,
    lit,
    posexplode,
    row_number,
)
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from flagfall.functions.clock import calendar_date, calendar_months_between
from flagfall.functions.columns import all_not_null
from flagfall.functions.metrics import trip_day
from flagfall.functions.numbers import share_of_group_total, sum_or_zero
from flagfall.operators.cleaning import is_valid, rule_violations
from flagfall.operators.loads import load_ts
from flagfall.schema import RAW_KEY, TRIP_SCHEMA


def load_audit(raw: DataFrame) -> DataFrame:
    """Report each load's row count and rule violations, plus days elapsed and volume ratio versus the previous load."""
    violations = rule_violations()
    load_stats = raw.groupBy(load_ts()).agg(
        count("*").alias("raw_rows"),
        *[
            count_if(violations[rule]).alias(f"bad_{rule}")
            for rule in ("fare", "total", "time_order", "distance")
        ],
        count_if(violations["pickup_location"] | violations["dropoff_location"]).alias(
            "bad_location"
        ),
        count_if(is_valid()).alias("valid_rows"),
        count_if(~all_not_null(RAW_KEY)).alias("null_key_rows"),
    )
    # This unpartitioned window processes only one row per load.
    load_window = Window.orderBy("load_ts")
    return load_stats.withColumns(
        {
            "days_since_previous": datediff(
                calendar_date("load_ts"),
                lag(calendar_date("load_ts")).over(load_window),
            ),
            "volume_ratio": col("raw_rows") / lag("raw_rows").over(load_window),
        }
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Count each load's rows by pickup-to-load lag in calendar months; the most frequent lag marks the main month."""
    is_lag_null = col("months_late").isNull()
    rank_window = Window.partitionBy("load_ts").orderBy(
        is_lag_null, desc("row_count"), "months_late"
    )
    return (
        raw.groupBy(load_ts(), trip_day())
        .count()
        .groupBy(
            "load_ts",
            calendar_months_between("trip_day", "load_ts").alias("months_late"),
        )
        .agg(F.sum("count").alias("row_count"), count("trip_day").alias("pickup_days"))
        .withColumn("load_share", share_of_group_total("row_count", "load_ts"))
        .withColumn(
            "is_main_month", (row_number().over(rank_window) == 1) & ~is_lag_null
        )
    )


def _range_aggregates(data_type: DataType) -> list[Column]:
    if isinstance(data_type, NumericType):
        return [
            F.min("value").cast("double").alias("min_number"),
            F.max("value").cast("double").alias("max_number"),
        ]
    if isinstance(data_type, TimestampNTZType):
        return [F.min("value").alias("min_time"), F.max("value").alias("max_time")]
    return [F.max(length("value")).alias("max_length")]


def _profile_columns(
    raw: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    return (
        raw.select(load_ts(), posexplode(array(*columns)).alias("position", "value"))
        .groupBy("load_ts", "position", "value")
        .count()
        .groupBy("load_ts", lit(list(columns))[col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero("count", col("value").isNull()).alias("null_count"),
            count("value").alias("distinct_count"),
            *_range_aggregates(data_type),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and range of each trip column per load.

    Columns of the same type are unpivoted and counted by value, so each column is read once and only distinct
    values are shuffled. Twenty distinct counts in one aggregate would shuffle rows twenty columns wide.
    """
    columns_by_type: dict[DataType, list[str]] = {}
    for field in TRIP_SCHEMA:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    profiles = [
        _profile_columns(raw, columns, data_type)
        for data_type, columns in columns_by_type.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), profiles)
