"""Read-only comparisons between landed rows and the raw table.

A version is a distinct combination of the 20 trip columns, compared with null-safe equality.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, struct, when

from flagfall.functions.clock import in_date_range
from flagfall.functions.columns import all_not_null, matching_condition_names
from flagfall.functions.metrics import trip_day
from flagfall.operators.joins import prune_to_match_candidates
from flagfall.schema import (
    DETAIL_COLUMNS,
    DROPOFF,
    FILE_NAME,
    PICKUP,
    RAW_KEY,
    TRIP_COLUMNS,
)
from flagfall.sources.landing import monthly_file_name


def _union_raw_and_landed(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Union both inputs so they can be compared by grouping instead of joining. Raw rows get a null ``file_name``."""
    return landed.select(FILE_NAME, *TRIP_COLUMNS).unionByName(
        raw.select(*TRIP_COLUMNS), allowMissingColumns=True
    )


def _is_raw_row() -> Column:
    return col(FILE_NAME).isNull()


def _filter_match_candidates(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the raw rows that may share a non-null key with a landed row."""
    return prune_to_match_candidates(
        raw.filter(all_not_null(RAW_KEY)), landed.filter(all_not_null(RAW_KEY)), PICKUP
    )


def merge_preview(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Preview the load of each file as row and key counts per ``outcome``.

    ``null_key`` and ``new`` rows would be inserted. ``unchanged`` rows already exist in raw. ``changed`` rows
    differ from every existing row with the same key, but the insert-only load would still drop them.
    """
    # Pre-aggregation limits the windows to one row per version and two per key for each file, despite duplicates.
    in_raw = col("held")
    fallback_outcome = (
        when(~all_not_null(RAW_KEY), "null_key")
        .when(col("key_held"), "changed")
        .otherwise("new")
    )
    return (
        _union_raw_and_landed(_filter_match_candidates(raw, landed), landed)
        .groupBy(*TRIP_COLUMNS, FILE_NAME)
        .count()
        .withColumn(
            "held", bool_or(_is_raw_row()).over(Window.partitionBy(*TRIP_COLUMNS))
        )
        .groupBy(*RAW_KEY, FILE_NAME, in_raw)
        .agg(F.sum("count").alias("row_count"))
        .withColumn("key_held", bool_or(in_raw).over(Window.partitionBy(*RAW_KEY)))
        .filter(~_is_raw_row())
        .withColumn("outcome", when(in_raw, "unchanged").otherwise(fallback_outcome))
        .groupBy(FILE_NAME, "outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_if(all_not_null(RAW_KEY)).alias("key_count"),
        )
    )


def ignored_corrections(raw: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the unambiguous corrections that the insert-only load would drop, with their changed columns.

    A correction is unambiguous if its key has exactly one version on each side, i.e. the min and max versions
    are equal. Both can be partially aggregated before the shuffle, however many rows share the key.
    """
    version = struct(*DETAIL_COLUMNS)

    def get_unique_version(condition: Column) -> Column:
        min_version = F.min(when(condition, version))
        max_version = F.max(when(condition, version))
        return when(min_version == max_version, min_version)

    change_conditions = {
        name: ~col("held")[name].eqNullSafe(col("landed")[name])
        for name in sorted(DETAIL_COLUMNS)
    }
    return (
        _union_raw_and_landed(
            _filter_match_candidates(raw, landed), landed.filter(all_not_null(RAW_KEY))
        )
        .groupBy(PICKUP, DROPOFF, col("vendorid").alias("vendor_id"))
        .agg(
            get_unique_version(_is_raw_row()).alias("held"),
            get_unique_version(~_is_raw_row()).alias("landed"),
        )
        .filter(col("held") != col("landed"))
        .select(
            "vendor_id",
            PICKUP,
            DROPOFF,
            matching_condition_names(change_conditions).alias("changed_columns"),
            col("held.total_amount").alias("held_total"),
            col("landed.total_amount").alias("landed_total"),
        )
    )


def reissued_month_diff(raw: DataFrame, landed: DataFrame, month: date) -> DataFrame:
    """Count the unchanged, added and removed rows per day in a reissued monthly file.

    Duplicates are counted individually, and a corrected row counts as one removal and one addition. For a
    stored raw table, pass only the relevant month, read with :meth:`Table.between`.
    """
    first_day = month.replace(day=1)
    last_day = month.replace(day=monthrange(month.year, month.month)[1])
    unchanged_count = least("old", "new")
    return (
        _union_raw_and_landed(
            raw, landed.filter(col(FILE_NAME) == monthly_file_name(lit(first_day)))
        )
        .filter(in_date_range(PICKUP, first_day, last_day))
        .groupBy(*TRIP_COLUMNS)
        .agg(
            count_if(_is_raw_row()).alias("old"), count_if(~_is_raw_row()).alias("new")
        )
        .groupBy(trip_day())
        .agg(
            F.sum(unchanged_count).alias("kept_rows"),
            F.sum(col("new") - unchanged_count).alias("added_rows"),
            F.sum(col("old") - unchanged_count).alias("withdrawn_rows"),
        )
    )
