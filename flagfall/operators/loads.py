"""Helpers for selecting raw rows by load. Each distinct load timestamp identifies one load."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flagfall.functions.clock import load_time, timestamp_ntz_lit
from flagfall.schema import LOAD_TIMESTAMP


def load_ts() -> Column:
    """Return the load timestamp aliased as ``load_ts``, for use as a grouping column."""
    return col(LOAD_TIMESTAMP).alias("load_ts")


def high_water_mark(df: DataFrame) -> datetime | None:
    """Return the latest load timestamp in ``df``, or None if there is none."""
    return df.agg(F.max(LOAD_TIMESTAMP)).first()[0]


def filter_loaded_after(raw_df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows loaded strictly after ``watermark``, compared at second precision to match staging."""
    return raw_df.filter(
        col(LOAD_TIMESTAMP)
        >= timestamp_ntz_lit(load_time(watermark) + timedelta(seconds=1))
    )


def is_loaded_at(loaded_at: datetime) -> Column:
    """Return a predicate matching rows whose load timestamp equals ``loaded_at`` at second precision."""
    start = load_time(loaded_at)
    return (col(LOAD_TIMESTAMP) >= timestamp_ntz_lit(start)) & (
        col(LOAD_TIMESTAMP) < timestamp_ntz_lit(start + timedelta(seconds=1))
    )


def load_group(
    raw_df: DataFrame, num_groups: int, *, whole_loads: bool = True
) -> Column:
    """Return a zero-based group index that splits the loads evenly into ``num_groups`` groups in timestamp order.

    With fewer loads than groups, each load gets its own group, or rows are bucketed by hash if ``whole_loads`` is false.
    """
    timestamps = sorted(
        timestamp
        for (timestamp,) in raw_df.select(LOAD_TIMESTAMP).dropna().distinct().collect()
    )
    if len(timestamps) < num_groups and not whole_loads:
        return pmod(xxhash64(*raw_df.columns), num_groups)
    start_indices = {
        len(timestamps) * group // num_groups for group in range(num_groups)
    } - {0}
    return sum(
        (
            (col(LOAD_TIMESTAMP) >= timestamp_ntz_lit(timestamps[index])).cast("int")
            for index in start_indices
        ),
        lit(0),
    )
