"""Approximate distinct counts of trip keys and routes from HyperLogLog sketches stored per load.

Sketches are mergeable, so cumulative counts never rescan the trips of earlier loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from flagfall.functions.columns import all_not_null
from flagfall.operators.loads import load_ts
from flagfall.schema import RAW_KEY
from flagfall.sources.merges import upsert_summary
from flagfall.sources.table import Table
from flagfall.sources.warehouse import RAW, Warehouse

# 2 ** 15 buckets take at most 32 kB and have a standard error of 0.6 percent.
BUCKET_BITS = 15
SKETCH_COLUMNS = {"keys": RAW_KEY, "routes": ("pulocationid", "dolocationid")}


def _hll_sketch(columns: Sequence[str]) -> Column:
    return hll_sketch_agg(when(all_not_null(columns), xxhash64(*columns)), BUCKET_BITS)


def store_load_sketches(warehouse: Warehouse, raw: DataFrame) -> Table:
    """Upsert the sketches for each load in ``raw``, which must contain complete loads. Other loads are unchanged."""
    sketches = [
        _hll_sketch(columns).alias(name) for name, columns in SKETCH_COLUMNS.items()
    ]
    table = warehouse.table(RAW, "load_sketches")
    upsert_summary(
        table,
        raw.groupBy(load_ts()).agg(count("*").alias("row_count"), *sketches),
        ["load_ts"],
    )
    return table


def estimate_distinct_counts(load_sketches: DataFrame) -> DataFrame:
    """Estimate the per-load and cumulative counts of distinct keys and routes."""
    # An unpartitioned window is safe here because there is only one row per load.
    cumulative_window = Window.orderBy("load_ts")
    return load_sketches.select(
        "load_ts",
        "row_count",
        *[hll_sketch_estimate(name).alias(f"load_{name}") for name in SKETCH_COLUMNS],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in SKETCH_COLUMNS
        ],
    )
