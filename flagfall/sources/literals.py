"""Small DataFrames built from parameters or metadata rather than trip data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, sequence, struct
from pyspark.sql.types import ArrayType, StructType

from flagfall.functions.clock import timestamp_ntz_lit


def _literal(value: Any) -> Column:
    return timestamp_ntz_lit(value) if isinstance(value, datetime) else lit(value)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Inline a few rows in the query plan. ``createDataFrame`` would start Python workers to deserialize them."""
    records = array(*[struct(*map(_literal, row)) for row in rows])
    return spark.tvf.inline(records.cast(ArrayType(StructType.fromDDL(schema))))


def build_date_spine(
    spark: SparkSession, start: date, end: date, column_name: str, step: str = "1 day"
) -> DataFrame:
    """Generate one row per ``step`` from ``start`` to ``end`` inclusive, or no rows if ``end`` is before ``start``."""
    dates = sequence(lit(start), lit(max(start, end)), expr(f"INTERVAL {step}"))
    return spark.tvf.explode(dates).toDF(column_name).filter(col(column_name) <= end)
