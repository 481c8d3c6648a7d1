"""Helpers for building synthetic trip rows, DataFrames and Parquet files."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, rand, when
from pyspark.sql.pandas.types import to_arrow_schema

from flagfall.operators.cleaning import valid_trips
from flagfall.schema import DROPOFF, PICKUP, RAW_SCHEMA, LOAD_TIMESTAMP, TRIP_SCHEMA

RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)
FILE_ARROW_SCHEMA = to_arrow_schema(TRIP_SCHEMA)
FIRST_LOAD = datetime(2024, 7, 1)
SECOND_LOAD = datetime(2024, 8, 1)
THIRD_LOAD = datetime(2024, 9, 1)


def at(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string)


def trip(
    pickup: str | datetime | None = "2024-05-06 08:00",
    seconds: float = 600,
    stamp=FIRST_LOAD,
    **overrides,
) -> dict:
    """Build a raw trip row from valid defaults, applying any column ``overrides``."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "vendorid": 1,
        PICKUP: start,
        DROPOFF: start and start + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 0.3,
        "total_amount": 12.8,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "cbd_congestion_fee": None,
        LOAD_TIMESTAMP: stamp,
    } | overrides


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, RAW_ARROW_SCHEMA), RAW_SCHEMA
    )


def trips_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return valid_trips(raw_frame(spark, rows))


def write_file(
    path: Path, rows: list[dict], layout: pa.Schema | None = FILE_ARROW_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, layout), path)


def with_failing_column(df: DataFrame, column: str = "extra") -> DataFrame:
    """Replace ``column`` with an expression that fails any task that evaluates it."""
    return df.withColumn(
        column, when(rand() >= -rand(), raise_error("made-up fault")).cast("double")
    )
