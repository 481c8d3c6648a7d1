"""Pre-load checks on landed files: inventory, schemas and timestamp formats.

``layouts`` maps each layout name to a DataFrame of its rows as delivered, plus a ``file_name`` column.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit
from pyspark.sql.types import StructField, StructType

from flagfall.functions.clock import seconds_between
from flagfall.functions.columns import explode_structs, quoted, make_struct
from flagfall.functions.metrics import pickup_month
from flagfall.functions.numbers import sum_or_zero
from flagfall.functions.parsing import parse_time
from flagfall.operators.alignment import align_to_schema, fields_by_name, union_schema
from flagfall.schema import DROPOFF, FILE_NAME, PICKUP, LOAD_TIMESTAMP
from flagfall.sources.landing import file_month

_DRIFT_ARRAY_TYPE = "array<struct<column_name string, drift string, raw_type string, file_type string, affected_rows bigint>>"


def file_inventory(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Report the size, row count, pickup range and out-of-month row count of each listed or landed file."""
    monthly_stats = landed.groupBy(FILE_NAME, pickup_month()).agg(
        count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )
    return (
        listing.join(monthly_stats, FILE_NAME, "full")
        .withColumn("file_month", file_month(FILE_NAME))
        .groupBy(FILE_NAME, "size_bytes", "last_modified", "file_month")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            sum_or_zero("row_count", col("pickup_month").isNull()).alias(
                "no_pickup_rows"
            ),
            sum_or_zero("row_count", col("pickup_month") != col("file_month")).alias(
                "outside_month_rows"
            ),
        )
    )


def schema_union_report(layouts: Mapping[str, DataFrame]) -> DataFrame:
    """Report the merged schema of all layouts, with layout, file and non-null counts per column."""
    merged_schema = union_schema(df.schema for df in layouts.values())

    def count_column_usage(layout: str, df: DataFrame) -> DataFrame:
        column_stats = [
            make_struct(
                layout=lit(layout),
                column_name=lit(name.lower()),
                merged_type=lit(merged_schema[name.lower()].dataType.simpleString()),
                filled_rows=count(quoted(name)),
            )
            for name in df.drop(FILE_NAME).columns
        ]
        # A global aggregate returns a row even on empty input, so a layout with no files still reports its columns.
        declared = df.limit(0).agg(explode_structs(*column_stats))
        return (
            df.groupBy(FILE_NAME)
            .agg(explode_structs(*column_stats))
            .unionByName(declared, allowMissingColumns=True)
        )

    return (
        reduce(DataFrame.union, starmap(count_column_usage, layouts.items()))
        .groupBy("column_name", "merged_type")
        .agg(
            count_distinct("layout").cast("int").alias("layouts"),
            count_distinct(FILE_NAME).alias("files"),
            F.sum("filled_rows").alias("filled_rows"),
        )
    )


def _detect_drift_types(
    raw_field: StructField | None, file_field: StructField | None
) -> list[str]:
    if raw_field is None or file_field is None:
        return ["extra" if raw_field is None else "missing"]
    mismatches = {
        "case": raw_field.name != file_field.name,
        "type": raw_field.dataType != file_field.dataType,
    }
    return [drift_type for drift_type, differs in mismatches.items() if differs]


def _drift_records(raw_schema: StructType, file_schema: StructType) -> Iterator[Column]:
    raw_fields = fields_by_name(raw_schema)
    file_fields = fields_by_name(file_schema)
    for name in sorted(
        (raw_fields.keys() | file_fields.keys()) - {LOAD_TIMESTAMP, FILE_NAME}
    ):
        raw_field = raw_fields.get(name)
        file_field = file_fields.get(name)
        for drift_type in _detect_drift_types(raw_field, file_field):
            yield make_struct(
                column_name=lit(name),
                drift=lit(drift_type),
                raw_type=lit(raw_field.dataType.simpleString() if raw_field else None),
                file_type=lit(
                    file_field.dataType.simpleString() if file_field else None
                ),
                affected_rows=count(quoted(file_field.name) if file_field else "*"),
            )


def schema_drift_report(
    raw_schema: StructType, layouts: Mapping[str, DataFrame]
) -> DataFrame:
    """Report each file's schema drift from the raw table as ``missing``, ``extra``, ``case`` or ``type``.

    ``affected_rows`` counts the file's non-null values in the column, or all its rows if the column is missing.
    """
    drift_dfs = [
        df.groupBy(lit(layout).alias("layout"), FILE_NAME).agg(
            inline(
                array(*_drift_records(raw_schema, df.schema)).cast(_DRIFT_ARRAY_TYPE)
            )
        )
        for layout, df in layouts.items()
    ]
    return reduce(DataFrame.union, drift_dfs)


def parsed_trip_times(landed: DataFrame) -> DataFrame:
    """Return each row's original pickup and dropoff strings alongside the timestamps a load would parse."""
    aligned = align_to_schema(
        landed,
        StructType.fromDDL(f"vendorid bigint, {PICKUP} string, {DROPOFF} string"),
    )
    return (
        aligned.toDF("vendor_id", "pickup_text", "dropoff_text")
        .withColumns(
            {
                "pickup_ts": parse_time("pickup_text"),
                "dropoff_ts": parse_time("dropoff_text"),
            }
        )
        .withColumn("elapsed_seconds", seconds_between("pickup_ts", "dropoff_ts"))
    )
