"""Schema alignment for DataFrames whose column names, order and types drift."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flagfall.functions.columns import explode_structs, quoted, make_struct
from flagfall.functions.numbers import whole
from flagfall.functions.parsing import from_epoch_micros, parse_time


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Map lowercase column names to fields. Raise ``ValueError`` if names differ only in case."""
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise ValueError(f"column names differ only in case: {schema.names}")
    return fields


def common_type(left: DataType, right: DataType) -> DataType:
    """Return a common type, widening mixed integers to bigint, mixed numerics to double and other mixes to string."""
    if left == right:
        return left
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def union_schema(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, lowercasing names, widening types and ordering columns by first appearance."""
    types: dict[str, DataType] = {}
    for schema in schemas:
        for name, field in fields_by_name(schema).items():
            types[name] = common_type(types.get(name, field.dataType), field.dataType)
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def cast_column(column: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column. Unparseable timestamps become null, instants are read in UTC and casts to integers round."""
    if source_type == target_type:
        return column
    if isinstance(target_type, TimestampNTZType):
        if isinstance(source_type, TimestampType):
            return from_epoch_micros(unix_micros(column))
        return parse_time(column.cast("string"))
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return whole(column, target_type.simpleString())
    return column.cast(target_type)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by case-insensitive name, filling missing columns with null and dropping extras."""
    source_fields = fields_by_name(df.schema)
    if [(name, field.dataType) for name, field in source_fields.items()] == [
        (f.name.lower(), f.dataType) for f in schema
    ]:
        return df.toDF(*schema.names)

    cast_cols, parsed_cols = {}, {}
    for target in schema:
        if source := source_fields.get(target.name.lower()):
            needs_parsing = (source.dataType, target.dataType) == (
                StringType(),
                TimestampNTZType(),
            )
            column = cast_column(quoted(source.name), source.dataType, target.dataType)
            (parsed_cols if needs_parsing else cast_cols)[target.name] = column
        else:
            cast_cols[target.name] = lit(None).cast(target.dataType)
    if not parsed_cols:
        return df.select(*cast_cols.values()).toDF(*cast_cols)
    # The generator blocks predicate pushdown, which would otherwise repeat the parsing in every timestamp filter.
    converted_df = df.select(
        *cast_cols.values(), explode_structs(make_struct(**parsed_cols))
    ).toDF(*cast_cols, *parsed_cols)
    return converted_df.select(*map(quoted, schema.names))


def union_aligned(dfs: Iterable[DataFrame], schema: StructType) -> DataFrame:
    """Align each DataFrame to ``schema`` and union the results."""
    return reduce(DataFrame.union, (align_to_schema(df, schema) for df in dfs))
