"""Helpers for building and inspecting small DataFrames in the corpus tests."""

import re

import pyarrow as pa
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def table(spark, rows, schema="doc_id long, text string"):
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(struct_type.names, row)) for row in rows],
            to_arrow_schema(struct_type),
        )
    )


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in a deterministic row order."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
