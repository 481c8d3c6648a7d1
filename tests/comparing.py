"""Order-insensitive helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall import crosscheck
from flagfall.sources.table import Partition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch(statement: str, data_dir: str) -> list[tuple]:
    """Run a statement in DuckDB and return its rows. It may reference the shared tables, such as ``trips``."""
    return _tuples(run_sql(crosscheck.complete(statement), data_dir))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(column).orderBy(column).collect()]


def partitions_read(df: DataFrame) -> set[Partition]:
    """Return the table partitions whose files the optimized plan scans."""
    return {Partition.parse(path.rpartition("/")[0]) for path in df.inputFiles()}


def _tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding error in a sum cannot change the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return _tuples(table.sort_by([(field.name, "ascending") for field in fields]))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame and the DuckDB query have the same column names, column order, types and rows."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
