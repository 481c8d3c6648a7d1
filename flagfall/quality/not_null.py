"""Not-null tests for staging rows, evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from flagfall.functions.columns import (
    matching_condition_names,
    explode_structs,
    make_struct,
)
from flagfall.schema import NOT_NULL_COLUMNS


class DataTestError(RuntimeError):
    """Raised when a required data quality test fails."""


def not_null_report(
    rows: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS
) -> DataFrame:
    """Return one row per tested column with ``rows_checked``, ``failures`` and ``passed``, even for empty input."""
    row_count = count("*")
    tests = [
        make_struct(
            column_name=lit(c), rows_checked=row_count, failures=row_count - count(c)
        )
        for c in columns
    ]
    return rows.agg(explode_structs(*tests)).withColumn("passed", col("failures") == 0)


def require_not_null(
    rows: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS
) -> None:
    """Raise :class:`DataTestError` listing the failed columns if any of ``columns`` contains nulls."""
    failed_tests = not_null_report(rows, columns).filter(~col("passed")).collect()
    if failed_tests:
        raise DataTestError(
            ", ".join(
                f"{test.column_name} is null in {test.failures} rows"
                for test in failed_tests
            )
        )


def failed_columns(columns: Sequence[str] = NOT_NULL_COLUMNS) -> Column:
    """Return the sorted, comma-separated names of the tested columns that are null in each row."""
    return matching_condition_names(
        {name: col(name).isNull() for name in sorted(columns)}
    )
