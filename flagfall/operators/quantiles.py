"""Exact per-group quantiles, computed without sorting all of a group's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def histogram_quantiles(
    histogram: DataFrame, group_cols: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute :func:`exact_quantiles` from a histogram with a ``count`` per group and value."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "position": F.sum("count").over(group_window.orderBy(value)),
            "group_rows": F.sum("count").over(group_window),
        }
    )
    quantiles = [
        F.min(
            when(col("position") * 100 >= col("group_rows") * percentile, col(value))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols, "group_rows").agg(*quantiles)


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return each group's size as ``group_rows`` and, for each ``name=p``, the value at rank ceil(n * p / 100).

    Rows are first counted per value, so the window processes only a group's distinct values. For measures
    in whole seconds or cents, that cardinality stays low regardless of group size.
    """
    return histogram_quantiles(
        df.groupBy(*group_cols, value).count(), group_cols, value, **percentiles
    )
