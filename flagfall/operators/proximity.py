"""Single-linkage clustering of 2D points without pairwise comparisons.

Two points are linked if they differ by at most ``radius`` in both ``x`` and ``y``. On a grid with that cell
size, all points in a cell are linked, and links can only reach the eight adjacent cells. It is therefore
enough to find which adjacent cells are linked, and the cost stays linear regardless of point density.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, when

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.numbers import integer_divide
from flagfall.operators.graphs import connected_components
from flagfall.operators.joins import lookup_join
from flagfall.sources.scratch import materialize

# Adjacency is symmetric, so only four of the eight directions are needed.
_DIRECTIONS = ((0, 1), (1, -1), (1, 0), (1, 1))
_STRIPS_PER_WINDOW = 10_000


def drop_isolated_points(
    points: DataFrame, partition_cols: Sequence[str], radius: int
) -> DataFrame:
    """Prefilter on ``x``, dropping points that are alone in a strip between two empty strips and so have no links."""
    strip = col("strip")
    points = points.withColumn("strip", integer_divide("x", radius))
    window = Window.partitionBy(
        *partition_cols, integer_divide(strip, _STRIPS_PER_WINDOW)
    ).orderBy(strip)
    is_window_boundary = (strip % _STRIPS_PER_WINDOW).isin(0, _STRIPS_PER_WINDOW - 1)
    has_neighbour = (lag(strip).over(window) == strip - 1) | (
        lead(strip).over(window) == strip + 1
    )
    candidate_strips = (
        points.groupBy(*partition_cols, strip)
        .count()
        .withColumn("crowded", (col("count") > 1) | is_window_boundary | has_neighbour)
        .filter("crowded")
        .select(*partition_cols, strip)
    )
    return lookup_join(
        points,
        materialize(candidate_strips, "crowded-strips"),
        [*partition_cols, "strip"],
        "left_semi",
    ).drop("strip")


def _cell_key(
    partition_cols: Sequence[str], cell_x: Column | str, cell_y: Column | str
) -> Column:
    return make_struct(
        **{name: name for name in partition_cols}, column=cell_x, row=cell_y
    )


def _build_cell_edges(
    points: DataFrame, partition_cols: Sequence[str], radius: int
) -> DataFrame:
    """Build edges between adjacent cells that are connected by a pair of linked points.

    ``u`` and ``v`` are a point's offsets within its cell, oriented from the near cell to the far cell. A near point
    is linked to a far point if both its offsets are at least as large. A single sweep over ``u``, with a running
    minimum of the far points' ``v``, finds such a pair. The window processes at most ``radius`` rows per border.
    """
    cell_x = integer_divide("x", radius)
    cell_y = integer_divide("y", radius)

    def make_border_struct(dx: int, dy: int, is_far: bool) -> Column:
        return make_struct(
            column=cell_x - dx * is_far,
            row=cell_y - dy * is_far,
            dx=lit(dx),
            dy=lit(dy),
            far=lit(is_far),
            u=col("x") % radius * dx,
            v=col("y") % radius * dy,
        )

    border_key = (*partition_cols, "column", "row", "dx", "dy")
    is_far, v = col("far"), col("v")
    return (
        points.select(
            *partition_cols,
            explode_structs(
                *[
                    make_border_struct(*direction, side)
                    for direction in _DIRECTIONS
                    for side in (False, True)
                ]
            ),
        )
        .groupBy(*border_key, "u")
        .agg(
            F.max(when(~is_far, v)).alias("near_v"),
            F.min(when(is_far, v)).alias("far_v"),
        )
        .withColumn(
            "far_v", F.min("far_v").over(Window.partitionBy(*border_key).orderBy("u"))
        )
        .filter(col("far_v") <= col("near_v"))
        .select(*border_key)
        .distinct()
        .select(
            _cell_key(partition_cols, "column", "row").alias("src"),
            _cell_key(
                partition_cols, col("column") + col("dx"), col("row") + col("dy")
            ).alias("dst"),
        )
    )


def with_proximity_group(
    points: DataFrame, partition_cols: Sequence[str], radius: int
) -> DataFrame:
    """Add a ``group`` cluster ID shared by transitively linked points with the same ``partition_cols`` values.

    ``x`` and ``y`` must be non-negative integers. ``points`` is read twice, so it should be materialized.
    """
    components = connected_components(_build_cell_edges(points, partition_cols, radius))
    points_with_cell = points.withColumn(
        "node",
        _cell_key(
            partition_cols, integer_divide("x", radius), integer_divide("y", radius)
        ),
    )
    labelled_points = lookup_join(points_with_cell, components, ["node"], "left")
    return labelled_points.withColumn("group", coalesce("component", "node")).drop(
        "node", "component"
    )
