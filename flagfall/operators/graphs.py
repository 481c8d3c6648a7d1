"""Graph algorithms implemented as joins and aggregations over an edge table with ``src`` and ``dst`` columns.

Each pass is materialized to shared storage, which truncates lineage and limits recomputation after an
executor failure to one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from flagfall.functions.columns import explode_structs, make_struct
from flagfall.functions.numbers import integer_divide, sum_or_zero
from flagfall.operators.joins import lookup_join
from flagfall.sources.scratch import IterativeMaterializer, materialize

_STEPS_PER_PASS = 10
# Path length and hop count are packed into one integer, so its minimum is the shortest path with the fewest hops.
_HOP_RANGE = 2**24


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    directions = explode_structs(
        make_struct(src="src", dst="dst"), make_struct(src="dst", dst="src")
    )
    return edges.select(directions, *edges.drop("src", "dst").columns)


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``representatives``, if it has one."""
    lookup_df = representatives.select(
        col("node").alias(column), col("component").alias("leader")
    )
    return (
        lookup_join(df, lookup_df, [column], "left")
        .withColumn(column, coalesce("leader", column))
        .drop("leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the first of itself and
    its neighbours in a new pseudo-random order. Each pass removes a constant fraction of the nodes,
    so even a long chain takes only a logarithmic number of passes, and the edge count never grows.
    """
    contractions: list[DataFrame] = []
    edges = materialize(edges, "edges")
    while not contractions or not edges.isEmpty():
        representatives = (
            symmetrize_edges(edges)
            .select(
                col("src").alias("node"), explode(array("src", "dst")).alias("near")
            )
            .groupBy("node")
            .agg(
                min_by("near", xxhash64("near", lit(len(contractions)))).alias(
                    "component"
                )
            )
        )
        contractions.append(representatives)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "src", representatives), "dst", representatives
        )
        edges = materialize(
            contracted_edges.filter(col("src") != col("dst")).distinct(), "edges"
        )
    labels = contractions.pop()
    while contractions:
        labels = _relabel_nodes(contractions.pop(), "component", labels)
    return labels


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities, with a virtual null node holding the teleported mass.

    That mass is spread uniformly over all nodes, so the null node's transitions are the average over all nodes.
    This models teleportation as ordinary edges and avoids a global aggregation at each step.
    """
    normalized_weight = col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    edge_transitions = edges.select(
        "src", "dst", (damping * normalized_weight).alias("chance")
    )
    teleport_probability = when(col("has_exit"), 1 - damping).otherwise(1.0)
    transitions = edge_transitions.union(
        nodes.select("node", lit(None), teleport_probability)
    )
    null_node_transitions = transitions.groupBy("dst").agg(
        (F.sum("chance") / node_count).alias("chance")
    )
    return transitions.unionByName(null_node_transitions, allowMissingColumns=True)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, with an L1 error below ``tolerance``.

    With probability ``damping``, the random walk follows an edge chosen in proportion to ``weight``. Otherwise,
    and always from a dangling node, it teleports to a uniformly random node.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    endpoints = explode_structs(
        make_struct(node="src", exits=lit(True)),
        make_struct(node="dst", exits=lit(False)),
    )
    nodes = (
        edges.select(endpoints).groupBy("node").agg(bool_or("exits").alias("has_exit"))
    )
    node_count = nodes.count()
    transitions = materialize(
        _transition_probabilities(edges, nodes, node_count, damping), "walk-chances"
    )

    # The update is linear, so the latest step's delta can be propagated in the same way as the probability mass.
    first_step = transitions.filter(col("src").isNull()).select(
        "dst", "chance", "chance"
    )
    initial_outflow = edges.sparkSession.range(1).select(lit(None), lit(0.0), lit(-1.0))
    state = first_step.union(initial_outflow).toDF("node", "mass", "change")
    join_condition = col("node").eqNullSafe(col("src"))
    dst_node = col("dst").alias("node")
    weighted_sums = [
        F.sum(col(name) * col("chance")).alias(name) for name in ("mass", "change")
    ]
    materializer = IterativeMaterializer("walk")
    while True:
        for _ in range(_STEPS_PER_PASS):
            state = (
                state.join(transitions, join_condition)
                .groupBy(dst_node)
                .agg(*weighted_sums)
            )
        state = materializer(state)
        l1_delta, teleported_mass = state.agg(
            sum_or_zero(F.abs("change")), sum_or_zero("mass", col("node").isNull())
        ).first()
        if l1_delta * damping / (1 - damping) < tolerance:
            score = coalesce("mass", lit(0.0)) + lit(teleported_mass) / max(
                node_count, 1
            )
            return nodes.join(state, "node", "left").select(
                "node", score.alias("score")
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` for each reachable pair of distinct nodes, breaking ties by fewest ``hops``.

    Expects at most one edge per ordered pair, with a non-negative integer ``length``. Each pass doubles the hop limit.
    A shortest path of more than n hops starts with a shortest path of exactly n hops, so only those are extended.
    """
    cost = col("cost")
    hops = col("cost") % _HOP_RANGE
    has_distinct_endpoints = col("src") != col("dst")
    direct_paths = edges.filter(has_distinct_endpoints).select(
        "src", "dst", (col("length") * _HOP_RANGE + 1).alias("cost")
    )
    materializer = IterativeMaterializer("paths")
    best_paths = materializer(direct_paths)
    max_hops = 1
    # The join's output is far larger than its input, so set the parallelism explicitly rather than from input size.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while not (frontier := best_paths.filter(hops == max_hops)).isEmpty():
        extended_paths = (
            frontier.toDF("src", "via", "cost_before")
            .repartition(num_partitions, "src")
            .join(best_paths.withColumnRenamed("src", "via"), "via")
            .select("src", "dst", col("cost_before") + cost)
            .filter(has_distinct_endpoints)
        )
        best_paths = materializer(
            best_paths.union(extended_paths)
            .groupBy("src", "dst")
            .agg(F.min(cost).alias("cost"))
        )
        max_hops *= 2
    return best_paths.select(
        "src",
        "dst",
        integer_divide(cost, _HOP_RANGE).alias("length"),
        hops.cast("int").alias("hops"),
    )
