"""Community detection on an undirected, weighted graph by modularity optimization.

Modularity is the fraction of edge weight within communities minus the fraction expected by chance.
As in the Louvain method, nodes move between communities and whole communities merge. Here the updates run
in parallel as joins and aggregations, and an iteration is accepted only if it increases modularity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from flagfall.functions.numbers import sum_or_zero
from flagfall.operators.graphs import symmetrize_edges
from flagfall.sources.scratch import IterativeMaterializer, materialize

_MIN_MODULARITY_GAIN = 1e-12


@dataclass(frozen=True)
class CommunityAssignment:
    """An assignment of nodes to communities, with its modularity.

    ``pulls`` holds the normalized edge weight (``share``) from each ``node`` in ``community`` to a ``target`` community.
    """

    pulls: DataFrame
    modularity: float

    def members(self) -> DataFrame:
        """Return each ``node`` with its ``community``."""
        return self.pulls.filter(col("community") == col("target")).select(
            "node", "community"
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Symmetrize and normalize edges, adding zero-weight self-loops so a node can always stay in its community."""
    symmetric_edges = symmetrize_edges(edges)
    total_weight = symmetric_edges.agg(F.sum("weight")).first()[0] or 1
    self_loops = symmetric_edges.select("src", "src", lit(0.0)).distinct()
    return materialize(
        symmetric_edges.select(
            "src", "dst", (col("weight") / total_weight).alias("share")
        ).union(self_loops),
        "ties",
    )


def _evaluate_communities(
    normalized_edges: DataFrame, members: DataFrame, materializer: IterativeMaterializer
) -> CommunityAssignment:
    community_weights = materializer(
        normalized_edges.join(
            members.select(col("node").alias("src"), "community"), "src"
        )
        .join(
            members.select(col("node").alias("dst"), col("community").alias("target")),
            "dst",
        )
        .groupBy(col("src").alias("node"), "community", "target")
        .agg(F.sum("share").alias("share"))
    )
    internal_weight = sum_or_zero("share", col("community") == col("target"))
    modularity_terms = community_weights.groupBy("community").agg(
        (internal_weight - F.sum("share") ** 2).alias("part")
    )
    return CommunityAssignment(
        community_weights, modularity_terms.agg(sum_or_zero("part")).first()[0]
    )


def _move_nodes(assignment: CommunityAssignment) -> DataFrame:
    """Assign each node to the neighbouring community with the highest modularity gain."""
    is_own_community = col("community") == col("target")
    degree = F.sum("share").over(Window.partitionBy("node"))
    other_members_degree = F.sum("share").over(Window.partitionBy("target")) - when(
        is_own_community, degree
    ).otherwise(0)
    return (
        assignment.pulls.withColumn(
            "gain", col("share") - degree * other_members_degree
        )
        .groupBy("node")
        .agg(
            max_by("target", struct("gain", is_own_community, "target")).alias(
                "community"
            )
        )
    )


def _merge_communities(assignment: CommunityAssignment) -> DataFrame:
    """Merge pairs of communities that are each other's best match by modularity gain."""
    degrees = [
        F.sum("share").over(Window.partitionBy(name))
        for name in ("community", "target")
    ]
    best_matches = (
        assignment.pulls.groupBy("community", "target")
        .agg(F.sum("share").alias("share"))
        .withColumn("gain", F.round(col("share") - degrees[0] * degrees[1], 14))
        .filter((col("community") != col("target")) & (col("gain") > 0))
        .groupBy("community")
        .agg(max_by("target", struct("gain", "target")).alias("target"))
    )
    lower_id = least("community", "target")
    higher_id = greatest("community", "target")
    mutual_matches = (
        best_matches.groupBy(higher_id.alias("community"), lower_id.alias("merged"))
        .count()
        .filter(col("count") == 2)
    )
    merged_community = coalesce("merged", "community").alias("community")
    return (
        assignment.members()
        .join(mutual_matches, "community", "left")
        .select("node", merged_community)
    )


def find_communities(
    edges: DataFrame, initial_members: DataFrame
) -> CommunityAssignment:
    """Refine ``initial_members`` (``node``, ``community``) over ``edges`` (``src``, ``dst``, ``weight``).

    The resulting modularity is at least that of the initial assignment and that of a single community of all
    nodes. An initial assignment that is no better than chance is replaced with one community per node.
    """
    normalized_edges, best_materializer, candidate_materializer = (
        _normalize_edges(edges),
        IterativeMaterializer("pulls"),
        IterativeMaterializer("pulls"),
    )
    best = _evaluate_communities(normalized_edges, initial_members, best_materializer)
    if best.modularity < _MIN_MODULARITY_GAIN:
        best = _evaluate_communities(
            normalized_edges,
            initial_members.withColumn("community", col("node")),
            best_materializer,
        )
    while True:
        candidates = (
            _evaluate_communities(
                normalized_edges, reassign(best), candidate_materializer
            )
            for reassign in (_move_nodes, _merge_communities)
        )
        improved = next(
            (
                candidate
                for candidate in candidates
                if candidate.modularity > best.modularity + _MIN_MODULARITY_GAIN
            ),
            None,
        )
        if improved is None:
            return best
        best, best_materializer, candidate_materializer = (
            improved,
            candidate_materializer,
            best_materializer,
        )
