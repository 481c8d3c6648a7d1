"""Test the distributed graph algorithms against in-memory reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from flagfall.mobility import queries
from flagfall.operators.communities import find_communities
from flagfall.operators.graphs import connected_components, page_rank, shortest_paths
from flagfall.operators.proximity import with_proximity_group, drop_isolated_points
from tests.comparing import fetch

ROUTES_SQL = "SELECT pu_location_id, do_location_id, count(*) FROM trips GROUP BY ALL"
MEDIAN_DURATIONS_SQL = """
SELECT pu_location_id, do_location_id, list(seconds ORDER BY seconds)[(count(*) + 1) // 2]
FROM trips WHERE seconds BETWEEN 60 AND 10800 AND pu_location_id <> do_location_id
GROUP BY ALL HAVING count(*) >= 3
"""
BOTH_DATASETS = pytest.mark.parametrize("tables", ["small_tables", "awkward_tables"])


def group_by_label(assignments):
    groups = defaultdict(set)
    for member, label in assignments:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def reference_page_rank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 512)[0]))


def reference_shortest_paths(edges):
    min_costs = {(src, dst): (length, 1) for src, dst, length in edges}
    for via in {src for src, _, _ in edges}:
        incoming = [(src, cost) for (src, dst), cost in min_costs.items() if dst == via]
        outgoing = [(dst, cost) for (src, dst), cost in min_costs.items() if src == via]
        for (src, in_cost), (dst, out_cost) in itertools.product(incoming, outgoing):
            cost = (in_cost[0] + out_cost[0], in_cost[1] + out_cost[1])
            if src != dst:
                min_costs[src, dst] = min(cost, min_costs.get((src, dst), cost))
    return min_costs


def modularity(edges, get_community):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = 0
    degrees = Counter()
    for src, dst, weight in edges:
        internal_weight += weight * (get_community(src) == get_community(dst))
        degrees[get_community(src)] += weight
        degrees[get_community(dst)] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = chain + star + random_edges + [(-1, -1)]
    actual = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    assert group_by_label(actual) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(("width", "height"), [(150, 150), (3000, 25)])
def test_proximity_groups_match_brute_force(spark, width, height):
    rng = random.Random(width)
    radius = 10
    min_x = 100_000 - width // 2
    points = {
        (rng.randrange(2), min_x + rng.randrange(width), rng.randrange(height))
        for _ in range(400)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if a[0] == b[0] and abs(a[1] - b[1]) <= radius and abs(a[2] - b[2]) <= radius
    ]
    candidates = drop_isolated_points(
        spark.createDataFrame(list(points), "plane long, x long, y long"),
        ["plane"],
        radius,
    )
    grouped = with_proximity_group(candidates, ["plane"], radius)
    actual = group_by_label(
        ((row.plane, row.x, row.y), row.group) for row in grouped.collect()
    )
    assert {group for group in actual if len(group) > 1} == reference_components(
        {p for edge in edges for p in edge}, edges
    )


def test_page_rank_handles_dangling_nodes_self_loops_and_cycles(spark):
    edges = [(1, 2, 3), (2, 1, 1), (3, 3, 5), (3, 1, 1), (4, 5, 1), (4, 1, 9)]
    scores = dict(
        page_rank(
            spark.createDataFrame(edges, "src long, dst long, weight long")
        ).collect()
    )
    assert scores == pytest.approx(reference_page_rank(edges), abs=1e-9)


@BOTH_DATASETS
def test_zone_flow_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    routes = fetch(ROUTES_SQL, data_dir)
    rows = queries.zone_flow_rank(spark, data_dir).collect()
    assert {row.location_id: row.score for row in rows} == pytest.approx(
        reference_page_rank(routes), abs=1e-9
    )
    for row in rows:
        assert row.trips_out == sum(
            trips for src, _, trips in routes if src == row.location_id
        )
        assert row.trips_in == sum(
            trips for _, dst, trips in routes if dst == row.location_id
        )


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark):
    edges = [(node, node + 1, 2) for node in range(40)] + [
        (0, 5, 10),
        (3, 30, 100),
        (40, 20, 1),
        (50, 51, 0),
    ]
    paths = shortest_paths(
        spark.createDataFrame(edges, "src long, dst long, length long")
    ).collect()
    assert {
        (row.src, row.dst): (row.length, row.hops) for row in paths
    } == reference_shortest_paths(edges)


@BOTH_DATASETS
def test_zone_fastest_paths(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = fetch(MEDIAN_DURATIONS_SQL, data_dir)
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    expected = {
        (*pair, *cost, direct_seconds.get(pair))
        for pair, cost in reference_shortest_paths(edges).items()
    }
    assert Counter(
        map(tuple, queries.zone_fastest_paths(spark, data_dir).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("start", ["0", "node % 2", "node DIV 3"])
def test_find_communities_recovers_cliques_from_any_initial_assignment(spark, start):
    cliques = [range(first, first + 6) for first in (0, 6, 12)]
    edges = [
        (*pair, 10) for clique in cliques for pair in itertools.combinations(clique, 2)
    ] + [(0, 6, 1), (6, 12, 1)]
    members = (
        spark.range(18)
        .toDF("node")
        .selectExpr("node", f"CAST({start} AS BIGINT) AS community")
    )
    communities = find_communities(
        spark.createDataFrame(edges, "src long, dst long, weight long"), members
    )
    assert group_by_label(communities.members().collect()) == set(
        map(frozenset, cliques)
    )


@BOTH_DATASETS
def test_service_area_modularity_is_at_least_district_modularity(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    routes = [route for route in fetch(ROUTES_SQL, data_dir) if route[0] != route[1]]
    district_by_zone = dict(fetch("SELECT location_id, district FROM zones", data_dir))
    rows = queries.zone_service_areas(spark, data_dir).collect()
    area_by_zone = {row.location_id: row.area_id for row in rows}

    assert sorted(row.location_id for row in rows) == sorted(
        {zone for route in routes for zone in route[:2]}
    )
    assert all(
        area_by_zone[min(members)] == min(members)
        for members in group_by_label(area_by_zone.items())
    )
    assert modularity(routes, area_by_zone.get) >= max(
        modularity(routes, district_by_zone.get), 0
    )
    for row in rows:
        assert row.quality == pytest.approx(modularity(routes, area_by_zone.get))
        assert row.trip_ends == sum(
            route[2] for route in routes if row.location_id in route[:2]
        )
