import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagfall.llm import queries, tiles
from flagfall.llm.kmeans_tree import KMeansTree
from flagfall.llm.neighbours import TreeIndex, nearest_neighbours
from tests.llm.tables import table, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        nearest = sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, pytest.approx(distance, rel=1e-12))
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        )


def recall(neighbours_df, expected):
    expected_pairs = {
        (query_id, neighbour_id) for query_id, _, neighbour_id, _ in expected
    }
    return len(
        expected_pairs.intersection(
            collect_sorted_tuples(neighbours_df, "query_id", "vec_id")
        )
    ) / len(expected_pairs)


def test_best_bins_yields_assigned_leaf_first_and_each_leaf_once():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(600, 4)), np.ones((300, 4))]
    )
    tree = KMeansTree.fit(points, branching=4, leaf_size=10)
    for point, leaf in zip(points[::50], tree.leaves_of(points[::50])):
        bins = list(tree.best_bins(point))
        assert bins[0] == leaf and sorted(bins) == list(range(tree.leaves))


def test_calibration_generalizes_to_other_queries_and_exhaustive_search_is_exact(
    spark, monkeypatch
):
    vectors = dict(
        enumerate(
            np.random.default_rng(1).normal(size=(3000, 8)).astype(np.float32).tolist()
        )
    )
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    index = TreeIndex.build(vectors_df, 8, leaf_size=30, sample_size=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    visits = index.calibrate(queries_df, sample_size=40)
    expected = list(brute_force_knn(vectors, range(0, 3000, 20)))
    assert visits < index.tree.leaves / 3
    assert recall(index.search(queries_df, visits), expected) >= 0.9
    assert index.search(queries_df, visits=1, k=50).count() == 150 * 50
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    assert (
        collect_sorted_tuples(index.search(queries_df, index.tree.leaves)) == expected
    )


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    valid_vectors = {n: [1e7, 1.0] for n in range(100, 300)} | {
        0: [1e7, 1.5],
        1: [1e7, 2.0],
        2: [-3.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1e7, 1.5]),
        (1, valid_vectors[1]),
        (2, [1e7, 1.5]),
    ]
    vectors_df = table(
        spark, [(*row, 4, 5) for row in rows], f"{SCHEMA}, leaf int, score int"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 100 OR vec_id IS NULL"), k=3, recall=1
    )
    assert collect_sorted_tuples(neighbours_df) == list(
        brute_force_knn(valid_vectors, [0, 1, 2, 100], k=3)
    )


@pytest.mark.parametrize("size", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = {n: [1.0, float(n * n)] for n in range(size)}
    vectors_df = table(spark, list(vectors.items()), SCHEMA)
    assert collect_sorted_tuples(nearest_neighbours(vectors_df, vectors_df)) == list(
        brute_force_knn(vectors, vectors)
    )


def test_query_meets_recall_target(spark, medium_tables):
    rows = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    assert recall(queries.embedding_neighbours(spark, medium_tables), expected) >= 0.9
