"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. The number of leaves probed per query
is calibrated by increasing it until a sample of the queries reaches the target recall. Queries are then shuffled to
their leaves and compared with the indexed vectors in tiles of bounded size.

Vectors are rows of ``vec_id`` and ``embedding``. A row is dropped if its id is null, or if its vector is null, is zero,
has a null or non-finite component, or does not match the index's most common dimension. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, row_number

from flagfall.llm.corpus import hash_sample, get_shuffle_partitions
from flagfall.llm.kmeans_tree import KMeansTree, squared_distances
from flagfall.llm.tiles import TILE_ROWS, map_tiles
from flagfall.llm.workers import Batches, map_batches, run_starts
from flagfall.sources.scratch import materialize

SAMPLE_SIZE, CALIBRATION_QUERIES = 32_768, 256

# Adjacent leaves are grouped into blocks, so a query is shuffled once per block rather than once per leaf.
_LEAVES_PER_BLOCK = 32
_MIN_SAMPLES_PER_LEAF = 8
_PAIRS_PER_BATCH = 1 << 13
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, leaf int"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_rows = vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample_vectors(vectors: DataFrame, size: int) -> pa.RecordBatch:
    sample = hash_sample(
        vectors.select("vec_id", "embedding"), size, "vec_id"
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.schema
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    components = batch["embedding"].flatten().to_numpy().astype(np.float64)
    return components.reshape(len(batch), len(components) // max(len(batch), 1))


def _exact_knn(
    queries: pa.RecordBatch, vectors: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return the ``k`` nearest ``vectors`` for each query, with exact distances."""
    left = _to_matrix(queries)
    right = _to_matrix(vectors)
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    not_self = query_ids[:, None] != vec_ids
    approx = np.where(not_self, squared_distances(left, right), np.inf)
    # Use the matrix-product distances only to prune candidates that are too far even with worst-case rounding error.
    error = (
        4
        * np.finfo(float).eps
        * left.shape[1]
        * np.add.outer(*(np.square(x).sum(axis=1) for x in (left, right)))
    )
    kth = min(k, len(right)) - 1
    rows, columns = np.nonzero(
        not_self & ~(approx - error > np.partition(approx + error, kth)[:, [kth]])
    )
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        scores[chunk] = np.sqrt(
            np.square(left[rows[chunk]] - right[columns[chunk]]).sum(axis=1)
        )
    candidates = {
        "query_id": query_ids[rows],
        "vec_id": vec_ids[columns],
        "score": scores,
    }
    return _take_top_k(
        pa.record_batch(candidates | {"leaf": vectors["leaf"].take(columns)}), k
    )


def _take_top_k(candidates: pa.RecordBatch, k: int) -> pa.RecordBatch:
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_ids = candidates["query_id"].to_numpy()
    return candidates.filter(
        np.arange(len(candidates)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).filter(col("rank") <= k)


def _assign_leaves(tree: Broadcast, batches: Batches) -> Batches:
    return (
        batch.append_column("leaf", pa.array(tree.value.leaves_of(_to_matrix(batch))))
        for batch in batches
    )


def _brute_force_search(queries: pa.RecordBatch, k: int, batches: Batches) -> Batches:
    for batch in batches:
        results = [
            _exact_knn(queries, batch[start : start + TILE_ROWS], k)
            for start in range(0, len(batch), TILE_ROWS)
        ]
        yield _take_top_k(pa.concat_batches(results), k)


def _select_probe_leaves(
    tree: KMeansTree,
    leaf_sizes: Mapping[int, int],
    query: np.ndarray,
    visits: int,
    k: int,
) -> Iterator[int]:
    """Yield at least ``visits`` leaves, best first, continuing until they contain ``k`` vectors besides the query."""
    num_candidates = 0
    for num_probed, leaf in enumerate(tree.best_bins(query), 1):
        yield leaf
        num_candidates += leaf_sizes.get(leaf, 0)
        if num_probed >= visits and num_candidates > k:
            return


def _route_queries(
    tree_and_sizes: Broadcast, visits: int, k: int, batches: Batches
) -> Batches:
    """Emit one row per query and probed ``block``, listing the ``leaves`` to search in that block."""
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch)):
            leaves = np.sort(
                np.fromiter(
                    _select_probe_leaves(*tree_and_sizes.value, query, visits, k),
                    np.int32,
                )
            )
            starts = run_starts(blocks := leaves // _LEAVES_PER_BLOCK)
            copies = batch.take(np.full(len(starts), row)).append_column(
                "block", pa.array(blocks[starts])
            )
            yield copies.append_column(
                "leaves",
                pa.ListArray.from_arrays(np.append(starts, len(leaves)), leaves),
            )


def _search_tiles(k: int, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start, end in pairwise([*run_starts(tiles["tile"].to_numpy()), len(tiles)]):
        split_idx = end - tiles["resident"][start:end].true_count
        queries, vectors = tiles[start:split_idx], tiles[split_idx:end]
        probe_leaves, vector_leaves = (
            queries["leaves"].flatten().to_numpy(),
            vectors["leaf"].to_numpy(),
        )
        query_idx = np.repeat(
            np.arange(len(queries)), queries["leaves"].value_lengths().to_numpy()
        )
        results = [
            _exact_knn(
                queries.take(query_idx[probe_leaves == leaf]),
                vectors.filter(vector_leaves == leaf),
                k,
            )
            for leaf in np.intersect1d(probe_leaves, vector_leaves)
        ]
        if results:
            yield _take_top_k(pa.concat_batches(results), k)


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree and all vectors of length ``dimension``, each with its assigned ``leaf``."""

    tree: KMeansTree
    dimension: int
    filed: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 32,
        leaf_size: int = 64,
        sample_size: int = SAMPLE_SIZE,
    ) -> TreeIndex:
        """Fit a tree on ``sample_size`` vectors and use it to index all of them.

        ``leaf_size`` is the target number of vectors per leaf. Each leaf also needs enough sampled vectors, so
        increase ``sample_size`` for a larger index.
        """
        vectors = materialize(_clean_vectors(vectors), "vectors")
        length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dimension, count = length_counts.orderBy(desc("count"), "length").first() or (
            0,
            0,
        )
        vectors = vectors.filter(F.size("embedding") == dimension)
        sample = _to_matrix(_sample_vectors(vectors, sample_size))
        tree = KMeansTree.fit(
            sample,
            branching,
            max(_MIN_SAMPLES_PER_LEAF, leaf_size * len(sample) / max(count, 1)),
        )
        assign_leaves = partial(
            _assign_leaves, vectors.sparkSession.sparkContext.broadcast(tree)
        )
        indexed = map_batches(
            vectors, assign_leaves, f"{vectors.schema.toDDL()}, leaf int"
        )
        return cls(tree, dimension, materialize(indexed, "leaves"))

    def _queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(F.size("embedding") == self.dimension)

    def calibrate(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.95,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the fewest leaves to probe for a sample of ``queries`` to reach ``recall`` against brute force."""
        if not 0 < recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")
        sample = _sample_vectors(self._queries(queries), sample_size)
        if not len(sample):
            return 1
        ground_truth = _rank_neighbours(
            map_batches(
                self.filed, partial(_brute_force_search, sample, k), _NEIGHBOUR_SCHEMA
            ),
            k,
        ).collect()
        neighbour_counts = Counter(
            (neighbour.query_id, neighbour.leaf) for neighbour in ground_truth
        )
        leaf_iters = dict(
            zip(
                sample["vec_id"].to_pylist(),
                map(self.tree.best_bins, _to_matrix(sample)),
            )
        )
        visits = hits = 0
        while not visits or hits < recall * len(ground_truth):
            hits += sum(
                neighbour_counts[query_id, next(leaf_iter)]
                for query_id, leaf_iter in leaf_iters.items()
            )
            visits += 1
        return visits

    def search(self, queries: DataFrame, visits: int, k: int = 10) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by probing its best ``visits`` leaves.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. The score is the exact distance in double precision,
        with ties broken by the smaller id. A vector with the same id as the query is excluded. A query returns fewer
        than ``k`` rows only if the whole index has no more candidates.
        """
        # Queries are small but each needs a tree traversal, so repartition for parallelism regardless of data size.
        queries = self._queries(queries).repartition(
            get_shuffle_partitions(queries.sparkSession), "vec_id"
        )
        leaf_sizes = dict(self.filed.groupBy("leaf").count().collect())
        route = partial(
            _route_queries,
            queries.sparkSession.sparkContext.broadcast((self.tree, leaf_sizes)),
            visits,
            k,
        )
        routed = map_batches(
            queries, route, f"{queries.schema.toDDL()}, block int, leaves array<int>"
        )
        indexed = self.filed.withColumn(
            "block", (col("leaf") / _LEAVES_PER_BLOCK).cast("int")
        )
        rows = indexed.unionByName(
            materialize(routed, "routed-queries"), allowMissingColumns=True
        )
        rows = rows.withColumns(
            {"resident": col("leaf").isNotNull(), "visitor": col("leaf").isNull()}
        )
        return _rank_neighbours(
            map_tiles(
                rows, "block", "vec_id", partial(_search_tiles, k), _NEIGHBOUR_SCHEMA
            ),
            k,
        ).drop("leaf")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index ``vectors``, calibrate the search to ``recall``, and run it for all ``queries``."""
    index = TreeIndex.build(vectors)
    return index.search(queries, index.calibrate(queries, k, recall), k)
