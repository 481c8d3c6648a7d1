"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009), small enough to copy to every task."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with a matrix product. Fast, but rounding errors grow with the row norms."""
    return (
        np.square(left).sum(axis=1)[:, None]
        - 2 * left @ right.T
        + np.square(right).sum(axis=1)
    )


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of at most ``k`` non-empty clusters and the cluster label of each point."""
    # Seeds are sampled in proportion to their distance from earlier seeds, so duplicate vectors get at most one.
    centroids = [points[rng.integers(len(points))]]
    min_distances = np.inf
    while (
        len(centroids) < k
        and (
            min_distances := np.minimum(
                min_distances, np.abs(points - centroids[-1]).max(axis=1)
            )
        ).any()
    ):
        centroids.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
    for _ in range(_LLOYD_ITERATIONS):
        used_clusters, labels = np.unique(
            squared_distances(points, np.array(centroids)).argmin(axis=1),
            return_inverse=True,
        )
        centroids = [
            points[labels == label].mean(axis=0) for label in range(len(used_clusters))
        ]
    return np.array(centroids), labels


@dataclass(frozen=True)
class KMeansTree:
    """Internal node n has ``children[n]`` with centroids ``centres[n]``. Leaf l, counted from the left, has node id ~l."""

    root: int
    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: float) -> KMeansTree:
        """Recursively split ``sample`` until each leaf has at most ``leaf_size`` points or only identical points."""
        rng, all_centroids, all_children, leaf_count = (
            np.random.default_rng(0),
            [],
            [],
            0,
        )

        def build_subtree(points: np.ndarray) -> int:
            nonlocal leaf_count
            if len(points) > leaf_size:
                centroids, labels = _k_means(
                    points, min(branching, math.ceil(len(points) / leaf_size)), rng
                )
                if len(centroids) > 1:
                    all_children.append(
                        [
                            build_subtree(points[labels == label])
                            for label in range(len(centroids))
                        ]
                    )
                    all_centroids.append(centroids)
                    return len(all_centroids) - 1
            leaf_count += 1
            return ~(leaf_count - 1)

        root = build_subtree(sample)
        return cls(root, all_centroids, all_children, leaf_count)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, row_indices = stack.pop()
            if node < 0:
                leaf_ids[row_indices] = ~node
            elif len(row_indices):
                nearest = squared_distances(
                    vectors[row_indices], self.centres[node]
                ).argmin(axis=1)
                stack += [
                    (child, row_indices[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: descend to a leaf, queue skipped branches, resume at the nearest."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = squared_distances(query[None], self.centres[node])[0]
                branches = list(zip(distances.tolist(), self.children[node]))
                _, node = branches.pop(distances.argmin())
                for branch in branches:
                    heapq.heappush(queue, branch)
            yield ~node
