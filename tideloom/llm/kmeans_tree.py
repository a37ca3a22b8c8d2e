"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_LLOYD_ITERATIONS = 12


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        clusters = [
            points[assignments == cluster_id] for cluster_id in np.unique(assignments)
        ]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


@dataclass(frozen=True)
class KMeansTree:
    """Node centroids, children and spreads (RMS per-axis standard deviation, 0 for leaves). Node 0 is the root."""

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively cluster the deduplicated sample until no leaf has more than ``2 * leaf_points`` points."""
        rng = np.random.default_rng(seed)
        queue = deque([np.unique(sample, axis=0)])
        centroids, spreads, children = [], [], []
        while queue:
            points = queue.popleft()
            centroids.append(points.mean(axis=0))
            n_clusters = min(branching, len(points) // leaf_points)
            clusters = _fit_clusters(points, n_clusters, rng) if n_clusters > 1 else []
            first_child = len(centroids) + len(queue)
            queue.extend(clusters if len(clusters) > 1 else [])
            children.append(range(first_child, len(centroids) + len(queue)))
            spreads.append(np.sqrt(points.var(axis=0).mean()) if children[-1] else 0.0)
        return cls(np.array(centroids), np.array(spreads), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if children := self.children[node]:
                assignments = _nearest_centroids(
                    points[indices], self.centres[children.start : children.stop]
                )
                stack.extend(
                    (children[cluster_id], indices[assignments == cluster_id])
                    for cluster_id in np.unique(assignments)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a single priority queue of unexplored branches.

        A leaf's score is the inner product of the query and its centroid. Internal nodes add their spread times the
        query norm to approximate their best leaf's score, making the two comparable. One matrix product over all
        centroids is cheaper than a small one at every node.
        """
        priorities = (
            -(self.centres @ query) - np.linalg.norm(query) * self.spreads
        ).tolist()
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            for child in self.children[node]:
                heappush(queue, (priorities[child], child))
            if not self.children[node]:
                yield node
