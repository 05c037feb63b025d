"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009), for inner-product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node id. Node 0 is the root, siblings have consecutive ids, and leaves have no children.

    `spreads` estimates how far beyond each node's centroid its best vectors lie along any given direction.
    """

    centres: np.ndarray
    spreads: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int = 0
    ) -> "KMeansTree":
        """Recursively partition the sample with k-means until no leaf has more than `leaf_size` distinct vectors."""
        rng = np.random.default_rng(seed)
        members, children = [np.arange(len(sample))], []
        while len(children) < len(members):
            rows = members[len(children)]
            labels = _run_kmeans(
                sample[rows], min(branching, math.ceil(len(rows) / leaf_size)), rng
            )
            clusters = [rows[labels == label] for label in np.unique(labels)]
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(members), len(members) + len(clusters)))
            members += clusters
        centroids = np.stack([sample[rows].mean(axis=0) for rows in members])
        spreads = np.sqrt([sample[rows].var(axis=0).mean() for rows in members])
        for node, child_ids in enumerate(children):
            if child_ids:
                # The best of k children lies about sqrt(2 ln k) standard deviations beyond their mean.
                spreads[node] += math.sqrt(
                    2
                    * math.log(len(child_ids))
                    * centroids[child_ids].var(axis=0).mean()
                )
        return cls(centroids, spreads, children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                labels = _nearest(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        A single priority queue holds all unexplored branches. A branch's score is the inner product with its
        centroid plus its spread, since a high-variance branch may hold good matches even if its centroid scores poorly.
        """
        direction = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if child_ids := self.children[node]:
                scores = (
                    self.centres[child_ids.start : child_ids.stop] @ direction
                    + self.spreads[child_ids.start : child_ids.stop]
                )
                for branch in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - 0.5 * (centroids**2).sum(axis=1)).argmax(axis=1)


def _run_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    if k < 2:
        return np.zeros(len(vectors), int)
    centroids = rng.permutation(np.unique(vectors, axis=0))[:k]
    for _ in range(KMEANS_ITERATIONS):
        labels = _nearest(vectors, centroids)
        centroids = np.stack(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return _nearest(vectors, centroids)
