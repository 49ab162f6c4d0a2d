"""A vantage-point tree over one shard of vectors, with batched k-nearest-neighbour search.

Each node splits its vectors at their median distance from a vantage point (Yianilos, "Data
Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"). The metric is the
chord distance between unit vectors, which ranks neighbours the same way as cosine similarity.
"""

import io
from typing import NamedTuple

import numpy as np

from countercheck.llm.arrays import lengths_to_offsets, expand_ranges, run_offsets

# Tolerances that exceed the floating-point error of a cosine and of the distance derived from it.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_SENTINEL_ID = np.iinfo(np.int64).max


class VantageTree(NamedTuple):
    """An array-backed complete binary tree: node i has children 2i + 1 (inside) and 2i + 2.

    `points` holds the distinct vectors in leaf order, so each node covers half its parent's range.
    The ids of point p are `ids[id_bounds[p]:id_bounds[p + 1]]`, in ascending order.
    """

    vantages: np.ndarray
    radii: np.ndarray
    points: np.ndarray
    ids: np.ndarray
    id_bounds: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        points, inverse = np.unique(vectors, axis=0, return_inverse=True)
        unit_vectors = _l2_normalize(_rescale(points))
        order = np.arange(len(points))
        n_nodes = (1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()) - 1
        vantages = np.zeros((n_nodes, points.shape[1]))
        radii = np.zeros(n_nodes)
        ranges = [(0, len(points))]
        for node in range(n_nodes):
            low, high = ranges[node]
            node_vectors = unit_vectors[order[low:high]]
            # Use the point farthest from the centroid, as it gives the widest spread of distances.
            vantages[node] = node_vectors[
                np.argmin(node_vectors @ node_vectors.mean(axis=0))
            ]
            distances = _chord_distance(node_vectors @ vantages[node])
            distance_order = np.argsort(distances, kind="stable")
            middle = (low + high) // 2
            order[low:high] = order[low:high][distance_order]
            radii[node] = distances[distance_order[middle - low]]
            ranges += [(low, middle), (middle, high)]
        positions = np.argsort(order)[inverse]
        id_order = np.lexsort((ids, positions))
        return cls(
            vantages,
            radii,
            points[order],
            ids[id_order],
            lengths_to_offsets(np.bincount(positions)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "VantageTree":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


class KnnSearch:
    """Find each query's `k` nearest neighbours in a tree, excluding vectors with the query's id.

    By the triangle inequality, the query's distance from a node's boundary is a lower bound for all
    points on the other side. A subtree is pruned if this bound, times `relaxation`, exceeds the
    distance to the current k-th neighbour. With a relaxation of 1 the result is exact.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self.tree = tree
        self.query_ids = ids
        self.k = k
        self.relaxation = relaxation
        self.queries = _rescale(vectors)
        self.points = _rescale(tree.points)
        self.query_units, self.point_units = _l2_normalize(self.queries), _l2_normalize(
            self.points
        )
        self.ids = np.full((len(ids), k), _SENTINEL_ID)
        self.scores = np.full((len(ids), k), -np.inf)
        self.comparisons = 0
        # Visit the nearest leaves first, as they tighten the pruning radius for the rest.
        self._passed = np.full(len(ids), -1.0)
        self._sweep(np.zeros(len(ids)))
        self._sweep(_chord_distance(self.scores[:, -1]) / (4 * relaxation))
        self._sweep(np.full(len(ids), np.inf))

    def _sweep(self, limits: np.ndarray) -> None:
        """Search the leaves whose lower bounds lie between each query's previous and new limit."""
        all_queries = np.arange(len(limits))
        stack = [(0, 0, len(self.points), all_queries, np.zeros(len(limits)))]
        while stack:
            node, low, high, queries, bounds = stack.pop()
            search_radii = (
                _chord_distance(self.scores[queries, -1]) / self.relaxation
                + _DISTANCE_SLACK
            )
            in_range = bounds <= np.minimum(search_radii, limits[queries])
            queries = queries[in_range]
            bounds = bounds[in_range]
            if node >= len(self.tree.radii):
                self._scan(low, high, queries[bounds > self._passed[queries]])
            elif len(queries):
                cosines = np.einsum(
                    "ij,j->i", self.query_units[queries], self.tree.vantages[node]
                )
                margins = _chord_distance(cosines) - self.tree.radii[node]
                middle = (low + high) // 2
                stack.append(
                    (2 * node + 1, low, middle, queries, np.maximum(bounds, margins))
                )
                stack.append(
                    (2 * node + 2, middle, high, queries, np.maximum(bounds, -margins))
                )
        self._passed = limits

    def _scan(self, low: int, high: int, queries: np.ndarray) -> None:
        """Select a leaf's candidates with one matrix product, then rescore each pair separately.

        A matrix product may round identical pairs differently, which would break ties arbitrarily.
        """
        cosines = self.query_units[queries] @ self.point_units[low:high].T
        self.comparisons += cosines.size
        min_scores = self.scores[queries, -1]
        if high - low > self.k and np.isinf(min_scores).any():
            min_scores = np.maximum(
                min_scores, np.partition(cosines, -self.k - 1)[:, -self.k - 1]
            )
        rows, columns = np.nonzero(cosines >= min_scores[:, None] - _COSINE_SLACK)
        queries, points = queries[rows], low + columns
        left = self.queries[queries]
        right = self.points[points]
        scores = (left * right).sum(axis=1) / (_norms(left) * _norms(right))

        # Only a point's k smallest ids can reach the top k. Take one extra in case it is the query's.
        starts = self.tree.id_bounds[points]
        id_counts = np.minimum(self.tree.id_bounds[points + 1] - starts, self.k + 1)
        ids = self.tree.ids[expand_ranges(starts, id_counts)]
        queries = np.repeat(queries, id_counts)
        not_self = ids != self.query_ids[queries]
        self._keep_best(
            queries[not_self], ids[not_self], np.repeat(scores, id_counts)[not_self]
        )

    def _keep_best(
        self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(queries)
        queries = np.append(np.repeat(unique_queries, self.k), queries)
        ids = np.append(self.ids[unique_queries], ids)
        scores = np.append(self.scores[unique_queries], scores)
        order = np.lexsort((ids, -scores, queries))
        top_k = order[run_offsets(queries[order])[:-1, None] + np.arange(self.k)]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so squares cannot overflow. Preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
