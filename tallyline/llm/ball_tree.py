"""Exact maximum inner product search within one shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max

# Bounds are computed in doubles, so pad each radius by far more than the floating-point error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple[_BallNode, ...]


class BallTree:
    """Ball tree over integer vectors. Scores within a node are bounded above by q·centre + |q| radius."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_rows
        self._points = vectors.astype(np.float64)
        self._root = self._enclose(np.arange(len(ids)))
        self.products_computed = 0

    def search(
        self,
        query_ids: np.ndarray | None,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` scores at or above its minimum, and their ids, breaking ties by smaller id.

        Unfilled slots hold `NO_SCORE`, and each query's own id is excluded from its results. Nodes are
        visited best-first by upper bound, and pruned for queries whose current k-th score exceeds the bound.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.full((len(queries), k), _NO_ID)
        query_points = queries.astype(np.float64)
        min_scores = min_scores.copy()
        query_norms = np.linalg.norm(query_points, axis=1)
        doubles_are_exact = (
            query_norms.max() * np.linalg.norm(self._points, axis=1).max() < 2**52
        )
        left, right = (
            (query_points, self._points)
            if doubles_are_exact
            else (queries, self._vectors)
        )

        tiebreaker = count()
        queue = [
            (-np.inf, next(tiebreaker), self._root, np.arange(len(queries)), np.inf)
        ]
        while queue:
            _, _, node, query_indices, bounds = heapq.heappop(queue)
            query_indices = query_indices[bounds >= min_scores[query_indices]]
            if not len(query_indices):
                continue
            for child in node.halves:
                bounds = (
                    query_points[query_indices] @ child.centre
                    + query_norms[query_indices] * child.radius
                )
                heapq.heappush(
                    queue,
                    (-bounds.max(), next(tiebreaker), child, query_indices, bounds),
                )
            if not node.halves:
                products = (left[query_indices] @ right[node.rows].T).astype(np.int64)
                self.products_computed += products.size
                products[products < min_scores[query_indices, None]] = NO_SCORE
                if query_ids is not None:
                    products[query_ids[query_indices, None] == self._ids[node.rows]] = (
                        NO_SCORE
                    )
                _merge_top_k(scores, ids, query_indices, products, self._ids[node.rows])
                min_scores[query_indices] = np.maximum(
                    min_scores[query_indices], scores[query_indices, -1]
                )
        return scores, ids

    def _enclose(self, rows: np.ndarray) -> _BallNode:
        """Build a subtree, splitting at the median along the axis of two distant pivots so even duplicates balance."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= self._leaf_rows:
            return _BallNode(centre, radius, rows, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        sorted_rows = rows[np.argsort(points @ (pivot_a - pivot_b))]
        return _BallNode(
            centre,
            radius,
            rows,
            tuple(map(self._enclose, np.array_split(sorted_rows, 2))),
        )


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    query_indices: np.ndarray,
    products: np.ndarray,
    candidate_ids: np.ndarray,
) -> None:
    """Merge a leaf's inner products into the sorted top-k results in place, skipping queries with no candidates."""
    has_candidates = (products > NO_SCORE).any(axis=1)
    query_indices = query_indices[has_candidates]
    products = products[has_candidates]
    all_scores = np.hstack([scores[query_indices], products])
    all_ids = np.hstack(
        [ids[query_indices], np.broadcast_to(candidate_ids, products.shape)]
    )
    top_k = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
    scores[query_indices], ids[query_indices] = np.take_along_axis(
        all_scores, top_k, 1
    ), np.take_along_axis(all_ids, top_k, 1)
