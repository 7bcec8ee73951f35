"""A KD-tree for batched top-k search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


class Metric(NamedTuple):
    """A similarity metric (higher is better). `bound` is an upper bound on scores in a box, allowing for rounding."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bound: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    max_squared_norm: float


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products. Floats are much faster, and are exact while all partial sums are below 2**53."""
    if (
        int(np.abs(queries).max()) * int(np.abs(points).max()) * queries.shape[1]
        < 2**53
    ):
        return (queries.astype(float) @ points.T.astype(float)).astype(np.int64)
    return queries @ points.T


def _inner_product_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    terms = np.maximum(queries * low, queries * high)
    return terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)


def _negated_squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        2 * _inner_products(queries, points)
        - (queries**2).sum(axis=1)[:, None]
        - (points**2).sum(axis=1)
    )


def _negated_distance_bound(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return -(1 - 1e-9) * ((np.clip(queries, low, high) - queries) ** 2).sum(axis=1)


# The squared norm limits are the largest for which no score overflows int64.
METRICS = {
    "inner_product": Metric(_inner_products, _inner_product_bound, 9.2e18),
    "euclidean": Metric(_negated_squared_distances, _negated_distance_bound, 2.3e18),
}


class Node:
    """A tree node with row indices and their tight bounding box, split at the median of the widest dimension."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        subset = points[rows]
        self.rows = rows
        self.low = subset.min(axis=0).astype(float)
        self.high = subset.max(axis=0).astype(float)
        self.children: list[Node] = []
        if len(rows) > leaf_size:
            mid = len(rows) // 2
            order = np.argpartition(subset[:, np.argmax(self.high - self.low)], mid)
            self.children = [
                Node(points, rows[indices], leaf_size)
                for indices in (order[:mid], order[mid:])
            ]

    def leaves(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


class KDTree:
    """An exact nearest-neighbour index. `compared` counts the query-point pairs scored across all searches."""

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: Metric, leaf_size: int = 256
    ) -> None:
        self.ids = ids
        self.points = points
        self.metric = metric
        self.leaf_size = leaf_size
        self.root = Node(points, np.arange(len(points)), leaf_size)
        self.compared = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` scores and ids per query, excluding its own id and scores below its minimum.

        Ties are broken by smallest id, and missing results are padded with `NO_SCORE`. Nearby
        queries are batched into a single traversal.
        """
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        for query_batch in Node(
            queries, np.arange(len(queries)), self.leaf_size
        ).leaves():
            rows = query_batch.rows
            scores[rows], ids[rows] = self._walk(
                query_ids[rows], queries[rows], k, min_scores[rows]
            )
        return scores, ids

    def _walk(self, query_ids, queries, k, min_scores) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree best-first, pruning nodes whose upper bound is below a query's current k-th score."""
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        tiebreaker = count()
        heap = [
            (
                0.0,
                next(tiebreaker),
                self.root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            for child in node.children:
                bounds = self.metric.bound(queries[active], child.low, child.high)
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if not node.children:
                leaf_scores = self.metric.scores(
                    queries[active], self.points[node.rows]
                )
                leaf_ids = self.ids[node.rows]
                self.compared += leaf_scores.size
                row, col = np.nonzero(
                    (leaf_scores >= min_scores[active, None])
                    & (leaf_ids != query_ids[active, None])
                )
                _merge_top_k(
                    scores, ids, active[row], leaf_scores[row, col], leaf_ids[col]
                )
                min_scores = np.maximum(min_scores, scores[:, -1])
        return scores, ids


def _merge_top_k(scores, ids, rows, new_scores, new_ids) -> None:
    """Merge new entries into the sorted rows of `scores` and `ids` in place, keeping the top k per row."""
    k = scores.shape[1]
    affected_rows = np.unique(rows)
    rows = np.concatenate([np.repeat(affected_rows, k), rows])
    all_scores = np.append(scores[affected_rows], new_scores)
    all_ids = np.append(ids[affected_rows], new_ids)
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
    ]
    scores[affected_rows], ids[affected_rows] = (
        all_scores[top_indices],
        all_ids[top_indices],
    )
