"""Spatial partitioning and per-partition nearest-neighbour search (see ``operators.neighbors``)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

LEAF_SIZE = 256
# Compare queries against a leaf in blocks so that the distance matrix fits in the CPU cache.
QUERY_BLOCK_SIZE = 192
# Relative tolerance on distance bounds, so that rounding error cannot prune a tie.
TOLERANCE = 1e-9


class KDTree:
    """A k-d tree that partitions all of space into leaves of up to ``capacity`` points."""

    def __init__(self, points: np.ndarray, capacity: int):
        self.count = 0
        self._root = self._cut(points, capacity)
        mins, maxes = self.no_extents(points.shape[1])
        np.minimum.at(mins, point_leaves := self.locate(points), points)
        np.maximum.at(maxes, point_leaves, points)
        self.shrink_to(mins, maxes)

    def no_extents(self, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of an empty bounding box for each leaf."""
        return np.full((self.count, n_dims), np.inf), np.full(
            (self.count, n_dims), -np.inf
        )

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index of each point."""
        leaves = np.empty(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaves[rows] = node
            elif len(rows):
                axis, threshold, left, right = node
                goes_left = points[rows, axis] < threshold
                stack += [(left, rows[goes_left]), (right, rows[~goes_left])]
        return leaves

    def shrink_to(self, mins: np.ndarray, maxes: np.ndarray) -> None:
        """Set tight bounding boxes from the bounds of each leaf's points, shaped (leaf, axis).

        Splits constrain a leaf along only a few axes, while its bounding box constrains them all.
        """

        def build_bounds(node: tuple | int) -> tuple:
            if isinstance(node, int):
                return mins[node], maxes[node], node
            left = build_bounds(node[2])
            right = build_bounds(node[3])
            return (
                np.minimum(left[0], right[0]),
                np.maximum(left[1], right[1]),
                (left, right),
            )

        self._extents = build_bounds(self._root)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the points whose radius reaches its bounding box.

        The caller may shrink ``radii`` in place between iterations.
        """
        stack = [(self._extents, np.arange(len(points)))]
        while stack:
            (low, high, node), rows = stack.pop()
            queries = points.take(rows, axis=0)
            deltas = queries - np.minimum(np.maximum(queries, low), high)
            rows = rows[
                np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
                <= radii[rows] * (1 + TOLERANCE)
            ]
            if not len(rows):
                continue
            if isinstance(node, int):
                yield node, rows
            else:
                stack += [(child, rows) for child in node]

    def _cut(self, points: np.ndarray, capacity: int) -> tuple | int:
        if len(points) <= capacity or (points == points[0]).all():
            self.count += 1
            return self.count - 1
        ordered = np.sort(points, axis=0)
        # Split on the axis with the widest trimmed range, so that outliers only break ties.
        trim = len(points) // 8
        axis = np.lexsort(
            [ordered[-1] - ordered[0], ordered[-1 - trim] - ordered[trim]]
        )[-1]
        values = ordered[:, axis]
        boundaries = np.flatnonzero(values[1:] > values[:-1]) + 1
        split_index = boundaries[np.abs(boundaries - len(values) / 2).argmin()]
        left_max, right_min = values[split_index - 1 : split_index + 1]
        threshold = float(
            max(left_max / 2 + right_min / 2, np.nextafter(left_max, right_min))
        )
        goes_left = points[:, axis] < threshold
        return (
            axis,
            threshold,
            self._cut(points[goes_left], capacity),
            self._cut(points[~goes_left], capacity),
        )


class NeighborIndex:
    """A nearest-neighbour index over points and ids that fit in one task's memory."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._boxes = KDTree(points, LEAF_SIZE)
        point_leaves = self._boxes.locate(points)
        offsets = np.bincount(point_leaves, minlength=self._boxes.count).cumsum()
        self._leaves = [
            (ids[rows], points[rows])
            for rows in np.split(point_leaves.argsort(), offsets[:-1])
        ]

    def nearest(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        radii: np.ndarray,
        radius_scale: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each query's ``k`` nearest neighbours, excluding itself.

        A NaN distance marks an unfilled slot. Points beyond a query's radius may be omitted. Only
        leaves within ``radius_scale`` times the current k-th neighbour distance are searched, so a
        scale of 1 gives exact results.
        """
        best_ids = np.zeros((len(ids), k), np.int64)
        best_distances = np.full((len(ids), k), np.nan)
        radii, search_radii = radii.copy(), radii * radius_scale

        def search_leaf(leaf: int, rows: np.ndarray) -> None:
            leaf_ids, leaf_points = self._leaves[leaf]
            query_rows, candidate_rows = _find_candidate_pairs(
                points[rows], radii[rows], leaf_points, k + 1
            )
            not_self = ids[rows[query_rows]] != leaf_ids[candidate_rows]
            query_rows = rows[query_rows[not_self]]
            candidate_rows = candidate_rows[not_self]
            distances = np.sqrt(
                sum(np.square(points[query_rows] - leaf_points[candidate_rows]).T)
            )
            _merge_nearest(
                best_ids,
                best_distances,
                query_rows,
                leaf_ids[candidate_rows],
                distances,
            )
            radii[query_rows] = np.fmin(
                radii[query_rows], best_distances[query_rows, -1]
            )
            search_radii[query_rows] = radii[query_rows] * radius_scale[query_rows]

        query_leaves = self._boxes.locate(points)
        with np.errstate(over="ignore", invalid="ignore"):
            for leaf in np.unique(query_leaves):
                search_leaf(leaf, np.flatnonzero(query_leaves == leaf))
            for leaf, rows in self._boxes.within(points, search_radii):
                search_leaf(leaf, rows[query_leaves[rows] != leaf])
        return best_ids, best_distances


def _find_candidate_pairs(
    queries, radii, points, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prefilter (query, point) index pairs with a fast matrix product, allowing for rounding."""
    origin = points[0]
    queries = queries - origin
    points = points - origin
    query_norms = np.square(queries).sum(axis=1)
    point_norms = np.square(points).sum(axis=1)
    limits = np.square(radii) - query_norms
    unbounded = np.isinf(radii)
    slack = TOLERANCE * (query_norms + point_norms.max())
    # Append a column of ones so that the product also adds the points' squared norms.
    queries = np.column_stack([queries, np.ones(len(queries))])
    factors = np.vstack([-2 * points.T, point_norms])
    pairs = [np.empty(0, np.intp)]
    for start in range(0, len(queries), QUERY_BLOCK_SIZE):
        block = slice(start, start + QUERY_BLOCK_SIZE)
        scores = queries[block] @ factors
        block_limits = limits[block]
        block_unbounded = unbounded[block]
        if len(points) >= k and block_unbounded.any():
            block_limits[block_unbounded] = np.partition(
                scores[block_unbounded], k - 1
            )[:, k - 1]
        pruned = scores > (block_limits + slack[block])[:, None]
        pairs.append(np.flatnonzero(~pruned) + start * len(points))
    return np.divmod(np.concatenate(pairs), len(points))


def _merge_nearest(best_ids, best_distances, rows, ids, distances) -> None:
    """Merge candidates into each row's top-k neighbours in place, ordered by distance, then id."""
    k = best_distances.shape[1]
    updated_rows = np.unique(rows)
    rows = np.concatenate([updated_rows.repeat(k), rows])
    ids = np.concatenate([best_ids[updated_rows].ravel(), ids])
    distances = np.concatenate([best_distances[updated_rows].ravel(), distances])
    order = np.lexsort([ids, distances, rows])
    top_k = order[np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)]
    best_ids[updated_rows], best_distances[updated_rows] = ids[top_k], distances[top_k]
