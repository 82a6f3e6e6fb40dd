"""A k-d tree (Friedman, Bentley and Finkel 1977) with batched query traversal.

The same tree routes the queries of an exact search to tasks and prunes the search within a task. Its splits are
axis-aligned, so the few distinct values of an encoded categorical feature fall into well-separated bounding boxes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from gristwork.operators.neighbours.distances import (
    CHEBYSHEV,
    EUCLIDEAN,
    MANHATTAN,
    MAX_NARROW_DIMENSIONS,
    PARTIAL_EUCLIDEAN,
)

_AXIS_SAMPLE_ROWS = 256
# Bounding boxes are stored as float32 and clipped to this magnitude so that sums of squares cannot overflow.
_MAX_MAGNITUDE = 1e15
_EPSILON = float(np.finfo(np.float32).eps)


def is_tree_suitable(vectors: np.ndarray) -> bool:
    """Check whether the vectors are low-dimensional with low cardinality on most axes. If not, prefer Voronoi cells."""
    if vectors.shape[1] > MAX_NARROW_DIMENSIONS:
        return False
    sample = np.sort(vectors[:: len(vectors) // _AXIS_SAMPLE_ROWS + 1], axis=0)
    distinct_counts = np.count_nonzero(sample[1:] > sample[:-1], axis=0) + 1
    return 2 * np.count_nonzero(2 * distinct_counts <= len(sample)) > len(
        distinct_counts
    )


class TreeSplit(NamedTuple):
    """Vectors with at most ``value`` on ``axis`` go to node ``lower``; greater or missing values go to ``lower + 1``."""

    axis: int
    value: float
    lower: int


class KDTree(NamedTuple):
    """A k-d tree rooted at node 0. ``cuts`` maps internal nodes to splits, parents first; the rest are ``leaves``."""

    cuts: dict[int, TreeSplit]
    leaves: list[int]

    @classmethod
    def fit(cls, vectors: np.ndarray, max_leaf_rows: float) -> KDTree:
        """Split until every leaf has at most ``max_leaf_rows`` vectors or its vectors cannot be separated."""
        splits = {}
        leaves = []
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) > max_leaf_rows and (
                best_split := _find_widest_split(vectors, rows)
            ):
                split = splits[node] = TreeSplit(*best_split, 2 * len(splits) + 1)
                stack += _split_rows(
                    split, rows, vectors[rows, split.axis] <= split.value
                )
            else:
                leaves.append(node)
        return cls(splits, leaves)

    def members(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return the sorted row indices that fall into each leaf."""
        return self.descend(
            len(vectors), lambda split, rows: vectors[rows, split.axis] <= split.value
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf as an index into ``leaves``."""
        return _get_group_indices(self.members(vectors))

    def descend(
        self, n_rows: int, goes_lower: Callable[[TreeSplit, np.ndarray], np.ndarray]
    ) -> list[np.ndarray]:
        """Route ``n_rows`` rows down the tree using ``goes_lower`` and return the row indices in each leaf."""
        rows_by_node = {0: np.arange(n_rows)}
        for node, split in self.cuts.items():
            rows = rows_by_node.pop(node)
            rows_by_node.update(
                _split_rows(
                    split,
                    rows,
                    goes_lower(split, rows) if len(rows) else np.empty(0, bool),
                )
            )
        return [rows_by_node[node] for node in self.leaves]


class BoundingBoxTree:
    """A k-d tree with a row count and bounding box for every node, aggregated from those of its leaves.

    A box has NaN on any axis where one of its vectors has a missing value, and provides no bound on that axis.
    """

    def __init__(
        self, tree: KDTree, low: np.ndarray, high: np.ndarray, sizes: np.ndarray
    ):
        self.tree = tree
        self._leaf_numbers = {node: index for index, node in enumerate(tree.leaves)}
        self._origin = np.nan_to_num(low[sizes.argmax()], posinf=0, neginf=0)
        n_nodes = len(tree.cuts) + len(tree.leaves)
        self._sizes, (self._low, self._high) = np.zeros(n_nodes, int), np.empty(
            (2, n_nodes, len(low.T), 1), np.float32
        )
        self._sizes[tree.leaves] = sizes
        is_missing = np.isnan(low) | np.isnan(high)
        for node_edges, leaf_edges, sign in (
            (self._low, low, -1),
            (self._high, high, 1),
        ):
            coords = self._placed(leaf_edges).T
            # Pad the box by more than the combined float32 rounding error of an edge and a query.
            coords += sign * 4 * _EPSILON * np.abs(coords)
            coords[is_missing], coords[sizes == 0] = sign * np.inf, -sign * np.inf
            node_edges[tree.leaves, :, 0] = coords
        for node, split in reversed(tree.cuts.items()):
            children = slice(split.lower, split.lower + 2)
            self._low[node], self._high[node] = self._low[children].min(
                axis=0
            ), self._high[children].max(axis=0)
            self._sizes[node] = self._sizes[children].sum()

    def homes(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """Return the indices of the queries that start their search in each leaf.

        Queries descend to the nearer child, or to the larger one if either has fewer than ``k`` vectors.
        """
        query_coords = self._placed(queries)

        def goes_lower(split: TreeSplit, rows: np.ndarray) -> np.ndarray:
            sizes = self._sizes[split.lower : split.lower + 2]
            if sizes.min() < k:
                return np.full(len(rows), sizes[0] >= sizes[1])
            coords = query_coords.take(rows, axis=1)
            lower_distance, upper_distance = (
                self._bounds(EUCLIDEAN, node, coords)
                for node in (split.lower, split.lower + 1)
            )
            return (
                lower_distance <= upper_distance
                if sizes[0] >= sizes[1]
                else lower_distance < upper_distance
            )

        return self.tree.descend(len(queries), goes_lower)

    def home_leaves(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the index of each query's starting leaf, as assigned by ``homes``."""
        return _get_group_indices(self.homes(queries, k))

    def within(
        self,
        metric: str,
        queries: np.ndarray,
        get_radius: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of the queries whose search radius overlaps its bounding box.

        ``get_radius`` is called at every node, so the radii may shrink during traversal.
        """
        stack = [(0, np.arange(len(queries)), self._placed(queries))]
        # A partial distance is scaled up at least enough to account for the query's own missing components.
        non_missing_counts = np.count_nonzero(~np.isnan(queries), axis=1)
        scales = (
            np.sqrt(queries.shape[1] / np.maximum(non_missing_counts, 1))
            if metric == PARTIAL_EUCLIDEAN
            else None
        )
        while stack:
            node, rows, coords = stack.pop()
            bounds = self._bounds(metric, node, coords)
            in_range = np.flatnonzero(
                (bounds if scales is None else bounds * scales[rows])
                <= get_radius(rows)
            )
            if not len(in_range) or not self._sizes[node]:
                continue
            if split := self.tree.cuts.get(node):
                active_queries = (
                    (rows, coords)
                    if len(in_range) == len(rows)
                    else (rows[in_range], coords.take(in_range, axis=1))
                )
                stack += [
                    (split.lower, *active_queries),
                    (split.lower + 1, *active_queries),
                ]
            else:
                yield self._leaf_numbers[node], rows[in_range]

    def _placed(self, vectors: np.ndarray) -> np.ndarray:
        """Return clipped, origin-relative float32 coordinates, one vector per column. Clipping never increases distances."""
        return np.ascontiguousarray(
            (vectors - self._origin).clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE).T, np.float32
        )

    def _bounds(self, metric: str, node: int, query_coords: np.ndarray) -> np.ndarray:
        """Return a lower bound on each query's distance to any vector in the node."""
        gaps = np.subtract(self._low[node], query_coords)
        np.fmax(gaps, np.subtract(query_coords, self._high[node]), out=gaps)
        np.fmax(gaps, np.zeros(len(gaps.T), np.float32), out=gaps)
        if metric in (MANHATTAN, CHEBYSHEV):
            bounds = gaps.sum(axis=0) if metric == MANHATTAN else gaps.max(axis=0)
        else:
            bounds = np.sqrt(np.einsum("ij,ij->j", gaps, gaps))
        return bounds * (1 - (len(gaps) + 8) * _EPSILON)


def _find_widest_split(
    vectors: np.ndarray, rows: np.ndarray
) -> tuple[int, float] | None:
    """Return the axis with the greatest spread and its mean as the threshold, or None if no split is found.

    Rows with a missing value on that axis are split off first, using an infinite threshold.
    """
    for sample_rows in (rows[:: len(rows) // _AXIS_SAMPLE_ROWS + 1], rows):
        sample = vectors[sample_rows].clip(-(_MAX_MAGNITUDE**10), _MAX_MAGNITUDE**10)
        min_values = np.fmin.reduce(sample)
        is_present = ~np.isnan(sample)
        offsets = np.where(is_present, sample - min_values, 0)
        means = offsets.sum(axis=0) / np.maximum(is_present.sum(axis=0), 1)
        spreads = np.square((offsets - means) * is_present).sum(axis=0)
        if not spreads.any():
            continue
        values = vectors[rows, axis := int(spreads.argmax())]
        threshold = (
            np.inf if np.isnan(values).any() else float(min_values[axis] + means[axis])
        )
        if 0 < np.count_nonzero(values <= threshold) < len(rows):
            return axis, threshold
    return None


def _split_rows(
    split: TreeSplit, rows: np.ndarray, is_lower: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    return [(split.lower, rows[is_lower]), (split.lower + 1, rows[~is_lower])]


def _get_group_indices(groups: list[np.ndarray]) -> np.ndarray:
    """Return the index of the group that contains each row."""
    group_indices = np.empty(sum(map(len, groups)), int)
    group_indices[np.concatenate(groups)] = np.repeat(
        np.arange(len(groups)), [*map(len, groups)]
    )
    return group_indices
