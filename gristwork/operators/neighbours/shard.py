"""Nearest-neighbour search within a single shard of the candidate pool, run by one task."""

from __future__ import annotations

import numpy as np

from gristwork.operators.neighbours.boxes import BoundingBoxTree, KDTree
from gristwork.operators.neighbours.cells import VoronoiCells
from gristwork.operators.neighbours.distances import (
    EUCLIDEAN,
    TIE_TOLERANCE,
    compute_exact_distances,
    extent_of,
    screen,
)
from gristwork.operators.neighbours.shortlists import TopKLists, NeighbourRequests

CELL_ROWS = 512
# Cell ranks at which each search round ends. Searching the nearest cells first tightens the radius for the rest.
_CELL_SEARCH_ROUNDS = (1, 6)
LEAF_ROWS = 1024
# Fractions of the search radius covered by each tree search round after the query's own leaf.
_RADIUS_FRACTIONS = (0.3, 1)
_BOUNDS_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 19
_CANDIDATE_BATCH_SIZE = 1 << 10


class _VectorGroups:
    """Candidate vectors partitioned into groups of nearby ``members``. Distance ties go to the lower index."""

    def __init__(self, vectors: np.ndarray, members: list[np.ndarray]):
        self.vectors = vectors
        self.members = members
        self.sizes = np.array([*map(len, members)])
        self.low, self.high, self.origins = np.empty(
            (3, len(members), vectors.shape[1])
        )
        self.columns = []
        for group, rows in enumerate(members):
            coords = np.ascontiguousarray(vectors[rows].T)
            midpoint = (
                np.fmin.reduce(coords, axis=1) + np.fmax.reduce(coords, axis=1)
            ) / 2
            self.low[group], self.high[group] = coords.min(axis=1), coords.max(axis=1)
            self.origins[group] = np.where(np.isnan(midpoint), 0, midpoint)
            self.columns.append(
                (coords - self.origins[group, :, None]).astype(np.float32)
            )
        self.extents = [*map(extent_of, self.columns)]

    def _visit(self, group: int, list_ids: np.ndarray, top_k: TopKLists) -> None:
        members = self.members[group]
        is_unbounded = np.isinf(top_k.radius[list_ids])
        batch_size = _PAIRS_PER_BATCH // len(members) + 1
        # Lists with an infinite radius need a more expensive prefilter, so batch them separately.
        for batch in _runs(list_ids[is_unbounded], batch_size) + _runs(
            list_ids[~is_unbounded], batch_size
        ):
            queries, eligibility = top_k.askers(batch, members)
            centred = (queries - self.origins[group]).astype(np.float32)
            radius = top_k.radius[batch]
            row, point = screen(
                top_k.metric,
                centred,
                self.columns[group],
                self.extents[group],
                radius,
                top_k.k,
                eligibility,
            )
            for pairs in zip(
                _runs(batch[row], _CANDIDATE_BATCH_SIZE),
                _runs(members[point], _CANDIDATE_BATCH_SIZE),
            ):
                top_k.offer(*pairs)


class CellShard(_VectorGroups):
    """Candidate vectors partitioned into small Voronoi cells."""

    def __init__(
        self,
        vectors: np.ndarray,
        cells: VoronoiCells | None = None,
        cell_ids: np.ndarray | None = None,
    ):
        cells = cells or VoronoiCells.fit(vectors, len(vectors) // CELL_ROWS + 1)
        cell_ids = cells.assign(vectors) if cell_ids is None else cell_ids
        self.occupied, sizes = np.unique(cell_ids, return_counts=True)
        self.cells = cells.only(self.occupied)
        super().__init__(
            vectors,
            np.split(np.argsort(cell_ids, kind="stable"), np.cumsum(sizes)[:-1]),
        )

    def nearest(
        self,
        metric: str,
        queries: np.ndarray,
        k: int,
        radius: np.ndarray,
        probe_mask: np.ndarray | None = None,
        wishes: NeighbourRequests | None = None,
    ) -> TopKLists:
        """Find the ``k`` nearest vectors within ``radius`` for each top-k list.

        Searches all cells, or only those selected for each query by ``probe_mask``. A cell is pruned when its lower
        bound exceeds the current k-th best distance.
        """
        top_k = TopKLists(metric, queries, self.vectors, k, radius, wishes)
        bounds, rounds = (
            self._plan(metric, queries)
            if probe_mask is None
            else (None, self._probe_waves(queries, probe_mask))
        )
        for round_id in range(len(_CELL_SEARCH_ROUNDS) + 1):
            for cell, cell_rounds in enumerate(rounds):
                if not len(
                    list_ids := np.flatnonzero(
                        (cell_rounds.take(top_k.asker) if wishes else cell_rounds)
                        == round_id
                    )
                ):
                    continue
                query_ids = top_k.asker[list_ids]
                bound = (
                    self._box_bounds(metric, cell, queries[query_ids])
                    if bounds is None
                    else bounds[cell, query_ids]
                )
                self._visit(
                    cell,
                    list_ids[bound <= top_k.radius[list_ids] + TIE_TOLERANCE],
                    top_k,
                )
            top_k.settle()
        return top_k

    def _box_bounds(self, metric: str, cell: int, queries: np.ndarray) -> np.ndarray:
        gaps = np.fmax(np.fmax(self.low[cell] - queries, queries - self.high[cell]), 0)
        return compute_exact_distances(metric, gaps, np.zeros(1)) * (1 - 1e-12)

    def _probe_waves(self, queries: np.ndarray, probe_mask: np.ndarray) -> np.ndarray:
        """Return the search round per (cell, query) pair, or -1 if not probed. Only probed cells are ranked."""
        rounds = np.full(probe_mask.T.shape, -1, np.int8)
        for batch in _runs(
            np.arange(len(queries)), _BOUNDS_PER_BATCH // len(rounds) + 1
        ):
            pairs = np.flatnonzero(probe_mask[batch])
            query, cell = np.divmod(pairs, len(rounds))
            order = np.lexsort(
                (self.cells.remoteness(queries[batch]).take(pairs), query)
            )
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            rounds[cell[order], batch[query]] = np.searchsorted(
                _CELL_SEARCH_ROUNDS, rank, "right"
            )
        return rounds

    def _plan(self, metric: str, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance lower bound and the search round per (cell, query) pair."""
        shape = len(queries), len(self.members)
        bounds = np.empty(shape, np.float32)
        rounds = np.empty(shape, np.int8)
        # Sort by cell, since queries in the same cell share the hyperplanes that bound the other cells.
        query_order = np.argsort(self.cells.assign(queries))
        for batch in filter(
            len, np.array_split(query_order, bounds.size // _BOUNDS_PER_BATCH + 1)
        ):
            cell_distances = self.cells.remoteness(batch_queries := queries[batch])
            if metric == EUCLIDEAN:
                bound = self.cells.plane_bounds(metric, batch_queries, cell_distances)
            else:
                bound = self.cells.lower_bounds(
                    metric, batch_queries, self.low, self.high
                )
            # Shrink by more than the float32 rounding error so that the result remains a lower bound.
            bounds[batch] = np.minimum(bound * (1 - 1e-6), np.finfo(np.float32).max)
            cutoffs = np.sort(cell_distances, axis=1).take(
                np.subtract(_CELL_SEARCH_ROUNDS, 1), axis=1, mode="clip"
            )
            rounds[batch] = (cell_distances > cutoffs.T[:, :, None]).sum(
                axis=0, dtype=np.int8
            )
        return bounds.T, rounds.T.copy()


class TreeShard(_VectorGroups):
    """Candidate vectors partitioned into k-d tree leaves for exact search."""

    def __init__(self, vectors: np.ndarray):
        tree = KDTree.fit(vectors, LEAF_ROWS)
        super().__init__(vectors, tree.members(vectors))
        self.boxes = BoundingBoxTree(tree, self.low, self.high, self.sizes)

    def nearest(
        self,
        metric: str,
        queries: np.ndarray,
        k: int,
        radius: np.ndarray,
        wishes: NeighbourRequests | None = None,
    ) -> TopKLists:
        """Find the ``k`` nearest vectors within ``radius`` for each top-k list.

        A subtree is pruned when the distance to its bounding box exceeds the current k-th best distance.
        """
        top_k = TopKLists(metric, queries, self.vectors, k, radius, wishes)
        list_queries = queries[top_k.asker]
        is_unvisited = np.ones((len(self.members), len(radius)), bool)
        rounds = [
            self.boxes.within(
                metric,
                list_queries,
                lambda rows, fraction=fraction: top_k.radius[rows] * fraction
                + TIE_TOLERANCE,
            )
            for fraction in _RADIUS_FRACTIONS
        ]
        # Radii set by another shard are already tight, so only the last round is needed if none is infinite.
        for search_round in (
            [enumerate(self.boxes.homes(list_queries, k)), *rounds]
            if np.isinf(radius).any()
            else rounds[-1:]
        ):
            for leaf, list_ids in search_round:
                self._visit(leaf, list_ids[is_unvisited[leaf, list_ids]], top_k)
                is_unvisited[leaf, list_ids] = False
            top_k.settle()
        return top_k


def _runs(values: np.ndarray, length: int) -> list[np.ndarray]:
    return [values[start : start + length] for start in range(0, len(values), length)]
