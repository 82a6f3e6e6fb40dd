"""Voronoi partitioning of a vector space, with distance lower bounds for pruning cells during a search.

The same cells are used to route queries between tasks and to prune the search within a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gristwork.operators.neighbours.distances import CHEBYSHEV, EUCLIDEAN, MANHATTAN

SAMPLE_PER_CELL = 32
_REFINEMENT_ITERATIONS = 6
_ROWS_PER_BATCH = 256
# The distance to a hyperplane under a metric is scaled by the dual norm of the hyperplane's normal.
_DUAL_NORM = {MANHATTAN: np.inf, EUCLIDEAN: 2, CHEBYSHEV: 1}


@dataclass(frozen=True)
class VoronoiCells:
    """Assigns each vector to the cell of its nearest centroid. ``centres`` are relative to ``origin``.

    Missing components are imputed with the outlier value ``stand_in``, which isolates incomplete vectors in their
    own cells and keeps the bounding boxes of the other cells tight.
    """

    origin: np.ndarray
    centres: np.ndarray
    stand_in: float

    @classmethod
    def fit(cls, vectors: np.ndarray, max_cells: int) -> VoronoiCells:
        """Fit at most ``max_cells`` centroids with a few k-means iterations on a seeded sample."""
        sample = vectors[
            np.random.default_rng(0).permutation(len(vectors))[
                : max_cells * SAMPLE_PER_CELL
            ]
        ]
        origin = np.nansum(sample, axis=0) / np.maximum(
            np.count_nonzero(~np.isnan(sample), axis=0), 1
        )
        fill_value = -4 * np.sqrt(np.nansum(np.square(sample - origin)) / len(sample))
        centred = np.nan_to_num(sample - origin, nan=fill_value)
        cells = cls(origin, centred[:max_cells], fill_value)
        for _ in range(_REFINEMENT_ITERATIONS):
            _, assignments, cell_sizes = np.unique(
                cells.assign(sample), return_inverse=True, return_counts=True
            )
            sums = np.stack(
                [np.bincount(assignments, component) for component in centred.T], axis=1
            )
            cells = cls(origin, sums / cell_sizes[:, None], fill_value)
        return cells

    def only(self, cell_ids: np.ndarray) -> VoronoiCells:
        """Return the selected subset of cells. Dropping empty cells does not reassign any vector."""
        return VoronoiCells(self.origin, self.centres[cell_ids], self.stand_in)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell index of each vector."""
        batches = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
        centred_batches = (
            np.nan_to_num(batch - self.origin, nan=self.stand_in) for batch in batches
        )
        return np.concatenate(
            [self._remoteness(batch).argmin(axis=1) for batch in centred_batches]
        )

    def remoteness(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to each centroid, up to a per-query additive constant."""
        return self._remoteness(np.nan_to_num(queries - self.origin))

    def probed(
        self,
        queries: np.ndarray,
        num_probes: np.ndarray,
        cell_sizes: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a mask of each query's ``num_probes`` nearest cells, plus any needed to cover ``k`` vectors."""
        distances = self.remoteness(queries)
        cutoff = np.take_along_axis(
            np.sort(distances, axis=1),
            num_probes.clip(1, len(cell_sizes))[:, None] - 1,
            axis=1,
        )
        mask = distances <= cutoff
        needs_ranking = (np.count_nonzero(mask, axis=1) > num_probes) | (
            np.einsum("qc,c->q", mask, cell_sizes) < k
        )
        mask[needs_ranking] = self._probed_in_turn(
            distances[needs_ranking], num_probes[needs_ranking], cell_sizes, k
        )
        return mask

    @staticmethod
    def _probed_in_turn(
        distances: np.ndarray, num_probes: np.ndarray, cell_sizes: np.ndarray, k: int
    ) -> np.ndarray:
        """Build the probe mask by ranking all cells, for queries with a tie at the cutoff or too few probed vectors."""
        order = np.argsort(distances, axis=1, kind="stable")
        sorted_mask = (np.arange(len(cell_sizes)) < num_probes[:, None]) | (
            np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order] < k
        )
        mask = np.empty_like(sorted_mask)
        np.put_along_axis(mask, order, sorted_mask, axis=1)
        return mask

    def lower_bounds(
        self, metric: str, queries: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on the distance from each query to any vector in each cell.

        The bound is the larger of the distance to the cell's bounding box from ``low`` to ``high`` (NaN where a member
        lacks the component) and the distance to the hyperplane bisecting the cell's and the query's nearest centroids.
        """
        bounds = np.zeros((len(queries), len(self.centres)))
        for query_values, axis_min, axis_max in zip(
            queries.T[:, :, None], low.T, high.T
        ):
            gap = np.fmax(np.fmax(axis_min - query_values, query_values - axis_max), 0)
            if metric == CHEBYSHEV:
                bounds = np.maximum(bounds, gap)
            else:
                bounds += gap if metric == MANHATTAN else gap**2
        if metric not in (MANHATTAN, CHEBYSHEV):
            bounds = np.sqrt(bounds)
        if metric in _DUAL_NORM:
            bounds = np.maximum(
                bounds, self.plane_bounds(metric, queries, self.remoteness(queries))
            )
        return bounds * (1 - 1e-12)

    def plane_bounds(
        self, metric: str, queries: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Return only the hyperplane term of ``lower_bounds``, which is much cheaper but requires complete vectors."""
        nearest_cells, inverse = np.unique(
            distances.argmin(axis=1), return_inverse=True
        )
        dual_norms = np.stack(
            [
                np.linalg.norm(self.centres - self.centres[cell], _DUAL_NORM[metric], 1)
                for cell in nearest_cells
            ]
        )
        tolerance = 1e-12 * (
            np.square(queries - self.origin).sum(axis=1)
            + np.square(self.centres).sum(axis=1).max()
        )
        margin = distances - (distances.min(axis=1) + tolerance)[:, None]
        return (
            margin
            / np.where(dual_norms > 0, 2 * dual_norms * (1 + 1e-12), np.inf)[inverse]
        )

    def _remoteness(self, centred: np.ndarray) -> np.ndarray:
        distances = -2 * centred @ self.centres.T
        distances += np.square(self.centres).sum(axis=1)
        return distances
