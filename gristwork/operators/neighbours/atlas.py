"""Spatial partitioning of a large candidate pool into shards, and routing of queries to the shards they must search.

The number of Voronoi cells is capped, because every row is compared with every centroid. An oversized cell is therefore
split at its centroid along its widest axes into partitions, which need no additional centroids. Only partitions that
are still too large are hashed across several shards. Vectors suited to a k-d tree are partitioned by leaf instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gristwork.operators.neighbours.boxes import BoundingBoxTree, KDTree
from gristwork.operators.neighbours.cells import SAMPLE_PER_CELL, VoronoiCells
from gristwork.operators.neighbours.distances import CHEBYSHEV, EUCLIDEAN, MANHATTAN

# Together these limit a partition index to about four million partitions.
MAX_CELLS = 4096
MAX_CUTS = 10
# The sample for each leaf must be large enough to include the rare vectors with missing components.
TREE_SAMPLE_PER_SHARD = 2048
_COMBINERS = {MANHATTAN: np.add, CHEBYSHEV: np.maximum}


def get_sample_size(n_rows: int, shard_rows: int) -> int:
    """Return the sample size that ``CellPartitioner.fit`` needs for a pool of ``n_rows`` vectors."""
    return min(math.ceil(2 * n_rows / shard_rows), MAX_CELLS) * SAMPLE_PER_CELL


def get_tree_sample_size(n_rows: int, shard_rows: int) -> int:
    """Return the sample size that ``TreePartitioner.fit`` needs, or 0 if the pool is so large it needs split cells."""
    if n_rows > MAX_CELLS * shard_rows:
        return 0
    return min(
        math.ceil(n_rows / shard_rows) * TREE_SAMPLE_PER_SHARD,
        MAX_CELLS * SAMPLE_PER_CELL,
    )


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions vectors by Voronoi cell, splitting each cell along the first ``cuts`` of its ``axes``.

    Bit i of a partition id indicates which side of split i the partition is on.
    """

    cells: VoronoiCells
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_rows: int, shard_rows: int) -> CellPartitioner:
        """Fit on a sample of a pool of ``n_rows`` vectors, targeting at most ``shard_rows`` per partition."""
        cells = VoronoiCells.fit(sample, math.ceil(len(sample) / SAMPLE_PER_CELL))
        non_empty_cells, assignments, counts = np.unique(
            cells.assign(sample), return_inverse=True, return_counts=True
        )
        cells = cells.only(non_empty_cells)
        spread = np.zeros_like(cells.centres)
        np.add.at(
            spread,
            assignments,
            np.abs(sample - cells.origin - cells.centres[assignments]),
        )
        required_splits = np.ceil(np.log2(counts / len(sample) * n_rows / shard_rows))
        split_counts = required_splits.clip(0, min(MAX_CUTS, sample.shape[1])).astype(
            int
        )
        return cls(
            cells, np.argsort(-spread, axis=1)[:, : split_counts.max()], split_counts
        )

    @property
    def parts_per_cell(self) -> int:
        """The number of partition ids reserved for each cell."""
        return 1 << self.axes.shape[1]

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Return the global partition id of each vector."""
        cell_ids = self.cells.assign(vectors)
        return cell_ids * self.parts_per_cell + (
            self.offsets(vectors, cell_ids) > 0
        ) @ (1 << np.arange(self.axes.shape[1]))

    def offsets(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return each vector's signed distance to the given cell's splits; 0 for unused splits or missing components."""
        offsets = np.take_along_axis(
            vectors - self.cells.origin - self.cells.centres[cell_ids],
            self.axes[cell_ids],
            axis=1,
        )
        return np.nan_to_num(offsets) * (
            np.arange(self.axes.shape[1]) < self.cuts[cell_ids, None]
        )


@dataclass(frozen=True)
class TreePartitioner(CellPartitioner):
    """Treats the leaves of a k-d ``tree`` as unsplit cells, whose centroids only determine a query's probe order."""

    tree: KDTree

    @classmethod
    def fit(cls, sample: np.ndarray, n_rows: int, shard_rows: int) -> TreePartitioner:
        """Fit leaves to at most 90% of ``shard_rows``, so that sampling error rarely overflows into a second shard."""
        tree = KDTree.fit(sample, 0.9 * shard_rows * len(sample) / n_rows)
        imputed = np.nan_to_num(sample, posinf=0, neginf=0)
        centroids = np.stack(
            [imputed[leaf_rows].mean(axis=0) for leaf_rows in tree.members(sample)]
        )
        cells = VoronoiCells(centroids[0], centroids - centroids[0], 0.0)
        return cls(
            cells,
            np.zeros((len(centroids), 0), int),
            np.zeros(len(centroids), int),
            tree,
        )

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        return self.tree.assign(vectors)


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioner with statistics from the full pool: each cell's bounding box and the ``sizes`` of its partitions."""

    division: CellPartitioner
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @cached_property
    def first_shards(self) -> np.ndarray:
        """The id of each partition's first shard, followed by the total shard count."""
        return np.append(0, np.cumsum(-(-self.sizes.ravel() // self.shard_rows)))

    def shard_of(self, partition_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Select one shard of each given non-empty partition using an integer salt."""
        first_shard = self.first_shards[partition_ids]
        return first_shard + salts % (
            self.first_shards[partition_ids + 1] - first_shard
        )

    def home_parts(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the nearest partition with at least ``k`` vectors in each query's nearest cell, or else its largest."""
        cell_ids = self.division.cells.remoteness(queries).argmin(axis=1)
        sizes = self.sizes[cell_ids]
        is_eligible = sizes >= np.minimum(sizes.max(axis=1, keepdims=True), k)
        nearest = np.where(
            is_eligible, self._part_bounds(EUCLIDEAN, queries, cell_ids), np.inf
        ).argmin(axis=1)
        return cell_ids * self.division.parts_per_cell + nearest

    def shards_within(
        self, metric: str, queries: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, shard) pairs where the shard may contain a vector within the query's distance limit."""
        query_ids, partition_ids = self._parts_within(metric, queries, limits)
        shard_ends = self.first_shards[partition_ids + 1]
        counts = shard_ends - self.first_shards[partition_ids]
        return np.repeat(query_ids, counts), np.repeat(
            shard_ends - np.cumsum(counts), counts
        ) + np.arange(counts.sum())

    def nearest_first(
        self, queries: np.ndarray, query: np.ndarray, shard: np.ndarray
    ) -> np.ndarray:
        """Argsort (query, shard) pairs by query, then by combined distance to the shard's centroid and across its splits."""
        cell_ids, local_ids = np.divmod(
            np.searchsorted(self.first_shards, shard, "right") - 1,
            self.division.parts_per_cell,
        )
        pair_keys, pair_ids = np.unique(
            query * len(self.sizes) + cell_ids, return_inverse=True
        )
        split_distances = self._part_bounds(
            EUCLIDEAN,
            queries[pair_keys // len(self.sizes)],
            pair_keys % len(self.sizes),
        )[pair_ids, local_ids]
        return np.lexsort(
            (
                self.division.cells.remoteness(queries)[query, cell_ids]
                + split_distances**2,
                query,
            )
        )

    def _parts_within(
        self, metric: str, queries: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cell_bounds = self.division.cells.lower_bounds(
            metric, queries, self.low, self.high
        )
        query_ids, cell_ids = np.nonzero(cell_bounds <= limits[:, None])
        pair_ids, local_ids = np.nonzero(
            self._part_bounds(metric, queries[query_ids], cell_ids)
            <= limits[query_ids, None]
        )
        return (
            query_ids[pair_ids],
            cell_ids[pair_ids] * self.division.parts_per_cell + local_ids,
        )

    def _part_bounds(
        self, metric: str, queries: np.ndarray, cell_ids: np.ndarray
    ) -> np.ndarray:
        """Return lower bounds, based on the splits, on each query's distance to every partition of its given cell.

        A split provides no bound if any vector in the cell has a missing value on its axis.
        """
        offsets = self.division.offsets(queries, cell_ids)
        offsets[
            np.isnan(
                np.take_along_axis(
                    self.low[cell_ids], self.division.axes[cell_ids], axis=1
                )
            )
        ] = 0
        combine = _COMBINERS.get(metric, np.hypot)
        bounds = np.zeros((len(cell_ids), 1))
        for offset in offsets.T[:, :, None]:
            bounds = np.hstack(
                [
                    combine(bounds, np.maximum(offset, 0)),
                    combine(bounds, np.maximum(-offset, 0)),
                ]
            )
        return bounds * (1 - 1e-12)


class TreePartitionIndex(PartitionIndex):
    """The partition index for a ``TreePartitioner``, which prunes partitions using bounding boxes alone."""

    @cached_property
    def _boxes(self) -> BoundingBoxTree:
        return BoundingBoxTree(
            self.division.tree, self.low, self.high, self.sizes.ravel()
        )

    def home_parts(self, queries: np.ndarray, k: int) -> np.ndarray:
        return self._boxes.home_leaves(queries, k)

    def _parts_within(
        self, metric: str, queries: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        in_range = np.zeros((len(queries), len(self.sizes)), bool)
        for leaf, rows in self._boxes.within(metric, queries, limits.take):
            in_range[rows, leaf] = True
        return np.nonzero(in_range)
