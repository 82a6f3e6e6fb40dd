"""Shard layout for approximate search. Many small cells are ordered by locality and range-partitioned into shards."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gristwork.operators.arrays import to_lists
from gristwork.operators.neighbours.cells import VoronoiCells


@dataclass(frozen=True)
class ShardLayout:
    """Maps cells to shards, each of which covers ``shard_rows`` consecutive row positions.

    Each cell occupies ``sizes`` positions from its offset in ``starts``. If it crosses a shard boundary, as a skewed
    cell does many times, its rows are spread across those shards by a salt.
    """

    cells: VoronoiCells
    sizes: np.ndarray
    starts: np.ndarray
    shard_rows: int

    @classmethod
    def of(
        cls, cells: VoronoiCells, sizes: np.ndarray, max_shard_rows: int
    ) -> ShardLayout:
        """Pack cells of the given ``sizes`` into the fewest equal-sized shards of at most ``max_shard_rows`` rows."""
        order = _order_by_locality(cells.centres, np.arange(len(sizes)))
        starts = np.empty_like(sizes)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return cls(
            cells,
            sizes,
            starts,
            math.ceil(sizes.sum() / math.ceil(sizes.sum() / max_shard_rows)),
        )

    @property
    def shards(self) -> int:
        """The number of shards."""
        return math.ceil(self.sizes.sum() / self.shard_rows)

    def shard_of(self, cell_ids: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return one shard for each given non-empty cell, selected by an integer salt."""
        return (self.starts[cell_ids] + salts % self.sizes[cell_ids]) // self.shard_rows

    def visits(self, queries: np.ndarray, probes: np.ndarray, k: int) -> pa.Array:
        """Return, per query, each ``shard`` holding one of its probed cells and the cells to search there (``probes``)."""
        query_ids, cell_ids = np.nonzero(
            self.cells.probed(queries, probes, self.sizes, k) & (self.sizes > 0)
        )
        first_shard = self.shard_of(cell_ids, 0)
        shard_counts = self.shard_of(cell_ids, -1) - first_shard + 1
        query_shard_keys = np.repeat(
            query_ids * self.shards
            + first_shard
            - np.cumsum(shard_counts)
            + shard_counts,
            shard_counts,
        ) + np.arange(shard_counts.sum())
        distinct_keys, counts = np.unique(query_shard_keys, return_counts=True)
        probed_cells = to_lists(
            np.repeat(cell_ids, shard_counts)[
                np.argsort(query_shard_keys, kind="stable")
            ].astype(np.int32),
            counts,
        )
        entries = pa.StructArray.from_arrays(
            [distinct_keys % self.shards, probed_cells], ["shard", "probes"]
        )
        return to_lists(
            entries, np.bincount(distinct_keys // self.shards, minlength=len(queries))
        )


def _order_by_locality(centroids: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
    """Order the cells by recursive bisection along the first principal component of their centroids."""
    if len(cell_ids) < 3:
        return cell_ids
    offsets = np.nan_to_num(
        centroids[cell_ids] - centroids[cell_ids].mean(axis=0), posinf=0, neginf=0
    )
    projections = offsets @ np.linalg.svd(offsets, full_matrices=False).Vh[0]
    return np.concatenate(
        [
            _order_by_locality(centroids, half)
            for half in np.array_split(cell_ids[np.argsort(projections)], 2)
        ]
    )
