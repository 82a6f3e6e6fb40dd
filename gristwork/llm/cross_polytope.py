"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al. 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms, then hashed to the
nearest signed axis. A table's bucket id concatenates several such hashes. Each vector also probes the buckets of the
next-nearest axes, since those are the most likely to contain its neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from gristwork.llm.vectors import l2_normalise

SIGN_FLIPS = 3
# Shorter vectors are zero-padded to this length, which allows enough distinct rotations.
MIN_WIDTH = 64
TRIAL_PAIRS = 2000
TRIAL_TABLES = 4
# Buckets per row and probe, chosen so that each row gets about one random collision across all tables.
EXTRA_BUCKETS = 32


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Return the unnormalised Walsh-Hadamard transform of each column. Column length must be a power of two."""
    half = len(columns) // 2
    for _ in range(half.bit_length()):
        transformed = np.empty_like(columns)
        np.add(columns[0::2], columns[1::2], out=transformed[:half])
        np.subtract(columns[0::2], columns[1::2], out=transformed[half:])
        columns = transformed
    return columns


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH scheme with ``tables`` hash tables of 2^``bits`` buckets each, and ``probes`` probes per table."""

    bits: int
    tables: int
    probes: int = 8
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_rows: int, dimension: int, cosine: float, recall: float, seed: int = 0
    ) -> CrossPolytopeLSH:
        """Choose enough buckets to separate ``num_rows`` vectors, and enough tables to reach ``recall`` at ``cosine``.

        The per-table collision probability is estimated on random pairs at exactly that similarity, so recall does
        not depend on the dataset size.
        """
        trial_lsh = cls(
            math.ceil(math.log2(max(num_rows, 1) * cls.probes * EXTRA_BUCKETS)),
            TRIAL_TABLES,
            seed=seed,
        )
        rng = np.random.default_rng(seed)
        base, noise = (
            l2_normalise(rng.standard_normal((TRIAL_PAIRS, max(dimension, 2))))
            for _ in range(2)
        )
        orthogonal = l2_normalise(
            noise - base * np.sum(base * noise, axis=1, keepdims=True)
        )
        left = trial_lsh.buckets(base)
        right = trial_lsh.buckets(cosine * base + math.sqrt(1 - cosine**2) * orthogonal)
        collided = ((left == right[:, :, :1]) | (right == left[:, :, :1])).any(axis=2)
        collision_prob = (collided.sum() + 1) / (collided.size + 2)
        return replace(
            trial_lsh,
            tables=max(1, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by (vector, table, probe). Probes are best first, so probe 0 is the home bucket."""
        width = max(MIN_WIDTH, 1 << (unit_vectors.shape[1] - 1).bit_length())
        columns = np.zeros((width, len(unit_vectors)), np.float32)
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._table_buckets(columns, table_id) for table_id in range(self.tables)],
            axis=1,
        )

    def _table_buckets(self, columns: np.ndarray, table_id: int) -> np.ndarray:
        rng, (width, num_vectors) = (
            np.random.default_rng([self.seed, table_id]),
            columns.shape,
        )
        rows = np.arange(num_vectors)[:, None]
        buckets = np.full((num_vectors, 1), table_id)
        costs = np.zeros((num_vectors, 1), np.float32)
        for remaining_bits in range(self.bits, 0, -width.bit_length()):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (SIGN_FLIPS, width, 1)):
                rotated = hadamard_transform(rotated * signs)
            # The last polytope uses only as many axes as the remaining bits can encode.
            bits = min(remaining_bits, width.bit_length())
            rotated = np.ascontiguousarray(rotated[: 1 << bits - 1].T)
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            projections = rotated[rows, axes]
            vertices = np.hstack(
                [2 * axes + (projections < 0), 2 * axes + (projections >= 0)]
            )[:, : self.probes]
            similarities = np.hstack([np.abs(projections), -np.abs(projections)])[
                :, : self.probes
            ]

            costs = (
                costs[:, :, None]
                + np.square(similarities[:, :1] - similarities)[:, None, :]
            ).reshape(num_vectors, -1)
            best_probes = np.argsort(costs, axis=1)[:, : self.probes]
            prefix_idx, vertex_idx = np.divmod(best_probes, vertices.shape[1])
            buckets = buckets[rows, prefix_idx] << bits | vertices[rows, vertex_idx]
            costs = costs[rows, best_probes]
        return buckets
