"""LSH Forest: prefix tries over MinHash signatures (Bawa, Condie and Ganesan 2005).

Each text has one label per tree: the tree index followed by ``DEPTH`` digits, each a few bits of a different MinHash.
The tries are stored as sorted labels, so every prefix maps to a contiguous range. Two texts share a digit with
probability close to their Jaccard similarity, so shorter prefixes match less similar texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gristwork.llm.batches import chunk_ranges_by_size, concat_ranges

DEPTH = 8
DIGIT_BITS = 7
MAX_TREES = 1 << (63 - DEPTH * DIGIT_BITS)
MATCHES_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class LSHForest:
    """Finds each pair whose similarity is at least ``threshold`` with probability at least ``recall``."""

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.trees < MAX_TREES:
            raise ValueError(f"A forest has 1 to {MAX_TREES - 1} trees")
        if self.recall_at(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach recall {self.recall} at similarity {self.threshold}"
            )

    def recall_at(self, depth: int) -> float:
        """Return the probability that a pair exactly at the threshold shares a ``depth``-digit prefix in any tree."""
        collision_prob = self.threshold + (1 - self.threshold) / 2**DIGIT_BITS
        return 1 - (1 - collision_prob**depth) ** self.trees

    def shifts(self) -> list[int]:
        """Return the right shifts that shorten a label one digit at a time until the target recall is reached."""
        min_depth = next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(depth) >= self.recall
        )
        return [
            DIGIT_BITS * dropped_digits
            for dropped_digits in range(DEPTH - min_depth + 1)
        ]

    def labels(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of labels per non-empty segment of shingle hashes, given the offsets in ``starts``."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, (self.trees * DEPTH, 1), np.uint32
            )
            | 1
        )
        hashes = shingles.astype(np.uint32) | 1
        permuted = np.empty_like(hashes)
        minhashes = np.empty((len(multipliers), len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(hashes, multiplier[0], out=permuted), starts, out=row
            )
        digits = ((minhashes * multipliers) >> (32 - DIGIT_BITS)).reshape(
            DEPTH, self.trees, len(starts)
        )
        labels = np.arange(self.trees)[:, None]
        for level_digits in digits:
            labels = labels << DIGIT_BITS | level_digits
        return labels.T

    def candidates(self, queries: np.ndarray, indexed: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of candidate pairs between the label rows of ``queries`` and ``indexed``.

        Each query traverses all tries bottom-up, one level at a time. It stops at the depth that achieves the target
        recall, or earlier if it has already matched every row.
        """
        order = np.argsort(indexed, axis=None)
        sorted_labels = indexed.ravel()[order]
        row_idx = order // self.trees
        is_candidate = np.zeros((len(queries), len(indexed)), bool)
        active_queries = np.arange(len(queries))
        for shift in self.shifts():
            prefixes = queries[active_queries].ravel() >> shift
            query_idx = np.repeat(active_queries, self.trees)
            starts = np.searchsorted(sorted_labels, prefixes << shift)
            counts = np.searchsorted(sorted_labels, (prefixes + 1) << shift) - starts
            for chunk in (
                slice(*bounds)
                for bounds in chunk_ranges_by_size(counts, MATCHES_PER_CHUNK)
            ):
                is_candidate[
                    np.repeat(query_idx[chunk], counts[chunk]),
                    row_idx[concat_ranges(starts[chunk], counts[chunk])],
                ] = True
            active_queries = active_queries[~is_candidate[active_queries].all(axis=1)]
            if not len(active_queries):
                break
        return is_candidate
