"""Per-shard nearest-neighbour graph, built with robust pruning (Subramanya et al. 2019) and queried by beam search.

Searches are batched, so each step is a few vectorised array operations. Each row of ``edges`` lists a node's
out-neighbours, with unused slots padded by the node's own index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from gristwork.llm.batches import offsets_to_segment_ids, concat_ranges, run_offsets
from gristwork.llm.vectors import l2_normalise

SEARCH_BATCH_SIZE = 256
ENTRY_NODES = 16
# Lower bound on a vector's norm relative to the largest norm, so that its inverse stays within single precision.
MIN_RELATIVE_NORM = 1e-6
# A beam entry is a packed int64 that sorts by score: score in the high bits, then the node, then an "expanded" bit.
EMPTY_SLOT = np.iinfo(np.int64).max


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's top ``beam_width`` visited nodes by inner product, best first and padded with -1."""
    visited = np.zeros((len(queries), len(points)), bool)
    beams = np.full((len(queries), beam_width), EMPTY_SLOT)
    active = np.arange(len(queries))
    candidates = np.tile(entry_nodes, (len(queries), 1))
    while len(active):
        row, slot = np.nonzero(~visited[active[:, None], candidates])
        query, node = active[row], candidates[row, slot]
        visited[query, node] = True
        score_bits = (
            -np.einsum(
                "ij,ij->i", points.take(node, axis=0), queries.take(query, axis=0)
            )
        ).view(np.int32)
        merged = np.hstack([beams[active], np.full(candidates.shape, EMPTY_SLOT)])
        merged[row, beam_width + slot] = (
            score_bits ^ (score_bits >> 31 & 0x7FFFFFFF)
        ).astype(np.int64) << 32 | node << 1
        merged.sort(axis=1)
        beams[active] = merged[:, :beam_width]

        best_slot = (merged[:, :beam_width] & 1).argmin(axis=1)
        is_unexpanded = beams[active, best_slot] & 1 == 0
        active = active[is_unexpanded]
        best_slot = best_slot[is_unexpanded]
        beams[active, best_slot] |= 1
        candidates = edges[(beams[active, best_slot] & 0xFFFFFFFF) >> 1]
    return np.where(beams == EMPTY_SLOT, -1, (beams & 0xFFFFFFFF) >> 1)


@dataclass(frozen=True)
class GraphBuilder:
    """Inserts nodes in a seeded random order, finding candidate neighbours with a beam search of ``width``.

    Pruning keeps at most ``degree`` neighbours, nearest first, and drops a candidate that is ``relaxation`` times
    closer to a selected neighbour than to the node. Reverse edges are then added, and any node that exceeds
    ``degree + slack`` edges is pruned again.
    """

    degree: int = 32
    slack: int = 16
    width: int = 64
    relaxation: float = 1.2
    seed: int = 0

    def edges(self, vectors: np.ndarray) -> np.ndarray:
        """Build the inner product search graph for ``vectors``. One extra edge per node links all nodes in a ring."""
        order = np.random.default_rng(self.seed).permutation(len(vectors))
        points = _mobius_transform(vectors)[order]
        # With this extra coordinate, maximising the inner product minimises the Euclidean distance.
        augmented_points = np.column_stack(
            [points, -0.5 * np.square(points).sum(axis=1)]
        )
        queries = np.column_stack([points, np.ones(len(points), np.float32)])
        nodes = np.arange(len(points))
        edges = np.repeat(nodes[:, None], self.degree + self.slack, axis=1)
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = nodes[
                num_inserted : num_inserted
                + min(num_inserted // 4 + 1, SEARCH_BATCH_SIZE)
            ]
            candidates = beam_search(
                augmented_points,
                edges,
                nodes[: min(num_inserted, ENTRY_NODES)],
                queries[new_nodes],
                self.width,
            )
            edges[new_nodes] = self.pruned(
                points,
                new_nodes,
                np.where(candidates < 0, new_nodes[:, None], candidates),
            )
            self._add_reverse_edges(points, edges, new_nodes)
            num_inserted += len(new_nodes)
        successors = np.roll(nodes, -1)
        ring_edges = np.where(
            (edges == successors[:, None]).any(axis=1), nodes, successors
        )
        return order[np.column_stack([edges, ring_edges])][np.argsort(order)]

    def pruned(
        self, points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune each node's ``candidates``, which must be distinct, and return the adjacency rows for ``nodes``."""
        deltas = points[candidates] - points[nodes, None]
        sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas)
        gram = deltas @ deltas.transpose(0, 2, 1)
        rows = np.arange(len(nodes))
        remaining_sq_dists = np.where(candidates == nodes[:, None], np.inf, sq_dists)
        neighbours = np.repeat(nodes[:, None], self.degree + self.slack, axis=1)
        for slot in range(self.degree):
            nearest = remaining_sq_dists.argmin(axis=1)
            neighbours[:, slot] = np.where(
                np.isfinite(remaining_sq_dists[rows, nearest]),
                candidates[rows, nearest],
                nodes,
            )
            sq_dists_to_nearest = (
                sq_dists + sq_dists[rows, nearest, None] - 2 * gram[rows, nearest]
            )
            remaining_sq_dists[
                self.relaxation**2 * sq_dists_to_nearest <= sq_dists
            ] = remaining_sq_dists[rows, nearest] = np.inf
        return neighbours

    def _add_reverse_edges(
        self, points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray
    ) -> None:
        row, slot = np.nonzero(edges[new_nodes] != new_nodes[:, None])
        target, source = np.divmod(
            np.sort(edges[new_nodes[row], slot] * len(edges) + new_nodes[row]),
            len(edges),
        )
        bounds = run_offsets(target)
        targets = target[bounds[:-1]]
        num_added = np.diff(bounds)
        capacity = edges.shape[1]
        old_degrees = (edges[targets] != targets[:, None]).sum(axis=1)
        extended_edges = np.repeat(targets[:, None], capacity + num_added.max(), axis=1)
        extended_edges[:, :capacity] = edges[targets]
        extended_edges[
            offsets_to_segment_ids(bounds), concat_ranges(old_degrees, num_added)
        ] = source
        edges[targets] = extended_edges[:, :capacity]

        new_degrees = old_degrees + num_added
        over_capacity = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= capacity) :
        ]
        for start in range(0, len(over_capacity), SEARCH_BATCH_SIZE):
            batch = over_capacity[start : start + SEARCH_BATCH_SIZE]
            edges[targets[batch]] = self.pruned(
                points, targets[batch], extended_edges[batch, : new_degrees[batch[-1]]]
            )


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its squared norm, so that high-norm vectors, which dominate inner products, become hubs.

    This is the Mobius transformation of Zhou et al. (2019). It does not affect the graph when all norms are equal.
    """
    norms = np.linalg.norm(
        vectors / float(np.abs(vectors).max()), axis=1, keepdims=True
    )
    return (
        l2_normalise(vectors) / np.maximum(norms / norms.max(), MIN_RELATIVE_NORM)
    ).astype(np.float32)
