"""Top-k neighbour lists: accumulating candidates within a shard and merging results across shards."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gristwork.operators.arrays import to_lists
from gristwork.operators.neighbours.distances import DECIMALS, compute_exact_distances

_MAX_PENDING_PAIRS = 1 << 18
_MERGE_BATCH_SIZE = 512


class NeighbourRequests(NamedTuple):
    """Filtered neighbour requests, one per top-k list.

    ``asker`` and ``need`` hold each list's query index and filter index. ``offers`` is a boolean mask of the points
    that satisfy each filter.
    """

    asker: np.ndarray
    need: np.ndarray
    offers: np.ndarray


class TopKLists:
    """The current ``k`` nearest points of each list, stored as parallel arrays sorted by list and then by distance.

    Each query has one list, or one per request if ``wishes`` is given. The ``query`` attribute holds list indices.
    """

    def __init__(
        self,
        metric: str,
        queries: np.ndarray,
        points: np.ndarray,
        k: int,
        radius: np.ndarray,
        wishes: NeighbourRequests | None,
    ):
        self.metric = metric
        self.queries = queries
        self.points = points
        self.k = k
        self.radius = radius.copy()
        self.wishes = wishes
        self.asker = wishes.asker if wishes else np.arange(len(queries))
        self.query = np.empty(0, int)
        self.point = np.empty(0, int)
        self.distance = np.empty(0)
        self._pending: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._pending_pairs = 0

    def askers(
        self, list_ids: np.ndarray, point_ids: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, Callable] | None]:
        """Return the distinct query vectors of the given lists, and their eligibility filter if there is one.

        The filter pairs each list's index into those vectors with a function that returns the mask of eligible
        points for a subset of the lists.
        """
        if not self.wishes:
            return self.queries.take(list_ids, axis=0), None
        query_ids = self.asker[list_ids]
        is_new_query = np.ones(len(list_ids), bool)
        is_new_query[1:] = query_ids[1:] != query_ids[:-1]

        def get_eligible_mask(subset: np.ndarray) -> np.ndarray:
            return self.wishes.offers.T.take(point_ids, axis=0).T.take(
                self.wishes.need[list_ids[subset]], axis=0
            )

        return self.queries.take(query_ids[is_new_query], axis=0), (
            np.cumsum(is_new_query) - 1,
            get_eligible_mask,
        )

    def offer(self, list_ids: np.ndarray, point_ids: np.ndarray) -> None:
        """Buffer the candidate (list, point) pairs that are within the radius, flushing the buffer when it is full."""
        distances = compute_exact_distances(
            self.metric,
            self.queries.take(self.asker[list_ids], 0),
            self.points.take(point_ids, 0),
        )
        in_radius = distances.round(DECIMALS) <= self.radius[list_ids].round(DECIMALS)
        self._pending.append(
            (list_ids[in_radius], point_ids[in_radius], distances[in_radius])
        )
        self._pending_pairs += np.count_nonzero(in_radius) + 1
        if self._pending_pairs > min(_MAX_PENDING_PAIRS, 2 * self.k * len(self.radius)):
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into the lists and shrink each full list's radius to its k-th distance."""
        list_ids, point_ids, distances = map(
            np.concatenate, zip((self.query, self.point, self.distance), *self._pending)
        )
        top_k_idx, kth_idx = _nearest(list_ids, point_ids, distances, self.k)
        self.query, self.point, self.distance = (
            list_ids[top_k_idx],
            point_ids[top_k_idx],
            distances[top_k_idx],
        )
        self.radius[list_ids[kth_idx]] = distances[kth_idx]
        self._pending, self._pending_pairs = [], 0


def merge_neighbour_results(shard_results: pa.Array, k: int) -> pa.Array:
    """Merge each query's per-shard results into one, keeping the ``k`` nearest entries of each list.

    A result is an array of lists of ``distance``, ``id`` and ``label`` structs.
    """
    starts = range(0, max(len(shard_results), 1), _MERGE_BATCH_SIZE)
    return pa.concat_arrays(
        [_merged(shard_results.slice(start, _MERGE_BATCH_SIZE), k) for start in starts]
    )


def _merged(shard_results: pa.Array, k: int) -> pa.Array:
    results = shard_results.flatten()
    lists = results.flatten()
    results_per_query, lists_per_result, entries_per_list = (
        level.value_lengths().to_numpy() for level in (shard_results, results, lists)
    )
    lists_per_query = lists_per_result[np.cumsum(results_per_query) - 1]
    offsets = np.repeat(np.cumsum(lists_per_query), results_per_query) - np.cumsum(
        lists_per_result
    )
    merged_list_ids = np.arange(len(lists)) + np.repeat(offsets, lists_per_result)
    entries = lists.flatten()
    entry_list_ids = np.repeat(merged_list_ids, entries_per_list)
    top_k_idx, _ = _nearest(
        entry_list_ids,
        entries.field("id").to_numpy(),
        entries.field("distance").to_numpy(),
        k,
    )
    return to_lists(
        to_lists(
            entries.take(top_k_idx),
            np.bincount(entry_list_ids[top_k_idx], minlength=lists_per_query.sum()),
        ),
        lists_per_query,
    )


def _nearest(
    list_ids: np.ndarray, point_ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each list's ``k`` nearest entries in order, and the indices of the k-th entries."""
    order = _approx_argsort(list_ids, distances)
    # Complex numbers act as a two-part sort key, and a stable sort is fast on nearly sorted input.
    keys = np.column_stack([list_ids, distances.round(DECIMALS)]).view(complex).ravel()
    order = order[np.argsort(keys[order], kind="stable")]
    keys = keys[order]
    equals_previous = np.zeros(len(order) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    tied_idx = order[is_tied := equals_previous[:-1] | equals_previous[1:]]
    order[is_tied] = tied_idx[
        np.lexsort((point_ids[tied_idx], np.cumsum(~equals_previous[:-1][is_tied])))
    ]
    counts = np.bincount(list_ids)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    return order[rank < k], order[rank == k - 1]


def _approx_argsort(list_ids: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return the indices that sort the entries by list and then by the high bits of the distance.

    Each entry's index is packed into the low bits of its key, since ``np.sort`` is several times faster than
    ``np.argsort``.
    """
    index_bits = len(list_ids).bit_length()
    list_bits = int(list_ids.max(initial=0)).bit_length()
    distance_prefix = (
        np.abs(distances).view(np.int64) >> list_bits + index_bits << index_bits
    )
    return (
        np.sort(list_ids << 63 - list_bits | distance_prefix | np.arange(len(list_ids)))
        & (1 << index_bits) - 1
    )
