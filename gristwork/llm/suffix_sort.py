"""Suffix sorting by mergesort, comparing suffixes with polynomial hashes.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes, and the next byte decides
their order, so a comparison takes logarithmic time. All merges at the same level are vectorised together.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np

from gristwork.llm.batches import GOLDEN_RATIO_64, PrefixHashes, concat_ranges


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
    prefix_length: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort each consecutive group of suffixes by their first ``prefix_length`` bytes.

    Every suffix must be at least that long. Returns the sorted starts, and a mask of the suffixes that equal their
    predecessor in the group. Both are verified against the raw bytes; if a hash collision corrupted the order, the sort
    is retried with the next of the ``bases``, which must be odd.
    """
    group_positions = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    prefixes = np.ndarray(
        len(data) - prefix_length + 1, f"S{prefix_length}", data, strides=1
    )
    for base in bases or (
        GOLDEN_RATIO_64 * multiplier % (1 << 64) for multiplier in count(1, 2)
    ):
        order = _mergesort(
            data, PrefixHashes(data, base), starts, group_positions, prefix_length
        )
        sorted_prefixes = prefixes[order]
        same_group = group_positions[1:] > 0
        if not np.any(same_group & (sorted_prefixes[:-1] > sorted_prefixes[1:])):
            return (
                order,
                np.append(
                    False, same_group & (sorted_prefixes[:-1] == sorted_prefixes[1:])
                )[: len(order)],
            )
    raise ArithmeticError("The hashes collided under every base")


def _mergesort(
    data: np.ndarray,
    hashes: PrefixHashes,
    order: np.ndarray,
    group_positions: np.ndarray,
    prefix_length: int,
) -> np.ndarray:
    def is_less_or_equal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = hashes.common_extension(left, right, prefix_length - 1)
        return data[left + lcp] <= data[right + lcp]

    for level in range(int(group_positions.max(initial=0)).bit_length()):
        run_length = 1 << level
        in_right_run = group_positions & run_length > 0
        right_idx = np.flatnonzero(in_right_run)
        right_suffixes = order[right_idx]
        left_starts = right_idx - group_positions[right_idx] % (2 * run_length)
        insertion_points = np.zeros_like(right_idx)
        for step in [*(1 << bit for bit in reversed(range(level))), 1]:
            insertion_points += step * is_less_or_equal(
                order[left_starts + insertion_points + step - 1], right_suffixes
            )
        # Hash collisions can make comparisons inconsistent; enforce monotonicity so no two suffixes get the same index.
        insertion_points = (
            np.maximum.accumulate(left_starts + insertion_points) - left_starts
        )
        merged = np.full_like(order, -1)
        merged[right_idx - run_length + insertion_points] = right_suffixes
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order
