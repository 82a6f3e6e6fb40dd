"""Tests for the Manhattan prefilter: a matrix-product lower bound, with a per-axis fallback if it prunes too little."""

import numpy as np
import pytest

from gristwork.operators.neighbours import MANHATTAN, distances


@pytest.mark.parametrize(
    ("levels", "radius", "is_axis_wise"), [(3, 9, False), (1000, 7, True)]
)
def test_prefilter_keeps_all_pairs_within_radius(
    monkeypatch, levels, radius, is_axis_wise
):
    vectors = (
        np.random.default_rng(5).integers(0, levels, (900, 28)) / (levels - 1)
    ).astype(np.float32)
    queries = vectors[:300]
    pool_columns = vectors[300:].T
    calls = []
    original_axis_wise = distances._axis_wise
    monkeypatch.setattr(
        distances,
        "_axis_wise",
        lambda *args: calls.append(args) or original_axis_wise(*args),
    )
    candidates = distances.screen(
        MANHATTAN,
        queries,
        pool_columns,
        distances.extent_of(pool_columns),
        np.full(300, radius),
        5,
    )
    expected_pairs = set(
        zip(
            *np.nonzero(
                np.abs(queries[:, :, None] - pool_columns).sum(axis=1) <= radius
            )
        )
    )
    assert (
        expected_pairs <= set(zip(*candidates))
        and 0 < len(candidates[0]) < 2 * len(expected_pairs)
        and bool(calls) == is_axis_wise
    )
