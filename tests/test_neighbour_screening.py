"""Tests for pruning pairs that cannot be neighbours within a single search task."""

import numpy as np
import pytest

from gristwork.operators.neighbours import METRICS
from gristwork.operators.neighbours.cells import VoronoiCells
from gristwork.operators.neighbours.distances import extent_of, screen


@pytest.mark.parametrize("metric", METRICS)
def test_pairwise_comparison_skips_queries_with_no_point_within_radius(metric):
    pool_columns = np.random.default_rng(1).random((6, 300), np.float32)
    queries = pool_columns.T[:40] + np.float32(5)
    compared_queries = []
    queries[[3, 17]] = pool_columns.T[[100, 200]]

    def get_candidate_mask(indices):
        compared_queries.extend(indices)
        return np.ones((len(indices), 300), bool)

    query_indices, point_indices = screen(
        metric,
        queries,
        pool_columns,
        extent_of(pool_columns),
        np.full(40, 0.01),
        5,
        (np.arange(40), get_candidate_mask),
    )
    assert compared_queries == list(query_indices) == [3, 17] and list(
        point_indices
    ) == [100, 200]


def test_probing_breaks_ties_by_cell_index_and_expands_past_small_cells():
    cells = VoronoiCells(np.zeros(1), np.array([[-1.0], [1.0], [3.0], [9.0]]), 0.0)
    probe_mask = cells.probed(
        np.array([[0.0], [3.1], [9.0]]), np.array([1, 1, 2]), np.array([5, 5, 1, 5]), 3
    )
    assert probe_mask.astype(int).tolist() == [[1, 0, 0, 0], [0, 1, 1, 0], [0, 0, 1, 1]]
