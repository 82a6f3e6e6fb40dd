"""Tests for query fan-out to shards in exact search over encoded categorical features."""

import numpy as np

from gristwork.operators.neighbours import join, nearest_neighbours
from gristwork.runtime import create_local_table
from tests.brute_force import nearest


def test_query_is_not_routed_to_shards_of_other_categories(cramped, monkeypatch):
    rng = np.random.default_rng(7)
    vectors = np.hstack([rng.integers(0, 2, (2000, 7)), rng.random((2000, 3)) / 2])
    rows = ({"id": i, "label": 0, "vector": vector} for i, vector in enumerate(vectors))
    points_df = create_local_table(
        cramped, rows, "id bigint, label bigint, vector array<double>"
    )
    visit_counts = []
    original_meet = join._CellSearch._meet
    monkeypatch.setattr(
        join._CellSearch,
        "_meet",
        lambda *args: visit_counts.append(args[2]) or original_meet(*args),
    )
    result = (
        nearest_neighbours(points_df.where("id < 200"), points_df, 5)
        .orderBy("id")
        .collect()
    )
    assert [
        [neighbour.id for neighbour in row.neighbours] for row in result
    ] == nearest(vectors[:200], vectors, 5).tolist()
    assert sum(visit_counts) < 220
