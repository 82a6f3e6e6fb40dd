"""How the queries of an approximate search travel when the pool is too large to broadcast."""

import numpy as np
import pytest

from gristwork.operators.neighbours import METRICS, join, nearest_neighbours
from gristwork.operators.neighbours.cells import VoronoiCells
from gristwork.operators.neighbours.distances import compute_exact_distances
from gristwork.operators.neighbours.shard import CellShard
from gristwork.runtime import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, create_local_table


def test_query_is_shuffled_once_per_shard_not_per_probed_cell(spark, monkeypatch):
    vectors = np.random.default_rng(3).random((2100, 12))
    rows = [
        {"id": i, "label": i % 2, "vector": vector} for i, vector in enumerate(vectors)
    ]

    def search(session):
        points_df = create_local_table(
            session, rows, "id bigint, label bigint, vector array<double>"
        )
        result_df = nearest_neighbours(
            points_df.where("id < 100"),
            points_df.where("id >= 100"),
            5,
            METRICS,
            recall=0.9,
        )
        return (
            result_df.select("id", "metric", "neighbours")
            .orderBy("id", "metric")
            .collect()
        )

    two_shard_session = spark.newSession()
    shuffled_counts = []
    original_salt_hot_keys = join.salt_hot_keys
    two_shard_session.conf.set(BROADCAST_BYTES_KEY, "0")
    two_shard_session.conf.set(GROUP_ROWS_KEY, "1000")
    monkeypatch.setattr(
        join,
        "salt_hot_keys",
        lambda *args: shuffled_counts.append(args[0].count())
        or original_salt_hot_keys(*args),
    )
    assert (
        search(two_shard_session) == search(spark) and 100 <= shuffled_counts[-1] <= 200
    )


@pytest.mark.parametrize("metric", METRICS)
def test_bounds_are_not_computed_for_unprobed_cells(monkeypatch, metric):
    queries, pool = np.split(np.random.default_rng(2).random((3040, 4)), [40])
    shard = CellShard(pool, VoronoiCells.fit(pool, 60))
    probe_mask = shard.cells.probed(queries, np.arange(40), shard.sizes, 5)
    for all_cells_method in ("lower_bounds", "plane_bounds"):
        monkeypatch.delattr(VoronoiCells, all_cells_method)
    result = shard.nearest(metric, queries, 5, np.full(40, np.inf), probe_mask)
    for i, candidate_mask in enumerate(probe_mask[:, shard.cells.assign(pool)]):
        distances = np.where(
            candidate_mask, compute_exact_distances(metric, queries[i], pool), np.inf
        )
        assert list(result.point[result.query == i]) == list(np.argsort(distances)[:5])
