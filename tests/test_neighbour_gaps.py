"""Tests for the cost of nearest-neighbour search on records with missing values."""

import numpy as np
import pyarrow as pa

from gristwork.operators.arrays import from_matrix
from gristwork.operators.neighbours import PARTIAL_EUCLIDEAN, join, shard


def test_bounding_box_distance_is_scaled_up_for_missing_query_components():
    boxes = shard.TreeShard(np.ones((5, 4))).boxes
    query = np.array([[0, np.nan, np.nan, np.nan]])
    match_counts = [
        len([*boxes.within(PARTIAL_EUCLIDEAN, query, np.array([radius]).take)])
        for radius in (1.99, 2)
    ]
    assert match_counts == [0, 1]


def test_full_batch_with_two_missing_values_per_record_traverses_tree_once(monkeypatch):
    traversals = []
    original_nearest = shard.TreeShard.nearest
    monkeypatch.setattr(
        shard.TreeShard,
        "nearest",
        lambda *args, **kwargs: traversals.append(1)
        or original_nearest(*args, **kwargs),
    )
    vectors = np.repeat(np.arange(30.0) % 10, 3).reshape(30, 3)
    pool = pa.table(
        {
            "id": range(30),
            "label": [0] * 30,
            "vector": from_matrix(vectors),
            "offers": [[True] * 3] * 30,
        }
    )
    common_fields = {"needs": [1, 2], "probes": 0, "radii": [np.inf] * 2}
    query_batch = pa.RecordBatch.from_pylist(
        [{"vector": [i % 10.0, None, None], **common_fields} for i in range(10_000)]
    )
    (result_batch,) = join._ArrowSearcher(pool, 1, [PARTIAL_EUCLIDEAN]).answers(
        query_batch
    )
    assert np.array_equal(
        result_batch["found"].flatten().flatten().field("id"),
        np.repeat(np.arange(10_000) % 10, 2),
    )
    assert len(traversals) == 1
