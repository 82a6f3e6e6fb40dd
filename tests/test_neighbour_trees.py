"""Check that exact tree search over encoded categorical features matches brute force while pruning most pairs."""

import numpy as np
import pyarrow as pa
import pytest

from gristwork.operators.arrays import from_matrix
from gristwork.operators.neighbours import (
    CHEBYSHEV,
    METRICS,
    PARTIAL_EUCLIDEAN,
    join,
    shard,
)
from gristwork.operators.neighbours.boxes import is_tree_suitable
from gristwork.operators.neighbours.distances import compute_exact_distances
from gristwork.operators.neighbours.shortlists import NeighbourRequests


@pytest.mark.parametrize("metric", [*METRICS, PARTIAL_EUCLIDEAN])
@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (1e-3, 1.7e9), (1e12, 0), (1e-10, 0)]
)
def test_tree_search_matches_brute_force(monkeypatch, metric, scale, shift):
    monkeypatch.setattr(shard, "LEAF_ROWS", 40)
    rng = np.random.default_rng(4)
    vectors = rng.integers(0, [2, 3, 9, 9, 40, 1], (3040, 6)) * float(scale) + shift
    vectors[::9] = vectors[0]
    if metric == PARTIAL_EUCLIDEAN:
        vectors[rng.random(vectors.shape) < [0.3, 0, 0.01, 0.01, 0.1, 1]] = np.nan
    queries, pool = vectors[:40], vectors[40:]
    filter_masks = rng.random((3, 3000)) < np.array([[1], [0.05], [0.001]])
    requests = NeighbourRequests(
        np.repeat(np.arange(40), 3), np.tile(np.arange(3), 40), filter_masks
    )
    with np.errstate(all="ignore"):
        result = shard.TreeShard(pool).nearest(
            metric, queries, 7, np.full(120, np.inf), requests
        )
    for i, (query_idx, filter_idx) in enumerate(zip(requests.asker, requests.need)):
        distances = np.where(
            filter_masks[filter_idx],
            compute_exact_distances(metric, queries[query_idx], pool).round(9),
            np.nan,
        )
        expected = [
            point
            for point in np.argsort(distances, kind="stable")[:7]
            if not np.isnan(distances[point])
        ]
        assert list(result.point[result.query == i]) == expected


def test_search_prunes_most_pairs_for_categorical_features(monkeypatch):
    rng = np.random.default_rng(1)
    pair_counts = []
    original_screen = shard.screen
    vectors = np.hstack([rng.integers(0, 2, (60_000, 10)), rng.random((60_000, 4))])
    monkeypatch.setattr(
        shard,
        "screen",
        lambda *args: pair_counts.append(len(args[1]) * len(args[2].T))
        or original_screen(*args),
    )
    pool = pa.table(
        {"id": range(60_000), "label": [0] * 60_000, "vector": from_matrix(vectors)}
    )
    common_fields = {"needs": [[0]] * 50, "probes": [0] * 50, "radii": [[np.inf]] * 50}
    (result_batch,) = join._ArrowSearcher(pool, 5, [CHEBYSHEV]).answers(
        pa.record_batch({"vector": [*vectors[:50]], **common_fields})
    )
    for query, (neighbours,) in zip(vectors, result_batch["found"].to_pylist()):
        assert [neighbour["id"] for neighbour in neighbours] == list(
            np.argsort(compute_exact_distances(CHEBYSHEV, query, vectors))[:5]
        )
    assert sum(pair_counts) < 0.02 * 50 * 60_000


def test_tree_index_is_not_used_for_embeddings():
    rng = np.random.default_rng(0)
    assert is_tree_suitable(rng.integers(0, 9, (999, 20)).astype(float))
    assert not is_tree_suitable(rng.random((999, 20))) and not is_tree_suitable(
        rng.integers(0, 9, (999, 64)).astype(float)
    )
