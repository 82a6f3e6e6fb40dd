"""Tests for multi-round shard search and for filtered search, where a query has one top-k list per filter."""

import numpy as np
import pyarrow as pa
import pytest
from gristwork.operators.neighbours import (
    METRICS,
    PARTIAL_EUCLIDEAN,
    join,
    nearest_neighbours,
)
from gristwork.operators.neighbours.distances import compute_exact_distances
from gristwork.operators.neighbours.shard import CellShard
from gristwork.operators.neighbours.shortlists import (
    NeighbourRequests,
    merge_neighbour_results,
)
from gristwork.runtime import create_local_table
from tests.brute_force import nearest


def find_nearest_candidates(metric, query, pool, offers, k):
    distances = np.where(
        offers, compute_exact_distances(metric, query, pool).round(9), np.nan
    )
    return [
        point
        for point in np.argsort(distances, kind="stable")[:k]
        if not np.isnan(distances[point])
    ]


def test_shrinking_radius_reduces_shard_visits_without_changing_results(
    cramped, monkeypatch
):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 5)) @ rng.random((5, 28))
    rows = ({"id": i, "label": 0, "vector": vector} for i, vector in enumerate(vectors))
    points_df = create_local_table(
        cramped, rows, "id bigint, label bigint, vector array<double>"
    )
    original_meet = join._CellSearch._meet

    def count_visits(visits_per_round):
        visit_counts = []
        monkeypatch.setattr(join, "VISITS_PER_ROUND", visits_per_round)
        monkeypatch.setattr(
            join._CellSearch,
            "_meet",
            lambda *args: visit_counts.append(args[2]) or original_meet(*args),
        )
        result = (
            nearest_neighbours(points_df.where("id < 200"), points_df, 25)
            .orderBy("id")
            .collect()
        )
        assert [
            [neighbour.id for neighbour in row.neighbours] for row in result
        ] == nearest(vectors[:200], vectors, 25).tolist()
        return visit_counts

    multi_round = count_visits((2, 8, 1000))
    single_round = count_visits((1000,))
    assert (len(multi_round), len(single_round)) == (4, 2) and sum(
        multi_round
    ) < 0.8 * sum(single_round)


def test_results_are_merged_per_neighbour_list():
    def make_result(*neighbour_lists):
        return [
            [
                {"distance": distance, "id": point_id, "label": 0}
                for distance, point_id in neighbours
            ]
            for neighbours in neighbour_lists
        ]

    partial_results = [
        [
            make_result([(1.0, 5), (3.0, 1)], []),
            make_result([(1.0 + 1e-12, 2)], [(7.0, 7)]),
            make_result([], []),
        ],
        [make_result([(2.0, 9)])],
    ]
    assert merge_neighbour_results(pa.array(partial_results), 2).to_pylist() == [
        make_result([(1.0 + 1e-12, 2), (1.0, 5)], [(7.0, 7)]),
        make_result([(2.0, 9)]),
    ]


@pytest.mark.parametrize("metric", [*METRICS, PARTIAL_EUCLIDEAN])
def test_single_shard_search_returns_top_k_for_every_request(metric):
    rng = np.random.default_rng(4)
    vectors = rng.integers(0, 9, (3030, 4)).astype(float)
    if metric == PARTIAL_EUCLIDEAN:
        vectors[rng.random(vectors.shape) < 0.2] = np.nan
    queries, pool = vectors[:30], vectors[30:]
    filter_masks = rng.random((4, 3000)) < np.array([[0.9], [0.05], [0.001], [0]])
    requests = NeighbourRequests(
        np.repeat(np.arange(30), 3), rng.integers(0, 4, 90), filter_masks
    )
    with np.errstate(all="ignore"):
        result = CellShard(pool).nearest(
            metric, queries, 5, np.full(90, np.inf), wishes=requests
        )
    for i, (query_idx, filter_idx) in enumerate(zip(requests.asker, requests.need)):
        expected = find_nearest_candidates(
            metric, queries[query_idx], pool, filter_masks[filter_idx], 5
        )
        assert list(result.point[result.query == i]) == expected


def test_knn_join_returns_one_row_per_filter_and_metric(either):
    rng = np.random.default_rng(6)
    vectors = rng.random((400, 3)).round(1)
    filter_masks = rng.random((400, 3)) < [0.8, 0.1, 0.004]
    vectors[::3] = vectors[0]
    rows = (
        {
            "id": i,
            "label": 0,
            "vector": vectors[i],
            "gives": filter_masks[i],
            "wants": [2, 0, 1][: i % 4],
        }
        for i in range(400)
    )
    schema = "id bigint, label bigint, vector array<double>, gives array<boolean>, wants array<int>"
    points_df = create_local_table(either, rows, schema)
    result = nearest_neighbours(
        points_df,
        points_df,
        4,
        METRICS[:2],
        needs=points_df.wants,
        offers=points_df.gives,
    ).collect()
    assert (
        len({(row.id, row.need, row.metric) for row in result})
        == len(result)
        == 2 * 600
    )
    for row in result:
        expected = find_nearest_candidates(
            row.metric, vectors[row.id], vectors, filter_masks[:, row.need], 4
        )
        assert (
            row.need in row.wants
            and [neighbour.id for neighbour in row.neighbours] == expected
        )
