"""Tests for graph-based nearest neighbour search against a brute-force reference."""

import numpy as np
import pytest

from gristwork.llm.graph_search import GraphIndex
from gristwork.llm.pruned_graph import GraphBuilder, beam_search
from tests.llm.corpus import create_embeddings_df, make_invalid_vectors


def nearest(vectors, query_id, k):
    scores = {
        vec_id: vector @ vectors[query_id]
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    return sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]


def group_by_query(result_df):
    rows_by_query = {}
    for row in result_df.orderBy("query_id", "rank").collect():
        rows_by_query.setdefault(row.query_id, []).append(row)
    return rows_by_query


@pytest.mark.parametrize("spread_of_lengths", [0.0, 1.0])
def test_recall_and_exact_scores_across_shards_and_blocks(spark, spread_of_lengths):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 32))
    matrix[:1000] = matrix[0] + 0.05 * matrix[:1000]
    matrix *= rng.lognormal(0, spread_of_lengths, (3000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    vectors = dict(enumerate(matrix))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index = GraphIndex.build(embeddings_df, shard_rows=1000)
    rows_by_query = group_by_query(
        index.search(embeddings_df.where("vec_id % 20 = 0"), block_rows=100)
    )

    assert index.nodes.count() == 3000 and set(rows_by_query) == set(range(0, 3000, 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        assert [row["rank"] for row in rows] == list(range(1, 21))
        scores = [row.score for row in rows]
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [vectors[row.vec_id] @ vectors[query_id] for row in rows], rel=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(nearest(vectors, query_id, 20)))
    assert hits / (20 * len(rows_by_query)) >= 0.95


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    vectors = {vec_id: np.array([1.0, 0, 0]) for vec_id in range(40)}
    vectors |= {vec_id: np.array([1.0, vec_id, 0]) for vec_id in range(-9, 0)}
    edge_case_rows = [
        *enumerate(make_invalid_vectors(3), 100),
        (None, [9.0, 9.0, 9.0]),
        (3, vectors[3]),
    ]
    embeddings_df = create_embeddings_df(spark, [*vectors.items(), *edge_case_rows])
    rows_by_query = group_by_query(
        GraphIndex.build(embeddings_df, neighbours=12).search(embeddings_df)
    )
    assert {
        query_id: [row.vec_id for row in rows]
        for query_id, rows in rows_by_query.items()
    } == {query_id: nearest(vectors, query_id, 12) for query_id in vectors}


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_handles_fewer_candidates_than_neighbours(spark, rows):
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, [1.0, -vec_id / 2]) for vec_id in range(rows)]
    )
    assert GraphIndex.build(embeddings_df).search(embeddings_df).count() == rows * max(
        rows - 1, 0
    )


def test_relaxed_pruning_keeps_diverse_and_long_range_edges():
    points = np.float32([[0, 0], [1, 0], [2, 0], [0, 3], [100, 0]])
    for relaxation, expected_neighbours in ((1.0, [1, 3]), (1.2, [1, 3, 4])):
        (edges,) = GraphBuilder(relaxation=relaxation).pruned(
            points, np.array([0]), np.array([[4, 3, 2, 1, 0]])
        )
        assert edges[edges != 0].tolist() == expected_neighbours


def test_beam_search_has_high_recall_with_small_beam_width():
    rng = np.random.default_rng(2)
    points, queries = (
        rng.standard_normal((count, 16)).astype(np.float32) for count in (2000, 50)
    )
    retrieved = beam_search(
        points, GraphBuilder().edges(points), np.array([0]), queries, 30
    )[:, :10]
    ground_truth = np.argsort(-queries @ points.T)[:, :10]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(retrieved, ground_truth)
            ]
        )
        >= 9
    )
