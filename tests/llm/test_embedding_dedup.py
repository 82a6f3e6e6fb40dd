"""Tests for embedding deduplication against a brute-force reference."""

from functools import reduce

import numpy as np

from gristwork.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from gristwork.llm.embedding_dedup import find_duplicate_embeddings
from gristwork.llm.vectors import l2_normalise
from tests.llm.corpus import (
    create_embeddings_df,
    expected_connected_components,
    sort_rows,
    make_invalid_vectors,
)


def test_link_counts_and_components_match_brute_force(either):
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((300, 24))
    near_threshold = base_vectors[:100] + 0.33 * rng.standard_normal((100, 24))
    dense_cluster = base_vectors[100] + 0.2 * rng.standard_normal((150, 24))
    angles = np.arange(9)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1]
    duplicates = [
        *[base_vectors[101]] * 30,
        1e200 * base_vectors[102],
        1e-200 * base_vectors[102],
    ]
    matrix = np.vstack([base_vectors, near_threshold, dense_cluster, chain, duplicates])
    ids = [*rng.permutation(len(matrix)).tolist(), None]
    matrix = np.vstack([matrix, base_vectors[103], base_vectors[104]])
    ids.append(ids[104])
    invalid_rows = list(enumerate(make_invalid_vectors(24) * 2, 5000))

    result = find_duplicate_embeddings(
        create_embeddings_df(either, [*zip(ids, matrix), *invalid_rows]), block_rows=40
    ).collect()
    adjacency = np.pad(
        (l2_normalise(matrix) @ l2_normalise(matrix).T >= 0.95)
        & ~np.eye(len(ids), dtype=bool),
        (0, len(invalid_rows)),
    )
    assert sort_rows(row[:3] for row in result) == expected_connected_components(
        ids + [vec_id for vec_id, _ in invalid_rows], adjacency
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)


def test_finds_duplicates_among_vectors_of_less_common_dimension(spark):
    vectors = [
        [1.0, 0, 0],
        [0, 1.0, 0],
        [0, 0, 1.0],
        [1.0, 2.0],
        [2.0, 4.0],
        [5.0],
        None,
    ]
    result_df = find_duplicate_embeddings(
        create_embeddings_df(
            spark,
            [
                (vec_id, vector and np.array(vector))
                for vec_id, vector in enumerate(vectors)
            ],
        )
    )
    assert [row[1:3] for row in sorted(result_df.collect())] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 3),
        (1, 3),
        (0, 5),
        (0, 6),
    ]


def test_empty_input_returns_empty_result(spark):
    result_df = find_duplicate_embeddings(create_embeddings_df(spark, []))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )


def test_fast_transform_matches_hadamard_matrix():
    assert np.array_equal(
        hadamard_transform(np.eye(16)),
        reduce(np.kron, [np.array([[1, 1], [1, -1]])] * 4),
    )


def test_lsh_scales_with_row_count_and_unrelated_vectors_rarely_collide():
    small_lsh, large_lsh = (
        CrossPolytopeLSH.tuned(num_rows, 100, 0.95, 0.9999)
        for num_rows in (1000, 10**9)
    )
    assert large_lsh.bits > small_lsh.bits and large_lsh.tables > small_lsh.tables
    buckets = small_lsh.buckets(
        l2_normalise(np.random.default_rng(4).standard_normal((1000, 100)))
    )
    assert np.isin(buckets[:, :, 1:], buckets[:, :, 0]).sum() < 2000
