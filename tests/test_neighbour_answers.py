"""Tests for ranking exact-search candidates and joining the results back to their queries."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size

from gristwork.operators.neighbours import (
    PARTIAL_EUCLIDEAN,
    join,
    nearest_neighbours,
    shortlists,
)
from gristwork.runtime import create_local_table

DISTANCES = st.sampled_from([0.0, 1e-12, 1.0, 1 + 1e-12, 1 + 2e-9, np.inf]) | st.floats(
    0, 1e200
)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_results_join_to_correct_queries_on_hash_key(
    cramped, monkeypatch, capsys, hashes_collide
):
    def create_points(vectors):
        rows = (
            {"id": i, "label": 0, "vector": vector} for i, vector in enumerate(vectors)
        )
        return create_local_table(
            cramped, rows, "id bigint, label bigint, vector array<double>"
        )

    if hashes_collide:
        monkeypatch.setattr(
            join, "_digest", lambda: size("question.vector").alias("_digest")
        )
    queries_df = create_points(
        [[0.0, 0.0], [-0.0, 0.0], [5.0, None], [None, 5.0], [None, 5.0], [np.nan, 5.0]]
    )
    result_df = nearest_neighbours(
        queries_df,
        create_points([[0.0, 0.0], [5.0, 9.0], [9.0, 5.0]]),
        1,
        [PARTIAL_EUCLIDEAN],
    )
    result_df.explain()
    assert re.findall(r"SortMergeJoin \[(\w+)", capsys.readouterr().out) == ["_digest"]
    assert [row.neighbours[0].id for row in result_df.orderBy("id").collect()] == [
        0,
        0,
        1,
        2,
        2,
        2,
    ]


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 70_000]), DISTANCES, st.integers(-(2**63), 2**63 - 1)
        )
    )
)
def test_candidates_are_ranked_by_rounded_distance_then_id(entries):
    candidates = np.array(entries, [("list", int), ("distance", float), ("point", int)])
    top_k_indices, _ = shortlists._nearest(
        candidates["list"], candidates["point"], candidates["distance"], 3
    )
    candidates["distance"] = candidates["distance"].round(9)
    expected_per_list = (
        sorted(candidates[candidates["list"] == list_id].tolist())[:3]
        for list_id in np.unique(candidates["list"])
    )
    assert candidates[top_k_indices].tolist() == [
        entry for top_k in expected_per_list for entry in top_k
    ]
