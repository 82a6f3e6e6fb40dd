"""Tests for connected components on long path graphs."""

import numpy as np

from gristwork.llm.components import find_component_roots, with_connected_components


def test_finds_roots_of_sorted_path_and_isolated_nodes():
    assert find_component_roots(np.arange(1, 50), np.arange(2, 51), 52).tolist() == [
        0,
        *[1] * 50,
        51,
    ]


def test_finds_components_spanning_partitions(cramped):
    paths = np.random.default_rng(5).permutation(300).reshape(3, 100).tolist()
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    nodes_df = cramped.range(301).toDF("node")
    components_df = with_connected_components(
        nodes_df, cramped.createDataFrame(edges, "node long, root long")
    ).select("node", "component")
    assert dict(components_df.collect()) == {
        node: min(path) for path in [*paths, [300]] for node in path
    }
