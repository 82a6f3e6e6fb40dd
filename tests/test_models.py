"""Tests for the models' numerical routines and data-parallel training."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gristwork.operators import arrays, sums
from gristwork.operators.datasets import TRAIN
from gristwork.operators.models import trees
from gristwork.operators.models.mllib import build_training_set
from gristwork.operators.models.trees import fit_tree
from gristwork.operators.models.trials import ConfusionMatrix, find_best_index
from gristwork.operators.neighbours import (
    METRICS,
    PARTIAL_EUCLIDEAN,
    atlas,
    nearest_neighbours,
)
from gristwork.operators.neighbours.distances import compute_exact_distances
from gristwork.operators.neighbours.shard import CellShard
from gristwork.operators.series.arima import fit_arima
from gristwork.operators.series.stationarity import CRITICAL_VALUES, p_value
from gristwork.operators.series.table import Series
from gristwork.plans.inputs import load_flight_train_test
from gristwork.plans.traffic.readings import TRAIN_FRACTION
from gristwork.runtime import create_local_table
from tests.brute_force import nearest


def test_find_best_index_requires_minimum_improvement():
    assert find_best_index([0.8, 0.8008, 0.8015, 0.802]) == 2
    assert find_best_index([0.7, 0.701, None]) == 0
    assert find_best_index([0.0005], floor=0) is None


def test_confusion_matrix_binary_metrics():
    scores = ConfusionMatrix({(1, 1): 1, (1, 0): 1, (0, 1): 1, (0, 0): 2}).binary()
    assert [
        scores[name] for name in ("accuracy", "recall", "precision", "f1", "auc")
    ] == pytest.approx([0.6, 0.5, 0.5, 0.5, 7 / 12])
    assert not any(ConfusionMatrix({}).binary().values())


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([*METRICS, PARTIAL_EUCLIDEAN]),
    st.integers(1, 3000),
    st.integers(1, 8),
)
def test_pruned_search_is_exact(seed, metric, num_rows, num_dims):
    rng = np.random.default_rng(seed)
    scales = 10.0 ** rng.choice([-3, 0, 0, 7], num_dims)
    vectors = rng.integers(
        0, rng.choice([2, 10, 10**4]), (num_rows + 40, num_dims)
    ) * scales + rng.choice([0, 1e9])
    if metric == PARTIAL_EUCLIDEAN:
        vectors[rng.random(vectors.shape) < 0.2] = np.nan
    queries, pool = vectors[:40], vectors[40:]
    with np.errstate(all="ignore"):
        result = CellShard(pool).nearest(metric, queries, 7, np.full(40, np.inf))
    for i, query in enumerate(queries):
        distances = compute_exact_distances(metric, query, pool).round(9)
        expected = [
            point
            for point in np.argsort(distances, kind="stable")[:7]
            if not np.isnan(distances[point])
        ]
        assert list(result.point[result.query == i]) == expected


@pytest.mark.parametrize("metrics", [METRICS, [PARTIAL_EUCLIDEAN]])
def test_knn_join_is_exact_when_cells_are_split_across_shards(
    cramped, monkeypatch, metrics
):
    monkeypatch.setattr(atlas, "MAX_CELLS", 3)
    monkeypatch.setattr(atlas, "MAX_CUTS", 3)
    rng = np.random.default_rng(5)
    vectors = (rng.exponential(size=(2000, 4)) * [1, 2, 5, 0]).round(1)
    vectors[::3] = vectors[0]
    if PARTIAL_EUCLIDEAN in metrics:
        vectors[:, :3][rng.random((2000, 3)) < 0.01] = np.nan
    rows = (
        {"id": i, "label": 0, "vector": [None if np.isnan(x) else x for x in vector]}
        for i, vector in enumerate(vectors)
    )
    points_df = create_local_table(
        cramped, rows, "id bigint, label bigint, vector array<double>"
    )
    result = nearest_neighbours(
        points_df.where("id < 400"), points_df, 6, metrics
    ).collect()
    assert len(result) == 400 * len(metrics)
    for row in result:
        expected = np.argsort(
            compute_exact_distances(row.metric, vectors[row.id], vectors).round(9),
            kind="stable",
        )[:6]
        assert [neighbour.id for neighbour in row.neighbours] == list(expected)


def test_approximate_neighbours_are_independent_of_size_limits(spark, cramped):
    rng = np.random.default_rng(8)
    vectors = rng.random((5000, 5)) @ rng.random((5, 28)) + 0.1 * rng.random((5000, 28))
    rows = [{"id": i, "label": 0, "vector": vector} for i, vector in enumerate(vectors)]

    def search(session):
        points_df = create_local_table(
            session, rows, "id bigint, label bigint, vector array<double>"
        )
        result_df = nearest_neighbours(
            points_df.where("id >= 4400"), points_df.where("id < 4400"), 5, recall=0.93
        )
        return [row.neighbours for row in result_df.orderBy("id").collect()]

    neighbour_lists = search(spark)
    assert neighbour_lists == search(cramped)
    hits = [
        neighbour.id in exact_ids
        for neighbours, exact_ids in zip(
            neighbour_lists, nearest(vectors[4400:], vectors[:4400], 5)
        )
        for neighbour in neighbours
    ]
    assert len(hits) == 3000 and 0.9 <= np.mean(hits) < 1


def test_query_prunes_most_shards_of_oversized_cells(monkeypatch):
    monkeypatch.setattr(atlas, "MAX_CELLS", 4)
    pool = np.random.default_rng(6).random((60_000, 8))
    partitioner = atlas.CellPartitioner.fit(
        pool[: atlas.get_sample_size(len(pool), 100)], len(pool), 100
    )
    partition_sizes = np.bincount(
        partitioner.parts(pool), minlength=4 * partitioner.parts_per_cell
    ).reshape(4, -1)
    partition_index = atlas.PartitionIndex(
        partitioner, np.zeros((4, 8)), np.ones((4, 8)), partition_sizes, 100
    )
    _, visited_shards = partition_index.shards_within(
        "euclidean", pool[:200], np.full(200, 0.1)
    )
    assert len(visited_shards) / 200 < partition_index.first_shards[-1] / 40


def create_labelled_points(spark, num_rows, label_expr, *feature_exprs):
    return spark.range(num_rows).selectExpr(
        "id",
        f"bigint({label_expr}) AS label",
        f"array({', '.join(feature_exprs)}) AS vector",
    )


def test_each_forest_tree_bootstraps_from_all_rows(spark, monkeypatch):
    monkeypatch.setattr(trees, "GROVE_TREES", 2)
    subforests = trees.fit_forest(
        build_training_set(create_labelled_points(spark, 40_000, "id % 2", "sin(id)")),
        1,
        50,
        6,
    )
    root_counts = [
        sum(row.value)
        for row in trees.build_forest_node_table(spark, subforests, "impurityStats")
        .where("node = 0")
        .collect()
    ]
    assert (
        root_counts == pytest.approx([40_000] * 6, rel=0.02)
        and len(set(root_counts)) == 6
    )


def test_tree_isolates_single_separable_row_in_large_table(spark):
    train_df = build_training_set(
        create_labelled_points(
            spark, 270_000, "id = 7", "double(id % 2)", "double(id % 2 = 0 OR id = 7)"
        )
    )
    assert fit_tree(train_df, "gini", 5).numNodes == 5
    assert fit_tree(train_df, "gini", 5, min_leaf_rows=2).numNodes == 1


def test_training_set_partitioning_is_independent_of_default_parallelism(
    spark, monkeypatch
):
    def get_partition_sizes():
        train_df = build_training_set(
            create_labelled_points(spark, 100_000, "0", "sin(id)")
        )
        return sorted(
            train_df.selectExpr("spark_partition_id() AS part")
            .groupBy("part")
            .count()
            .collect()
        )

    baseline_sizes = get_partition_sizes()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 500)
    assert get_partition_sizes() == baseline_sizes


def test_forest_importances_weight_splits_by_row_count(spark, data_dir):
    subforests = trees.fit_forest(
        build_training_set(load_flight_train_test(spark, data_dir).points(TRAIN)),
        3,
        30,
        12,
    )
    forest = trees.TreeEnsemble.of(
        trees.build_forest_node_table(spark, subforests, "impurityStats")
    )
    row_counts = forest.value.sum(axis=1)
    impurity = row_counts - np.square(forest.value).sum(axis=1) / row_counts
    is_split = forest.feature >= 0
    impurity_decrease = np.bincount(
        forest.feature[is_split],
        (impurity - impurity[forest.children].sum(axis=1))[is_split],
        28,
    )
    assert trees.compute_forest_importances(spark, subforests) == pytest.approx(
        impurity_decrease / impurity_decrease.sum()
    )


def test_tree_aggregation_preserves_sums(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)

    def count_ids(num_rows):
        return sums.sum_batch_summaries(
            spark.range(num_rows, numPartitions=7),
            lambda batch: np.bincount(batch["id"], minlength=5),
        )

    assert count_ids(5).tolist() == [1] * 5 and count_ids(0) is None


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(arrays, "MAX_MODEL_BYTES", 1 << 24)
    with pytest.raises(ValueError, match="too large to broadcast"):
        arrays.apply_model(spark, np.zeros(1 << 22).dot, "vector", "double")


def test_p_values_match_critical_values():
    assert [
        p_value(coefficients[0]) for coefficients in CRITICAL_VALUES.values()
    ] == pytest.approx([0.01, 0.05, 0.1], abs=5e-4)
    assert (p_value(-30), round(p_value(-0.826), 3), p_value(3)) == (0, 0.811, 1)


def test_arima_recovers_known_coefficients(spark):
    noise = np.random.default_rng(3).normal(size=8000)
    diffs = np.zeros(8000)
    for t in range(2, len(diffs)):
        diffs[t] = (
            0.6 * diffs[t - 1] - 0.3 * diffs[t - 2] + noise[t] + 0.5 * noise[t - 1]
        )
    observations = pd.DataFrame(
        {
            "key": 1,
            "at": pd.date_range("2020-01-01", periods=8000, freq="h"),
            "y": diffs.cumsum(),
        }
    )
    series = Series.of(spark.createDataFrame(observations), ["key"], "at").with_split(
        TRAIN_FRACTION
    )
    model = fit_arima(series, "y", [{"p": 2, "d": 1, "q": 1}]).first()
    assert [*model.ar, *model.ma] == pytest.approx([0.6, -0.3, 0.5], abs=0.05)
