"""Random forests, gradient-boosted trees and shallow decision trees, trained with MLlib.

Deep trees are in ``decision_tree``. Forests on large datasets are trained by ``forest_growth``, which uses the same
algorithm with different random draws.

Trees are built greedily and ensembles one tree at a time, so a shallower tree is a truncation of a deeper one and a
smaller ensemble is a prefix of a larger one. A grid search therefore fits only the largest models and derives the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from gristwork.operators.arrays import apply_model, to_matrix
from gristwork.operators.columns import union_by_name
from gristwork.operators.datasets import TEST, TRAIN, TrainTestSplit
from gristwork.operators.models.forest_growth import BinnedRows
from gristwork.operators.models.mllib import build_training_set
from gristwork.operators.models.trials import (
    Trial,
    evaluate_predictions,
    build_param_grid,
    attach_parameters,
)
from gristwork.operators.sampling import SEED
from gristwork.runtime import make_temp_path, map_concurrently, repartition_small_scan

BOOSTING_LEARNING_RATE = 0.1
# Forests are trained as independent, concurrent sub-forests, because a single fit spends much of its time on one core.
GROVE_TREES = 250
# MLlib caches values for every (row, tree) pair, so it is only used for forests on up to this many rows.
SUBFOREST_ROWS = 1 << 16
# Maximum number of nodes held by a scoring task. Larger ensembles are rejected, never pruned.
MAX_NODES = 2_000_000
# A leaf has feature -1 and no children.
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value array<double>"
_NODE_VISITS_PER_BATCH = 1 << 16
_NODE_ROW_COUNT_SQL = "aggregate(impurityStats, 0D, (a, b) -> a + b)"


@dataclass(frozen=True)
class TreeEnsemble:
    """One or more trees stored as node arrays. A row goes left if its feature value is at most the threshold.

    Both child pointers of a leaf refer to the leaf itself.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes_df: DataFrame) -> TreeEnsemble:
        """Collect a ``NODE_SCHEMA`` DataFrame to the driver. Each tree's node ids must start from 0 at the root."""
        table = (
            nodes_df.limit(MAX_NODES + 1)
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        if len(table) > MAX_NODES:
            raise ValueError(
                f"The trees have over {MAX_NODES} nodes: lower their depth or raise min_leaf_rows"
            )
        node, feature, threshold, left, right = (
            table[name].to_numpy()
            for name in ("node", "feature", "threshold", "left", "right")
        )
        positions = np.arange(len(table))
        children = np.stack(
            [
                np.where(child < 0, positions, positions - node + child)
                for child in (left, right)
            ],
            axis=1,
        )
        return cls(
            np.flatnonzero(node == 0),
            feature.astype(int),
            threshold,
            children,
            to_matrix(table["value"]),
        )

    def paths(self, tree: int = 0) -> Iterator[tuple[str, int]]:
        """Yield ``(path, node)`` for each node of a tree, breadth first. Paths use 0 for left and 1 for right."""
        queue = [("", self.roots[tree])]
        for path, node in queue:
            yield path, node
            if self.feature[node] >= 0:
                queue += [
                    (f"{path}{branch}", child)
                    for branch, child in enumerate(self.children[node])
                ]

    def totals(
        self, vectors: np.ndarray, depths: Sequence[int], sizes: Sequence[int]
    ) -> np.ndarray:
        """Sum the values of the nodes each row reaches, for every depth (ascending) and ensemble prefix size."""
        batches = np.array_split(
            vectors, len(vectors) * len(self.roots) // _NODE_VISITS_PER_BATCH + 1
        )
        return np.concatenate([self._totals(batch, depths, sizes) for batch in batches])

    def _totals(
        self, vectors: np.ndarray, depths: Sequence[int], sizes: Sequence[int]
    ) -> np.ndarray:
        nodes = np.tile(self.roots, (len(vectors), 1))
        row_offsets = np.arange(len(vectors))[:, None] * vectors.shape[1]
        totals = []
        for steps in np.diff([0, *depths]):
            for _ in range(steps):
                feature = self.feature.take(nodes)
                if feature.max(initial=-1) < 0:
                    break
                nodes = self.children.take(
                    2 * nodes
                    + (vectors.take(row_offsets + feature) > self.threshold.take(nodes))
                )
            values = self.value.take(nodes, axis=0)
            totals += [np.einsum("rtv->rv", values[:, :size]) for size in sizes]
        return np.stack(totals, axis=1)


def fit_tree(
    train_df: DataFrame, criterion: str, depth: int, min_leaf_rows: int = 1
) -> DecisionTreeClassificationModel:
    """Fit a decision tree on the output of ``build_training_set``. It is unpruned unless ``min_leaf_rows`` exceeds 1."""
    estimator = DecisionTreeClassifier(
        impurity=criterion, maxDepth=depth, minInstancesPerNode=min_leaf_rows, seed=SEED
    )
    return estimator.fit(train_df)


def fit_forest(
    train_df: DataFrame, depth: int, feature_pct: int, n_trees: int
) -> list[RandomForestClassificationModel]:
    """Fit a random forest as a list of sub-forests. Each split considers ``feature_pct`` percent of the features.

    Every tree is trained on its own bootstrap sample of all rows.
    """

    def fit_subforest(index: int) -> RandomForestClassificationModel:
        return RandomForestClassifier(
            numTrees=min(GROVE_TREES, n_trees - index * GROVE_TREES),
            maxDepth=depth,
            featureSubsetStrategy=str(feature_pct / 100),
            cacheNodeIds=True,
            # MLlib adds the partition index to the seed, so consecutive seeds would share bootstrap samples.
            seed=SEED + (index << 24),
        ).fit(train_df)

    return map_concurrently(
        train_df.sparkSession, fit_subforest, range(math.ceil(n_trees / GROVE_TREES))
    )


def fit_forest_node_tables(
    points: DataFrame, depth: int, feature_pcts: Sequence[int], n_trees: int
) -> list[DataFrame]:
    """Fit one forest per value in ``feature_pcts`` and return their node tables. Supports any number of rows."""
    spark = points.sparkSession
    if points.count() > SUBFOREST_ROWS:
        binned_rows = BinnedRows.of(points)
        return map_concurrently(
            spark,
            lambda feature_pct: binned_rows.forest(depth, feature_pct, n_trees),
            feature_pcts,
        )
    train_df = build_training_set(points)

    def fit_node_table(feature_pct: int) -> DataFrame:
        return build_forest_node_table(
            spark, fit_forest(train_df, depth, feature_pct, n_trees), "impurityStats"
        )

    return map_concurrently(spark, fit_node_table, feature_pcts)


def fit_boosting(
    train_df: DataFrame, depth: int, n_trees: int
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss on binary-labelled output of ``build_training_set``."""
    return GBTClassifier(
        maxDepth=depth, maxIter=n_trees, stepSize=BOOSTING_LEARNING_RATE, seed=SEED
    ).fit(train_df)


def compute_forest_importances(
    spark: SparkSession, groves: Sequence[RandomForestClassificationModel]
) -> np.ndarray:
    """Return each feature's share of the row-weighted impurity decrease over all trees, or zeros if no tree splits."""
    splits_df = build_forest_node_table(
        spark, groves, f"gain * {_NODE_ROW_COUNT_SQL}"
    ).where("feature >= 0")
    gain_by_feature = dict(splits_df.groupBy("feature").agg(F.sum("value")).collect())
    impurity_decrease = np.array(
        [gain_by_feature.get(feature, 0.0) for feature in range(groves[0].numFeatures)]
    )
    return impurity_decrease / (impurity_decrease.sum() or 1.0)


def fit_forest_importances(
    points: DataFrame, depth: int, feature_pct: int, n_trees: int
) -> np.ndarray:
    """Fit a forest on any number of rows and return importances as defined by ``compute_forest_importances``."""
    if points.count() <= SUBFOREST_ROWS:
        return compute_forest_importances(
            points.sparkSession,
            fit_forest(build_training_set(points), depth, feature_pct, n_trees),
        )
    binned_rows = BinnedRows.of(points)
    forest = TreeEnsemble.of(binned_rows.forest(depth, feature_pct, n_trees))
    node_sizes = forest.value.sum(axis=1)
    is_split = forest.feature >= 0
    impurity = node_sizes - np.square(forest.value).sum(axis=1) / np.maximum(
        node_sizes, 1
    )
    gains = impurity - impurity[forest.children].sum(axis=1)
    impurity_decrease = np.bincount(
        forest.feature[is_split], gains[is_split], len(binned_rows.edges)
    )
    return impurity_decrease / (impurity_decrease.sum() or 1.0)


def build_forest_node_table(
    spark: SparkSession, groves: Sequence[RandomForestClassificationModel], value: str
) -> DataFrame:
    """Union the ``build_node_table`` output of all sub-forests into one node table."""
    return union_by_name(
        map_concurrently(
            spark,
            lambda i: build_node_table(spark, groves[i], value, i * GROVE_TREES),
            range(len(groves)),
        )
    )


def build_node_table(
    spark: SparkSession,
    model: MLWritable,
    value: str = "impurityStats",
    first_tree: int = 0,
) -> DataFrame:
    """Read a model's nodes from MLlib's storage format into ``NODE_SCHEMA``. By default, values are class counts."""
    model_path = make_temp_path(spark, "trees")
    model.write().save(model_path)
    model_df = spark.read.parquet(f"{model_path}/data")
    flatten_exprs = (
        ("treeID", "nodeData.*")
        if "treeID" in model_df.columns
        else ("0 AS treeID", "*")
    )
    return model_df.selectExpr(*flatten_exprs).selectExpr(
        f"treeID + {first_tree} AS tree",
        "id AS node",
        "split.featureIndex AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "leftChild AS left",
        "rightChild AS right",
        f"{value} AS value",
    )


def run_forest_trials(
    data: TrainTestSplit,
    depths: Sequence[int],
    feature_pcts: Sequence[int],
    sizes: Sequence[int],
    splits: Sequence[str] = (TRAIN, TEST),
) -> list[Trial]:
    """Run one trial per combination of ``max_depth``, ``feature_pct`` and ``n_trees``, using soft voting."""
    class_probabilities = expr(
        "transform(value, n -> n / greatest(aggregate(value, 0D, (a, b) -> a + b), 1))"
    )
    node_tables = fit_forest_node_tables(
        data.points(TRAIN), max(depths), feature_pcts, max(sizes)
    )
    forests = {
        feature_pct: nodes_df.withColumn("value", class_probabilities)
        for feature_pct, nodes_df in zip(feature_pcts, node_tables)
    }
    param_grid = [
        params
        for pct in feature_pcts
        for params in build_param_grid(
            max_depth=depths, feature_pct=[pct], n_trees=sizes
        )
    ]
    trials = attach_parameters(
        _evaluate_ensembles(
            data.points(*splits), forests.values(), depths, sizes, param_grid
        ),
        lambda max_depth, feature_pct, n_trees: forests[feature_pct].where(
            col("tree") < n_trees
        ),
    )
    return sorted(trials, key=lambda trial: trial.settings["max_depth"])


def run_boosting_trials(
    data: TrainTestSplit,
    depths: Sequence[int],
    sizes: Sequence[int],
    splits: Sequence[str] = (TRAIN, TEST),
) -> list[Trial]:
    """Run one trial per combination of ``max_depth`` and ``n_trees``."""
    train_df = build_training_set(data.points(TRAIN))
    # The margin of class 1 over class 0. MLlib's first tree is the initial estimate and has full weight.
    margins_expr = (
        f"array(0D, prediction * IF(treeID = 0, 1D, {BOOSTING_LEARNING_RATE}D))"
    )

    def fit_node_table(depth: int) -> DataFrame:
        return build_node_table(
            data.spark, fit_boosting(train_df, depth, max(sizes)), margins_expr
        )

    models = dict(zip(depths, map_concurrently(data.spark, fit_node_table, depths)))
    trials = _evaluate_ensembles(
        data.points(*splits),
        models.values(),
        [max(depths)],
        sizes,
        build_param_grid(max_depth=depths, n_trees=sizes),
    )
    return attach_parameters(
        trials,
        lambda max_depth, n_trees: models[max_depth].where(col("tree") < n_trees),
    )


def predict_forest_probability(
    points: DataFrame, nodes_df: DataFrame, max_depth: int, n_trees: int, **_: int
) -> DataFrame:
    """Add a ``probability`` column: the mean proportion of class 1 in the leaves that a row's ``vector`` reaches."""
    return _with_probability(
        points,
        nodes_df,
        max_depth,
        n_trees,
        lambda votes: votes[:, 1] / votes.sum(axis=1),
    )


def predict_boosting_probability(
    points: DataFrame, nodes_df: DataFrame, max_depth: int, n_trees: int
) -> DataFrame:
    """Add a ``probability`` column for class 1. MLlib's margins are half the log odds."""
    return _with_probability(
        points,
        nodes_df,
        max_depth,
        n_trees,
        lambda margins: (1 + np.tanh(margins[:, 1])) / 2,
    )


def _with_probability(
    points: DataFrame,
    nodes_df: DataFrame,
    depth: int,
    size: int,
    to_probability: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    model = TreeEnsemble.of(nodes_df)

    def score(vectors: np.ndarray) -> np.ndarray:
        return to_probability(model.totals(vectors, [depth], [size])[:, 0])

    return points.withColumn(
        "probability", apply_model(points.sparkSession, score, "vector", "double")
    )


def _evaluate_ensembles(
    points: DataFrame,
    node_tables: Iterable[DataFrame],
    depths: Sequence[int],
    sizes: Sequence[int],
    param_grid: list[dict],
) -> list[Trial]:
    """Evaluate several ensembles, given as node tables, at every depth and size in a single pass."""
    if list(depths) != sorted(depths):
        raise ValueError("Depths must be in ascending order")
    models = map_concurrently(points.sparkSession, TreeEnsemble.of, node_tables)

    def predict(vectors: np.ndarray) -> np.ndarray:
        return np.hstack(
            [model.totals(vectors, depths, sizes).argmax(axis=2) for model in models]
        )

    predictions = apply_model(points.sparkSession, predict, "vector", "array<bigint>")
    return evaluate_predictions(
        repartition_small_scan(points).withColumn("predictions", predictions),
        param_grid,
    )
