"""Model explainability jobs: coefficients, feature importances and decision tree rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.datasets import TRAIN, TrainTestSplit
from gristwork.operators.models.logistic import LogisticFit, LogisticSearch
from gristwork.operators.models.mllib import build_training_set
from gristwork.operators.models.trees import (
    TreeEnsemble,
    fit_boosting,
    fit_tree,
    fit_forest_importances,
    build_node_table,
)
from gristwork.operators.selection import rank_features
from gristwork.plans.inputs import (
    load_accident_train_test,
    load_flight_train_test,
    impute_with_mode,
    standardised,
)
from gristwork.runtime import run_concurrently, create_local_table

LOGISTIC_ITERATIONS = 500
REPORTED_TREE_DEPTH = 16
NODE_REPORT_SCHEMA = """
    node_path string, feature string, threshold double, n bigint, n_cancelled bigint, predicted bigint, gini double
"""


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the standardised accident features by coefficient magnitude in an L2 logistic regression."""
    data = standardised(impute_with_mode(load_accident_train_test(spark, data_dir)))
    return build_coefficient_table(
        data, LogisticSearch(data).fit("l2", LOGISTIC_ITERATIONS)
    )


def tree_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accident features by impurity-based importance in a decision tree, a random forest and boosted trees."""
    data = impute_with_mode(load_accident_train_test(spark, data_dir))
    training_set = build_training_set(data.points(TRAIN))
    importance_fns = {
        "tree": lambda: fit_tree(
            training_set, "entropy", depth=6
        ).featureImportances.toArray(),
        "forest": lambda: fit_forest_importances(
            data.points(TRAIN), depth=5, feature_pct=50, n_trees=750
        ),
        "boosting": lambda: fit_boosting(
            training_set, depth=3, n_trees=50
        ).featureImportances.toArray(),
    }
    rows = [
        {"model": model, **row}
        for model, importances in zip(
            importance_fns, run_concurrently(spark, *importance_fns.values())
        )
        for row in _rank_importances(data.features, importances)
    ]
    return create_local_table(
        spark,
        rows,
        "model string, feature string, importance double, importance_rank bigint",
    )


def tree_node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the nodes of a Gini decision tree for flight cancellation, with their split rules and training row counts.

    The root's path is ``r``; a child appends 0 if the feature is at most the threshold, and 1 if it is above.
    """
    data = load_flight_train_test(spark, data_dir)
    tree = TreeEnsemble.of(
        build_node_table(
            spark,
            fit_tree(
                build_training_set(data.points(TRAIN)), "gini", REPORTED_TREE_DEPTH
            ),
        )
    )
    features, rows = data.features, []
    for path, node in tree.paths():
        counts = tree.value[node]
        feature_index = tree.feature[node]
        split_rule = (
            {"feature": features[feature_index], "threshold": tree.threshold[node]}
            if feature_index >= 0
            else {}
        )
        node_stats = {
            "n": int(counts.sum()),
            "n_cancelled": int(counts[1:].sum()),
            "predicted": counts.argmax(),
        }
        rows.append(
            {
                "node_path": f"r{path}",
                **split_rule,
                **node_stats,
                "gini": 1 - (counts**2).sum() / counts.sum() ** 2,
            }
        )
    return create_local_table(spark, rows, NODE_REPORT_SCHEMA)


def build_coefficient_table(data: TrainTestSplit, fit: LogisticFit) -> DataFrame:
    """Return each feature's coefficient for the last class, ranked by magnitude."""
    coefficients = dict(zip(data.features, fit.coefficients[-1]))
    rows = [
        row | {"coefficient": coefficients[row["feature"]]}
        for row in _rank_importances(data.features, fit.importances)
    ]
    return create_local_table(
        data.spark,
        rows,
        "feature string, coefficient double, importance double, importance_rank bigint",
    )


def _rank_importances(
    features: Sequence[str], importances: Iterable[float]
) -> list[dict]:
    scores = dict(zip(features, importances))
    return [
        {"feature": name, "importance": scores[name], "importance_rank": rank}
        for rank, name in enumerate(rank_features(scores), 1)
    ]
