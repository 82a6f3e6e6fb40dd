"""K-nearest-neighbour classification by majority vote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    col,
    expr,
    size,
    struct,
    transform,
)

from gristwork.functions.sql import literal
from gristwork.operators.datasets import TEST, TRAIN, TrainTestSplit
from gristwork.operators.metrics import POSITIVE_LABEL
from gristwork.operators.models.trials import (
    Trial,
    evaluate_predictions,
    build_param_grid,
    attach_parameters,
)
from gristwork.operators.models.validation import Folds
from gristwork.operators.neighbours import EUCLIDEAN, SearchSizes, nearest_neighbours


def majority(labels: Column) -> Column:
    """Return the most frequent label in an array (the smallest on a tie), or null if the array is empty."""
    votes_against = transform(
        array_distinct(labels),
        lambda label: struct(
            size(array_remove(labels, label)).alias("against"), label.alias("label")
        ),
    )
    return array_min(votes_against)["label"]


def run_knn_trials(
    data: TrainTestSplit,
    k_values: Sequence[int],
    metrics: Sequence[str] = (EUCLIDEAN,),
    splits: Sequence[str] = (TRAIN, TEST),
    recall: float | None = None,
    sizes: SearchSizes | None = None,
) -> list[Trial]:
    """Run one trial per ``metric`` and ``k``, reusing a single neighbour search for the largest k.

    Each training row counts as its own neighbour.
    """
    neighbours_df = nearest_neighbours(
        data.points(*splits),
        data.points(TRAIN),
        max(k_values),
        metrics,
        recall,
        sizes=sizes,
    )
    trials = _evaluate_neighbour_votes(
        neighbours_df, k_values, metrics, build_param_grid(metric=metrics, k=k_values)
    )
    return attach_parameters(
        trials, lambda metric, k: data.points(TRAIN).select("id", "label", "vector")
    )


def cross_validate_knn(
    folds: Folds, k_values: Sequence[int], metrics: Sequence[str] = (EUCLIDEAN,)
) -> list[Trial]:
    """Run cross-validation with one trial per ``fold``, ``metric`` and ``k``.

    A single search covers all folds, because each row is a candidate neighbour for every fold except its own.
    """
    points_df = folds.points
    other_folds_mask = array(*(col("fold") != fold for fold in folds.numbers))
    neighbours_df = nearest_neighbours(
        points_df,
        points_df,
        max(k_values),
        metrics,
        needs=array("fold"),
        offers=other_folds_mask,
    )
    return _evaluate_neighbour_votes(
        neighbours_df,
        k_values,
        metrics,
        build_param_grid(fold=folds.numbers, metric=metrics, k=k_values),
        "fold",
    )


def predict_knn_probability(
    points_df: DataFrame, train_df: DataFrame, metric: str, k: int
) -> DataFrame:
    """Add the ``probability`` of class 1: the fraction of the nearest neighbours in ``train_df`` with that label."""
    positive_fraction = expr(
        f"try_divide(size(filter(neighbours, one -> one.label = {POSITIVE_LABEL})), size(neighbours))"
    )
    return (
        nearest_neighbours(points_df, train_df, k, [metric])
        .withColumn("probability", positive_fraction)
        .drop("metric", "neighbours")
    )


def _evaluate_neighbour_votes(
    neighbours_df: DataFrame,
    k_values: Sequence[int],
    metrics: Sequence[str],
    param_grid: list[dict],
    fold_sql: str = "0",
) -> list[Trial]:
    top_k_labels = expr(
        f"transform({literal(k_values)}, k -> slice(labels, 1, int(k)))"
    )
    labelled_df = neighbours_df.withColumn("labels", col("neighbours.label"))
    predictions_df = labelled_df.withColumn(
        "predictions", transform(top_k_labels, majority)
    )
    trial_offset_sql = f"({fold_sql} * {len(metrics)} + array_position({literal(metrics)}, metric) - 1) * {len(k_values)}"
    return evaluate_predictions(predictions_df, param_grid, trial_offset_sql)
