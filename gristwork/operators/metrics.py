"""Classification metrics for logged predictions, computed for any number of models at once.

All metrics except the ROC curve are derived from ``confusion_counts``, so they need only one pass over the predictions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    try_divide,
    when,
)

from gristwork.functions.numbers import share
from gristwork.operators.joins import LookupTable
from gristwork.operators.ordering import with_running_totals
from gristwork.runtime import materialize

POSITIVE_LABEL = 1


def confusion_counts(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` per group and pair of non-null ``actual`` and ``predicted`` classes."""
    return (
        predictions_df.dropna(subset=["actual", "predicted"])
        .groupBy(*group_cols, "actual", "predicted")
        .agg(count("*").alias("n"))
    )


def compute_binary_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute TP, FP, FN, TN, accuracy, recall, precision, F1 and AUC for class 1 versus the rest.

    ``auc`` is based on the predicted labels, not on scores.
    """
    actual_positive = col("actual") == POSITIVE_LABEL
    predicted_positive = col("predicted") == POSITIVE_LABEL
    conditions = {
        "tp": actual_positive & predicted_positive,
        "fp": ~actual_positive & predicted_positive,
        "fn": actual_positive & ~predicted_positive,
        "tn": ~actual_positive & ~predicted_positive,
    }
    counts_df = confusion_df.groupBy(*group_cols).agg(
        *(_count_where(condition).alias(name) for name, condition in conditions.items())
    )
    tp, fp, fn, tn = map(col, conditions)
    return counts_df.withColumns(
        {
            "accuracy": share(tp + tn, tp + fp + fn + tn),
            "recall": share(tp, tp + fn),
            "precision": share(tp, tp + fp),
            "f1": share(2 * tp, 2 * tp + fp + fn),
            "auc": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
        }
    )


def compute_class_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute support, precision, recall and F1 per ``class_no``, plus group accuracy and support-weighted averages."""
    exploded_df = confusion_df.withColumn(
        "class_no", explode(array_distinct(array("actual", "predicted")))
    )
    class_counts_df = exploded_df.groupBy(*group_cols, "class_no").agg(
        _count_where(expr("actual = class_no")).alias("support"),
        _count_where(expr("predicted = class_no")).alias("called"),
        _count_where(expr("actual = predicted")).alias("hits"),
    )
    support, predicted_count, tp = map(col, ("support", "called", "hits"))
    metrics = {
        "precision": share(tp, predicted_count),
        "recall": share(tp, support),
        "f1": share(2 * tp, support + predicted_count),
    }

    def normalize_by_support(value: Column) -> Column:
        group_window = Window.partitionBy(*group_cols)
        return share(F.sum(value).over(group_window), F.sum(support).over(group_window))

    weighted_metrics = {
        f"weighted_{name}": normalize_by_support(
            tp if name == "recall" else metric * support
        )
        for name, metric in metrics.items()
    }
    return class_counts_df.withColumns(
        {**metrics, "accuracy": normalize_by_support(tp), **weighted_metrics}
    ).drop("called", "hits")


def build_confusion_matrices(
    confusion_df: DataFrame, model_col: str, split_col: str
) -> DataFrame:
    """Zero-fill the confusion counts to cover every pair of the classes that a model has in any split."""
    model_window = Window.partitionBy(model_col)
    classes = array_union(
        collect_set("actual").over(model_window),
        collect_set("predicted").over(model_window),
    )
    class_pairs_df = (
        confusion_df.withColumn("classes", classes)
        .groupBy(model_col, split_col)
        .agg(
            first("classes").alias("classes"),
            expr("collect_list(struct(array(actual, predicted), n)) AS seen"),
        )
        .selectExpr(
            model_col,
            split_col,
            "classes",
            "map_from_entries(seen) AS seen",
            "explode(classes) AS actual",
        )
        .withColumn("predicted", explode("classes"))
    )
    return class_pairs_df.selectExpr(
        model_col,
        split_col,
        "actual",
        "predicted",
        "coalesce(seen[array(actual, predicted)], 0) AS n",
    )


def compute_roc_curves(predictions_df: DataFrame, model_col: str) -> DataFrame:
    """Compute one ROC point per model and distinct ``score``, numbered by descending score, with the trapezoidal AUC.

    Models with no positive or no negative examples are omitted.
    """
    threshold_counts_df = (
        predictions_df.dropna(subset=["actual", "score"])
        .groupBy(model_col, col("score").alias("threshold"))
        .agg(
            expr(f"count_if(actual = {POSITIVE_LABEL}) AS hits"),
            expr(f"count_if(actual <> {POSITIVE_LABEL}) AS misses"),
        )
    )
    increments = {"point_no": lit(1), "tp": col("hits"), "fp": col("misses")}
    curves_df = materialize(
        with_running_totals(
            threshold_counts_df, [model_col], [desc("threshold")], increments
        )
    )
    totals_df = curves_df.groupBy(model_col).agg(
        F.max("tp").alias("positives"),
        F.max("fp").alias("negatives"),
        expr("sum(misses * (tp - hits / 2)) AS area"),
    )
    rate_exprs = (
        "tp / positives AS tpr",
        "fp / negatives AS fpr",
        "area / positives / negatives AS auc",
    )
    valid_curves_df = (
        LookupTable.measured(totals_df)
        .join(curves_df, model_col)
        .where("positives > 0 AND negatives > 0")
    )
    return valid_curves_df.selectExpr(
        model_col, "point_no", "threshold", "tp", "fp", *rate_exprs
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))
