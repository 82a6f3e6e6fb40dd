"""Evaluation metrics for every model in the prediction log. Predictions are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gristwork.operators.datasets import SPLIT_COLUMN, TEST
from gristwork.operators.metrics import (
    compute_binary_metrics,
    compute_class_metrics,
    build_confusion_matrices,
    confusion_counts,
    compute_roc_curves,
)
from gristwork.sources.tables import read_table

MODEL = "model_name"


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, recall, precision, F1 and label AUC per model and split, for class 1 versus the rest."""
    return compute_binary_metrics(
        _load_outcome_counts(spark, data_dir), [MODEL, SPLIT_COLUMN]
    )


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each model and split, with weighted averages."""
    return compute_class_metrics(
        _load_outcome_counts(spark, data_dir), [MODEL, SPLIT_COLUMN]
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for each model and split, including zero-count cells."""
    return build_confusion_matrices(
        _load_outcome_counts(spark, data_dir), MODEL, SPLIT_COLUMN
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve and AUC on the test set, with one point per distinct score."""
    return compute_roc_curves(
        _read_deduplicated_log(spark, data_dir, "score").where(
            col(SPLIT_COLUMN) == TEST
        ),
        MODEL,
    )


def _load_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_counts(
        _read_deduplicated_log(spark, data_dir, "predicted"), [MODEL, SPLIT_COLUMN]
    )


def _read_deduplicated_log(
    spark: SparkSession, data_dir: str, prediction_column: str
) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log")
    return log.select(
        "prediction_id", MODEL, SPLIT_COLUMN, "actual", prediction_column
    ).distinct()
