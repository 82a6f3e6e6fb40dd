"""Classifiers on fully one-hot encoded raw flights, with an indicator for every aircraft, airport and carrier."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from gristwork.operators.columns import existing_columns
from gristwork.operators.datasets import SPLIT_COLUMN, TRAIN
from gristwork.operators.encoding import encode_clock_times
from gristwork.operators.metrics import POSITIVE_LABEL
from gristwork.operators.models.naive_bayes import run_sparse_naive_bayes_trials
from gristwork.operators.models.sparse_logistic import fit_sparse_logistic
from gristwork.operators.models.trials import evaluate_predictions
from gristwork.operators.models.validation import split_in_turn
from gristwork.operators.ordering import with_position
from gristwork.operators.sparse import SparseFeatures
from gristwork.operators.statistics import count_rows_per_class
from gristwork.plans.classification.reports import winner_tables
from gristwork.plans.classification.studies import variant_table
from gristwork.plans.encoding.flights import category_columns
from gristwork.plans.inputs import TRAIN_FRACTION
from gristwork.runtime import repartition_small_scan, store
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

SCHEDULED_TIME_COLUMNS = ("crs_dep_time", "crs_arr_time")
# Rare aircraft barely affect the objective, so their weights only converge with a tight tolerance.
TOLERANCE = 1e-8
MAX_ITERATIONS = 5000


def flight_one_hot_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every labelled flight with an L2 logistic regression on all one-hot features and the scheduled times.

    Writes the ``scores``, all ``weights`` ranked by magnitude, and the ``metrics`` and ``confusion`` of both splits.
    """
    features, dataset = _build_sparse_dataset(
        read_table(spark, data_dir, "flights"), SCHEDULED_TIME_COLUMNS
    )
    train = dataset.where(col(SPLIT_COLUMN) == TRAIN)
    if len(class_counts := count_rows_per_class(train, "label")) < 2:
        raise ValueError(
            f"Train needs both cancelled and other flights, but has {len(class_counts)} of these classes"
        )
    fit = fit_sparse_logistic(
        train, sum(class_counts.values()), features.width, MAX_ITERATIONS, TOLERANCE
    )

    outputs = Outputs.of(spark, out_dir, "flight_one_hot_classifier")
    scored = dataset.withColumn(
        "probability", fit.model.sparse_probabilities(spark)[POSITIVE_LABEL]
    ).selectExpr(
        "id AS flight_id",
        SPLIT_COLUMN,
        "label AS actual",
        f"{features.width}L AS n_features",
        "probability",
        "bigint(probability > 0.5) AS predicted",
    )
    scores = outputs.write("scores", scored)
    (trial,) = evaluate_predictions(
        scores.selectExpr(
            SPLIT_COLUMN, "actual AS label", "array(predicted) AS predictions"
        ),
        [{}],
    )
    weights = _rank_weights(features, fit.coefficients[-1])
    outputs.write_all({"weights": weights, **winner_tables(spark, [], {(): trial})})
    return scores


def flight_one_hot_bayes_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive Bayes variants for flight cancellation using only the one-hot categorical features."""
    features, dataset = _build_sparse_dataset(
        read_table(spark, data_dir, "flights"), ()
    )
    return variant_table(spark, run_sparse_naive_bayes_trials(dataset, features.width))


def _build_sparse_dataset(
    flights: DataFrame, time_columns: Sequence[str]
) -> tuple[SparseFeatures, DataFrame]:
    """Return the feature encoding fitted on all flights, and the labelled flights as sparse rows with a split column."""
    cyclical_columns = [
        f"{name}_{suffix}"
        for name in existing_columns(flights, time_columns)
        for suffix in ("sin", "cos")
    ]
    features = SparseFeatures.fit(flights, category_columns(flights), cyclical_columns)
    labelled = encode_clock_times(
        repartition_small_scan(flights).where("cancelled IS NOT NULL"), time_columns
    )
    dataset = store(features.points(labelled, "flight_id", "cancelled"))
    return features, split_in_turn(dataset, "id", "label", TRAIN_FRACTION)


def _rank_weights(features: SparseFeatures, weights: np.ndarray) -> DataFrame:
    feature_lookup = features.legend()
    weights_df = feature_lookup.sparkSession.createDataFrame(
        pa.table({"place": np.arange(len(weights)), "weight": weights})
    )
    ranked = with_position(
        feature_lookup.join(weights_df, "place"),
        [desc(F.abs("weight")), "place"],
        "weight_rank",
    )
    return ranked.selectExpr(
        "weight_rank + 1 AS weight_rank", "column_name", "category", "weight"
    )
