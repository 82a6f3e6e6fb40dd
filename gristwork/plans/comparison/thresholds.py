"""Threshold sweeps that measure how feature filtering affects probe classifier accuracy."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.datasets import TrainTestSplit
from gristwork.operators.models.probes import Probes
from gristwork.operators.selection import FeatureCorrelations, select_by_sample_variance
from gristwork.operators.statistics import column_moments
from gristwork.plans.inputs import (
    load_accident_train_test,
    load_flight_train_test,
    impute_with_mode,
)
from gristwork.runtime import create_local_table, map_concurrently

VARIANCE_PERCENTS = range(5, 101, 5)
CORRELATION_PERCENTS = (90, 95, 100)
SWEEP_SCHEMA = (
    "threshold_pct bigint, n_features bigint, nb_accuracy double, knn_accuracy double"
)


def variance_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the probe classifiers at each variance threshold on unscaled accident features, excluding the date."""
    data = impute_with_mode(
        load_accident_train_test(spark, data_dir).map(lambda df: df.drop("crash_date"))
    )
    moments = column_moments(data.train, data.features)
    return _sweep_thresholds(
        data,
        {
            percent: select_by_sample_variance(moments, percent / 100)
            for percent in VARIANCE_PERCENTS
        },
    )


def redundancy_threshold_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the probe classifiers after dropping groups of correlated flight features at three thresholds."""
    data = load_flight_train_test(spark, data_dir)
    correlations = FeatureCorrelations.of(data.train, data.features)
    return _sweep_thresholds(
        data,
        {
            percent: correlations.kept_by_partners(percent / 100)
            for percent in CORRELATION_PERCENTS
        },
    )


def _sweep_thresholds(
    data: TrainTestSplit, features_by_threshold: Mapping[int, Sequence[str]]
) -> DataFrame:
    """Return the probe accuracies for each threshold, evaluating each distinct feature set only once."""
    feature_sets = list(dict.fromkeys(map(tuple, features_by_threshold.values())))
    results_by_features = dict(
        zip(
            feature_sets,
            map_concurrently(data.spark, Probes(), map(data.keep, feature_sets)),
        )
    )
    rows = []
    for percent, features in features_by_threshold.items():
        probe_results = (
            results_by_features[tuple(features)].verdicts if features else {}
        )
        accuracies = {
            f"{probe}_accuracy": result.test.accuracy
            for probe, result in probe_results.items()
        }
        rows.append(
            {"threshold_pct": percent, "n_features": len(features), **accuracies}
        )
    return create_local_table(data.spark, rows, SWEEP_SCHEMA)
