"""Jobs that select the best approach for a single preprocessing stage on the accident features.

Each job writes the selected split as CSV to ``train`` and ``test``, and the probe classifiers' test confusion matrices
to ``confusion``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.datasets import TrainTestSplit
from gristwork.operators.models.trials import SCORE_COLUMNS
from gristwork.operators.selection import rank_by_variance
from gristwork.operators.statistics import column_moments
from gristwork.plans.comparison import stages
from gristwork.plans.comparison.stages import Comparison, Stage
from gristwork.plans.inputs import (
    load_accident_train_test,
    impute_with_mode,
    standardised,
)
from gristwork.plans.preparation.features import VARIANCE_COLUMNS
from gristwork.runtime import run_concurrently, create_local_table
from gristwork.sources.outputs import Outputs

PROBE_SCHEMA = f"""
    approach string, probe string, n_train bigint, n_test bigint, n_features bigint, winner string, {SCORE_COLUMNS},
    chosen boolean
"""
RANKING_SCHEMA = """
    approach string, n_train bigint, n_test bigint, n_features bigint, features array<string>, nb_f1 double,
    knn_f1 double, chosen boolean
"""


def choose_missing_treatment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between dropping incomplete records and imputing them with the training set's modes."""
    return _build_probe_report(
        stages.MISSING, load_accident_train_test(spark, data_dir), out_dir
    )


def choose_outlier_treatment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between keeping outliers and dropping training records beyond three standard deviations."""
    return _build_probe_report(
        stages.OUTLIERS,
        impute_with_mode(load_accident_train_test(spark, data_dir)),
        out_dir,
    )


def choose_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between min-max scaling and standard scaling."""
    return _build_probe_report(
        stages.SCALING,
        impute_with_mode(load_accident_train_test(spark, data_dir)),
        out_dir,
    )


def choose_balancing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between undersampling the training set and oversampling it with synthetic records."""
    return _build_probe_report(
        stages.BALANCING,
        standardised(impute_with_mode(load_accident_train_test(spark, data_dir))),
        out_dir,
    )


def choose_feature_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between a variance filter and a redundancy filter. Also writes ``variances``."""
    data = standardised(impute_with_mode(load_accident_train_test(spark, data_dir)))
    outputs = Outputs.of(spark, out_dir, "choose_feature_filter")

    def write_variances() -> None:
        ranking = rank_by_variance(column_moments(data.train, data.features))
        outputs.write("variances", create_local_table(spark, ranking, VARIANCE_COLUMNS))

    comparison, _ = run_concurrently(
        spark,
        lambda: _select_approach(stages.FEATURE_FILTER, data, outputs),
        write_variances,
    )
    return create_local_table(spark, comparison.probe_rows(), PROBE_SCHEMA)


def choose_feature_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select between ANOVA ranking and tree-based selection, each keeping half of the features."""
    data = standardised(impute_with_mode(load_accident_train_test(spark, data_dir)))
    comparison = _select_approach(
        stages.FEATURE_RANKING,
        data,
        Outputs.of(spark, out_dir, "choose_feature_ranking"),
    )
    return create_local_table(spark, comparison.approach_rows(), RANKING_SCHEMA)


def _build_probe_report(
    stage: Stage, data: TrainTestSplit, out_dir: str | None
) -> DataFrame:
    comparison = _select_approach(
        stage, data, Outputs.of(data.spark, out_dir, f"choose_{stage.name}")
    )
    return create_local_table(data.spark, comparison.probe_rows(), PROBE_SCHEMA).drop(
        "n_features"
    )


def _select_approach(
    stage: Stage, data: TrainTestSplit, outputs: Outputs
) -> Comparison:
    comparison = stage.compare(data)
    outputs.write_all({"confusion": comparison.confusion()}, csv=comparison.data.sides)
    return comparison
