"""Load the two prepared train/test datasets and apply common preprocessing steps."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import SparkSession

from gristwork.operators.columns import drop_null_columns
from gristwork.operators.datasets import TEST, TRAIN, TrainTestSplit
from gristwork.operators.imputation import Imputer
from gristwork.operators.scaling import Scaler
from gristwork.operators.statistics import column_moments
from gristwork.sources.paths import exists
from gristwork.sources.tables import read_train_test, read_table

TRAIN_FRACTION = Fraction(7, 10)
# Approximate nearest-neighbour searches must reach 90% recall. The target is higher because they are tuned on a sample.
NEIGHBOUR_RECALL = 0.95

# Class labels of the accident target.
NO_INJURY, INJURY = "NO INJURY", "INJURY OR TOW"
INJURY_COUNTS = (
    "injuries_total",
    "injuries_fatal",
    "injuries_incapacitating",
    "injuries_non_incapacitating",
    "injuries_reported_not_evident",
    "injuries_no_indication",
)
# These columns describe an accident's outcome, so using them as features would leak the target.
ACCIDENT_LEAKAGE_COLUMNS = ("most_severe_injury", *INJURY_COUNTS)
CARRIER_COLUMNS = (
    "marketing_airline_network",
    "code_share_partners",
    "operating_airline",
)


def load_flight_train_test(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Load the scaled, null-free flight features, with ``cancelled`` as the target."""
    return _read_train_test(spark, data_dir, "flight_features", "cancelled")


def load_accident_train_test(spark: SparkSession, data_dir: str) -> TrainTestSplit:
    """Load the encoded accident features, neither imputed nor scaled, with ``crash_type`` as the target."""
    return _read_train_test(spark, data_dir, "crash_features", "crash_type")


def drop_all_null_features(dataset: TrainTestSplit) -> TrainTestSplit:
    """Drop features that are entirely null in the training set, since there is nothing to impute them from."""
    return dataset.keep(
        drop_null_columns(dataset.train, dataset.features, "all").columns
    )


def impute_with_mode(
    dataset: TrainTestSplit, otherwise: float | None = 0.0
) -> TrainTestSplit:
    """Impute both splits with the training modes, using ``otherwise`` for features with no training values."""
    return dataset.map(Imputer.of_modes(dataset.train, dataset.features, otherwise))


def standardised(dataset: TrainTestSplit) -> TrainTestSplit:
    """Standardise both splits using the training set's means and population standard deviations."""
    return dataset.map(Scaler.standard(column_moments(dataset.train, dataset.features)))


def apply_minmax_scaling(dataset: TrainTestSplit) -> TrainTestSplit:
    """Min-max scale both splits using the training set's ranges."""
    return dataset.map(Scaler.minmax(column_moments(dataset.train, dataset.features)))


def has_stored_train_test(spark: SparkSession, data_dir: str) -> bool:
    """Check whether ``data_dir`` holds another job's train/test output, which overrides either feature table."""
    return all(exists(spark, f"{data_dir}/{split}") for split in (TRAIN, TEST))


def load_model_train_test(
    spark: SparkSession, data_dir: str, data_set: str
) -> TrainTestSplit:
    """Load ``flights`` features as is, or ``accidents`` features imputed and standardised with training statistics."""
    if data_set == "flights":
        return load_flight_train_test(spark, data_dir)
    if data_set == "accidents":
        return standardised(impute_with_mode(load_accident_train_test(spark, data_dir)))
    raise ValueError(
        f"Unknown data set {data_set!r}; choose one of: accidents, flights"
    )


def _read_train_test(
    spark: SparkSession, data_dir: str, table_name: str, target: str
) -> TrainTestSplit:
    if has_stored_train_test(spark, data_dir):
        return read_train_test(spark, data_dir)
    return TrainTestSplit.from_split(
        read_table(spark, data_dir, table_name), "record_id", target
    )
