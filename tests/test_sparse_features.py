"""Tests that models fitted on sparse vectors match the same models fitted on the equivalent dense matrix."""

import numpy as np
import pandas as pd
import pytest

from gristwork.operators.models.class_moments import ClassMoments
from gristwork.operators.models.naive_bayes import VARIANTS, fit_naive_bayes
from gristwork.operators.one_hot import MAX_DENSE_INDICATORS
from gristwork.plans.classification.one_hot import flight_one_hot_classifier
from gristwork.runtime import create_local_table
from tests.brute_force import (
    PandasTrainTest,
    confusion_counts,
    assign_stratified_split,
    naive_bayes_log_scores,
    naive_bayes,
)
from tests.jobs import parametrize_job_runs


def build_dense_features(flights, time_columns=()):
    categorical_columns = flights.select_dtypes(
        ["object", "string"]
    ).columns.difference(
        ["flight_date", "dep_time_blk", "arr_time_blk", "cancelled", "diverted"]
    )
    columns = [
        flights.flight_id,
        pd.get_dummies(flights[categorical_columns], prefix_sep="="),
        flights.cancelled,
    ]
    for name in time_columns:
        hour, minute = divmod(flights[name], 100)
        angle = (2 * np.pi * (60 * hour + minute) / 1440).where(
            hour.between(0, 23) & (minute < 60), 0
        )
        columns += [
            np.sin(angle).round(6).rename(f"{name}_sin"),
            np.cos(angle).round(6).rename(f"{name}_cos"),
        ]
    return PandasTrainTest.of(
        assign_stratified_split(
            pd.concat(columns, axis=1).dropna(subset="cancelled"),
            "flight_id",
            "cancelled",
        )
    )


def fit_reference_logistic_regression(split):
    design = np.column_stack([split.train, np.ones(len(split.train))])
    weights = np.zeros(design.shape[1])
    l2_mask = np.append(np.ones(design.shape[1] - 1), 0)
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.diag(
            l2_mask
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - split.train_labels) + l2_mask * weights
        )
    return pd.Series(weights[:-1], split.train.columns), weights[-1]


@parametrize_job_runs("flight_one_hot_classifier", cramped=True)
def test_one_hot_classifier_matches_reference_logistic_regression(run):
    split = build_dense_features(run.input("flights"), ["crs_dep_time", "crs_arr_time"])
    weights, intercept = fit_reference_logistic_regression(split)
    predictions = run.frame.set_index("flight_id").sort_index()
    expected = 1 / (
        1
        + np.exp(
            -pd.concat([split.train, split.test]).sort_index() @ weights - intercept
        )
    )
    assert list(predictions.columns) == [
        "split_name",
        "actual",
        "n_features",
        "probability",
        "predicted",
    ]
    assert list(predictions.query("split_name == 'test'").index) == list(
        split.test.index
    ) and predictions.actual.equals(split.labels)
    assert (
        set(predictions.n_features) == {len(weights)}
        and (predictions.probability - expected).abs().max() < 1e-3
    )

    saved_weights = run.output("weights").sort_values("weight_rank")
    feature_names = saved_weights.column_name + ("=" + saved_weights.category).fillna(
        ""
    )
    assert (
        list(saved_weights.weight_rank) == list(range(1, len(weights) + 1))
        and saved_weights.weight.abs().is_monotonic_decreasing
    )
    assert list(saved_weights.weight) == pytest.approx(
        list(weights[feature_names]), abs=0.01
    )
    test_metrics = run.output("metrics").set_index("split_name").loc["test"]
    assert (
        confusion_counts(
            split.test_labels, predictions.predicted[split.test.index]
        ).items()
        <= test_metrics.to_dict().items()
    )


@parametrize_job_runs("flight_one_hot_bayes_study")
def test_sparse_naive_bayes_matches_brute_force(run):
    split = build_dense_features(run.input("flights"))
    test_metrics = {
        row["variant"]: row for row in run.rows if row["split_name"] == "test"
    }
    assert list(test_metrics) == list(VARIANTS)
    for variant, row in test_metrics.items():
        predicted = naive_bayes(split.train, split.train_labels, split.test, variant)
        assert confusion_counts(split.test_labels, predicted).items() <= row.items()


def test_sparse_moments_and_posteriors_match_dense(spark):
    rng = np.random.default_rng(3)
    matrix = rng.exponential(size=(90, 7)) * (rng.random((90, 7)) < 0.4)
    labels = np.arange(90) % 3 * 2
    matrix[:, 5], matrix[4] = 0, 0
    rows = (
        {
            "label": label,
            "vector": vector,
            "indices": np.flatnonzero(vector),
            "values": vector[vector > 0],
        }
        for label, vector in zip(labels, matrix)
    )
    points_df = create_local_table(
        spark,
        rows,
        "label bigint, vector array<double>, indices array<bigint>, values array<double>",
    )
    sparse_moments = ClassMoments.of_sparse(points_df, 7)
    dense_moments = ClassMoments.of(points_df)
    assert all(
        np.allclose(value, vars(dense_moments)[name])
        for name, value in vars(sparse_moments).items()
    )
    for variant in VARIANTS:
        scores = np.exp(naive_bayes_log_scores(matrix, labels, matrix, variant))
        actual = points_df.select(
            fit_naive_bayes(sparse_moments, variant).sparse_probabilities(spark)
        ).collect()
        assert np.array([row[0] for row in actual]) == pytest.approx(
            (scores / scores.sum(axis=0)).T, abs=1e-6
        )


def test_classifier_fits_all_categories_above_dense_indicator_limit(spark, tmp_path):
    aircraft_ids = np.arange(3 * (MAX_DENSE_INDICATORS + 2_000)) // 3
    flights = {
        "flight_id": range(len(aircraft_ids)),
        "tail_number": aircraft_ids.astype(str),
        "cancelled": aircraft_ids % 2 == 0,
    }
    pd.DataFrame(flights).to_parquet(tmp_path / "flights.parquet")
    predictions = (
        flight_one_hot_classifier(spark, str(tmp_path))
        .where("split_name = 'train'")
        .toPandas()
    )
    assert (
        set(predictions.n_features) == {MAX_DENSE_INDICATORS + 2_000}
        and (predictions.predicted == predictions.actual).all()
    )


def test_classifier_rejects_single_class_input(spark, tmp_path):
    pd.DataFrame({"flight_id": [1, 2], "airline": "a", "cancelled": False}).to_parquet(
        tmp_path / "flights.parquet"
    )
    with pytest.raises(ValueError, match="both cancelled and other"):
        flight_one_hot_classifier(spark, str(tmp_path))
