"""Tests for the preprocessing comparison jobs against the same steps and probe classifiers in pandas."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tests.brute_force import PandasTrainTest, candidates, probe, scores, weighted_f1
from tests.comparing import assert_same_rows
from tests.jobs import parametrize_job_runs


def drop_correlated_features(dataset: PandasTrainTest) -> PandasTrainTest:
    abs_corr = dataset.train.corr().abs()
    return dataset.keep(
        [
            name
            for i, name in enumerate(abs_corr)
            if not (abs_corr[name].iloc[:i] > 0.75).any()
        ]
    )


def compute_fixed_model_f1(dataset: PandasTrainTest) -> tuple[float, float]:
    predictions = candidates(dataset)
    return weighted_f1(dataset.test_labels, predictions["nb"]["gaussian"]), weighted_f1(
        dataset.test_labels, predictions["knn"]["5"]
    )


APPROACHES = {
    "choose_missing_treatment": {
        "drop": lambda dataset: dataset.map(lambda df: df.dropna()),
        "impute": PandasTrainTest.filled,
    },
    "choose_outlier_treatment": {
        "keep": PandasTrainTest.filled,
        "zscore": lambda dataset: dataset.filled().within_three_deviations(),
    },
    "choose_scaling": {
        "minmax": lambda dataset: dataset.filled().minmax(),
        "standard": lambda dataset: dataset.filled().standardised(),
    },
    "choose_feature_filter": {
        "variance": lambda dataset: dataset.filled()
        .standardised()
        .keep(dataset.train.columns[dataset.train.nunique() > 1]),
        "redundancy": lambda dataset: drop_correlated_features(
            dataset.filled().standardised()
        ),
    },
}


@parametrize_job_runs(*APPROACHES, cramped=["choose_missing_treatment"])
def test_chosen_approach_matches_brute_force(run):
    expected = []
    for approach, preprocess in APPROACHES[run.name].items():
        dataset = preprocess(PandasTrainTest.of(run.input("crash_features")))
        sizes = {"n_train": len(dataset.train), "n_test": len(dataset.test)}
        if run.name == "choose_feature_filter":
            sizes["n_features"] = dataset.train.shape[1]
        expected += [
            {"approach": approach, "probe": name, **sizes, **metrics}
            for name, metrics in probe(dataset).items()
        ]
    eligible_rows = [
        row
        for row in expected
        if row["probe"] == "knn" or run.name == "choose_outlier_treatment"
    ]
    chosen = max(eligible_rows, key=lambda row: row["accuracy"])["approach"]
    assert_same_rows(
        run.rows, [row | {"chosen": row["approach"] == chosen} for row in expected]
    )


@parametrize_job_runs(*APPROACHES, "choose_balancing")
def test_saved_splits_reproduce_chosen_approach_scores(run):
    metrics_by_probe = probe(PandasTrainTest.stored(run))
    confusion = run.output("confusion")
    for row in run.frame.query("chosen").to_dict("records"):
        assert {name: row[name] for name in metrics_by_probe["nb"]} == pytest.approx(
            metrics_by_probe[row["probe"]]
        )
        correct = confusion[
            (confusion.probe == row["probe"])
            & (confusion.actual == confusion.predicted)
        ]
        assert correct.n.sum() == round(row["accuracy"] * row["n_test"])


@parametrize_job_runs("choose_balancing")
def test_class_balancing_resamples_only_train_split(run):
    dataset = PandasTrainTest.of(run.input("crash_features"))
    results = run.frame
    class_counts = dataset.labels[dataset.train.index].value_counts()
    assert dict(zip(results.approach, results.n_train)) == {
        "undersample": 2 * class_counts.min(),
        "smote": 2 * class_counts.max(),
    }
    assert set(results.n_test) == {len(dataset.test)} and (results.auc > 0.58).all()
    knn_results = results[results.probe == "knn"]
    assert knn_results[knn_results.chosen].accuracy.item() == knn_results.accuracy.max()


@parametrize_job_runs("choose_feature_ranking")
def test_ranking_scores_match_selected_features(run):
    dataset = PandasTrainTest.of(run.input("crash_features")).filled().standardised()
    results = run.frame.set_index("approach")
    label_corr = (
        dataset.train.loc[:, dataset.train.nunique() > 1].corrwith(dataset.labels).abs()
    )
    assert list(results.features["anova"]) == [
        name for name in dataset.train if name in label_corr.nlargest(10)
    ]
    for row in results.itertuples():
        assert row.n_features == len(row.features) == 10
        assert (row.nb_f1, row.knn_f1) == pytest.approx(
            compute_fixed_model_f1(dataset.keep(row.features))
        )
    assert list(results.index[results.chosen]) == [
        (results.nb_f1 + results.knn_f1).idxmax()
    ]


@parametrize_job_runs("variance_threshold_study", "redundancy_threshold_study")
def test_threshold_study_matches_brute_force(run):
    if run.name == "variance_threshold_study":
        dataset = PandasTrainTest.of(
            run.input("crash_features").drop(columns="crash_date")
        ).filled()
        selected_features = {
            percent: tuple(dataset.train.columns[dataset.train.var() >= percent / 100])
            for percent in range(5, 101, 5)
        }
    else:
        dataset, selected_features = (
            PandasTrainTest.of(run.input("flight_features")),
            {},
        )
        for percent in (90, 95, 100):
            is_correlated = dataset.train.corr().abs().round(9) >= percent / 100
            correlated_groups = [
                set(is_correlated.index[is_correlated[name]]) - {name}
                for name in is_correlated
            ]
            selected_features[percent] = tuple(
                name
                for name in is_correlated
                if not any(
                    name in group and len(group) > 1 for group in correlated_groups
                )
            )
    metrics_by_features = {
        features: probe(dataset.keep(features))
        for features in set(selected_features.values())
    }
    expected = [
        {"threshold_pct": percent, "n_features": len(features)}
        | {
            f"{name}_accuracy": metrics["accuracy"]
            for name, metrics in metrics_by_features[features].items()
        }
        for percent, features in selected_features.items()
    ]
    assert_same_rows(run.rows, expected)
