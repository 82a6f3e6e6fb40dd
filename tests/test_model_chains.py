"""Tests for the end-to-end modelling pipelines, from CSV ingestion through every classifier family."""

import csv
import io

import numpy as np
import pandas as pd
import pytest

from gristwork.operators.models.additive import AdditiveClassifier
from gristwork.plans.encoding.accidents import accident_split_encode
from gristwork.plans.ingest.accidents import VARIABLE_TYPES, accident_csv_ingest
from gristwork.sources.dialect import Dialect
from tests.brute_force import (
    PandasTrainTest,
    confusion_counts,
    select_best_index,
    naive_bayes_log_scores,
    naive_bayes,
    nearest,
    scores,
)
from tests.jobs import parametrize_job_runs

METRICS = ["accuracy", "recall", "precision", "auc", "f1"]
CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
# For each model family, in order: the number of candidates and the hyperparameters of the first two.
MODEL_FAMILIES = {
    "naive_bayes": (2, "gaussian", "bernoulli"),
    "knn": (39, "manhattan,1", "manhattan,3"),
    "logistic_regression": (20, "l1,500", "l1,1000"),
    "decision_tree": (20, "entropy,2", "entropy,4"),
    "random_forest": (8, "5,50,500", "5,50,750"),
    "gradient_boosting": (4, "3,50", "3,100"),
    "mlp": (120, "constant,0.5,500", "constant,0.5,1000"),
}


@parametrize_job_runs("accident_csv_to_model")
def test_each_line_is_routed_to_exactly_one_destination(run, spark):
    parsed = (
        accident_csv_ingest(spark, run.data_dir).select("line_id", "status").toPandas()
    )
    encoded = (
        accident_split_encode(spark, f"{run.out_dir},{run.data_dir}")
        .toPandas()
        .set_index("crash_id")
    )
    expected = dict.fromkeys(parsed.line_id[parsed.status != "ok"], "quarantine")
    expected |= encoded.split_name.where(
        encoded.crash_type.notna(), "unlabelled"
    ).to_dict()
    lines = run.frame.set_index("line_id")
    assert len(lines) == len(parsed) and lines.destination.to_dict() == expected

    is_excluded = lines.destination.isin(["quarantine", "unlabelled"])
    assert lines[is_excluded].drop(columns="destination").isna().all(
        axis=None
    ) and lines[~is_excluded].notna().all(axis=None)
    assert (
        dict(run.output("line_counts").values)
        == lines.destination.value_counts().to_dict()
    )


@parametrize_job_runs("accident_csv_to_model", cramped=True)
def test_posteriors_match_reference_model_trained_on_fitted_rows(run):
    lines = run.frame.dropna().set_index("line_id").rename_axis("crash_id").sort_index()
    full_dataset = (
        PandasTrainTest.of(run.output("encoded").dropna(subset="crash_type"))
        .filled()
        .standardised()
    )
    balanced = PandasTrainTest(
        full_dataset.train.loc[lines.index[lines.fitted.astype(bool)]],
        full_dataset.test,
        full_dataset.labels,
    )
    assert (
        list(np.bincount(balanced.train_labels))
        == [np.bincount(full_dataset.train_labels).min()] * 2
    )

    selected_features = balanced.train.columns[
        ~np.triu(balanced.train.corr().abs() > 0.75, 1).any(axis=0)
    ]
    dataset = balanced.keep(selected_features)
    stored = PandasTrainTest.stored(run)
    pd.testing.assert_frame_equal(
        pd.concat([stored.train, stored.test]), pd.concat([dataset.train, dataset.test])
    )

    confusion_by_variant = {
        variant: confusion_counts(
            dataset.test_labels,
            naive_bayes(dataset.train, dataset.train_labels, dataset.test, variant),
        )
        for variant in ("gaussian", "bernoulli")
    }
    variant = list(confusion_by_variant)[
        select_best_index(
            scores(**counts)["accuracy"] for counts in confusion_by_variant.values()
        )
    ]
    features = pd.concat([full_dataset.train, full_dataset.test]).sort_index()[
        selected_features
    ]
    log_negative, log_positive = naive_bayes_log_scores(
        dataset.train, dataset.train_labels, features, variant
    )
    assert set(lines.variant) == {variant} and list(lines.actual) == list(
        full_dataset.labels
    )
    assert np.allclose(
        lines.probability,
        np.exp(log_positive - np.logaddexp(log_negative, log_positive)),
        rtol=0,
        atol=1e-6,
    )
    assert (lines.predicted == (lines.probability > 0.5)).all()
    assert (
        run.output("metrics")
        .set_index("split_name")
        .loc["test", CONFUSION_COLUMNS]
        .to_dict()
        == confusion_by_variant[variant]
    )
    split_sizes = run.output("confusion").groupby("split_name").n.sum()
    assert split_sizes.to_dict() == {
        "train": len(dataset.train),
        "test": len(dataset.test),
    }


def test_posterior_is_numerically_stable_when_classes_share_a_large_term(spark):
    model = AdditiveClassifier(
        "quadratic", [0, 1], np.log([0.3, 0.7]), np.full((2, 1), -5e8), np.zeros((2, 1))
    )
    df = spark.createDataFrame([([1e4],)], "vector array<double>")
    assert df.select(model.probability(1)).first()[0] == pytest.approx(0.7)


@pytest.mark.parametrize("separator", [";", "|", "\t"])
def test_ingests_alternative_csv_dialects(spark, tmp_path, separator):
    def make_csv_line(**overrides) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=separator, lineterminator="").writerow(
            (dict.fromkeys(header, 1) | overrides).values()
        )
        return buffer.getvalue()

    # Synthetic records; the last two are intentionally malformed.
    header = list(VARIABLE_TYPES)
    special_chars_value = f'a{separator} "b", c.'
    records = [
        make_csv_line(injuries_total="2,5"),
        make_csv_line(damage=special_chars_value),
        make_csv_line(injuries_total="2.5"),
        "1,1",
    ]
    line_texts = [separator.join(header), *records]
    lines = pd.DataFrame(
        {
            "line_id": range(5),
            "file_name": "a.csv",
            "line_no": range(1, 6),
            "line_text": line_texts,
        }
    )
    lines.to_parquet(tmp_path / "accident_lines.parquet")
    parsed_df = accident_csv_ingest(
        spark, str(tmp_path), separator=separator, decimal_mark=","
    )
    assert parsed_df.orderBy("line_id").select(
        "status", "injuries_total", "damage"
    ).collect() == [
        ("ok", 2.5, "1"),
        ("ok", 1.0, special_chars_value),
        ("bad_number", None, None),
        ("bad_shape", None, None),
    ]


@pytest.mark.parametrize("separator", ["", ";;", '"'])
def test_dialect_rejects_invalid_separator(separator):
    with pytest.raises(ValueError, match="one character"):
        Dialect(separator)
