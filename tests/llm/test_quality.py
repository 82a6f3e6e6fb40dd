"""Test the quality classifier on held-out data and its positive-unlabelled (PU) risk against the formula."""

import shutil
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gristwork.llm.jobs import document_quality
from gristwork.llm.positive_unlabelled import (
    TrainingExamples,
    Risk,
    fit_density_ratios,
    estimate_prior,
    minimise_risk,
)
from gristwork.llm.quality import QualityClassifier, measured
from gristwork.llm.text_measures import NUM_STYLE_FEATURES, extract_text_features
from gristwork.operators.arrays import to_matrix
from gristwork.runtime import store
from tests.llm.corpus import documents, get_test_data_dir, generate_text, words

# Generators for different kinds of synthetic low-quality text.
LOW_QUALITY_GENERATORS = (
    lambda seed: generate_text(seed, 80).upper(),
    lambda seed: " ".join(f"{word}$$$" for word in words(seed, 80)),
    lambda seed: f"{generate_text(seed, 2)} " * 40,
    lambda seed: generate_text(seed, 80, ["zu", "qo", "we"]),
)


def generate_web_text(doc_id, bad_of_ten):
    return (
        LOW_QUALITY_GENERATORS[doc_id // 10 % 4](doc_id)
        if doc_id % 10 < bad_of_ten
        else generate_text(doc_id, 60 + doc_id % 50)
    )


def fitted(spark, bad_of_ten):
    trusted_df = documents(
        spark, [(i, generate_text(("trusted", i), 60 + i % 50)) for i in range(300)]
    )
    web_df = documents(
        spark, [(i, generate_web_text(i, bad_of_ten)) for i in range(800)]
    )
    return QualityClassifier.fit(measured(trusted_df), measured(web_df))


@pytest.fixture(scope="module")
def classifier(spark):
    return fitted(spark, 2)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Build two overlapping classes with many noise features, on which the unclamped risk would overfit."""
    rng = np.random.default_rng(3)
    labels = np.repeat([1, 1, -1], [80, 160, 240])
    features = np.column_stack(
        [2 * labels + rng.normal(size=480), rng.normal(size=(480, 40)), np.ones(480)]
    )
    rows = [(vector.tolist(), i < 80, i % 2) for i, vector in enumerate(features)]
    examples_df = store(
        spark.createDataFrame(
            rows, "vector array<double>, is_positive boolean, half long"
        ).coalesce(1)
    )
    return features, TrainingExamples(
        examples_df, lambda batch: to_matrix(batch["vector"]), 42, 80, 400
    )


@pytest.mark.parametrize("bad_of_ten", [2, 7])
def test_estimates_prior_and_classifies_unseen_texts(spark, classifier, bad_of_ten):
    model = classifier if bad_of_ten == 2 else fitted(spark, bad_of_ten)
    unseen_df = documents(
        spark, [(i, generate_web_text(i, 5)) for i in range(1000, 1400)]
    )
    scores = model.score(measured(unseen_df)).collect()
    assert model.prior == pytest.approx(1 - bad_of_ten / 10, abs=0.04)
    assert np.mean([row.predicted == (row.doc_id % 10 >= 5) for row in scores]) > 0.98


def test_risk_and_gradients_match_formula(overlapping):
    features, examples = overlapping

    def compute_risk_terms(weights):
        probs = 1 / (1 + np.exp(-features @ weights))
        return np.array(
            [0.4 * (1 - probs[:80]).mean(), probs[80:].mean() - 0.4 * probs[:80].mean()]
        )

    weights = np.random.default_rng(4).normal(size=42) / 5
    risk = Risk.at(weights, examples, 0.4)
    numerical_gradients = np.array(
        [
            (compute_risk_terms(weights + delta) - compute_risk_terms(weights - delta))
            / 2e-6
            for delta in 1e-6 * np.eye(42)
        ]
    )
    assert risk[:2] == pytest.approx(compute_risk_terms(weights))
    assert np.column_stack(risk[2:4]) == pytest.approx(numerical_gradients, abs=1e-7)


def test_training_keeps_negative_class_risk_non_negative(overlapping):
    _, examples = overlapping
    risk = Risk.at(minimise_risk(examples, 0.4, np.zeros(42), 0.01, 30), examples, 0.4)
    assert risk.non_negative < 0.03 and risk.negatives > -0.01


def test_estimates_prior_for_overlapping_classes(overlapping):
    _, examples = overlapping
    assert estimate_prior(
        examples, fit_density_ratios(examples, 200.0)
    ) == pytest.approx(0.4, abs=0.12)


def test_handles_edge_case_rows(spark, classifier):
    good_text = generate_text("good", 80)
    rows = [
        (1, None),
        (2, ""),
        (3, " ?! "),
        (4, good_text),
        (4, good_text),
        (None, good_text),
        (5, "é漢\0"),
    ]
    rows += [
        (6, generate_text("long", 100_000)),
        (7, f"{generate_text('long', 100_000)} {'BUY$$$ ' * 100_000}"),
    ]
    docs_df = documents(spark, rows)
    scored_rows = classifier.score(measured(docs_df)).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        scores[1] == scores[2] == scores[3] == 0
        and scores[4] == scores[None] > 0.5 > scores[7]
    )
    filtered_df = classifier.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_accepts_any_text_with_words_when_fit_without_positives(spark):
    empty_df = measured(documents(spark, []))
    features_df = measured(documents(spark, [(1, "a"), (2, None)]))
    for model in (
        QualityClassifier.fit(empty_df, features_df),
        QualityClassifier.fit(empty_df, empty_df),
    ):
        assert sorted(map(tuple, model.score(features_df).collect())) == [
            (1, 0.5, 1),
            (2, 0.0, 0),
        ]
        assert model.score(empty_df).isEmpty()


def test_text_features_are_independent_of_batching():
    texts = ["A b, a b a b", None, "b", "", generate_text(1, 50)]
    batch_features = extract_text_features(pa.array(texts), 8)
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_text_features(pa.array([text], pa.string()), 8) for text in texts]
        ),
    )
    assert batch_features[
        0, NUM_STYLE_FEATURES - 8 : NUM_STYLE_FEATURES - 2
    ] * 6 == pytest.approx([4, 2, 3, 2, 0, 0])


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    labels = pd.read_parquet(f"{get_test_data_dir('sf0.01')}/labels.parquet")
    labels["is_hidden"] = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id
    ]
    labels.assign(quality=(labels.quality + labels.is_hidden) % 2).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{get_test_data_dir('sf0.01')}/documents.parquet", tmp_path)
    result_df = document_quality(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    scores = result_df.toPandas()
    labelled_scores = scores.merge(labels)
    assert (
        len(scores) == 1000
        and (labelled_scores.held_out == labelled_scores.is_hidden).all()
    )
    assert (labelled_scores.predicted == labelled_scores.quality)[
        labelled_scores.held_out
    ].groupby(labelled_scores.quality).mean().min() > 0.95
