"""Gaussian, multinomial and Bernoulli naive Bayes. One aggregation fits all three, and one pass scores them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when

from gristwork.functions.sql import literal
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN, TrainTestSplit
from gristwork.operators.models.additive import AdditiveClassifier
from gristwork.operators.models.class_moments import ClassMoments
from gristwork.operators.models.trials import (
    Trial,
    evaluate_predictions,
    build_param_grid,
    attach_parameters,
)
from gristwork.operators.models.validation import Folds

VARIANTS = ("gaussian", "multinomial", "bernoulli")
# Variants that support negative feature values, such as standardised features.
SIGNED_VARIANTS = ("gaussian", "bernoulli")
# Fraction of the largest feature variance that is added to every Gaussian variance to keep it non-zero.
VARIANCE_SMOOTHING = 1e-9


def fit_naive_bayes(moments: ClassMoments, variant: str) -> AdditiveClassifier:
    """Fit a model with class frequencies as priors. The multinomial and Bernoulli variants use Laplace smoothing."""
    class_sizes = moments.sizes[:, None]
    zeros = np.zeros_like(moments.means)
    log_priors = np.log(moments.sizes / moments.sizes.sum())
    if variant == "multinomial":
        smoothed_counts = moments.means * class_sizes + 1
        weights = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
        return AdditiveClassifier("linear", moments.labels, log_priors, weights, zeros)
    if variant == "bernoulli":
        feature_probs = (moments.positives + 1) / (class_sizes + 2)
        biases = log_priors + np.log1p(-feature_probs).sum(axis=1)
        return AdditiveClassifier(
            "indicator",
            moments.labels,
            biases,
            np.log(feature_probs) - np.log1p(-feature_probs),
            zeros,
        )
    if variant != "gaussian":
        raise ValueError(f"Unknown naive Bayes variant: {variant}")
    if not moments.labels or not moments.overall_variances.any():
        return AdditiveClassifier("quadratic", moments.labels, log_priors, zeros, zeros)
    variances = (
        moments.squares / class_sizes
        + VARIANCE_SMOOTHING * moments.overall_variances.max()
    )
    biases = log_priors - np.log(2 * np.pi * variances).sum(axis=1) / 2
    return AdditiveClassifier(
        "quadratic", moments.labels, biases, -0.5 / variances, moments.means
    )


def run_naive_bayes_trials(
    data: TrainTestSplit,
    variants: Sequence[str] = VARIANTS,
    splits: Sequence[str] = (TRAIN, TEST),
) -> list[Trial]:
    """Run one trial per ``variant``, skipping multinomial if the training set has negative feature values."""
    moments = ClassMoments.of(data.points(TRAIN))
    variants = _get_applicable_variants(variants, moments)
    predictions = array(
        *(fit_naive_bayes(moments, variant).prediction() for variant in variants)
    )
    trials = evaluate_predictions(
        data.points(*splits).withColumn("predictions", predictions),
        build_param_grid(variant=variants),
    )
    return attach_parameters(
        trials, lambda variant: fit_naive_bayes(moments, variant).to_table(data.spark)
    )


def run_sparse_naive_bayes_trials(
    points_df: DataFrame, num_features: int, variants: Sequence[str] = VARIANTS
) -> list[Trial]:
    """Run one trial per ``variant`` on sparse vectors, fitting on the training split and evaluating on both splits."""
    moments = ClassMoments.of_sparse(
        points_df.where(col(SPLIT_COLUMN) == TRAIN), num_features
    )
    if not moments.labels:
        raise ValueError("There are no train rows to fit on")
    variants = _get_applicable_variants(variants, moments)
    posteriors = array(
        *(
            fit_naive_bayes(moments, variant).sparse_probabilities(
                points_df.sparkSession
            )
            for variant in variants
        )
    )
    argmax_label_sql = f"{literal(moments.labels)}[int(array_position(posterior, array_max(posterior))) - 1]"
    scored_df = points_df.withColumn("posteriors", posteriors)
    predictions_df = scored_df.withColumn(
        "predictions", expr(f"transform(posteriors, posterior -> {argmax_label_sql})")
    )
    return evaluate_predictions(predictions_df, build_param_grid(variant=variants))


def cross_validate_naive_bayes(
    folds: Folds, variants: Sequence[str] = VARIANTS
) -> list[Trial]:
    """Cross-validate on the training set, with one trial per held-out ``fold`` and ``variant``.

    Per-fold statistics can be merged, so this takes two passes regardless of the number of folds.
    """
    points_df = folds.points
    moments_by_fold = ClassMoments.per_part(points_df, "fold")
    variants = _get_applicable_variants(
        variants, ClassMoments.merged(list(moments_by_fold.values()))
    )
    predictions = array().cast("array<bigint>")
    for fold in moments_by_fold:
        train_moments = ClassMoments.merged(
            [
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ]
        )
        fold_predictions = (
            fit_naive_bayes(train_moments, variant).prediction() for variant in variants
        )
        predictions = when(col("fold") == fold, array(*fold_predictions)).otherwise(
            predictions
        )
    trial_offset_sql = f"fold * {literal(len(variants))}"
    return evaluate_predictions(
        points_df.withColumn("predictions", predictions),
        build_param_grid(fold=moments_by_fold, variant=variants),
        trial_offset_sql,
    )


def _get_applicable_variants(
    variants: Sequence[str], moments: ClassMoments
) -> list[str]:
    return [
        variant
        for variant in variants
        if variant != "multinomial" or not moments.has_negatives
    ]
