"""Positive-unlabelled (PU) learning of a linear classifier.

The unlabelled rows are a mixture of both classes. The class prior, their fraction of positives, is estimated from the
highest-scoring rows (Garg et al. 2021). Given the prior, the negative risk can be expressed in terms of the positive
and unlabelled sets. Training minimises the total risk with that estimate clamped at 0 (Kiryo et al. 2017). Each
iteration is one Spark pass over all rows that sums losses, gradients and curvature; there is no sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gristwork.operators.sums import sum_batch_summaries

# Candidate density ratio thresholds for prior estimation: linearly spaced up to 2, then geometrically spaced.
RATIO_BIN_EDGES = np.concatenate(
    [np.linspace(0, 2, 100, endpoint=False), np.geomspace(2, 1000, 100)]
)
# Failure probability of the confidence bound used to select the threshold.
BOUND_FAILURE_PROBABILITY = 0.1
# Training stops when a step changes the objective by less than this.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class TrainingExamples:
    """A materialised training ``table`` and the function that extracts ``features`` from a batch of it.

    The table has ``is_positive`` and a fold id ``half`` (0 or 1). The last of the ``width`` features must be 1 (bias).
    """

    table: DataFrame
    features: Callable[[pa.RecordBatch], np.ndarray]
    width: int
    positives: int
    unlabelled: int

    def total(
        self, summarise: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum ``summarise(features, is_positive, half)`` over all batches of the table."""
        extract_features = self.features

        def summarise_batch(batch: pa.RecordBatch) -> np.ndarray:
            is_positive, folds = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("is_positive", "half")
            )
            return summarise(extract_features(batch), is_positive, folds)

        return sum_batch_summaries(self.table, summarise_batch)

    def ridge(self, strength: float) -> np.ndarray:
        """Return the L2 penalty's Hessian, divided by the number of positives. The bias is barely penalised."""
        return np.diag([*[1.0] * (self.width - 1), 1e-3]) * strength / self.positives


class Risk(NamedTuple):
    """The sigmoid-loss risk on ``positives``, the estimated risk on ``negatives``, and their gradients."""

    positives: float
    negatives: float
    positives_slope: np.ndarray
    negatives_slope: np.ndarray
    curvature: np.ndarray

    @classmethod
    def at(cls, weights: np.ndarray, examples: TrainingExamples, prior: float) -> Risk:
        """Evaluate the risk over all examples."""

        def summarise(
            features: np.ndarray, is_positive: np.ndarray, _: np.ndarray
        ) -> np.ndarray:
            probabilities = sigmoid(features @ weights)
            row_gradients = features * (probabilities * (1 - probabilities))[:, None]
            label_masks = np.stack([is_positive, ~is_positive]).astype(float)
            curvature = row_gradients[~is_positive].T @ features[~is_positive]
            return np.concatenate(
                [
                    label_masks @ probabilities,
                    (label_masks @ row_gradients).ravel(),
                    curvature.ravel(),
                ]
            )

        sums = examples.total(summarise)
        num_features = examples.width
        class_weights = np.array([prior / examples.positives, 1 / examples.unlabelled])
        positive_rates = class_weights * sums[:2]
        gradients = class_weights[:, None] * sums[2 : 2 + 2 * num_features].reshape(
            2, num_features
        )
        curvature = class_weights[1] * sums[2 + 2 * num_features :].reshape(
            num_features, num_features
        )
        return cls(
            prior - positive_rates[0],
            positive_rates[1] - positive_rates[0],
            -gradients[0],
            gradients[1] - gradients[0],
            curvature,
        )

    @property
    def non_negative(self) -> float:
        """The total risk, with the negative risk clamped at 0 because a lower estimate indicates overfitting."""
        return self.positives + max(self.negatives, 0.0)

    def step(self, weights: np.ndarray, ridge: np.ndarray) -> np.ndarray:
        """Return the Gauss-Newton step. The negative-risk gradient applies only as far as that risk stays >= 0."""
        gradients = np.column_stack(
            [self.positives_slope + ridge @ weights, self.negatives_slope]
        )
        positive_step, negative_step = np.linalg.solve(
            self.curvature + ridge, gradients
        ).T
        slack = self.negatives - self.negatives_slope @ positive_step
        max_decrease = self.negatives_slope @ negative_step
        return (
            -positive_step
            - (np.clip(slack / max_decrease, 0, 1) if max_decrease > 0 else 0)
            * negative_step
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_density_ratios(examples: TrainingExamples, l2_penalty: float) -> np.ndarray:
    """Fit least-squares weights for the positive-to-unlabelled density ratio, separately for each fold."""

    def summarise(
        features: np.ndarray, is_positive: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        splits = (
            (
                features[~is_positive & (folds == fold)],
                features[is_positive & (folds == fold)],
            )
            for fold in (0, 1)
        )
        return np.stack(
            [
                np.vstack([unlabelled.T @ unlabelled, positives.sum(axis=0)])
                for unlabelled, positives in splits
            ]
        )

    fold_sums = examples.total(summarise).reshape(2, -1, examples.width)
    moments = (
        (sums[:-1] / max(sums[-2, -1], 1), sums[-1] / max(sums[-1, -1], 1))
        for sums in fold_sums
    )
    return np.stack(
        [
            np.linalg.solve(gram + examples.ridge(l2_penalty), mean)
            for gram, mean in moments
        ]
    )


def estimate_prior(examples: TrainingExamples, ratio_weights: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows.

    Above a threshold that no negative reaches, the ratio of the unlabelled and positive tail fractions equals the
    prior. The threshold with the lowest upper confidence bound is used. Rows are scored with the other fold's weights.
    """

    def summarise(
        features: np.ndarray, is_positive: np.ndarray, folds: np.ndarray
    ) -> np.ndarray:
        bins = np.searchsorted(
            RATIO_BIN_EDGES, np.einsum("rf,rf->r", features, ratio_weights[1 - folds])
        )
        return np.bincount(
            2 * bins + is_positive, minlength=2 * len(RATIO_BIN_EDGES) + 2
        )

    sizes = examples.unlabelled, examples.positives
    tail_fractions = (
        examples.total(summarise).reshape(-1, 2)[::-1].cumsum(axis=0) / sizes
    )
    unlabelled_tail, positive_tail = tail_fractions[tail_fractions[:, 1] > 0].T
    error_margin = sum(
        math.sqrt(math.log(4 / BOUND_FAILURE_PROBABILITY) / (2 * size))
        for size in sizes
    )
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return float(
        np.clip(
            unlabelled_tail[best_bin] / positive_tail[best_bin],
            1 / (examples.unlabelled + 1),
            1,
        )
    )


def minimise_risk(
    examples: TrainingExamples,
    prior: float,
    weights: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> np.ndarray:
    """Minimise the regularised non-negative risk from ``weights``. A step that increases it is halved and retried."""
    ridge = examples.ridge(l2_penalty)
    best_objective = math.inf
    step = np.zeros_like(weights)
    for _ in range(max_iter):
        trial_weights = weights + step
        risk = Risk.at(trial_weights, examples, prior)
        objective = risk.non_negative + trial_weights @ ridge @ trial_weights / 2
        improvement = best_objective - objective
        if improvement > 0:
            weights = trial_weights
            best_objective = objective
            step = risk.step(trial_weights, ridge)
        else:
            step /= 2
        if abs(improvement) < TOLERANCE:
            break
    return weights
