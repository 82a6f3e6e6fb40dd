"""Feature selection by variance, correlation, ANOVA F-score or tree importance. Only the training split is used."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gristwork.operators.datasets import TRAIN, TrainTestSplit
from gristwork.operators.models.class_moments import ClassMoments
from gristwork.operators.models.mllib import build_training_set, slice_features
from gristwork.operators.models.trees import fit_tree
from gristwork.operators.pairs import correlations
from gristwork.operators.statistics import Moments

# Correlations are rounded to this precision for comparison, so that duplicate features reach a threshold of 1.
CORRELATION_DECIMALS = 9
ELIMINATION_DEPTH = 10
# Each elimination step removes this fraction of the initial features, and at least one.
ELIMINATION_STEP = 0.1


def rank_features(
    scores: Mapping[str, float | None], descending: bool = True
) -> list[str]:
    """Sort the features by score. Undefined scores rank lowest and ties keep their input order."""
    return sorted(
        scores,
        key=lambda name: -math.inf if scores[name] is None else scores[name],
        reverse=descending,
    )


def rank_by_variance(moments: Mapping[str, Moments]) -> list[dict]:
    """Return one row per feature with its sample and population variance, ranked from 1 in ascending order."""
    ranked_features = rank_features(
        {name: stats.sample_variance for name, stats in moments.items()},
        descending=False,
    )
    return [
        {"feature": name, "variance_rank": rank, "n": moments[name].n}
        | {
            "sample_variance": moments[name].sample_variance,
            "population_variance": moments[name].variance,
        }
        for rank, name in enumerate(ranked_features, 1)
    ]


def select_by_sample_variance(
    moments: Mapping[str, Moments], min_variance: float
) -> list[str]:
    """Return the features whose sample variance is at least ``min_variance``."""
    return [
        name
        for name, stats in moments.items()
        if stats.n > 1 and stats.sample_variance >= min_variance
    ]


def select_by_population_variance(
    moments: Mapping[str, Moments], threshold: float
) -> list[str]:
    """Return the features whose population variance is above ``threshold``."""
    return [
        name
        for name, stats in moments.items()
        if stats.n and stats.variance > threshold
    ]


@dataclass(frozen=True)
class FeatureCorrelations:
    """Pairwise absolute correlations between features. Pairs with an undefined correlation are omitted."""

    strengths: Mapping[str, Mapping[str, float]]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> FeatureCorrelations:
        """Compute the correlations once so that they can be reused across thresholds."""
        abs_corrs: dict[str, dict[str, float]] = {name: {} for name in features}
        if len(features) > 1:
            for pair in correlations(df, features).dropna().collect():
                abs_corrs[pair.column_a][pair.column_b] = abs_corrs[pair.column_b][
                    pair.column_a
                ] = pair.abs_corr
        return cls(abs_corrs)

    def partners(self, feature: str, threshold: float) -> list[str]:
        """Return the features whose absolute correlation with ``feature`` is at least ``threshold``."""
        return [
            name
            for name, corr in self.strengths[feature].items()
            if round(corr, CORRELATION_DECIMALS) >= threshold
        ]

    def strongest_earlier(self, feature: str) -> float | None:
        """Return the maximum absolute correlation between ``feature`` and any preceding feature."""
        features = list(self.strengths)
        preceding = features[: features.index(feature)]
        return max(
            (
                corr
                for name, corr in self.strengths[feature].items()
                if name in preceding
            ),
            default=None,
        )

    def kept_by_partners(self, threshold: float) -> list[str]:
        """Return the features that remain after dropping correlated groups.

        If a feature is correlated with two or more others, all of those others are dropped. An isolated pair is kept.
        """
        correlated_groups = (self.partners(name, threshold) for name in self.strengths)
        dropped = {
            name for group in correlated_groups if len(group) > 1 for name in group
        }
        return [name for name in self.strengths if name not in dropped]

    def kept_by_order(self, threshold: float) -> list[str]:
        """Return the features not correlated above ``threshold`` with any preceding feature, kept or dropped."""
        return [
            name
            for name in self.strengths
            if (self.strongest_earlier(name) or 0.0) <= threshold
        ]


def compute_anova_scores(data: TrainTestSplit) -> dict[str, float | None]:
    """Compute each feature's one-way ANOVA F-statistic against the class label, or None where it is undefined."""
    class_moments = ClassMoments.of(data.points(TRAIN))
    n_classes = len(class_moments.labels)
    n_rows = class_moments.sizes.sum()
    if not 1 < n_classes < n_rows:
        return dict.fromkeys(data.features)
    return {
        name: (
            float(ss_between / (n_classes - 1) / (ss_within / (n_rows - n_classes)))
            if ss_within
            else None
        )
        for name, ss_between, ss_within in zip(
            data.features,
            class_moments.between_squares,
            class_moments.squares.sum(axis=0),
        )
    }


def eliminate_features_recursively(
    data: TrainTestSplit, n_features: int
) -> Iterator[tuple[dict[str, float], list[str]]]:
    """Refit a Gini decision tree and drop its least important features until ``n_features`` remain.

    On ties, the later feature is dropped. Yields each step's feature importances and the features remaining after it.
    """
    remaining, step = data.features, max(1, int(ELIMINATION_STEP * len(data.features)))
    training_set = build_training_set(data.points(TRAIN))
    while len(remaining) > n_features:
        model = fit_tree(
            slice_features(training_set, [*map(data.features.index, remaining)]),
            "gini",
            ELIMINATION_DEPTH,
        )
        importances = dict(zip(remaining, model.featureImportances.toArray().tolist()))
        top_features = rank_features(importances)[
            : max(n_features, len(remaining) - step)
        ]
        remaining = [name for name in remaining if name in top_features]
        yield importances, remaining
