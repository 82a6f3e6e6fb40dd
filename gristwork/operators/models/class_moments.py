"""Per-class sufficient statistics, used to derive naive Bayes models and ANOVA scores without another scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gristwork.operators.arrays import MAX_MODEL_BYTES
from gristwork.operators.models.additive import MISSING_FEATURES_ERROR
from gristwork.operators.statistics import count_rows_per_class
from gristwork.runtime import collect_bounded

MAX_STATISTICS = 1_000_000


@dataclass(frozen=True)
class ClassMoments:
    """The mean, sum of squared deviations and count of positive values for each class and feature."""

    labels: list[int]
    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    positives: np.ndarray
    has_negatives: bool

    @classmethod
    def of(cls, points_df: DataFrame) -> ClassMoments:
        """Compute the moments from a DataFrame with ``label`` and ``vector`` columns."""
        return cls.merged(
            list(cls.per_part(points_df.withColumn("part", lit(0)), "part").values())
        )

    @classmethod
    def of_sparse(cls, points_df: DataFrame, num_features: int) -> ClassMoments:
        """Compute the moments from ``label``, ``indices`` and ``values``, including implicit zeros without densifying."""
        class_counts = count_rows_per_class(points_df, "label")
        if len(class_counts) * num_features * 16 > MAX_MODEL_BYTES:
            raise ValueError(
                f"{len(class_counts)} classes of {num_features} features are too many for one model"
            )
        exploded_df = points_df.dropna(subset="label").selectExpr(
            "label", "inline(arrays_zip(indices, values)) AS (place, x)"
        )
        agg_exprs = (
            "count(*)",
            "avg(x)",
            "var_pop(x)",
            "count_if(x > 0)",
            "min(x)",
            "count(x)",
        )
        summary_table = (
            exploded_df.groupBy("label", "place").agg(*map(expr, agg_exprs)).toArrow()
        )
        labels, feature_indices, *stat_columns = (
            column.to_numpy() for column in summary_table.columns
        )
        stats = np.zeros((len(agg_exprs), len(class_counts), num_features))
        stats[:, np.searchsorted(list(class_counts), labels), feature_indices] = (
            stat_columns
        )
        n, means, variances, positives, minima, non_null_counts = stats
        if (non_null_counts < n).any():
            raise ValueError(MISSING_FEATURES_ERROR)
        sizes = np.array(list(class_counts.values()), float)
        density = n / sizes[:, None]
        sum_squares = n * (variances + means**2 * (1 - density))
        return cls(
            list(class_counts),
            sizes,
            means * density,
            sum_squares,
            positives,
            bool((minima < 0).any()),
        )

    @classmethod
    def per_part(cls, points_df: DataFrame, group_col: str) -> dict[int, ClassMoments]:
        """Compute the moments for each value of ``group_col``, such as a cross-validation fold, in a single scan."""
        exploded_df = points_df.selectExpr(
            group_col, "label", "posexplode_outer(vector) AS (position, value)"
        )
        agg_exprs = (
            "count(*)",
            "avg(value)",
            "var_pop(value)",
            "count_if(value > 0)",
            "min(value)",
            "count(value)",
        )
        summary_df = exploded_df.groupBy(group_col, "label", "position").agg(
            *map(expr, agg_exprs)
        )
        rows = collect_bounded(
            summary_df, MAX_STATISTICS, "combinations of class and feature"
        )
        if any(row.label is None for row in rows):
            raise ValueError("Some rows have no class: drop them first")
        moments_by_group = {}
        for group in {row[0] for row in rows}:
            group_rows = sorted(row for row in rows if row[0] == group)
            labels = sorted({row.label for row in group_rows})
            stats = np.array([row[3:] for row in group_rows], float).T.reshape(
                len(agg_exprs), len(labels), -1
            )
            n, means, variances, positives, minima, non_null_counts = stats
            if (non_null_counts < n).any():
                raise ValueError(MISSING_FEATURES_ERROR)
            means = np.where(variances > 0, means, minima)
            moments_by_group[group] = cls(
                labels, n[:, 0], means, variances * n, positives, bool(minima.min() < 0)
            )
        return dict(sorted(moments_by_group.items()))

    @classmethod
    def merged(cls, parts: Sequence[ClassMoments]) -> ClassMoments:
        """Merge the moments of disjoint subsets of the data."""
        labels = sorted({label for part in parts for label in part.labels})
        sizes = np.zeros(len(labels))
        means, sum_squares, positives = np.zeros(
            (3, len(labels), parts[0].means.shape[1] if parts else 0)
        )
        for part in parts:
            class_indices = [labels.index(label) for label in part.labels]
            delta = part.means - means[class_indices]
            weight = (part.sizes / (sizes[class_indices] + part.sizes))[:, None]
            sum_squares[class_indices] += (
                part.squares + delta**2 * weight * sizes[class_indices, None]
            )
            means[class_indices] += delta * weight
            positives[class_indices] += part.positives
            sizes[class_indices] += part.sizes
        return cls(
            labels,
            sizes,
            means,
            sum_squares,
            positives,
            any(part.has_negatives for part in parts),
        )

    @property
    def between_squares(self) -> np.ndarray:
        """The between-class sum of squares of each feature."""
        offsets = self.means - self.means[0]
        return self.sizes @ np.square(offsets - self.sizes @ offsets / self.sizes.sum())

    @property
    def overall_variances(self) -> np.ndarray:
        """The population variance of each feature across all classes."""
        return (self.squares.sum(axis=0) + self.between_squares) / self.sizes.sum()
