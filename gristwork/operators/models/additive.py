"""Additive classifiers, whose per-class log score is a sum of per-feature terms, evaluated as Spark expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from gristwork.functions.sql import literal
from gristwork.operators.arrays import from_matrix, make_broadcast_udf
from gristwork.operators.metrics import POSITIVE_LABEL
from gristwork.operators.statistics import MAX_CLASSES
from gristwork.runtime import collect_bounded, create_local_table

# SQL templates for the contribution of a feature value x to a class score, given that class's feature parameters.
TERM_TEMPLATES = {
    "linear": "{weight} * {x}",
    "indicator": "IF({x} > 0, {weight}, 0D)",
    "quadratic": "{weight} * pow({x} - {centre}, 2)",
}
MISSING_FEATURES_ERROR = "Features have missing values: fill or drop them first"
_TABLE_SCHEMA = "term string, label bigint, bias double, weights array<double>, centres array<double>"


@dataclass(frozen=True)
class AdditiveClassifier:
    """A classifier with a bias per class, and a weight and centre per class and feature.

    Its SQL expressions read features from the ``vector`` column.
    """

    term: str
    labels: list[int]
    biases: np.ndarray
    weights: np.ndarray
    centres: np.ndarray

    @classmethod
    def from_table(cls, model_df: DataFrame) -> AdditiveClassifier:
        """Deserialize a model from the output of ``to_table``."""
        terms, labels, *parameters = zip(
            *sorted(collect_bounded(model_df, MAX_CLASSES, "classes"))
        )
        return cls(terms[0], list(labels), *map(np.array, parameters))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with one row per class."""
        rows = [
            {
                "term": self.term,
                "label": label,
                "bias": bias,
                "weights": weights,
                "centres": centres,
            }
            for label, bias, weights, centres in zip(
                self.labels, self.biases, self.weights, self.centres
            )
        ]
        return create_local_table(spark, rows, _TABLE_SCHEMA)

    def prediction(self) -> Column:
        """Return the highest-scoring class (the smallest label on a tie), or null if the model has no classes."""
        if not self.labels:
            return lit(None).cast("long")
        cost_structs = (
            f"struct(-{self._score(label)} AS cost, {literal(label)} AS label)"
            for label in self.labels
        )
        return require_complete_vector(
            f"array_min(array({', '.join(cost_structs)})).label"
        )

    def probability(self, label: int) -> Column:
        """Return the posterior probability of class ``label``."""
        if label not in self.labels:
            return lit(0.0)
        odds = (
            f"exp({self._log_odds(other, label)})"
            for other in self.labels
            if other != label
        )
        return require_complete_vector(f"1 / ({' + '.join(['1D', *odds])})")

    def sparse_probabilities(self, spark: SparkSession) -> Column:
        """Return the posterior of each class in ``labels`` for sparse vectors stored as ``indices`` and ``values``."""
        zero_vector_scores = self.biases + (self.weights * self.centres**2).sum(axis=1)

        def compute_posteriors(
            broadcast_value: tuple[AdditiveClassifier, np.ndarray],
            indices: pa.Array,
            values: pa.Array,
        ) -> pa.Array:
            scores = (
                broadcast_value[0]._sparse_gains(indices, values) + broadcast_value[1]
            )
            exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
            return from_matrix(exp_scores / exp_scores.sum(axis=1, keepdims=True))

        return make_broadcast_udf(
            spark, (self, zero_vector_scores), compute_posteriors, "array<double>"
        )("indices", "values")

    def _sparse_gains(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        """Compute the score of each row and class relative to the score of an all-zero vector."""
        feature_indices = indices.flatten().to_numpy()
        x = values.flatten().to_numpy(zero_copy_only=False)
        if np.isnan(x).any():
            raise ValueError(MISSING_FEATURES_ERROR)
        deltas = {
            "linear": x,
            "indicator": x > 0,
            "quadratic": x * (x - 2 * self.centres[:, feature_indices]),
        }[self.term]
        row_indices = np.repeat(
            np.arange(len(indices)), indices.value_lengths().to_numpy()
        )
        return np.column_stack(
            [
                np.bincount(row_indices, terms, len(indices))
                for terms in self.weights[:, feature_indices] * deltas
            ]
        )

    def _score(self, label: int) -> str:
        return _balanced_sum(self._terms(label))

    def _log_odds(self, label: int, reference_label: int) -> str:
        """Build SQL for the log odds, subtracting term by term to avoid precision loss from a large shared term."""
        return _balanced_sum(
            [
                f"({term} - {reference_term})"
                for term, reference_term in zip(
                    self._terms(label), self._terms(reference_label)
                )
            ]
        )

    def _terms(self, label: int) -> list[str]:
        class_index = self.labels.index(label)
        terms = [
            TERM_TEMPLATES[self.term].format(
                x=f"vector[{i}]", weight=literal(weight), centre=literal(centre)
            )
            for i, (weight, centre) in enumerate(
                zip(self.weights[class_index], self.centres[class_index])
            )
        ]
        return [literal(self.biases[class_index]), *terms]


def predict_additive_probability(
    points_df: DataFrame, model_df: DataFrame, **_: object
) -> DataFrame:
    """Add the ``probability`` of class 1, using a model serialized by ``to_table``."""
    return points_df.withColumn(
        "probability",
        AdditiveClassifier.from_table(model_df).probability(POSITIVE_LABEL),
    )


def require_complete_vector(result_sql: str) -> Column:
    """Evaluate ``result_sql``, raising an error if ``vector`` has missing values.

    Without this check, a null or NaN feature would silently yield the first class.
    """
    is_complete = "array_contains(vector, double('NaN')) <=> FALSE"
    return expr(
        f"IF({is_complete}, {result_sql}, raise_error({literal(MISSING_FEATURES_ERROR)}))"
    )


def _balanced_sum(terms: list[str]) -> str:
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )
