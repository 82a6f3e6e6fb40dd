"""Hyperparameter search for classifiers. Spark aggregates confusion matrices; metrics are derived on the driver."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode_outer

from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN
from gristwork.operators.metrics import POSITIVE_LABEL
from gristwork.runtime import collect_bounded

# A later configuration, which is usually more complex, must improve on the best score by more than this.
MIN_IMPROVEMENT = 0.001
# Score differences within this tolerance are treated as floating-point rounding error.
SCORE_TOLERANCE = 1e-12
MAX_OUTCOME_CELLS = 1_000_000
COUNT_COLUMNS = "tp bigint, fp bigint, fn bigint, tn bigint"
SCORE_COLUMNS = (
    "accuracy double, recall double, precision double, f1 double, auc double"
)


@dataclass(frozen=True)
class ConfusionMatrix:
    """Row counts by (actual, predicted) class. All metrics treat 0/0 as 0."""

    cells: Mapping[tuple[int, int | None], int]

    @classmethod
    def of_matrix(cls, rows: Iterable[Mapping[str, int]]) -> ConfusionMatrix:
        """Rebuild a confusion matrix from the output of ``matrix``."""
        return cls(
            {(row["actual"], row["predicted"]): row["n"] for row in rows if row["n"]}
        )

    @property
    def n(self) -> int:
        """The number of rows."""
        return sum(self.cells.values())

    @property
    def accuracy(self) -> float:
        """The fraction of correct predictions."""
        return _safe_divide(
            sum(
                n
                for (actual, predicted), n in self.cells.items()
                if actual == predicted
            ),
            self.n,
        )

    @property
    def classes(self) -> list[int]:
        """The sorted labels that occur as an actual or a predicted class."""
        return sorted(
            {label for pair in self.cells for label in pair if label is not None}
        )

    def binary(self, positive_label: int = POSITIVE_LABEL) -> dict[str, float]:
        """Return one-vs-rest counts and metrics for a class. ``auc`` is the mean of sensitivity and specificity."""
        tp = self.cells.get((positive_label, positive_label), 0)
        fn = (
            sum(n for (actual, _), n in self.cells.items() if actual == positive_label)
            - tp
        )
        fp = (
            sum(
                n
                for (_, predicted), n in self.cells.items()
                if predicted == positive_label
            )
            - tp
        )
        tn = self.n - tp - fp - fn
        return {
            **{"tp": tp, "fp": fp, "fn": fn, "tn": tn, "support": tp + fn},
            "accuracy": _safe_divide(tp + tn, self.n),
            "recall": _safe_divide(tp, tp + fn),
            "precision": _safe_divide(tp, tp + fp),
            "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
            "auc": (_safe_divide(tp, tp + fn) + _safe_divide(tn, tn + fp)) / 2,
        }

    def weighted(self) -> dict[str, float]:
        """Return accuracy and the support-weighted precision, recall and F1."""
        class_metrics = [self.binary(label) for label in self.classes]
        weighted_means = {
            name: _safe_divide(
                sum(metrics[name] * metrics["support"] for metrics in class_metrics),
                self.n,
            )
            for name in ("precision", "f1")
        }
        return {"accuracy": self.accuracy, "recall": self.accuracy, **weighted_means}

    def matrix(self) -> list[dict[str, int]]:
        """Return one row per (actual, predicted) pair, including zero counts."""
        pairs = product(self.classes, repeat=2)
        return [
            {"actual": pair[0], "predicted": pair[1], "n": self.cells.get(pair, 0)}
            for pair in pairs
        ]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter configuration and its confusion matrices. The matrix of an unevaluated split is empty.

    ``parameters`` returns the fitted model parameters as a DataFrame, which can be used to score new rows.
    """

    settings: Mapping[str, Any]
    train: ConfusionMatrix
    test: ConfusionMatrix
    parameters: Callable[[], DataFrame] | None = field(
        default=None, compare=False, repr=False
    )

    @property
    def name(self) -> str:
        """The comma-separated hyperparameter values."""
        return ",".join(map(str, self.settings.values()))


def attach_parameters(
    trials: Iterable[Trial], get_parameters: Callable[..., DataFrame]
) -> list[Trial]:
    """Return copies of the trials whose ``parameters`` call ``get_parameters`` with the trial's settings."""
    return [
        replace(trial, parameters=partial(get_parameters, **trial.settings))
        for trial in trials
    ]


def build_param_grid(**options: Iterable) -> list[dict[str, Any]]:
    """Return the Cartesian product of the options, with the last one varying fastest."""
    return [dict(zip(options, values)) for values in product(*options.values())]


def evaluate_predictions(
    predictions_df: DataFrame,
    param_grid: Sequence[Mapping[str, Any]],
    offset_expr: str = "0",
) -> list[Trial]:
    """Evaluate all configurations in one pass over rows with a ``split_name``, a ``label`` and a ``predictions`` array.

    A row's predictions map to consecutive ``param_grid`` entries, starting at the index given by the SQL ``offset_expr``.
    """
    # posexplode_outer avoids evaluating the predictions a second time in an empty-array check.
    exploded_df = predictions_df.select(
        "*", posexplode_outer("predictions").alias("place", "predicted")
    )
    counts_df = exploded_df.groupBy(
        expr(f"{offset_expr} + place"), SPLIT_COLUMN, "label", "predicted"
    ).count()
    cells: dict[tuple[int, str], dict] = defaultdict(dict)
    for index, split, actual, prediction, n in collect_bounded(
        counts_df, MAX_OUTCOME_CELLS, "confusion cells"
    ):
        cells[index, split][actual, prediction] = n
    return [
        Trial(
            params,
            ConfusionMatrix(cells[index, TRAIN]),
            ConfusionMatrix(cells[index, TEST]),
        )
        for index, params in enumerate(param_grid)
    ]


def find_best_index(
    scores: Iterable[float | None],
    min_improvement: float = MIN_IMPROVEMENT,
    floor: float = -math.inf,
) -> int | None:
    """Return the index of the last score to exceed the running best by more than ``min_improvement``.

    The running best starts at ``floor``. Return None if no score qualifies.
    """
    best_index, best_score = None, floor
    for index, score in enumerate(scores):
        if score is not None and score - best_score > min_improvement + SCORE_TOLERANCE:
            best_index, best_score = index, score
    return best_index


def select_best_trial(
    trials: Sequence[Trial],
    metric: str = "accuracy",
    min_improvement: float = MIN_IMPROVEMENT,
) -> Trial:
    """Select a trial by test score using ``find_best_index``. Accuracy covers all classes; other metrics use class 1."""
    scores = (
        trial.test.accuracy if metric == "accuracy" else trial.test.binary()[metric]
        for trial in trials
    )
    return trials[find_best_index(scores, min_improvement)]


def _safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0
