"""Baseline forecasts: persistence, linear trend and exponential smoothing."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql.functions import lag

from gristwork.operators.series.table import SeriesBlock, Series

# The block overlap is sized so that the total weight of all earlier points is below this, far below double precision.
NEGLIGIBLE_WEIGHT = 2.0**-128


def with_persistence(series: Series, column: str) -> Series:
    """Add ``persistence``, a naive forecast equal to the previous observed value."""
    return series.with_window(
        lambda window: {"persistence": lag(column).over(window)}, before=1
    )


def with_linear_trend(series: Series, column: str) -> Series:
    """Add ``linear_trend``, a least-squares line over ``t`` fitted to the training points of each split series."""
    regr_args = f"IF(t < n_train, {column}, NULL), t"
    fitted = series.with_totals(
        slope=f"regr_slope({regr_args})", intercept=f"regr_intercept({regr_args})"
    )
    return fitted.with_columns(linear_trend="intercept + slope * t").drop(
        "slope", "intercept"
    )


def predict_exponential_smoothing(
    series: Series, column: str, alphas: Sequence[float]
) -> Series:
    """Add a ``predictions`` array to split series, with one element per smoothing factor in ``alphas``.

    The level is initialised to the first value and updated by each training value with weight alpha. Training points
    are predicted by the previous level, and all test points by the final level.
    """
    if not all(0 < alpha < 1 for alpha in alphas):
        raise ValueError("Smoothing weights must lie strictly between 0 and 1")
    lookback = math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log1p(-min(alphas)))

    def predict_block(block: SeriesBlock, _: None) -> np.ndarray:
        values = pd.Series(block.values[:, 0])
        levels = np.column_stack(
            [values.ewm(alpha=alpha, adjust=False).mean() for alpha in alphas]
        )
        return levels[
            np.clip(
                np.arange(-1, len(levels) - 1),
                0,
                max(block.n_train - 1 - block.start, 0),
            )
        ]

    predicted = series.predict([column], predict_block, lookback)
    if not series.layout.block_rows:
        return predicted
    # Blocks far into the test set contain no training data, so reuse the forecast of the first test point.
    with_last_levels = predicted.with_totals(
        last_levels="max(IF(t = n_train, predictions, NULL))"
    )
    return with_last_levels.with_columns(
        predictions="IF(t < n_train, predictions, last_levels)"
    ).drop("last_levels")
