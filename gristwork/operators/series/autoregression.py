"""Univariate (AR) and vector (VAR) autoregression, fitted by least squares."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gristwork.operators.series.linear import (
    coefficients,
    build_lag_matrix,
    compute_cholesky_factor,
    unroll_recurrence,
)
from gristwork.operators.series.table import SeriesBlock, Series
from gristwork.runtime import materialize


def compute_autoregression_residuals(series: Series, column: str, order: int) -> Series:
    """Fit an AR model without an intercept and return the series with its ``residual`` column.

    Series with a singular or perfect fit are dropped.
    """

    def summarise_block(block: SeriesBlock) -> np.ndarray:
        design = np.roll(
            build_lag_matrix(block.values[:, 0], order, block.borrowed), -1, axis=1
        )
        return (design.T @ design).ravel()

    def solve(_: int, sums: np.ndarray) -> list[dict]:
        gram = sums.reshape(order + 1, -1)
        return (
            []
            if compute_cholesky_factor(gram) is None
            else [{"weights": coefficients(gram, order).ravel()}]
        )

    def build_residual_column(window: WindowSpec) -> dict[str, Column]:
        fitted = sum(
            F.lag(column, lag + 1).over(window) * col("weights")[lag]
            for lag in range(order)
        )
        return {"residual": col(column) - fitted}

    series = series.materialized()
    models_df = series.fit(
        [column], summarise_block, solve, "weights array<double>", order
    )
    return (
        series.join(models_df)
        .with_window(build_residual_column, order)
        .without_first(order)
        .drop("weights")
    )


def predict_vector_autoregression(
    series: Series,
    columns: Sequence[str],
    lags: Sequence[int],
    keep_singular: bool = False,
) -> Series:
    """Fit a VAR model per lag order and add a ``predictions`` array, ordered by lag and then by column.

    Each column is regressed on an intercept and the last ``lag`` values of all columns. Training points with enough
    history get one-step-ahead predictions, and the test set is forecast from the end of the training set. Singular
    fits predict null. Series with only singular fits are dropped unless ``keep_singular`` is set.
    """
    n_cols = len(columns)
    summary_sizes = [lag * n_cols + (lag * n_cols + 1 + n_cols) ** 2 for lag in lags]

    def summarise_block(block: SeriesBlock) -> np.ndarray:
        summaries = []
        for lag in lags:
            lagged = build_lag_matrix(block.values, lag, block.borrowed).reshape(
                -1, (lag + 1) * n_cols
            )
            design = np.column_stack(
                [lagged[:, n_cols:], np.ones(len(lagged)), lagged[:, :n_cols]]
            )
            summaries.append(np.append(block.last_points(lag)[::-1], design.T @ design))
        return np.concatenate(summaries)

    def solve(_: int, sums: np.ndarray) -> list[dict]:
        models = []
        for index, (lag, lag_sums) in enumerate(
            zip(lags, np.split(sums, np.cumsum(summary_sizes)))
        ):
            # The state vector holds the latest points, newest first, followed by a 1 for the intercept.
            state = np.append(lag_sums[: lag * n_cols], 1)
            weights = coefficients(
                lag_sums[lag * n_cols :].reshape(len(state) + n_cols, -1), len(state)
            )
            if weights is not None:
                models.append(
                    {"place": index, "weights": weights.T.ravel(), "state": state}
                )
            elif keep_singular:
                models.append({"place": index})
        return models

    def predict_block(block: SeriesBlock, model_table: pa.Table) -> np.ndarray:
        predictions = np.full((len(block.values), len(lags), n_cols), np.nan)
        test_start = max(block.start, block.n_train)
        train = block.values[: test_start - block.start]
        for model in model_table.filter(model_table["weights"].is_valid()).to_pylist():
            index = model["place"]
            state = np.array(model["state"])
            weights = np.reshape(model["weights"], (n_cols, -1))
            if len(train) > (lag := lags[index]):
                lagged = build_lag_matrix(train, lag, 0).reshape(
                    -1, (lag + 1) * n_cols
                )[:, n_cols:]
                predictions[lag : len(train), index] = (
                    lagged @ weights[:, :-1].T + weights[:, -1]
                )
            if test_start < block.end:
                transition = np.eye(len(state), k=-n_cols)
                transition[:n_cols], transition[-1] = weights, np.eye(len(state))[-1]
                forecasts = unroll_recurrence(
                    transition,
                    state,
                    test_start - block.n_train,
                    block.end - test_start,
                    n_cols,
                )
                predictions[len(train) :, index] = forecasts
        return predictions.reshape(len(predictions), -1)

    # Subtracting the training minimum keeps the cross-products small and makes a constant column exactly 0.
    origin_exprs = {
        f"origin_{index}": f"min(IF(t < n_train, {name}, NULL))"
        for index, name in enumerate(columns)
    }
    shifted_exprs = {
        f"shifted_{index}": f"{name} - origin_{index}"
        for index, name in enumerate(columns)
    }
    series = (
        series.with_totals(**origin_exprs).with_columns(**shifted_exprs).materialized()
    )
    models_df = series.fit(
        list(shifted_exprs),
        summarise_block,
        solve,
        "place int, weights array<double>, state array<double>",
        max(lags),
    )
    predicted = series.predict(
        list(shifted_exprs), predict_block, max(lags), materialize(models_df)
    )
    unshift_expr = f"transform(predictions, (one, at) -> one + array({', '.join(origin_exprs)})[at % {n_cols}])"
    return predicted.with_columns(predictions=unshift_expr).drop(
        *origin_exprs, *shifted_exprs
    )
