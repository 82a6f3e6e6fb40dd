"""Fit and forecast ARIMA models of multiple orders for every series in a table.

Fitting maximises the Whittle (1953) likelihood, which depends on the data only through its autocovariances. These are
additive across blocks, so a single pass covers all orders regardless of series length. Prediction takes a second pass.

With w the d-th difference of the series minus ``mean``, the model is
w[t] = sum(ar[i] * w[t-1-i]) + e[t] + sum(ma[j] * e[t-1-j]), where e is 0 before the first predictable point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gristwork.operators.series.linear import build_lag_matrix, unroll_recurrence
from gristwork.operators.series.table import SeriesBlock, Series

# Bounding the inverse roots keeps forecasts from diverging and makes an error's effect decay to far below double
# precision within LOOKBACK_POINTS points. Each block can therefore compute its residuals from its overlap rows.
MAX_AR_ROOT_RADIUS = 0.999
MAX_MA_ROOT_RADIUS = 0.95
LOOKBACK_POINTS = 1024
COVARIANCE_LAGS = 256
# Fraction of the series tapered at each end, to reduce spectral leakage from the boundaries.
TAPER_FRACTION = 0.05
FIT_ITERATIONS = 15

_MODEL_SCHEMA = """
    candidate int, p bigint, d bigint, q bigint, mean double, ar array<double>, ma array<double>,
    last_values array<double>, last_errors array<double>
"""


def fit_arima(
    series: Series, column: str, orders: Sequence[Mapping[str, int]]
) -> DataFrame:
    """Fit ARIMA models and return one row per series and ``candidate``, the index of its (p, d, q) in ``orders``.

    Each row holds the coefficients and the training set's ``last_values`` and ``last_errors``, which seed forecasts.
    """
    diff_orders = sorted({order["d"] for order in orders})

    def summarise_block(block: SeriesBlock) -> np.ndarray:
        covariances = [_sum_lagged_products(block, d) for d in diff_orders]
        return np.concatenate(
            [
                block.last_points(1)[0, 1:],
                block.last_points(LOOKBACK_POINTS)[:, 0],
                *covariances,
            ]
        )

    def solve(n_train: int, sums: np.ndarray) -> list[dict]:
        (mean,), tail, covariances = np.split(sums, [1, 1 + LOOKBACK_POINTS])
        models = [
            {"candidate": index, **order, "mean": 0.0 if order["d"] else mean}
            for index, order in enumerate(orders)
        ]
        for d, lagged_products in zip(
            diff_orders, np.split(covariances, len(diff_orders))
        ):
            models_for_d = [model for model in models if model["d"] == d]
            for model, ar, ma in zip(
                models_for_d, *_fit_whittle(lagged_products, models_for_d)
            ):
                model.update(ar=ar[: model["p"]], ma=ma[: model["q"]])
        errors = _ArmaRecursions(models).errors(tail[-n_train:])
        return [
            model
            | {
                "last_values": tail[::-1][: model["p"] + model["d"]],
                "last_errors": residuals[::-1][: model["q"]],
            }
            for model, residuals in zip(models, errors.T)
        ]

    with_mean = series.with_totals(train_mean=f"avg(IF(t < n_train, {column}, NULL))")
    return with_mean.fit(
        [column, "train_mean"],
        summarise_block,
        solve,
        _MODEL_SCHEMA,
        COVARIANCE_LAGS + max(diff_orders),
    )


def predict_arima(series: Series, column: str, models_df: DataFrame) -> Series:
    """Add a ``predictions`` array with one element per model of the series, in candidate order.

    Training points get one-step-ahead predictions. The whole test set is forecast from the end of the training set.
    """

    def predict_block(block: SeriesBlock, model_table: pa.Table) -> np.ndarray:
        models = model_table.sort_by("candidate").to_pylist()
        recursions = _ArmaRecursions(models)
        test_start = min(max(block.start, block.n_train), block.end)
        train = block.values[: test_start - block.start, 0]
        fitted = train[:, None] - recursions.errors(train)
        fitted[np.arange(len(train))[:, None] < recursions.first] = np.nan
        offset = max(test_start - block.n_train, 0)
        forecasts = unroll_recurrence(
            recursions.transitions(),
            recursions.states(models),
            offset,
            block.end - test_start,
            1,
        )
        return np.vstack([fitted, forecasts[:, :, 0] + recursions.means])

    return series.predict([column], predict_block, LOOKBACK_POINTS, models_df)


class _ArmaRecursions:
    """A batch of ARIMA models, each expressed as an ARMA recursion on the undifferenced values."""

    def __init__(self, models: Sequence[Mapping]):
        self.means = np.array([model["mean"] for model in models])
        self.first = np.array([model["p"] + model["d"] for model in models])
        self.ar = np.zeros((len(models), max(self.first.max(), 1)))
        self.ma = np.zeros((len(models), max(1, *(model["q"] for model in models))))
        for model, ar, ma in zip(models, self.ar, self.ma):
            polynomial = np.convolve(
                np.append(1, np.negative(model["ar"])), np.poly(np.ones(model["d"]))
            )
            ar[: len(polynomial) - 1], ma[: model["q"]] = -polynomial[1:], model["ma"]

    def errors(self, values: np.ndarray) -> np.ndarray:
        """Return the one-step-ahead error of each model at each point."""
        ar_order = self.ar.shape[1]
        ma_order = self.ma.shape[1]
        lagged = build_lag_matrix(np.append(np.zeros(ar_order), values), ar_order, 0)
        errors = (
            lagged[:, :1]
            - lagged[:, 1:] @ self.ar.T
            - self.means * (1 - self.ar.sum(axis=1))
        )
        errors[np.arange(len(values))[:, None] < self.first] = 0
        errors = np.vstack([np.zeros((ma_order, len(self.ma))), errors])
        ma_weights = self.ma[:, ::-1].T.copy()
        for t in range(len(values)):
            errors[t + ma_order] -= np.einsum(
                "lm,lm->m", errors[t : t + ma_order], ma_weights
            )
        return errors[ma_order:]

    def states(self, models: Sequence[Mapping]) -> np.ndarray:
        """Return each fitted model's state vector: its last centred values, then its last errors, both newest first."""
        values = np.zeros_like(self.ar)
        errors = np.zeros_like(self.ma)
        for index, model in enumerate(models):
            values[index, : len(model["last_values"])] = np.subtract(
                model["last_values"], model["mean"]
            )
            errors[index, : len(model["last_errors"])] = model["last_errors"]
        return np.hstack([values, errors])

    def transitions(self) -> np.ndarray:
        """Return each model's state transition matrix, assuming future errors are 0."""
        transitions = _build_companion_matrices(np.hstack([self.ar, self.ma]))
        transitions[:, self.ar.shape[1]] = 0
        return transitions


def _sum_lagged_products(block: SeriesBlock, d: int) -> np.ndarray:
    """Return the block's partial sum of lagged products of the tapered d-th differences, for each lag."""
    values = np.append(
        np.zeros(d), np.diff(block.values[:, 0] - block.values[:, 1], d)
    )[: len(block.values)]
    relative_pos = (np.arange(block.start, block.end) + 0.5) / block.n_train
    values *= (
        np.sin(
            np.pi
            / 2
            * np.minimum(np.minimum(relative_pos, 1 - relative_pos) / TAPER_FRACTION, 1)
        )
        ** 2
    )
    if block.borrowed >= len(values):
        return np.zeros(COVARIANCE_LAGS + 1)
    history = np.append(np.zeros(COVARIANCE_LAGS), values)[block.borrowed :]
    return np.correlate(history, values[block.borrowed :])[::-1]


def _fit_whittle(
    lagged_products: np.ndarray, orders: Sequence[Mapping]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit AR and MA coefficients per order, minimising spectral residual variance by damped Gauss-Newton from zero."""
    # A Gaussian lag window keeps the estimated spectrum positive.
    spectrum = np.fft.hfft(
        lagged_products * np.exp(-18 * np.linspace(0, 1, len(lagged_products)) ** 2)
    )[: len(lagged_products)]
    spectrum[[0, -1]] /= 2
    amplitude = np.sqrt(np.maximum(spectrum, 0) / (spectrum.sum() or 1))

    p, q = (max(1, *(order[name] for order in orders)) for name in "pq")
    basis = np.exp(
        -1j
        * np.outer(
            np.r_[1 : p + 1, 1 : q + 1], np.linspace(0, np.pi, len(lagged_products))
        )
    )
    free_mask = np.array(
        [
            np.r_[np.arange(p) < order["p"], np.arange(q) < order["q"]]
            for order in orders
        ]
    )

    def compute_residuals(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ma_response = 1 + weights[:, p:] @ basis[p:]
        return amplitude * (1 - weights[:, :p] @ basis[:p]) / ma_response, ma_response

    weights = np.zeros(free_mask.shape)
    damping = np.full(len(orders), 1e-9)
    for iteration in range(FIT_ITERATIONS):
        residuals, ma_response = compute_residuals(weights)
        jacobian = np.hstack(
            [
                (amplitude / ma_response)[:, None] * basis[:p],
                (residuals / ma_response)[:, None] * basis[p:],
            ]
        )
        # The first iteration updates only the AR terms, which it solves exactly; MA terms can then only lower the loss.
        update_mask = free_mask & ((np.arange(p + q) < p) | (iteration > 0))
        jacobian = jacobian.view(float)
        hessian = (
            jacobian
            @ jacobian.transpose(0, 2, 1)
            * update_mask[:, :, None]
            * update_mask[:, None, :]
        )
        loss = np.square(residuals.view(float)).sum(axis=1)
        hessian += np.eye(p + q) * (damping * loss + 1e-14)[:, None, None]
        neg_gradient = (
            jacobian @ residuals.view(float)[:, :, None] * update_mask[:, :, None]
        )
        proposed = weights + np.linalg.solve(hessian, neg_gradient)[:, :, 0]
        proposed = np.hstack(
            [
                _shrink_inverse_roots(proposed[:, :p], MAX_AR_ROOT_RADIUS),
                -_shrink_inverse_roots(-proposed[:, p:], MAX_MA_ROOT_RADIUS),
            ]
        )
        improved = (
            np.square(compute_residuals(proposed)[0].view(float)).sum(axis=1) < loss
        )
        weights[improved] = proposed[improved]
        damping = (
            np.where(improved, damping / 3, damping * 8)
            if iteration
            else np.full(len(orders), 0.1)
        )
    return weights[:, :p], weights[:, p:]


def _shrink_inverse_roots(weights: np.ndarray, radius: float) -> np.ndarray:
    """Scale the inverse roots of each recursion by a common factor so that the largest lies within ``radius``."""
    spectral_radius = np.abs(np.linalg.eigvals(_build_companion_matrices(weights))).max(
        axis=1
    )
    return weights * (radius / np.maximum(spectral_radius, radius))[
        :, None
    ] ** np.arange(1, weights.shape[1] + 1)


def _build_companion_matrices(weights: np.ndarray) -> np.ndarray:
    companions = np.tile(np.eye(weights.shape[1], k=-1), (len(weights), 1, 1))
    companions[:, 0] = weights
    return companions
