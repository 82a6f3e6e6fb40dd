"""Augmented Dickey-Fuller (ADF) test with a constant term, run for every series in a table."""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame

from gristwork.operators.series.linear import build_lag_matrix, compute_cholesky_factor
from gristwork.operators.series.table import SeriesBlock, Series

MIN_POINTS = 30
SIGNIFICANCE_LEVEL = 0.05

# MacKinnon (1994): polynomials (constant term first) mapping the test statistic to the normal quantile of its p-value.
# The small-p polynomial applies up to the cutoff and the large-p one above it. Outside the range, p is 0 or 1.
TEST_STATISTIC_RANGE = (-18.83, 2.74)
TEST_STATISTIC_CUTOFF = -1.61
SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
# MacKinnon (2010): polynomials in 1 / n_obs that give the 1%, 5% and 10% critical values.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

_RESULT_SCHEMA = """
    used_lag bigint, n_obs bigint, statistic double, p_value double, critical_1 double, critical_5 double,
    critical_10 double, stationary boolean
"""


def run_adf_test(series: Series, column: str) -> DataFrame:
    """Return one ADF result per series, with the lag selected by AIC. Short series and degenerate fits yield nulls.

    A single pass computes the Gram matrix for the maximum lag; fits for smaller lags use its submatrices.
    """
    centred = series.with_totals(origin=f"avg({column})").with_columns(
        level=f"{column} - rint(origin)"
    )
    return centred.fit(
        ["level"],
        _summarise_block,
        _compute_adf_result,
        _RESULT_SCHEMA,
        before=get_schwert_max_lag(series.layout.longest) + 1,
    )


def get_schwert_max_lag(n: int) -> int:
    """Return the maximum lag order for ``n`` observations, using Schwert's rule."""
    return math.ceil(12 * (n / 100) ** 0.25)


def p_value(statistic: float) -> float:
    """Return MacKinnon's approximate p-value for an ADF statistic under the unit root null hypothesis."""
    low, high = TEST_STATISTIC_RANGE
    if not low <= statistic <= high:
        return float(statistic > high)
    quantile = polyval(
        statistic,
        (
            SMALL_P_COEFFICIENTS
            if statistic <= TEST_STATISTIC_CUTOFF
            else LARGE_P_COEFFICIENTS
        ),
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2


def _build_design_matrix(levels: np.ndarray, lag: int, start: int) -> np.ndarray:
    """Build the ADF regression columns: constant, lagged level, ``lag`` lagged differences, and target difference."""
    lagged = build_lag_matrix(levels, lag + 1, start)
    differences = lagged[:, :-1] - lagged[:, 1:]
    return np.column_stack(
        [np.ones(len(lagged)), lagged[:, 1], differences[:, 1:], differences[:, 0]]
    )


def _summarise_block(block: SeriesBlock) -> np.ndarray:
    max_lag = get_schwert_max_lag(block.n_train)
    design = _build_design_matrix(block.values[:, 0], max_lag, block.borrowed)
    return np.append(block.first_points(max_lag + 1), design.T @ design)


def _compute_adf_result(n: int, sums: np.ndarray) -> list[dict]:
    max_lag = get_schwert_max_lag(n)
    head = sums[: max_lag + 1]
    gram = sums[max_lag + 1 :].reshape(max_lag + 3, -1)
    if n < MIN_POINTS or (factor := compute_cholesky_factor(gram)) is None:
        return [{}]
    rss_by_lag = np.cumsum(np.square(factor[::-1, -1]))[::-1][2:]
    lag = int(
        np.argmin((n - 1 - max_lag) * np.log(rss_by_lag) + 2 * np.arange(max_lag + 1))
    )

    # Refit with the leading rows that the selected lag makes usable. Ordering the level as the last regressor lets
    # its t-statistic be read from the Cholesky factor.
    head_design = _build_design_matrix(head, lag, 0)
    selected_cols = [*range(lag + 2), -1]
    gram = gram[np.ix_(selected_cols, selected_cols)] + head_design.T @ head_design
    col_order = [0, *range(2, lag + 2), 1, -1]
    if (factor := compute_cholesky_factor(gram[np.ix_(col_order, col_order)])) is None:
        return [{}]
    n_obs = n - 1 - lag
    statistic = float(factor[-2, -1] / factor[-1, -1]) * math.sqrt(n_obs - lag - 2)
    p_val = p_value(statistic)
    critical_values = {
        name: float(polyval(1 / n_obs, coeffs))
        for name, coeffs in CRITICAL_VALUES.items()
    }
    result = {
        "used_lag": lag,
        "n_obs": n_obs,
        "statistic": statistic,
        "p_value": round(p_val, 3),
    }
    return [result | critical_values | {"stationary": p_val <= SIGNIFICANCE_LEVEL}]
