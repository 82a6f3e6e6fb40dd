"""Linear algebra helpers for per-series regressions, whose Gram matrices are additive across blocks."""

from __future__ import annotations

import numpy as np

# A column is treated as collinear if the preceding columns leave less than this fraction of its sum of squares.
DEPENDENCE_TOLERANCE = 1e-10


def build_lag_matrix(values: np.ndarray, max_lag: int, start: int) -> np.ndarray:
    """Return lags 0 to ``max_lag`` of each point from index ``start``, skipping points with too little history."""
    return values[
        np.arange(max(start, max_lag), len(values))[:, None] - np.arange(max_lag + 1)
    ]


def compute_cholesky_factor(gram: np.ndarray) -> np.ndarray | None:
    """Return the upper Cholesky factor of a Gram matrix, or None if the columns are linearly dependent."""
    try:
        factor = np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        return None
    return (
        factor
        if (np.square(factor.diagonal()) > DEPENDENCE_TOLERANCE * gram.diagonal()).all()
        else None
    )


def coefficients(gram: np.ndarray, n_regressors: int) -> np.ndarray | None:
    """Return the OLS coefficients of each remaining column on the first ``n_regressors``, or None if not unique."""
    regressor_gram = gram[:n_regressors, :n_regressors]
    if compute_cholesky_factor(regressor_gram) is None:
        return None
    return np.linalg.solve(regressor_gram, gram[:n_regressors, n_regressors:])


def unroll_recurrence(
    transition: np.ndarray, state: np.ndarray, offset: int, n_steps: int, n_outputs: int
) -> np.ndarray:
    """Run one or more linear recurrences for ``n_steps``, returning the first ``n_outputs`` state components per step.

    A matrix power first advances the state by ``offset`` steps, so each block forecasts only its own range.
    """
    trajectory = np.empty((n_steps, *state.shape[:-1], n_outputs))
    with np.errstate(all="ignore"):
        state = np.linalg.matrix_power(transition, offset) @ state[..., None]
        for step in range(n_steps):
            state = transition @ state
            trajectory[step] = state[..., :n_outputs, 0]
    return trajectory
