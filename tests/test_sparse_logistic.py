"""Convergence tests for sparse logistic regression on collinear one-hot features.

The iteration count matters because each pass over the data sends a gradient to the driver.
"""

import numpy as np
import pyarrow as pa
import pytest

from gristwork.operators.arrays import from_matrix
from gristwork.operators.models import sparse_logistic


@pytest.mark.parametrize(
    "limits", [{}, {"BLOCK_ROWS": 2000, "STRIPE": 200, "COUPLED_PLACES": 70}]
)
def test_collinear_indicators_converge_in_few_iterations(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(sparse_logistic, name, limit)
    rng = np.random.default_rng(2)
    n_rows = 6000
    n_features = 1067
    airport = rng.zipf(1.3, n_rows) % 40
    aircraft = rng.integers(0, 1000, n_rows)
    hour = rng.normal(size=n_rows)
    indices = np.column_stack(
        [
            airport,
            40 + airport // 2,
            60 + airport // 8,
            65 + aircraft,
            np.full(n_rows, 1065),
        ]
    )
    values = np.column_stack([np.ones((n_rows, 4)), hour])
    labels = (
        rng.logistic(size=n_rows) < rng.normal(size=40)[airport] / 2 + hour / 2 - 1
    ).astype(int)
    columns = {
        "id": range(n_rows),
        "label": labels,
        "indices": from_matrix(indices),
        "values": from_matrix(values),
    }
    model = sparse_logistic.fit_sparse_logistic(
        spark.createDataFrame(pa.table(columns)), n_rows, n_features, 5000, 1e-8
    )

    design = np.zeros((n_rows, n_features + 1))
    weights = np.zeros(n_features + 1)
    l2_mask = np.append(np.ones(n_features), 0)
    design[np.arange(n_rows)[:, None], indices], design[:, -1] = values, 1
    for _ in range(7):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.diag(
            l2_mask
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + l2_mask * weights
        )
    assert (
        model.coefficients[0] == pytest.approx(weights[:-1], abs=1e-3)
        and model.coefficients[0, -1] == 0
    )
    assert model.iterations < 40


def test_line_search_backtracks_when_step_overshoots():
    evaluated_weights = []

    def objective(weights):
        evaluated_weights.append(weights)
        assert len(evaluated_weights) < 30
        return 50 * weights @ weights + 1, 100 * weights

    weights, min_loss, _ = sparse_logistic._minimise_lbfgs(
        objective, np.ones(3), np.copy, 100, 1e-8
    )
    assert weights == pytest.approx(0, abs=1e-4) and min_loss == pytest.approx(1)
