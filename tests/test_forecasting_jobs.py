"""Tests for per-series regressions and forecasts against least-squares and recursive reference implementations."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from gristwork.operators.series.stationarity import p_value
from gristwork.plans.forecasting.comparison import traffic_forecast_comparison
from tests.brute_force import sum_by_period, compute_moving_averages
from tests.comparing import assert_same_rows
from tests.jobs import parametrize_job_runs, read_output
from tests.tables import VEHICLE_COLUMNS

MODELS_BY_HORIZON = {
    "whole_span": ["linear_trend", "exp_smoothing", "arima", "var"],
    "one_step": ["persistence", "mlp", "lstm", "lstm_multivariate"],
}


def dickey_fuller(y: np.ndarray) -> dict:
    diffs = np.diff(y)
    max_lag = math.ceil(12 * (len(y) / 100) ** 0.25)

    def fit_ols(lag, start):
        design = np.array(
            [[1, y[t], *diffs[t - lag : t]] for t in range(start, len(diffs))]
        )
        coefs, *_ = np.linalg.lstsq(design, diffs[start:])
        return design, coefs, np.square(diffs[start:] - design @ coefs).sum()

    if len(y) < 30 or np.linalg.matrix_rank(fit_ols(max_lag, max_lag)[0]) < max_lag + 2:
        return dict.fromkeys(["used_lag", "n_obs", "statistic"])
    lag = min(
        range(max_lag + 1),
        key=lambda lag: (len(diffs) - max_lag) * np.log(fit_ols(lag, max_lag)[2])
        + 2 * lag,
    )
    design, coefs, rss = fit_ols(lag, lag)
    variance = rss / (len(design) - lag - 2) * np.linalg.inv(design.T @ design)[1, 1]
    return {
        "used_lag": lag,
        "n_obs": len(design),
        "statistic": coefs[1] / np.sqrt(variance),
    }


def reference_arima_forecast(
    train: np.ndarray, horizon: int, model: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the one-step training residuals and the forecast, using differencing, ARMA recursion and integration."""
    values, residuals = list(np.diff(train - model["mean"], model["d"])), []
    n_obs = len(values)
    for t in range(n_obs + horizon):
        prediction = sum(
            coef * values[t - lag]
            for lag, coef in enumerate(model["ar"], 1)
            if lag <= t
        )
        prediction += sum(
            coef * residuals[t - lag]
            for lag, coef in enumerate(model["ma"], 1)
            if lag <= t
        )
        values += [prediction] * (t >= n_obs)
        residuals.append(values[t] - prediction if t >= model["p"] else 0.0)
    forecast = np.array(values[n_obs:])
    for order in reversed(range(model["d"])):
        forecast = np.diff(train, order)[-1] + np.cumsum(forecast)
    return np.append(np.zeros(model["d"]), residuals[:n_obs]), forecast + model["mean"]


def reference_var_forecasts(readings: pd.DataFrame, lag: int):
    for sensor_id, (points, n_train) in compute_moving_averages(
        readings, [*VEHICLE_COLUMNS, "total"]
    ).items():
        history = list(points[VEHICLE_COLUMNS].to_numpy()[:n_train])
        design = np.array(
            [[1, *np.ravel(history[t - lag : t])] for t in range(lag, n_train)]
        )
        if len(points) >= 100 and np.linalg.matrix_rank(design) == design.shape[1]:
            coefs, *_ = np.linalg.lstsq(design, history[lag:])
            while len(history) < len(points):
                history.append(np.array([1, *np.ravel(history[-lag:])]) @ coefs)
            actual = points[VEHICLE_COLUMNS].iloc[n_train:]
            yield sensor_id, actual, pd.DataFrame(
                history[n_train:], actual.index, VEHICLE_COLUMNS
            )


def r2(actual, predicted) -> float:
    return 1 - np.mean(np.square(actual - predicted)) / np.var(actual)


@parametrize_job_runs("traffic_stationarity_report", cramped=True)
def test_stationarity_report_matches_reference_adf(run):
    expected = [
        {
            "sensor_id": sensor_id,
            "grain": grain,
            "n": len(sums),
            **dickey_fuller(sums.total.to_numpy(float)),
        }
        for grain, period in (("15min", "15min"), ("hour", "h"), ("day", "D"))
        for sensor_id, sums in sum_by_period(
            run.input("traffic_counts"), period
        ).items()
    ]
    assert_same_rows(run.table.select(list(expected[0])).to_pylist(), expected, 1e-7)
    for row in run.frame.dropna().itertuples():
        assert (row.p_value, row.stationary) == (
            round(p_value(row.statistic), 3),
            p_value(row.statistic) <= 0.05,
        )
        assert (
            -4
            < row.critical_1
            < -3.43
            < row.critical_5
            < -2.86
            < row.critical_10
            < -2.56
        )


def get_comparison_totals(readings: pd.DataFrame) -> dict[int, tuple[np.ndarray, int]]:
    return {
        sensor_id: (points.total.to_numpy(), n_train)
        for sensor_id, (points, n_train) in compute_moving_averages(
            readings, [*VEHICLE_COLUMNS, "total"]
        ).items()
        if len(points) >= 200 and points.total[:n_train].nunique() > 1
    }


@parametrize_job_runs("traffic_forecast_comparison", cramped=True)
def test_forecasts_match_reference_implementations(run):
    readings = run.input("traffic_counts")
    forecasts = run.output("forecasts").pivot(
        index=["sensor_id", "t"], columns="model", values="predicted"
    )
    expected_var_totals = {
        sensor_id: predicted.sum(axis=1)
        for sensor_id, _, predicted in reference_var_forecasts(readings, 4)
    }
    for sensor_id, (y, n_train) in get_comparison_totals(readings).items():
        sensor_forecasts = forecasts.loc[sensor_id].sort_index()
        levels = [y[0]]
        for t in range(len(y) - 1):
            levels.append(0.1 * y[t] + 0.9 * levels[-1] if t < n_train else levels[-1])
        assert np.allclose(sensor_forecasts.exp_smoothing, levels)
        assert np.allclose(
            sensor_forecasts.linear_trend,
            np.polyval(np.polyfit(range(n_train), y[:n_train], 1), range(len(y))),
        )
        assert np.allclose(sensor_forecasts.persistence[1:], y[:-1])
        assert np.allclose(
            sensor_forecasts["var"][n_train:], expected_var_totals[sensor_id]
        )

        train = compute_moving_averages(readings, [*VEHICLE_COLUMNS, "total"])[
            sensor_id
        ][0][VEHICLE_COLUMNS].to_numpy()[:n_train]
        design = np.array([[1, *train[t - 4 : t].ravel()] for t in range(4, n_train)])
        assert np.allclose(
            sensor_forecasts["var"][4:n_train],
            (design @ np.linalg.lstsq(design, train[4:])[0]).sum(axis=1),
        )


@parametrize_job_runs("traffic_forecast_comparison", cramped=True)
def test_models_are_ranked_on_same_test_set(run):
    totals = get_comparison_totals(run.input("traffic_counts"))
    expected = []
    forecasts = (
        run.output("forecasts")
        .query("split_name == 'test'")
        .sort_values("t")
        .groupby(["sensor_id", "model"])
    )
    for (sensor_id, (y, n_train)), (horizon, models) in product(
        totals.items(), MODELS_BY_HORIZON.items()
    ):
        actual = y[n_train:]
        errors = [
            forecasts.get_group((sensor_id, model)).predicted.to_numpy() - actual
            for model in models
        ]
        best_index = np.square(errors).mean(axis=1).argmin()
        expected += [
            {
                "sensor_id": sensor_id,
                "model": model,
                "horizon": horizon,
                "n_test": len(actual),
            }
            | {
                "rmse": np.sqrt(np.mean(error**2)),
                "mae": np.abs(error).mean(),
                "mape": np.abs(error / actual).mean(),
            }
            | {"r2": r2(actual, actual + error), "is_best": model == models[best_index]}
            for model, error in zip(models, errors)
        ]
    assert_same_rows(run.rows, expected)
    sse_by_model = (run.frame.rmse**2 * run.frame.n_test).groupby(run.frame.model).sum()
    assert (
        sse_by_model[["mlp", "lstm", "lstm_multivariate"]] < sse_by_model["persistence"]
    ).all()
    train_errors = run.output("errors").query("split_name == 'train'")
    assert len(train_errors) == len(expected) and train_errors.rmse.notna().all()
    assert list(train_errors.n_points) == [
        totals[sensor_id][1] - 20 for sensor_id in train_errors.sensor_id
    ]


@parametrize_job_runs("traffic_forecast_comparison")
def test_whole_span_forecasts_avoid_test_leakage_and_handle_singular_fit(
    run, spark, tmp_path
):
    readings = run.input("traffic_counts").query("sensor_id == 2").convert_dtypes()
    original_forecasts = run.output("forecasts").query(
        "sensor_id == 2 and split_name == 'test'"
    )
    readings.loc[
        readings.slot_start >= original_forecasts.period_start.min(),
        [*VEHICLE_COLUMNS, "total"],
    ] *= 3
    zero_bus_readings = readings.assign(sensor_id=9, bus_count=0)
    pd.concat([readings, zero_bus_readings]).to_parquet(
        tmp_path / "traffic_counts.parquet", index=False
    )
    scores = traffic_forecast_comparison(
        spark, str(tmp_path), str(tmp_path / "out"), epochs=1
    ).toPandas()

    unscored = scores[scores.rmse.isna()]
    assert len(scores) == 16 and unscored[
        ["sensor_id", "model", "is_best"]
    ].values.tolist() == [[9, "var", False]]
    joined = original_forecasts.merge(
        read_output(tmp_path / "out/forecasts"),
        on=["sensor_id", "model", "horizon", "t"],
    )
    whole_span = joined.query("horizon == 'whole_span'")
    assert 2 * len(whole_span) == len(original_forecasts) and np.allclose(
        whole_span.predicted_x, whole_span.predicted_y
    )
