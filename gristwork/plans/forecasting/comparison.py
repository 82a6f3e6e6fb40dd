"""Comparison of all eight forecasters on the same test points for each sensor."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from gristwork.functions.sql import literal
from gristwork.operators.columns import union_by_name
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN
from gristwork.operators.models.networks import Dense, Network, Recurrent
from gristwork.operators.models.training import Pace, Setup
from gristwork.operators.series.arima import fit_arima, predict_arima
from gristwork.operators.series.autoregression import predict_vector_autoregression
from gristwork.operators.series.baselines import (
    predict_exponential_smoothing,
    with_linear_trend,
    with_persistence,
)
from gristwork.operators.series.evaluation import (
    forecast_errors,
    per_candidate,
    with_best,
)
from gristwork.operators.series.neural import (
    INPUTS_PER_COLUMN,
    NetworkForecaster,
    forecast_examples,
)
from gristwork.operators.series.table import Series
from gristwork.operators.series.transforms import PERIOD
from gristwork.plans.forecasting.statistical import ARIMA_WARM_UP, long_and_varying
from gristwork.plans.traffic.readings import (
    SENSOR,
    VEHICLE_COUNTS,
    load_smoothed_counts,
)
from gristwork.runtime import map_concurrently, materialize
from gristwork.sources.outputs import Outputs

TOTAL = "total"
WHOLE_SPAN, ONE_STEP = "whole_span", "one_step"
SMOOTHING_ALPHA = 0.1
ARIMA_ORDER = {"p": 5, "d": 1, "q": 7}
VAR_LAG = 4
MLP_WINDOW = 15
MLP_LAYERS = (50, 50)
MLP_RATE = 0.001
LSTM_WINDOW, LSTM_UNITS, LSTM_RATE = 4, 25, 0.01


class Forecaster(NamedTuple):
    """A named model. ``predict`` fits it on the training set and adds the ``predicted`` total to both splits."""

    model: str
    horizon: str
    predict: Callable[[Series], DataFrame]

    def forecasts(self, series: Series) -> DataFrame:
        """Return the predictions in the schema shared by all models."""
        metadata_exprs = (
            f"{literal(self.model)} AS model",
            f"{literal(self.horizon)} AS horizon",
        )
        return self.predict(series).selectExpr(
            SENSOR,
            *metadata_exprs,
            PERIOD,
            "t",
            SPLIT_COLUMN,
            f"{TOTAL} AS actual",
            "predicted",
        )


def traffic_forecast_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 20
) -> DataFrame:
    """Evaluate eight forecasters of each sensor's smoothed total on its full test set, and flag the best per horizon.

    A ``whole_span`` model forecasts from the end of the training set, while a ``one_step`` model uses the actual values
    preceding each point, so the two kinds are ranked separately: by lowest RMSE, with ties going to the simpler model.
    The neural networks are shared by all sensors and train for at most ``epochs``. Sensors with fewer than 200 points
    or a constant total in the training set are skipped, and a singular vector autoregression has null metrics.

    Writes the prepared ``series`` that every model reads, the ``forecasts`` with the actual values, and the train and
    test ``errors``. Training errors exclude the first 20 points, so they cover only points that all models can predict.
    """
    outputs = Outputs.of(spark, out_dir, "traffic_forecast_comparison")
    prepared = long_and_varying(load_smoothed_counts(spark, data_dir), TOTAL)
    series = prepared.map(partial(outputs.write, "series")).map(prepared.layout.arrange)
    forecasters = _build_forecasters(epochs)
    forecast_dfs = map_concurrently(
        spark, lambda forecaster: forecaster.forecasts(series), forecasters
    )
    after_warm_up = outputs.write("forecasts", union_by_name(forecast_dfs)).where(
        col("t") >= ARIMA_WARM_UP
    )
    errors = outputs.write(
        "errors",
        forecast_errors(after_warm_up, [SENSOR, "model", "horizon", SPLIT_COLUMN]),
    )

    model_position = array_position(
        lit([forecaster.model for forecaster in forecasters]), col("model")
    )
    test_errors = errors.where(col(SPLIT_COLUMN) == TEST).withColumn(
        "candidate", model_position
    )
    ranked = with_best(test_errors, [SENSOR, "horizon"], "-rmse", margin=0)
    return ranked.selectExpr(
        SENSOR,
        "model",
        "horizon",
        "n_points AS n_test",
        "rmse",
        "mae",
        "mape",
        "r2",
        "is_best",
    )


def _build_forecasters(epochs: int) -> list[Forecaster]:
    mlp = Dense((MLP_WINDOW * INPUTS_PER_COLUMN, *MLP_LAYERS, 1), "relu")

    def build_lstm_predictor(*columns: str) -> Callable[[Series], DataFrame]:
        network = Recurrent(len(columns) * INPUTS_PER_COLUMN, LSTM_UNITS)
        return partial(
            _forecast_neural, network, LSTM_RATE, epochs, columns, LSTM_WINDOW
        )

    return [
        Forecaster("linear_trend", WHOLE_SPAN, _forecast_linear_trend),
        Forecaster("exp_smoothing", WHOLE_SPAN, _forecast_exp_smoothing),
        Forecaster("arima", WHOLE_SPAN, _forecast_arima),
        Forecaster("var", WHOLE_SPAN, _forecast_var_total),
        Forecaster("persistence", ONE_STEP, _forecast_persistence),
        Forecaster(
            "mlp",
            ONE_STEP,
            partial(_forecast_neural, mlp, MLP_RATE, epochs, [TOTAL], MLP_WINDOW),
        ),
        Forecaster("lstm", ONE_STEP, build_lstm_predictor(TOTAL)),
        Forecaster(
            "lstm_multivariate", ONE_STEP, build_lstm_predictor(TOTAL, *VEHICLE_COUNTS)
        ),
    ]


def _forecast_linear_trend(series: Series) -> DataFrame:
    return with_linear_trend(series, TOTAL).frame.withColumnRenamed(
        "linear_trend", "predicted"
    )


def _forecast_exp_smoothing(series: Series) -> DataFrame:
    return per_candidate(
        predict_exponential_smoothing(
            series.drop(*VEHICLE_COUNTS), TOTAL, [SMOOTHING_ALPHA]
        ).frame
    )


def _forecast_arima(series: Series) -> DataFrame:
    totals = series.drop(*VEHICLE_COUNTS)
    return per_candidate(
        predict_arima(
            totals, TOTAL, materialize(fit_arima(totals, TOTAL, [ARIMA_ORDER]))
        ).frame
    )


def _forecast_var_total(series: Series) -> DataFrame:
    vehicle_forecasts = predict_vector_autoregression(
        series, VEHICLE_COUNTS, [VAR_LAG], keep_singular=True
    )
    return vehicle_forecasts.with_columns(
        predicted=" + ".join(f"predictions[{i}]" for i in range(len(VEHICLE_COUNTS)))
    ).frame


def _forecast_persistence(series: Series) -> DataFrame:
    return with_persistence(series, TOTAL).frame.withColumnRenamed(
        "persistence", "predicted"
    )


def _forecast_neural(
    network: Network,
    rate: float,
    epochs: int,
    columns: Sequence[str],
    window: int,
    series: Series,
) -> DataFrame:
    examples = forecast_examples(series, PERIOD, columns, [window], across_split=True)
    forecaster = NetworkForecaster(
        examples, [Setup(network, "adam", rate)], [epochs], Pace(epochs_per_pass=5)
    )
    return per_candidate(forecaster.predict([TRAIN, TEST])).withColumnRenamed(
        "actual", TOTAL
    )
