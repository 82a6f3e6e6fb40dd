"""Transform each sensor's time series for forecasting and evaluate which transformations perform best."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, expr, zeroifnull

from gristwork.functions.sql import literal
from gristwork.operators.columns import union_by_name
from gristwork.operators.datasets import SPLIT_COLUMN, TEST
from gristwork.operators.series.baselines import with_linear_trend, with_persistence
from gristwork.operators.series.calendar import insert_missing_periods
from gristwork.operators.series.evaluation import forecast_errors, with_best
from gristwork.operators.series.table import Series
from gristwork.operators.series.transforms import (
    PERIOD,
    resample,
    standardised,
    rolling_sum,
    build_training_windows,
    with_lag_features,
)
from gristwork.plans.traffic.readings import (
    FORECAST_GRAIN,
    SENSOR,
    SLOT,
    SMOOTHING_POINTS,
    TRAIN_FRACTION,
    LatestReadings,
    load_smoothed_totals,
)
from gristwork.runtime import map_concurrently, materialize
from gristwork.sources.outputs import Outputs

GRAINS = ("30min", "hour", "day", "week")
SMOOTHING_SIZES = (3, 5, 10, 15)
DIFFERENCE_ORDERS = (0, 1, 2)
WINDOW_SIZES = (4, 15)


def series_calendar_resample(
    spark: SparkSession, data_dir: str, empty_periods: bool = False
) -> DataFrame:
    """Compute the count, sum and mean of each sensor's totals per half hour, hour, day, week and month.

    If ``empty_periods`` is set, empty periods between a sensor's first and last reading are included with a count of 0.
    """
    readings = LatestReadings.complete(spark, data_dir)
    grains = (*GRAINS, "month")
    aggregates = {
        "n": "count(*)",
        "total_sum": "sum(total)",
        "total_mean": "avg(total)",
    }
    resampled_df = resample(readings.frame, [SENSOR], SLOT, grains, **aggregates)
    if not empty_periods:
        return resampled_df
    materialized_df = materialize(resampled_df.withColumnRenamed("n", "n_readings"))

    def fill_gaps(grain: str) -> DataFrame:
        series = Series.of(
            materialized_df.where(col("grain") == grain),
            [SENSOR, "grain"],
            PERIOD,
            readings.layout,
        )
        return insert_missing_periods(series, PERIOD, grain).withColumn(
            "n", zeroifnull("n_readings")
        )

    return union_by_name(map_concurrently(spark, fill_gaps, grains)).select(
        resampled_df.columns
    )


def traffic_gap_fill(
    spark: SparkSession, data_dir: str, grain: str = "15min"
) -> DataFrame:
    """Insert missing periods into each sensor's series, flag gaps with their length, and forward-fill the totals."""
    resampled = LatestReadings.complete(spark, data_dir).summed(grain)
    filled_df = insert_missing_periods(resampled, PERIOD, grain, {"filled": "total"})
    return filled_df.select(SENSOR, PERIOD, "total", "is_gap", "gap_length", "filled")


def series_lag_smooth_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag features, moving averages and first and second differences to each sensor's hourly totals."""
    hourly = LatestReadings.complete(spark, data_dir).summed("hour")
    features = with_lag_features(
        hourly, "total", lags=(25, 50), smooths=SMOOTHING_SIZES, differences=(1, 2)
    )
    return features.frame.drop("t", "n").withColumnRenamed(PERIOD, "hour_start")


def traffic_series_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum each sensor's totals per half hour, smooth them, split them 90/10 and standardise with training statistics.

    Writes the result as CSV to ``series``.
    """
    series = standardised(load_smoothed_totals(spark, data_dir), "actual", "scaled")
    prepared_df = materialize(
        series.frame.selectExpr(
            SENSOR, PERIOD, "t", "total", "actual AS smoothed", "scaled", SPLIT_COLUMN
        )
    )
    Outputs.of(spark, out_dir, "traffic_series_prepare").write_csv(
        "series", prepared_df
    )
    return prepared_df


def series_training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window examples from the smoothed series, labelled with the next value and the next window."""
    return build_training_windows(
        load_smoothed_totals(spark, data_dir), col("actual"), WINDOW_SIZES
    ).selectExpr(
        *(SENSOR, "window_size", PERIOD, SPLIT_COLUMN, "inputs"),
        "actual AS next_value",
        "array_append(slice(inputs, 2, int(window_size) - 1), actual) AS next_inputs",
    )


def traffic_transformation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time grains, smoothing windows and differencing orders per sensor using the test errors of two baselines.

    ``is_best`` flags the variant and model with the highest R2 in each of these three stages.
    """
    variants = (
        _build_series_variants(LatestReadings.complete(spark, data_dir))
        .where("n >= 3")
        .with_split(TRAIN_FRACTION)
    )
    forecasts = with_linear_trend(
        with_persistence(variants, "actual"), "actual"
    ).frame.where(col(SPLIT_COLUMN) == TEST)
    unpivot_sql = "stack(2, 2 * place, 'persistence', persistence, 2 * place + 1, 'linear', linear_trend)"
    errors = forecast_errors(
        forecasts.selectExpr("*", f"{unpivot_sql} AS (candidate, model, predicted)"),
        [*variants.keys, "candidate", "model"],
    )
    scores = with_best(
        errors.withColumn("r2", expr("IF(n_points > 1, r2, NULL)")),
        [SENSOR, "stage"],
        "r2",
        margin=0,
    )
    return scores.selectExpr(
        SENSOR,
        "stage",
        "variant",
        "model",
        "n_points AS n_test",
        "rmse",
        "mae",
        "r2",
        "is_best",
    )


def _build_series_variants(readings: LatestReadings) -> Series:
    """Build one ``actual`` series per sensor, ``stage`` and ``variant`` in a single pass over the resampled totals."""

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            f"sum_{size}": rolling_sum("total", size, window)
            for size in SMOOTHING_SIZES
        }

    sums = readings.summed(*GRAINS).with_window(
        build_rolling_sums, before=max(SMOOTHING_SIZES)
    )
    # Difference the integer sums before dividing, so that floating-point error cannot perturb a constant difference.
    sums = with_lag_features(
        sums, f"sum_{SMOOTHING_POINTS}", differences=DIFFERENCE_ORDERS
    )
    # Each spec is (stage, variant name, source grain, number of leading warm-up rows to drop, SQL value expression).
    variant_specs = [
        *(("aggregate", grain, grain, 0, "double(total)") for grain in GRAINS),
        *(
            ("smooth", size, FORECAST_GRAIN, size - 1, f"sum_{size} / {size}")
            for size in SMOOTHING_SIZES
        ),
        *(
            (
                "difference",
                order,
                FORECAST_GRAIN,
                SMOOTHING_POINTS - 1 + order,
                f"diff_{order} / {SMOOTHING_POINTS}",
            )
            for order in DIFFERENCE_ORDERS
        ),
    ]
    structs_sql = ", ".join(
        f"struct({index} AS place, {literal(stage)} AS stage, '{variant}' AS variant, {literal(grain)} AS source, "
        f"{warmup_rows} AS lost, {value_sql} AS actual)"
        for index, (stage, variant, grain, warmup_rows, value_sql) in enumerate(
            variant_specs
        )
    )
    variants_df = sums.frame.selectExpr(
        SENSOR, "grain", "t", "n", f"inline(array({structs_sql}))"
    ).where("source = grain")
    return replace(
        sums, frame=variants_df, keys=(SENSOR, "stage", "variant")
    ).without_first("lost")
