"""Time series analysis: autocorrelation, seasonal decomposition, drift and residual diagnostics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    kurtosis,
    lead,
    skewness,
    when,
)

from gristwork.functions.numbers import clamp
from gristwork.functions.sql import literal
from gristwork.operators.series.table import Series

DIAGNOSTIC_LAGS = 10


def compute_autocorrelations(series: Series, column: str, max_lag: int) -> DataFrame:
    """Compute the ``pearson`` correlation of the ``n_pairs`` lagged pairs and the ``acf``, per series and ``lag_no``."""
    pairs_df = (
        _with_lagged_deviations(series, column, max_lag)
        .selectExpr(
            *series.keys,
            "n",
            "variance",
            "deviation",
            "posexplode(earlier) AS (place, other)",
        )
        .where("other IS NOT NULL")
    )
    pearson = expr(
        "try_divide(covar_pop(deviation, other), sqrt(var_pop(deviation) * var_pop(other)))"
    )
    return pairs_df.groupBy(
        *series.keys, expr("bigint(place + 1)").alias("lag_no")
    ).agg(
        count("*").alias("n_pairs"),
        clamp(pearson, -1.0, 1.0).alias("pearson"),
        expr("try_divide(sum(deviation * other), max(n * variance))").alias("acf"),
    )


def compute_residual_diagnostics(
    series: Series, column: str, max_lag: int = DIAGNOSTIC_LAGS
) -> DataFrame:
    """Compute the moments, ``acf``, and Ljung-Box and Jarque-Bera statistics of each series of ``m`` residuals."""
    lag_products_sql = ", ".join(
        f"sum(deviation * earlier[{i}])" for i in range(max_lag)
    )
    summary_df = (
        _with_lagged_deviations(series.where(f"n > {max_lag}"), column, max_lag)
        .groupBy(*series.keys, col("n").alias("m"), "mean", "variance")
        .agg(
            skewness(column).alias("skewness"),
            (kurtosis(column) + 3).alias("kurtosis"),
            expr(f"array({lag_products_sql})").alias("acf"),
        )
        .withColumn(
            "acf", expr("transform(acf, product -> try_divide(product, m * variance))")
        )
    )
    weighted_squares_sql = " + ".join(
        f"pow(acf[{i}], 2) / (m - {i + 1})" for i in range(max_lag)
    )
    return summary_df.selectExpr(
        "*",
        f"m * (m + 2D) * ({weighted_squares_sql}) AS ljung_box",
        "m / 6 * (pow(skewness, 2) + pow(kurtosis - 3, 2) / 4) AS jarque_bera",
    )


def decompose(
    series: Series, column: str, period_key: str, periods: Mapping[str, int]
) -> Series:
    """Add the ``trend``, ``seasonal`` and ``residual`` components of an additive decomposition.

    ``periods`` gives the seasonal period for each value of the key column ``period_key``. The trend is a centred
    moving average over one period, and is null near the ends. Series shorter than two periods are dropped.
    """

    def build_centred_mean(period: int, window: WindowSpec) -> Column:
        half_period = period // 2
        total = F.sum(column).over(window.rowsBetween(-half_period, half_period))
        if period % 2 == 0:
            total -= (
                F.lag(column, half_period).over(window)
                + lead(column, half_period).over(window)
            ) / 2
        return when(
            expr(f"cycle = {period} AND t >= {half_period} AND t < n - {half_period}"),
            total / period,
        )

    def build_trend(window: WindowSpec) -> dict[str, Column]:
        return {
            "trend": coalesce(
                *(
                    build_centred_mean(period, window)
                    for period in set(periods.values())
                )
            )
        }

    max_half_period = max(periods.values()) // 2
    return (
        series.with_columns(
            cycle=f"map_from_arrays({literal(periods.keys())}, {literal(periods.values())})[{period_key}]"
        )
        .where("n >= 2 * cycle")
        .with_window(build_trend, max_half_period, max_half_period)
        .with_columns(phase="t % cycle")
        .with_totals(["phase"], phase_mean=f"avg({column} - trend)")
        .with_totals(level="avg(IF(t < cycle, phase_mean, NULL))")
        .with_columns(
            seasonal="phase_mean - level",
            residual=f"{column} - trend - (phase_mean - level)",
        )
        .drop("cycle", "phase", "phase_mean", "level")
    )


def with_segment_means(series: Series, column: str, n_segments: int) -> Series:
    """Split each series into nearly equal segments, and add each point's ``segment_no`` and ``segment_mean``."""
    segmented = series.with_columns(segment_no=f"((t + 1) * {n_segments} - 1) div n")
    return segmented.with_totals(["segment_no"], segment_mean=f"avg({column})")


def with_mean_band(series: Series, column: str, decimals: int = 3) -> Series:
    """Add the ``series_mean``, and a band of one rounded population standard deviation on either side of each point."""
    with_stats = series.with_totals(
        series_mean=f"avg({column})", deviation=f"stddev_pop({column})"
    )
    half_width_sql = f"bround(deviation, {decimals})"
    with_band = with_stats.with_columns(
        band_low=f"{column} - {half_width_sql}",
        band_high=f"{column} + {half_width_sql}",
    )
    return with_band.drop("deviation")


def _with_lagged_deviations(series: Series, column: str, max_lag: int) -> DataFrame:
    """Add each point's ``deviation`` from the series ``mean``, and an ``earlier`` array of lagged deviations."""
    with_moments = series.with_totals(
        mean=f"avg({column})", variance=f"var_pop({column})"
    )
    centred = with_moments.with_columns(deviation=f"{column} - mean")

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": array(
                *(F.lag("deviation", lag).over(window) for lag in range(1, max_lag + 1))
            )
        }

    return centred.with_window(build_lags, max_lag).frame
