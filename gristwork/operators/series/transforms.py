"""Time series transforms: resampling, lag features, smoothing, differencing and training windows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    when,
)

from gristwork.functions.dates import period_start
from gristwork.functions.sql import literal
from gristwork.operators.series.table import Series

PERIOD = "period_start"


def resample(
    frame: DataFrame,
    keys: Sequence[str],
    time_col: str,
    grains: Sequence[str],
    **aggregates: str,
) -> DataFrame:
    """Aggregate by ``grain`` and ``period_start`` for all grains in a single pass. Empty periods produce no rows."""
    periods = (
        struct(
            lit(grain).alias("grain"), period_start(col(time_col), grain).alias(PERIOD)
        )
        for grain in grains
    )
    return (
        frame.select("*", inline(array(*periods)))
        .groupBy(*keys, "grain", PERIOD)
        .agg(*_alias_aggregates(aggregates))
    )


def aggregate_blocks(
    series: Series, sizes: Sequence[int], **aggregates: str
) -> DataFrame:
    """Aggregate tumbling windows of ``block_size`` points, indexed by ``block_no``. A partial last window is kept."""
    exploded_df = series.frame.withColumn("block_size", explode(F.expr(literal(sizes))))
    grouped = exploded_df.groupBy(
        *series.keys, "block_size", F.expr("t div block_size").alias("block_no")
    )
    return grouped.agg(*_alias_aggregates(aggregates))


def rolling_sum(column: str, size: int, window: WindowSpec) -> Column:
    """Return the trailing sum of ``size`` points including the current one, or null until the window is full."""
    return when(
        col("t") >= size - 1, F.sum(column).over(window.rowsBetween(1 - size, 0))
    )


def difference(column: str, order: int, window: WindowSpec) -> Column:
    """Return the difference of the given order, which is null for the first ``order`` points."""
    lag_terms = (
        F.lag(column, lag).over(window) * ((-1) ** lag * math.comb(order, lag))
        for lag in range(1, order + 1)
    )
    return sum(lag_terms, col(column))


def with_lag_features(
    series: Series,
    column: str,
    lags: Sequence[int] = (),
    smooths: Sequence[int] = (),
    differences: Sequence[int] = (),
) -> Series:
    """Add ``lag_k``, the trailing mean ``smooth_k`` and the difference ``diff_k`` for each listed k."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {
            **{f"lag_{lag}": F.lag(column, lag).over(window) for lag in lags},
            **{
                f"smooth_{size}": rolling_sum(column, size, window) / size
                for size in smooths
            },
            **{
                f"diff_{order}": difference(column, order, window)
                for order in differences
            },
        }

    return series.with_window(
        build_features, before=max([0, *lags, *smooths, *differences])
    )


def apply_moving_average(
    series: Series, columns: Mapping[str, str], size: int
) -> Series:
    """Add trailing means and drop points without a full window. ``columns`` maps output names to source columns."""
    smoothed = series.with_window(
        lambda window: {
            name: rolling_sum(column, size, window) / size
            for name, column in columns.items()
        },
        size - 1,
    )
    return smoothed.without_first(size - 1)


def standardised(series: Series, column: str, output_col: str) -> Series:
    """Add the column's z-score, using the mean and population standard deviation of each series' training set.

    The result is 0 if the training set is empty or constant.
    """
    train_expr = f"IF(t < n_train, {column}, NULL)"
    with_stats = series.with_totals(
        _mean=f"avg({train_expr})", _deviation=f"stddev_pop({train_expr})"
    )
    scaled = with_stats.with_columns(
        **{output_col: f"IF(_deviation > 0, ({column} - _mean) / _deviation, 0)"}
    )
    return scaled.drop("_mean", "_deviation")


def build_training_windows(
    series: Series, value: Column, sizes: Sequence[int], across_split: bool = False
) -> DataFrame:
    """Return a row per point and ``window_size``, with that many preceding non-null values of its split as ``inputs``.

    With ``across_split``, the first test windows extend into the training set, so that every test point has one.
    """
    max_size = max(sizes)
    with_history = series.with_window(
        lambda window: {
            "inputs": collect_list(value).over(window.rowsBetween(-max_size, -1))
        },
        max_size,
    )
    exploded_df = with_history.frame.withColumn(
        "window_size", explode(F.expr(literal(sizes)))
    )
    history_length_expr = "t" if across_split else "IF(t < n_train, t, t - n_train)"
    full_windows_df = exploded_df.where(f"{history_length_expr} >= window_size")
    return full_windows_df.withColumn(
        "inputs", F.expr("slice(inputs, -int(window_size), int(window_size))")
    )


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in aggregates.items()]
