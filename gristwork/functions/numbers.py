"""Numeric expressions for rounding, ratios, binning and cyclical encoding."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    cos,
    floor,
    least,
    lit,
    rint,
    sin,
    try_divide,
    when,
)


def fast_round(value: Column, decimals: int) -> Column:
    """Round in floating point, which is far cheaper than the decimal arithmetic behind ``round``."""
    scale = float(10**decimals)
    # Adding zero normalises -0.0 to 0.0.
    return rint(value * scale) / scale + 0.0


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Return the ratio of two counts, rounded half to even, or null if ``denominator`` is 0."""
    ratio = try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return bround(ratio, decimals).cast("double")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def equal_width_bin(
    value: Column, low: Column, high: Column, num_bins: Column, fallback_bin: int = 0
) -> Column:
    """Return the 0-based equal-width bin, or ``fallback_bin`` for a zero-width range. The last bin is closed."""
    bin_index = when(
        high > low, least(floor(num_bins * (value - low) / (high - low)), num_bins - 1)
    ).otherwise(fallback_bin)
    return when(value.isNotNull(), bin_index)


def cyclical_features(
    name: str, value: Column, period: float | None, decimals: int | None = None
) -> dict[str, Column]:
    """Encode a periodic value as ``{name}_sin`` and ``{name}_cos`` columns.

    A period of 0 gives an angle of 0, and a period of None gives nulls.
    """
    angle = (
        value * 0.0 if period == 0 else value * math.tau / lit(period).cast("double")
    )
    features = {f"{name}_sin": sin(angle), f"{name}_cos": cos(angle)}
    return (
        features
        if decimals is None
        else {key: fast_round(column, decimals) for key, column in features.items()}
    )
