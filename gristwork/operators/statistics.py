"""Column statistics used to fit most other operators."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, var_pop

from gristwork.functions.sql import literal, quoted
from gristwork.operators.columns import group_columns_by_type, melt, with_column_names
from gristwork.runtime import collect_bounded, map_concurrently

MAX_CLASSES = 1_000


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a numeric column's non-null values. Undefined statistics are None."""

    n: int = 0
    mean: float | None = None
    variance: float | None = None
    minimum: float | None = None
    maximum: float | None = None

    @property
    def varies(self) -> bool:
        """Whether the column has at least two distinct values."""
        return self.minimum != self.maximum

    @property
    def deviation(self) -> float | None:
        """The population standard deviation."""
        return math.sqrt(self.variance) if self.n else None

    @property
    def sample_variance(self) -> float | None:
        """The variance with n - 1 in the denominator."""
        return self.variance * self.n / (self.n - 1) if self.n > 1 else None


def column_moments(frame: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments and range of each column in a single scan. NaN is treated as missing."""
    melted = melt(frame, columns, as_type="double").dropna(subset="value")
    summary = melted.groupBy("position").agg(
        *(stat("value") for stat in (count, avg, var_pop, F.min, F.max))
    )
    # Clamp the mean to [min, max]: rounding error can make it differ from a constant column's only value.
    moments = {
        columns[position]: Moments(n, min(max(mean, low), high), variance, low, high)
        for position, n, mean, variance, low, high in summary.collect()
    }
    return {name: moments.get(name, Moments()) for name in columns}


def find_binary_columns(frame: DataFrame, moments: dict[str, Moments]) -> list[str]:
    """Return the numeric columns with exactly two distinct values, i.e. only their minimum and maximum."""
    non_constant = {name: stats for name, stats in moments.items() if stats.varies}
    if not non_constant:
        return []
    checks = (
        f"every({quoted(name)} IN ({literal(stats.minimum)}, {literal(stats.maximum)}))"
        for name, stats in non_constant.items()
    )
    return [
        name
        for name, is_binary in zip(non_constant, frame.selectExpr(*checks).first())
        if is_binary
    ]


def frequencies(
    frame: DataFrame,
    columns: Sequence[str],
    as_type: str | None = None,
    include_nulls: bool = False,
) -> DataFrame:
    """Return value counts as ``column_name``, ``value`` and ``n``. The columns must have the same type."""
    counts = (
        melt(frame, columns, as_type=as_type)
        .groupBy("position", "value")
        .agg(count("*").alias("n"))
    )
    named_counts = with_column_names(counts, columns).select(
        "column_name", "value", "n"
    )
    return named_counts if include_nulls else named_counts.where("value IS NOT NULL")


def compute_column_modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return the mode of each column, breaking ties by the smallest value. All-null columns are omitted."""

    def collect_modes(same_type_columns: list[str]) -> list[tuple[str, Any]]:
        mode = expr("min(struct(-n AS rarity, value)).value")
        return (
            frequencies(frame, same_type_columns)
            .groupBy("column_name")
            .agg(mode)
            .collect()
        )

    modes_per_type = map_concurrently(
        frame.sparkSession,
        collect_modes,
        group_columns_by_type(frame, columns).values(),
    )
    return {name: mode for rows in modes_per_type for name, mode in rows}


def count_rows_per_class(frame: DataFrame, target: str) -> dict[Any, int]:
    """Return the row count of each non-null class, sorted by class."""
    counts = frame.dropna(subset=quoted(target)).groupBy(quoted(target)).count()
    return dict(sorted(collect_bounded(counts, MAX_CLASSES, f"classes in {target}")))
