"""Feature scalers, fitted on one table's moments and applied to any. Nulls are preserved and values are not clipped."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gristwork.functions.sql import literal, quoted
from gristwork.operators.columns import with_sql_columns
from gristwork.operators.statistics import Moments


@dataclass(frozen=True)
class Scaler:
    """Computes ``(value - offset) / scale`` per column. A scale of 0 yields 0, and a scale of None yields null."""

    steps: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def standard(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Create a scaler that standardises each column to mean 0 and population standard deviation 1."""
        return cls(
            {name: (stats.mean, stats.deviation) for name, stats in moments.items()}
        )

    @classmethod
    def minmax(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Create a scaler that maps each column's minimum to 0 and its maximum to 1."""
        return cls(
            {
                name: (
                    stats.minimum,
                    stats.maximum - stats.minimum if stats.n else None,
                )
                for name, stats in moments.items()
            }
        )

    @classmethod
    def maxabs(cls, moments: Mapping[str, Moments]) -> Scaler:
        """Create a scaler that maps each column's maximum to 1, after a shared shift makes all columns non-negative."""
        offset = min([0.0, *(stats.minimum for stats in moments.values() if stats.n)])
        return cls(
            {
                name: (offset, stats.maximum - offset if stats.n else None)
                for name, stats in moments.items()
            }
        )

    def __call__(self, frame: DataFrame) -> DataFrame:
        return with_sql_columns(
            frame, {name: self._scaled(name, quoted(name)) for name in self.steps}
        )

    def scale_summary(
        self, summary_df: DataFrame, stat_cols: Iterable[str]
    ) -> DataFrame:
        """Scale the ``stat_cols``, such as quartiles, of a summary table with one row per ``column_name``."""

        def build_scaled_sql(stat_col: str) -> str:
            cases = (
                f"WHEN {literal(name)} THEN {self._scaled(name, quoted(stat_col))}"
                for name in self.steps
            )
            return f"CASE column_name {' '.join(cases)} END"

        return (
            with_sql_columns(
                summary_df,
                {stat_col: build_scaled_sql(stat_col) for stat_col in stat_cols},
            )
            if self.steps
            else summary_df
        )

    def _scaled(self, name: str, value_sql: str) -> str:
        offset, scale = self.steps[name]
        return (
            f"nvl2({value_sql}, 0D, NULL)"
            if scale == 0
            else f"(double({value_sql}) - {literal(offset)}) / {literal(scale)}"
        )
