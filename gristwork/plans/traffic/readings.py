"""Build the time series shared by the traffic and forecasting jobs from raw sensor readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from gristwork.operators.columns import get_latest_rows
from gristwork.operators.series.table import PartitionLayout, Series
from gristwork.operators.series.transforms import PERIOD, resample, apply_moving_average
from gristwork.sources.tables import read_table

SENSOR, SLOT = "sensor_id", "slot_start"
VEHICLE_COUNTS = ("car_count", "bike_count", "bus_count", "truck_count")
COUNTS = (*VEHICLE_COUNTS, "total")

# Forecasts use 30-minute sums smoothed with a 15-point moving average, holding out the last 10% as the test set.
FORECAST_GRAIN = "30min"
SMOOTHING_POINTS = 15
TRAIN_FRACTION = Fraction(9, 10)


@dataclass(frozen=True)
class LatestReadings:
    """Sensor readings deduplicated by sensor and time slot, keeping the row with the highest ``reading_id``."""

    frame: DataFrame
    layout: PartitionLayout

    @classmethod
    def of(cls, raw_df: DataFrame, columns: Sequence[str]) -> LatestReadings:
        """Deduplicate raw readings. A correction replaces the entire row, even if it contains nulls."""
        layout = PartitionLayout.measure(raw_df, [SENSOR])
        partitioned_df = layout.arrange(
            raw_df.select(SENSOR, SLOT, "reading_id", *columns)
        )
        return cls(
            get_latest_rows(partitioned_df, [SENSOR, SLOT], "reading_id"), layout
        )

    @classmethod
    def complete(
        cls,
        spark: SparkSession,
        data_dir: str,
        count_columns: Sequence[str] = ("total",),
    ) -> LatestReadings:
        """Load the latest readings from ``traffic_counts``, dropping rows with a null in any of ``count_columns``."""
        readings = cls.of(read_table(spark, data_dir, "traffic_counts"), count_columns)
        return cls(readings.frame.dropna(subset=list(count_columns)), readings.layout)

    def series(self) -> Series:
        """Return one time series per sensor, with one row per time slot."""
        return Series.of(self.frame, [SENSOR], SLOT, self.layout)

    def summed(self, *grains: str) -> Series:
        """Sum each count per non-empty period. Series are keyed by sensor, and by ``grain`` if several are given."""
        aggregates = {
            name: f"sum({name})" for name in self.frame.columns if name in COUNTS
        }
        resampled_df = resample(self.frame, [SENSOR], SLOT, grains, **aggregates)
        if len(grains) == 1:
            return Series.of(resampled_df.drop("grain"), [SENSOR], PERIOD, self.layout)
        return Series.of(resampled_df, [SENSOR, "grain"], PERIOD, self.layout)


def load_smoothed_totals(spark: SparkSession, data_dir: str) -> Series:
    """Load each sensor's 30-minute ``total`` and its moving average, ``actual``, with a train/test split for forecasting."""
    resampled = LatestReadings.complete(spark, data_dir).summed(FORECAST_GRAIN)
    return apply_moving_average(
        resampled, {"actual": "total"}, SMOOTHING_POINTS
    ).with_split(TRAIN_FRACTION)


def load_smoothed_counts(spark: SparkSession, data_dir: str) -> Series:
    """Load each sensor's moving averages of all five counts with a train/test split, skipping incomplete readings."""
    resampled = LatestReadings.complete(spark, data_dir, COUNTS).summed(FORECAST_GRAIN)
    return apply_moving_average(
        resampled, dict(zip(COUNTS, COUNTS)), SMOOTHING_POINTS
    ).with_split(TRAIN_FRACTION)
