"""Per-sensor time series reports: size, distribution, stationarity, autocorrelation, seasonality and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gristwork.operators.distributions import Distributions, bin_counts
from gristwork.operators.encoding import encode_cyclical, encode_with_mapping
from gristwork.operators.hierarchy import DAY_NAMES
from gristwork.operators.series.analysis import (
    compute_autocorrelations,
    decompose,
    with_mean_band,
    with_segment_means,
)
from gristwork.operators.series.stationarity import run_adf_test
from gristwork.operators.series.transforms import PERIOD, aggregate_blocks
from gristwork.plans.traffic.readings import COUNTS, SENSOR, SLOT, LatestReadings
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

# Number of 15-minute intervals in an hour, a day and a week.
BLOCK_SIZES = (4, 96, 672)
TRAFFIC_SITUATIONS = ("low", "normal", "high", "heavy")
HISTOGRAM_BINS = 20
SEASONAL_PERIODS = {"hour": 24, "day": 7}
NUM_SEGMENTS = 10


def traffic_dimensionality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the readings and aggregate each series into fixed-size blocks of an hour's, a day's and a week's readings.

    Writes these to ``blocks``, partitioned by block size, and each sensor's row count and time range to ``extents``.
    """
    ordered_categories = {
        "traffic_situation": TRAFFIC_SITUATIONS,
        "day_name": DAY_NAMES,
    }
    encodings = {
        column: {category: code for code, category in enumerate(categories)}
        for column, categories in ordered_categories.items()
    }
    encoded_df = encode_with_mapping(
        read_table(spark, data_dir, "traffic_counts"), encodings
    )
    series = LatestReadings.of(encoded_df, [*COUNTS, *ordered_categories]).series()
    blocks = aggregate_blocks(
        series.map(lambda df: encode_cyclical(df, {"day_name": (0, len(DAY_NAMES))})),
        BLOCK_SIZES,
        n="count(*)",
        first_slot=f"min({SLOT})",
        last_slot=f"max({SLOT})",
        **{name: f"coalesce(sum({name}), 0)" for name in COUNTS},
        situation="avg(traffic_situation)",
        day_sin="avg(day_name_sin)",
        day_cos="avg(day_name_cos)",
    )
    outputs = Outputs.of(spark, out_dir, "traffic_dimensionality_report")
    written_df = outputs.write("blocks", blocks, partition_by=["block_size"])
    weekly_by_sensor = written_df.where(col("block_size") == max(BLOCK_SIZES)).groupBy(
        SENSOR
    )
    extent_aggs = (
        F.sum("n").alias("n"),
        F.min("first_slot").alias("first_slot"),
        F.max("last_slot").alias("last_slot"),
    )
    outputs.write("extents", weekly_by_sensor.agg(*extent_aggs))
    return written_df


def traffic_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each sensor's totals per reading and per block, with exact quartiles and a histogram."""
    block_totals = aggregate_blocks(
        LatestReadings.complete(spark, data_dir).series(),
        (1, *BLOCK_SIZES),
        total="sum(total)",
    )
    distributions = Distributions.of_groups(
        block_totals, [SENSOR, "block_size"], "total"
    )
    summary = distributions.describe(bin_counts(HISTOGRAM_BINS).alias("histogram"))
    return summary.select(
        SENSOR,
        "block_size",
        "n",
        "mean",
        "std",
        "minimum",
        "q1",
        "median",
        "q3",
        "maximum",
        "histogram",
    )


def traffic_stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ADF stationarity test on each sensor's 15-minute, hourly and daily totals to see if they need differencing."""
    return run_adf_test(
        LatestReadings.complete(spark, data_dir).summed("15min", "hour", "day"), "total"
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each sensor's hourly totals for lags of up to one day."""
    return compute_autocorrelations(
        LatestReadings.complete(spark, data_dir).summed("hour"),
        "total",
        SEASONAL_PERIODS["hour"],
    )


def series_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sensor's hourly and daily totals into trend, seasonal (daily or weekly) and residual components."""
    components = decompose(
        LatestReadings.complete(spark, data_dir).summed(*SEASONAL_PERIODS),
        "total",
        "grain",
        SEASONAL_PERIODS,
    )
    return components.frame.selectExpr(
        SENSOR, "grain", PERIOD, "total AS observed", "trend", "seasonal", "residual"
    )


def series_segment_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the series mean, segment mean (ten segments) and a standard deviation band to hourly totals to show drift."""
    hourly = LatestReadings.complete(spark, data_dir).summed("hour")
    return with_segment_means(
        with_mean_band(hourly, "total"), "total", NUM_SEGMENTS
    ).frame.selectExpr(
        SENSOR,
        f"{PERIOD} AS hour_start",
        "total",
        "segment_no",
        "segment_mean",
        "series_mean",
        "band_low",
        "band_high",
    )
