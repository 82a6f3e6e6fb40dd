"""Distribution reports for the numeric flight variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, NumericType

from gristwork.operators.columns import columns_of_type
from gristwork.operators.distributions import Distributions, column_box_plots
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

DENSITY_BINS = 20


def flight_distribution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box plot statistics and two outlier counts for each non-binary numeric flight variable.

    The outlier thresholds are 1.5 * IQR beyond the quartiles and 2 standard deviations from the mean. Writes ``report``.
    """
    flights = read_table(spark, data_dir, "flights")
    box_stats = column_box_plots(
        flights, columns_of_type(flights, NumericType, without=["flight_id"])
    )
    report = box_stats.where("n_distinct <> 2").select(
        *(
            "column_name",
            "n",
            "mean",
            "std",
            "minimum",
            "q1",
            "median",
            "q3",
            "maximum",
        ),
        *("whisker_low", "whisker_high", "iqr_outliers", "stdev_outliers"),
    )
    return Outputs.of(spark, out_dir, "flight_distribution_report").write(
        "report", report
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of each flight measure, choosing the number of bins from its sample size and spread."""
    histograms = _load_flight_distributions(spark, data_dir).histograms()
    return histograms.select(
        "column_name", "bin_no", "n_bins", "bin_low", "bin_high", "n_values"
    )


def distribution_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fitted normal and exponential densities with the empirical density of each flight measure."""
    return _load_flight_distributions(spark, data_dir).densities(DENSITY_BINS)


def lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shifted log-normal distribution, which suits right-skewed data, to each flight measure."""
    return _load_flight_distributions(spark, data_dir).lognormals()


def lognormal_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fitted log-normal density with the empirical density of each flight measure.

    Each of a measure's 20 bins includes the fitted ``shift``, ``mu`` and ``sigma``. Binary measures are excluded.
    """
    return _load_flight_distributions(spark, data_dir).lognormal_densities(DENSITY_BINS)


def _load_flight_distributions(spark: SparkSession, data_dir: str) -> Distributions:
    flights = read_table(spark, data_dir, "flights")
    return Distributions.of_columns(flights, columns_of_type(flights, DoubleType))
