"""Feature scaling for the flight measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from gristwork.operators.columns import columns_of_type, union_by_name
from gristwork.operators.distributions import column_box_plots
from gristwork.operators.scaling import Scaler
from gristwork.operators.statistics import column_moments
from gristwork.runtime import run_concurrently, materialize, repartition_small_scan
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

SCALING_METHODS = {"minmax": Scaler.minmax, "maxabs": Scaler.maxabs}
BOX_PLOT_STATISTICS = (
    "minimum",
    "whisker_low",
    "q1",
    "median",
    "q3",
    "whisker_high",
    "maximum",
)


def flight_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply min-max and max-abs scaling to the flight measures for comparison. Writes ``minmax`` and ``maxabs`` as CSV."""
    flights = read_table(spark, data_dir, "flights")
    measures = columns_of_type(flights, DoubleType)
    flights, moments = flights.select(
        "flight_id", *measures, "cancelled"
    ), column_moments(flights, measures)
    scaled_dfs = {
        method: fit(moments)(flights) for method, fit in SCALING_METHODS.items()
    }
    Outputs.of(spark, out_dir, "flight_scaling").write_all(
        csv={method: repartition_small_scan(df) for method, df in scaled_dfs.items()}
    )
    return _union_by_method(scaled_dfs).select(
        "flight_id", "method", *measures, "cancelled"
    )


def flight_scaling_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per flight measure, unscaled (``original``) and for each ``flight_scaling`` method.

    Both methods are linear and increasing, so quartiles and 1.5 * IQR outliers are computed once and only the
    summary statistics are scaled. An all-null measure has counts of 0 and null statistics.
    """
    flights = read_table(spark, data_dir, "flights")
    measures = columns_of_type(flights, DoubleType)
    moments, box_stats = run_concurrently(
        spark,
        lambda: column_moments(flights, measures),
        lambda: materialize(column_box_plots(flights, measures)),
    )
    scaled_stats = {
        method: fit(moments).scale_summary(box_stats, BOX_PLOT_STATISTICS)
        for method, fit in SCALING_METHODS.items()
    }
    combined_df = _union_by_method({"original": box_stats, **scaled_stats})
    return combined_df.selectExpr(
        "method", "column_name", "n", *BOX_PLOT_STATISTICS, "iqr_outliers AS n_outliers"
    )


def scaling_box_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty box plots from ``flight_scaling_boxplots``, labelling the unscaled ones as method ``none``."""
    box_stats = flight_scaling_boxplots(spark, data_dir).where("n > 0")
    return box_stats.replace("original", "none", "method").drop("n", "n_outliers")


def _union_by_method(dfs_by_method: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        df.withColumn("method", lit(method)) for method, df in dfs_by_method.items()
    )
