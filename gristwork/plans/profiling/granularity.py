"""Row counts and labels at each hierarchy level, used to choose a granularity for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, weekday

from gristwork.functions.dates import (
    clock_minutes,
    day_first_date,
    month_first_timestamp,
)
from gristwork.operators.hierarchy import (
    DAY_OF_MONTH_LEVELS,
    DAY_OF_WEEK_LEVELS,
    HOUR_LEVELS,
    MONTH_LEVELS,
    count_by_date_part,
    count_by_level,
    with_date_parts,
    with_hierarchy_levels,
)
from gristwork.plans.profiling.variables import run_report_per_table
from gristwork.runtime import repartition_small_scan
from gristwork.sources.outputs import Outputs
from gristwork.sources.settings import read_hierarchies
from gristwork.sources.tables import read_table


def flight_granularity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count flights at every level that ``hierarchy_rules`` defines for their columns. Writes ``counts``."""
    return _write_granularity_report(spark, data_dir, "flights", out_dir)


def accident_granularity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count accidents at every level that ``hierarchy_rules`` defines for their columns. Writes ``counts``."""
    return _write_granularity_report(spark, data_dir, "accidents", out_dir)


def date_granularity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights and accidents by year, quarter, month and day of month, skipping invalid date strings."""
    date_exprs = {
        "flights": day_first_date(col("flight_date")),
        "accidents": month_first_timestamp(col("crash_date")),
    }
    return run_report_per_table(
        spark,
        data_dir,
        date_exprs,
        lambda table_name, df: count_by_date_part(df, date_exprs[table_name]),
    )


def accident_level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every accident at each level of ``hierarchy_rules``, so that a coarser level can replace a column."""
    hierarchies = read_hierarchies(spark, data_dir, "accidents")
    accidents = read_table(spark, data_dir, "accidents").select(
        "crash_id", *hierarchies
    )
    return with_hierarchy_levels(repartition_small_scan(accidents), hierarchies).drop(
        *hierarchies
    )


def flight_calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each flight's date parts and scheduled departure hour, along with their built-in hierarchy levels."""
    date = day_first_date(col("flight_date"))
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id",
        date.alias("date"),
        floor(clock_minutes(col("crs_dep_time")) / 60).alias("hour"),
    )
    date_parts_df = with_date_parts(
        repartition_small_scan(flights), ["date"]
    ).withColumn("weekday", weekday("date") + 1)
    hierarchies = {
        "date_month": MONTH_LEVELS,
        "date_day": DAY_OF_MONTH_LEVELS,
        "weekday": DAY_OF_WEEK_LEVELS,
        "hour": HOUR_LEVELS,
    }
    return with_hierarchy_levels(date_parts_df, hierarchies)


def _write_granularity_report(
    spark: SparkSession, data_dir: str, table_name: str, out_dir: str | None
) -> DataFrame:
    counts = count_by_level(
        read_table(spark, data_dir, table_name),
        read_hierarchies(spark, data_dir, table_name),
    )
    return Outputs.of(spark, out_dir, f"{table_name}_granularity").write(
        "counts", counts
    )
