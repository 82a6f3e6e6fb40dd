"""Column profiles, value counts and class distributions for the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.types import BooleanType, NumericType, StringType

from gristwork.operators.balancing import balance_report
from gristwork.operators.columns import (
    columns_of_type,
    filter_classes,
    require_columns,
    union_by_name,
)
from gristwork.operators.ordering import with_rank
from gristwork.operators.profile import (
    class_counts_by_category,
    column_profile,
    sketch_columns,
    value_counts,
)
from gristwork.operators.statistics import column_moments, find_binary_columns
from gristwork.plans.inputs import INJURY, NO_INJURY
from gristwork.runtime import map_concurrently, repartition_small_scan
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

TARGETS = {"flights": "cancelled", "accidents": "crash_type"}
DATE_STRING_COLUMNS = ("flight_date", "crash_date")
ACCIDENT_CATEGORIES = (
    "traffic_control_device",
    "weather_condition",
    "lighting_condition",
    "first_crash_type",
    "trafficway_type",
    "alignment",
    "roadway_surface_cond",
    "road_defect",
    "intersection_related_i",
    "damage",
    "prim_contributory_cause",
    "most_severe_injury",
)


def run_report_per_table(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    report_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Run a report on several tables concurrently and union the results, adding a ``table_name`` column."""

    def run_report(table_name: str) -> DataFrame:
        return report_fn(table_name, read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_by_name(map_concurrently(spark, run_report, table_names))


def dimensionality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile flights, accidents and traffic counts: table size, variable types, missing values and a likely target.

    Writes ``variables`` and ``kinds`` (the number of variables of each type) to one directory per table.
    """
    outputs = Outputs.of(spark, out_dir, "dimensionality_report")

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        profile = column_profile(df, df.columns[1:])
        type_counts = profile.groupBy("kind").agg(count("*").alias("n_variables"))
        outputs.section(table_name).write_all(
            {"variables": profile, "kinds": type_counts}
        )
        return profile

    return run_report_per_table(
        spark, data_dir, ("flights", "accidents", "traffic_counts"), profile_table
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each flight variable's distinct count and quartiles in one scan, for when exact results are too costly."""
    flights = read_table(spark, data_dir, "flights").drop("flight_id")
    return sketch_columns(repartition_small_scan(flights), flights.columns)


def symbolic_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the categorical and binary flight and accident variables, ranked by frequency."""

    def count_values(_: str, df: DataFrame) -> DataFrame:
        numeric_columns = columns_of_type(df, NumericType, without=df.columns[:1])
        categorical_columns = columns_of_type(
            df, StringType, BooleanType, without=DATE_STRING_COLUMNS
        )
        return value_counts(
            df,
            categorical_columns
            + find_binary_columns(df, column_moments(df, numeric_columns)),
        )

    counts = run_report_per_table(spark, data_dir, TARGETS, count_values)
    ranked_df = with_rank(
        counts, ["table_name", "column_name"], [desc("n"), "value_text"], "value_rank"
    )
    return ranked_df.select(*counts.columns, "value_rank")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report class counts and the minority-to-majority ratio for both targets, to show whether they need rebalancing."""
    return run_report_per_table(
        spark,
        data_dir,
        TARGETS,
        lambda table_name, df: balance_report(df, TARGETS[table_name]),
    )


def injury_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class proportions per category of each accident feature, ranked by descending injury rate."""
    accidents = read_table(spark, data_dir, "accidents")
    require_columns(accidents, [*ACCIDENT_CATEGORIES, "crash_type"])
    labelled_df = filter_classes(accidents, "crash_type", [NO_INJURY, INJURY])
    rates_df = class_counts_by_category(
        labelled_df, ACCIDENT_CATEGORIES, col("crash_type") == INJURY
    ).selectExpr(
        "feature",
        "category",
        "n",
        "n_positive / n AS share_injury",
        "(n - n_positive) / n AS share_no_injury",
    )
    ranked_df = with_rank(
        rates_df, ["feature"], ["share_no_injury", "category"], "category_rank"
    )
    return ranked_df.selectExpr(
        *rates_df.columns, "category_rank", "category_rank <= 15 AS in_top_15"
    )
