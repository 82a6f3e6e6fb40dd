"""Pairwise sparsity and correlation reports for the flight and accident variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, NumericType

from gristwork.functions.text import lookup_code
from gristwork.operators.columns import columns_of_type, drop_null_rows
from gristwork.operators.pairs import (
    correlations,
    equal_width_bins,
    pair_cells,
    pair_coverage,
)
from gristwork.operators.statistics import frequencies
from gristwork.runtime import run_concurrently
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

SPARSITY_BINS = 20


def flight_sparsity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of a 20x20 grid that each pair of flight measures occupies, overall and per class.

    Writes the row count of each occupied cell to ``cells``, which can be used to draw scatter plots.
    """
    flights = read_table(spark, data_dir, "flights")
    measures = sorted(columns_of_type(flights, DoubleType))
    class_label = expr(
        "CASE WHEN cancelled THEN 'cancelled' WHEN NOT cancelled THEN 'flown' END"
    )
    cell_counts = pair_cells(
        equal_width_bins(flights, measures, SPARSITY_BINS), measures, class_label, "all"
    )
    coverage = pair_coverage(
        Outputs.of(spark, out_dir, "flight_sparsity_report").write("cells", cell_counts)
    )
    return coverage.withColumn(
        "occupied_share", col("occupied_cells") / SPARSITY_BINS**2
    )


def accident_sparsity_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of possible value combinations observed per pair of accident variables, overall and per class.

    Writes the row count of each occupied cell to ``cells``.
    """
    accidents = read_table(spark, data_dir, "accidents")
    variables = sorted(
        set(accidents.columns) - {"crash_id", "crash_date", "crash_type"}
    )
    strings_df = accidents.selectExpr(
        "crash_type", *(f"string({name}) AS {name}" for name in variables)
    )
    outputs = Outputs.of(spark, out_dir, "accident_sparsity_report")
    cell_counts, distinct_counts = run_concurrently(
        spark,
        lambda: outputs.write(
            "cells", pair_cells(strings_df, variables, col("crash_type"), "(all)")
        ),
        frequencies(strings_df, variables).groupBy("column_name").count().collect,
    )
    cardinality_a, cardinality_b = (
        lookup_code(column, dict(distinct_counts)).cast("long")
        for column in ("column_a", "column_b")
    )
    coverage = pair_coverage(cell_counts).withColumn(
        "possible_cells", cardinality_a * cardinality_b
    )
    return coverage.withColumn(
        "occupied_share", col("occupied_cells") / col("possible_cells")
    )


def crash_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the encoded accident variables and the target, excluding nulls pairwise."""
    records = read_table(spark, data_dir, "crash_features")
    return correlations(
        records, sorted(columns_of_type(records, NumericType, without=["record_id"]))
    )


def flight_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations among the numeric flight variables, excluding rows with a null in any of them."""
    flights = read_table(spark, data_dir, "flights")
    variables = sorted(columns_of_type(flights, NumericType, without=["flight_id"]))
    return correlations(drop_null_rows(flights, variables), variables)
