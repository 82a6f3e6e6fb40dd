"""Seeded, exact-size samples and splits of the flight data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from gristwork.operators.columns import move_column_to_end, union_by_name
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN, TrainTestSplit
from gristwork.operators.ordering import with_rank
from gristwork.operators.sampling import (
    RowSampler,
    lookup_class_count,
    allocate_proportional_quotas,
    shuffle_rows,
)
from gristwork.plans.inputs import TRAIN_FRACTION
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import read_table

SAMPLE_FRACTION = Fraction(1, 8)
STRATIFIED_FRACTION = Fraction(1, 100)
NON_CANCELLED_FRACTION = Fraction(2, 5)


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a uniform sample of exactly one eighth of the flights, numbered in random order."""
    flights = read_table(spark, data_dir, "flights").select(
        "flight_id", "origin_airport_id", "cancelled"
    )
    sampler = RowSampler(flights, "flight_id")
    sampled_df = shuffle_rows(
        flights.where(sampler.winners(round(SAMPLE_FRACTION * sampler.total))),
        "flight_id",
        "sample_no",
    )
    return sampled_df.select(
        "sample_no", *flights.columns, lit(sampler.total).cast("long").alias("n_source")
    )


def sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw exactly 1% of the flights, stratified by ``cancelled`` to preserve the class proportions."""
    flights = read_table(spark, data_dir, "flights").select("flight_id", "cancelled")
    sampler = RowSampler(flights, "flight_id", "cancelled")
    quotas = allocate_proportional_quotas(sampler.sizes, STRATIFIED_FRACTION)
    sampled_df = with_rank(
        flights.where(sampler.winners(quotas)),
        ["cancelled"],
        [sampler.lots, "flight_id"],
        "place",
    )
    return sampled_df.select(
        "cancelled",
        (col("place") - 1).alias("draw_no"),
        "flight_id",
        lookup_class_count("cancelled", sampler.sizes).alias("class_size"),
        lookup_class_count("cancelled", quotas).alias("quota"),
    )


def flight_downsample_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep all cancelled flights and 40% of the others, shuffle them, and make a stratified 70/30 train/test split.

    Returns each flight's split assignment. Writes the sample to ``shuffled``, and as CSV to ``train`` and ``test``.
    """
    flights = move_column_to_end(
        read_table(spark, data_dir, "flights").where("cancelled IS NOT NULL"),
        "cancelled",
    )
    sampler = RowSampler(flights, "flight_id", "cancelled")
    sample_sizes = {
        cancelled: size if cancelled else round(NON_CANCELLED_FRACTION * size)
        for cancelled, size in sampler.sizes.items()
    }
    train_sizes = allocate_proportional_quotas(sample_sizes, TRAIN_FRACTION)
    is_sampled = sampler.winners(sample_sizes)
    is_train = sampler.winners(train_sizes)

    sampled_df = shuffle_rows(flights.where(is_sampled), "flight_id", "row_position")
    sampled_df = sampled_df.withColumn(
        SPLIT_COLUMN, when(is_train, TRAIN).otherwise(TEST)
    )
    dataset = TrainTestSplit.from_split(
        sampled_df.drop("row_position"), "flight_id", "cancelled"
    )
    written_dfs = Outputs.of(spark, out_dir, "flight_downsample_split").write_all(
        {"shuffled": sampled_df}, csv=dataset.sides
    )
    return union_by_name(
        [
            written_dfs["shuffled"],
            flights.where(~is_sampled).withColumn(SPLIT_COLUMN, lit("unused")),
        ]
    ).select(
        "flight_id",
        "cancelled",
        lookup_class_count("cancelled", sample_sizes).alias("class_kept"),
        lookup_class_count("cancelled", train_sizes).alias("class_train"),
        SPLIT_COLUMN,
        "row_position",
    )
