"""Tests for the physical plan properties that determine job performance at scale."""

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gristwork.catalog import JOBS
from gristwork.operators.sampling import split_stratified
from gristwork.plans.traffic.readings import LatestReadings
from gristwork.runtime import get_group_split_threshold
from gristwork.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_short_series_use_single_shuffle_and_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(JOBS["series_decompose"](spark, data_dir))
    assert plan.count("Exchange") == 1
    assert (
        "ReadSchema: struct<reading_id:bigint,sensor_id:bigint,slot_start:timestamp_ntz,total:bigint>"
        in plan
    )


def test_long_series_window_partitions_are_limited_to_block_plus_overlap(
    cramped, data_dir
):
    def count_partition_rows(window):
        return {"seen": count("*").over(window.rowsBetween(-(2**63), 2**63))}

    series = (
        LatestReadings.complete(cramped, data_dir)
        .series()
        .with_window(count_partition_rows, before=5, after=2)
    )
    max_series_length, max_partition_rows = series.frame.agg(
        F.max("n"), F.max("seen")
    ).first()
    assert (
        max_partition_rows == get_group_split_threshold(cramped) + 7 < max_series_length
    )


def test_exact_stratified_split_does_not_shuffle_table(spark, data_dir, plan_of):
    flights_df = read_table(spark, data_dir, "flights")
    assert "Exchange" not in plan_of(
        split_stratified(flights_df, "flight_id", "cancelled", Fraction(7, 10))
    )
