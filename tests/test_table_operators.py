"""Tests for DataFrame operators on small tables with hand-computed expected results."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from gristwork.operators import columns, hierarchy, sampling
from gristwork.operators.joins import SALT_COLUMN, LookupTable, salt_hot_keys
from gristwork.operators.ordering import with_position, with_running_totals
from gristwork.operators.scaling import Scaler
from gristwork.operators.selection import (
    FeatureCorrelations,
    select_by_population_variance,
    select_by_sample_variance,
)
from gristwork.operators.statistics import column_moments
from gristwork.runtime import create_local_table


def table(spark, schema, *column_values):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return create_local_table(
        spark, (dict(zip(column_names, row)) for row in zip(*column_values)), schema
    )


def column(df, name):
    return [row[name] for row in df.collect()]


def test_positions_and_running_totals_span_partitions(cramped):
    df = (
        cramped.range(300)
        .selectExpr("id", "IF(id % 10 = 0, NULL, 'hot') AS kind")
        .repartition(5)
    )
    positions_df = with_position(df, [desc("id")], "place")
    assert positions_df.rdd.getNumPartitions() > 1
    assert all(row.place == 299 - row.id for row in positions_df.collect())
    totals = (
        with_running_totals(df, ["kind"], ["id"], {"total": col("id")})
        .orderBy("id")
        .collect()
    )
    for kind in (None, "hot"):
        group_rows = [row for row in totals if row.kind == kind]
        assert [row.total for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )


def test_salting_splits_hot_keys_without_dropping_rows(cramped):
    skewed_df = cramped.range(900).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = cramped.range(500).selectExpr("id AS key", "-id AS name")
    salted_df, replicated_df = salt_hot_keys(skewed_df, lookup_df, "key")
    assert max(Counter(salted_df.select("key", SALT_COLUMN).collect()).values()) < 100
    assert replicated_df.count() < 510
    joined_rows = LookupTable.measured(lookup_df).join(skewed_df, "key").collect()
    assert len(joined_rows) == 900
    assert all(
        row.name == (-row.key if row.key is not None and row.key < 500 else None)
        for row in joined_rows
    )


def test_stratified_sample_sizes_are_exact_across_multiple_passes(spark):
    df = spark.range(1_500_000).selectExpr("id", "id % 1000 = 0 AS rare")
    sampled_df = sampling.sample_per_class(
        df, "id", "rare", {False: Fraction(1, 3), True: 7}
    )
    assert dict(sampled_df.groupBy("rare").count().collect()) == {
        False: 499_500,
        True: 7,
    }


def test_ranges_are_right_closed_and_first_matching_keyword_takes_precedence(spark):
    df = table(
        spark,
        "delay double, road string",
        [0, 15, 15.5, None],
        ["not divided", "Divided", "ramp", None],
    )
    levels = {
        "delay": {"band": hierarchy.range_rules([0, 15], ["none", "short", "long"])},
        "road": {
            "kind": hierarchy.keyword_rules(
                {"split": ["divided"], "plain": ["not divided"]}
            ),
            "known": hierarchy.lookup_rules({"yes": ["ramp"]}, "no"),
        },
    }
    labelled_df = hierarchy.with_hierarchy_levels(df, levels, null_label="?")
    assert column(labelled_df, "delay_band") == ["none", "short", "long", "?"]
    assert column(labelled_df, "road_kind") == ["split", "split", "ramp", "?"]
    assert column(labelled_df, "road_known") == ["no", "no", "yes", "?"]


def test_scalers_preserve_nulls_and_handle_constant_columns(spark):
    df = table(
        spark,
        "a double, b double, flat double, none double",
        [-2, 2, None],
        [0, 6, 3],
        [5, 5, None],
        [None] * 3,
    )
    moments = column_moments(df, df.columns)
    assert column(Scaler.standard(moments)(df), "b") == pytest.approx(
        [-1.224745, 1.224745, 0]
    )
    assert Scaler.minmax(moments)(df).collect() == [
        (0, 0, 0, None),
        (1, 1, 0, None),
        (None, 0.5, None, None),
    ]
    assert Scaler.maxabs(moments)(df).collect() == [
        (0, 0.25, 1, None),
        (1, 1, 1, None),
        (None, 0.625, None, None),
    ]


def test_variance_and_correlation_selectors_differ_as_documented(spark):
    df = table(spark, "a double, b double, c double", [0, 1], [0, 1], [0, 1])
    moments = column_moments(df, ["a"])
    assert (
        select_by_sample_variance(moments, 0.4),
        select_by_population_variance(moments, 0.4),
    ) == (["a"], [])
    corr_ab = FeatureCorrelations.of(df, ["a", "b"])
    corr_abc = FeatureCorrelations.of(df, ["a", "b", "c"])
    assert (corr_ab.kept_by_partners(1), corr_abc.kept_by_partners(1)) == (
        ["a", "b"],
        [],
    )
    assert corr_ab.kept_by_order(0.9) == corr_abc.kept_by_order(0.9) == ["a"]
