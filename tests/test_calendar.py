"""Tests for time series gap filling and calendar resampling against pandas."""

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from gristwork.plans.traffic.transforms import (
    series_calendar_resample,
    traffic_gap_fill,
)

# Synthetic readings: a multi-year gap, a total updated to null, a correction, a zero, and two slots in one 15-minute period.
READINGS = [
    (1, 1, "2019-12-31 23:50", 5),
    (2, 1, "2019-12-31 23:45", 2),
    (3, 1, "2020-01-01 00:30", 0),
    (4, 1, "2021-06-01 00:00", 9),
    (5, 1, "2021-06-01 00:00", None),
    (7, 1, "2023-10-01 02:30", 4),
    (6, 1, "2023-10-01 02:30", 1),
    (8, 2, "2020-01-01 00:00", 3),
    (9, 3, "2020-01-01 00:00", None),
]
TOTALS = pd.Series(
    [5, 2, 0, 4], pd.to_datetime([READINGS[i][2] for i in (0, 1, 2, 5)])
).sort_index()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("outage")
    readings = pd.DataFrame(
        READINGS * 2, columns=["reading_id", "sensor_id", "slot_start", "total"]
    )
    readings.astype({"slot_start": "datetime64[us]", "total": "Int64"}).to_parquet(
        data_dir / "traffic_counts.parquet"
    )
    return str(data_dir)


def test_forward_fills_multi_year_gap(either, folder):
    filled = (
        traffic_gap_fill(either, folder)
        .toArrow()
        .to_pandas()
        .sort_values("period_start")
    )
    expected = TOTALS.resample("15min").sum(min_count=1)
    actual = filled.query("sensor_id == 1")
    assert (
        filled.sensor_id.value_counts().to_dict() == {1: len(expected), 2: 1}
        and len(expected) > 130_000
    )
    assert list(actual.period_start) == list(expected.index) and list(
        actual.total.fillna(-1)
    ) == list(expected.fillna(-1))
    assert list(actual.filled) == list(expected.ffill()) and list(
        actual.is_gap
    ) == list(expected.isna())
    assert list(actual.gap_length) == [
        0,
        2,
        2,
        0,
        *[len(expected) - 5] * (len(expected) - 5),
        0,
    ]


def test_long_gap_does_not_cause_partition_skew(cramped, folder):
    partition_counts = (
        traffic_gap_fill(cramped, folder)
        .where("is_gap")
        .groupBy(spark_partition_id())
        .count()
        .toPandas()
    )
    assert partition_counts["count"].max() < 0.4 * partition_counts["count"].sum()


def test_resampling_can_include_empty_periods_at_every_grain(spark, folder):
    periods = (
        series_calendar_resample(spark, folder, empty_periods=True)
        .where("sensor_id = 1")
        .toArrow()
        .to_pandas()
    )
    for grain, rule in {
        "30min": "30min",
        "hour": "h",
        "day": "D",
        "week": "W-MON",
        "month": "MS",
    }.items():
        expected = TOTALS.resample(rule, closed="left", label="left").count()
        actual = periods[periods.grain == grain].sort_values("period_start")
        assert list(actual.period_start) == list(expected.index) and list(
            actual.n
        ) == list(expected)
        assert list(actual.total_sum.isna()) == list(expected == 0)
