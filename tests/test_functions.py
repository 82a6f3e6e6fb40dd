"""Tests for column expressions on synthetic edge-case values."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from gristwork.functions import dates, numbers, text
from gristwork.functions.sql import literal
from gristwork.runtime import create_local_table


def evaluate(spark, function, data_type, values):
    df = create_local_table(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    ("function", "data_type", "cases"),
    [
        (
            text.text_flag,
            "string",
            {
                " Sim ": 1,
                "SÍM": 1,
                "não": 0,
                "2": 1,
                "-1": 1,
                "00": 0,
                "1.5": 0,
                "": 0,
                None: 0,
            },
        ),
        (text.number_flag, "double", {0.5: 0, -1.5: 1, None: 0}),
        (
            text.is_unknown,
            "string",
            {"UNKNOWN": True, " unknown\t": True, "x": False, None: None},
        ),
        (
            dates.clock_minutes,
            "double",
            {
                600.0: 360,
                959.7: 599,
                2400.0: None,
                1275.0: None,
                -0.5: None,
                None: None,
            },
        ),
        (
            dates.block_start,
            "string",
            {" 0700-0759": 700, "0600": 600, "late-night": 9999, "-": 9999},
        ),
        (
            dates.day_first_date,
            "string",
            {"29/02-2024": date(2024, 2, 29), "29-02-2023": None, "1-2-2023": None},
        ),
        (
            dates.month_first_timestamp,
            "string",
            {
                "10/01/2023 02:30:00 AM": datetime(2023, 10, 1, 2, 30),
                "10/01/2023 13:00:00 PM": None,
                "": None,
            },
        ),
        (
            dates.epoch_seconds,
            "timestamp_ntz",
            {
                datetime(1969, 12, 31, 23): -3600,
                datetime(2023, 10, 1, 2, 30): 1696127400,
            },
        ),
        (
            lambda x: numbers.rounded_ratio(x, lit(200), 2),
            "bigint",
            {1: 0.0, 3: 0.02, 25: 0.12, 115: 0.58},
        ),
    ],
)
def test_expression_returns_expected_values(either, function, data_type, cases):
    assert evaluate(either, function, data_type, cases) == list(cases.values())


def test_period_start_ignores_session_time_zone(cramped):
    dst_gap_timestamp = datetime(2023, 10, 1, 2, 45)
    expected_starts = {
        "30min": (10, 1, 2, 30),
        "hour": (10, 1, 2),
        "day": (10, 1),
        "week": (9, 25),
        "month": (10, 1),
        "year": (1, 1),
    }
    for grain, start in expected_starts.items():
        actual = evaluate(
            cramped,
            lambda x: dates.period_start(x, grain),
            "timestamp_ntz",
            [dst_gap_timestamp],
        )
        assert actual == [datetime(2023, *start)]
    with pytest.raises(ValueError, match="Unknown grain"):
        dates.period_start(col("x"), "7min")


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=12)
        | st.floats(allow_nan=False)
        | st.integers(-(2**63), 2**63 - 1),
        max_size=20,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "${spark.app.name}", "it's \\' \\%", True, None]
    assert (
        list(
            create_local_table(spark, [{}], "x int")
            .selectExpr(*map(literal, values))
            .collect()[0]
        )
        == values
    )
