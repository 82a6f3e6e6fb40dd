"""Tests for jobs on small synthetic tables with hand-computed expected results."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gristwork.catalog import JOBS

MONDAY = datetime(2023, 10, 2)
HOUR = timedelta(hours=1)
HALF_HOUR = timedelta(minutes=30)
QUARTER = timedelta(minutes=15)


@pytest.fixture
def result(spark, data_dir, tmp_path):
    """Return a function that runs a job on the given rows and collects the selected columns as sorted tuples.

    Columns omitted from the input rows are null.
    """

    def run_job(job_name, columns="*", where="TRUE", **tables):
        for name, rows in tables.items():
            schema = pq.read_schema(Path(data_dir, f"{name}.parquet"))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        selected_df = (
            JOBS[job_name](spark, str(tmp_path)).where(where).select(*columns.split())
        )
        return [
            tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()
        ]

    return run_job


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(cell, abs=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in rows
    ]


def make_rows(columns, rows):
    return [dict(zip(columns.split(), row)) for row in rows]


PREDICTIONS = make_rows(
    "prediction_id model_name split_name actual predicted score",
    [
        *[(1, "a", "test", 1, 1, 0.9)] * 2,
        (2, "a", "test", 1, 0, 0.5),
        (3, "a", "test", 0, 0, 0.5),
        (4, "a", "test", 0, 0, 0.1),
        (5, "a", "test", 2, 1, None),
        (6, "a", "test", None, 1, 0.7),
        (7, "a", "train", 0, 0, 0.2),
        (8, "b", "test", 0, 0, 0.3),
        (9, "c", "test", 1, None, 0.3),
    ],
)


def test_binary_metrics(result):
    assert result("binary_metrics", prediction_log=PREDICTIONS) == approx_rows(
        [
            ("a", "test", 1, 1, 1, 2, 0.6, 0.5, 0.5, 0.5, 7 / 12),
            ("a", "train", 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None),
            ("b", "test", 0, 0, 0, 1, 1.0, 0.0, 0.0, 0.0, None),
        ]
    )


def test_class_report(result):
    overall_metrics = (0.6, 7 / 15, 0.6, 0.52)
    class_metrics = [
        (0, 2, 2 / 3, 1.0, 0.8),
        (1, 2, 0.5, 0.5, 0.5),
        (2, 1, 0.0, 0.0, 0.0),
    ]
    actual = result(
        "class_report",
        where="model_name = 'a' AND split_name = 'test'",
        prediction_log=PREDICTIONS,
    )
    assert actual == approx_rows(
        [("a", "test", *metrics, *overall_metrics) for metrics in class_metrics]
    )


def test_confusion_matrix(result):
    cells = result("confusion_matrix", prediction_log=PREDICTIONS)
    assert [cell[-1] for cell in cells] == [
        2,
        0,
        0,
        1,
        1,
        0,
        0,
        1,
        0,
        *(1, 0, 0, 0, 0, 0, 0, 0, 0),
        1,
    ]


def test_roc_auc_gives_tied_scores_half_credit(result):
    points = [
        (1, 0.9, 1, 0, 0.5, 0.0),
        (2, 0.5, 2, 1, 1.0, 0.5),
        (3, 0.1, 2, 2, 1.0, 1.0),
    ]
    assert result("roc_curve", prediction_log=PREDICTIONS) == approx_rows(
        [("a", *point, 0.875) for point in points]
    )


def make_readings(step, *series):
    """Build readings with one sensor per series, numbered from 1, and one total per time step.

    Each reading is duplicated and followed by a stale version to exercise deduplication.
    """
    slots = [
        (sensor_id, MONDAY + i * step, total)
        for sensor_id, totals in enumerate(series, 1)
        for i, total in enumerate(totals)
    ]
    latest_rows = [(2 * i + 1, *slot) for i, slot in enumerate(slots)]
    stale_rows = [(2 * i, *slot[:2], 999) for i, slot in enumerate(slots)]
    return make_rows(
        "reading_id sensor_id slot_start total",
        [*latest_rows, *latest_rows, *stale_rows],
    )


def test_autocorrelation_of_short_and_constant_series(result):
    assert result(
        "series_autocorrelation",
        traffic_counts=make_readings(HOUR, [1, 3, None, 2, 6], [5, 5]),
    ) == approx_rows(
        [
            (1, 1, 3, -math.sqrt(3 / 52), -3 / 14),
            (1, 2, 2, 1.0, 1 / 7),
            (1, 3, 1, None, -3 / 7),
            (2, 1, 1, None, None),
        ]
    )


def test_decomposition_of_linear_trend_with_weekly_seasonality(result):
    seasonality = [3, -1, -1, -1, 0, 0, 0] * 2
    totals = [10 + day + seasonal for day, seasonal in enumerate(seasonality)]
    actual = result(
        "series_decompose",
        "period_start grain trend seasonal residual",
        traffic_counts=make_readings(24 * HOUR, totals, totals[:13]),
    )
    assert [row[1:] for row in actual] == approx_rows(
        [
            (
                ("day", 10.0 + day, float(seasonal), 0.0)
                if 3 <= day < 11
                else ("day", None, float(seasonal), None)
            )
            for day, seasonal in enumerate(seasonality)
        ]
    )


def test_segment_means_of_short_series(result):
    actual = result(
        "series_segment_means",
        traffic_counts=make_readings(HOUR, [0, 3, 6], [*[1] * 9, 0, 2]),
    )
    assert [row[2:] for row in actual[:3]] == approx_rows(
        [
            (0, 3, 0.0, 3.0, -2.449, 2.449),
            (3, 6, 3.0, 3.0, 0.551, 5.449),
            (6, 9, 6.0, 3.0, 3.551, 8.449),
        ]
    )
    assert [row[3:5] for row in actual[3:]] == [
        (segment, 1.0) for segment in (*range(10), 9)
    ]


def test_calendar_resampling(result):
    actual = result(
        "series_calendar_resample",
        traffic_counts=make_readings(QUARTER, [1, 2, 4, None, 8]),
    )
    assert [row[1:] for row in actual] == approx_rows(
        [
            ("30min", MONDAY, 2, 3, 1.5),
            ("30min", MONDAY + HALF_HOUR, 1, 4, 4.0),
            ("30min", MONDAY + HOUR, 1, 8, 8.0),
            ("day", MONDAY, 4, 15, 3.75),
            ("hour", MONDAY, 3, 7, 7 / 3),
            ("hour", MONDAY + HOUR, 1, 8, 8.0),
            ("month", datetime(2023, 10, 1), 4, 15, 3.75),
            ("week", MONDAY, 4, 15, 3.75),
        ]
    )


def test_lags_rolling_means_and_differences_of_quadratic_series(result):
    actual = result(
        "series_lag_smooth_difference",
        traffic_counts=make_readings(HOUR, [i * i for i in range(26)], [7]),
    )
    assert [actual[i][2:] for i in (1, 2, 25, 26)] == approx_rows(
        [
            (1, None, None, None, None, None, None, 1, None),
            (4, None, None, 5 / 3, None, None, None, 3, 2),
            (625, 0, None, 1730 / 3, 531.0, 428.5, 1028 / 3, 49, 2),
            (7, *[None] * 8),
        ]
    )


# Trailing means: 7 to 16 for the first series, three values of 4 for the second, and only two values for the third.
SMOOTHING_READINGS = make_readings(HALF_HOUR, range(24), [4] * 17, range(16))


def test_training_windows_do_not_cross_split_boundaries(result):
    columns = "window_size split_name inputs next_value next_inputs"
    actual = result(
        "series_training_windows", columns, traffic_counts=SMOOTHING_READINGS
    )
    assert actual == [
        (
            4,
            "train",
            [*range(start, start + 4)],
            start + 4,
            [*range(start + 1, start + 5)],
        )
        for start in range(7, 12)
    ]


def test_transformation_study_on_linear_series(result):
    actual = result(
        "traffic_transformation_study",
        "stage variant model n_test rmse mae r2 is_best",
        "stage = 'difference' OR variant = 'hour'",
        traffic_counts=make_readings(HALF_HOUR, range(26)),
    )
    assert actual == approx_rows(
        [
            ("aggregate", "hour", "linear", 2, 0.0, 0.0, 1.0, False),
            ("aggregate", "hour", "persistence", 2, 4.0, 4.0, -3.0, False),
            ("difference", "0", "linear", 2, 0.0, 0.0, 1.0, True),
            ("difference", "0", "persistence", 2, 1.0, 1.0, -3.0, False),
            ("difference", "1", "linear", 2, 0.0, 0.0, 1.0, False),
            ("difference", "1", "persistence", 2, 0.0, 0.0, 1.0, False),
            ("difference", "2", "linear", 1, 0.0, 0.0, None, False),
            ("difference", "2", "persistence", 1, 0.0, 0.0, None, False),
        ]
    )


def test_hourly_stream(result):
    actual = result(
        "stream_traffic_hourly",
        traffic_counts=make_readings(QUARTER, [1, 2, None, 4, None]),
    )
    assert actual == [
        (1, MONDAY, 4, 3, 0, 0, 0, 0, 7),
        (1, MONDAY + HOUR, 1, 0, 0, 0, 0, 0, 0),
    ]


def test_forecast_stream_across_weeks(result):
    step = 120 * HOUR
    actual = result(
        "stream_traffic_forecast",
        traffic_counts=make_readings(step, [10, 20, 1, None], [3] * 16, [None]),
    )
    assert actual == approx_rows(
        [
            (1, 3, MONDAY + 2 * step, 1, None, 10.0),
            (2, 16, MONDAY + 15 * step, 3, 3.0, 3.0),
        ]
    )


CODE_MAP_ROWS = make_rows(
    "column_name category code_value", [("operating_airline", "AA", 4.0)]
)


INCOMPLETE_CRASH_COLUMNS = (
    "crash_id crash_date crash_type damage num_units crash_hour injuries_fatal"
)
INCOMPLETE_CRASHES = make_rows(
    INCOMPLETE_CRASH_COLUMNS,
    [
        (1, "date", "X", "a", 3, 1),
        (2, None, None, "UNKNOWN", 2, 2),
        (3, None, None, None, None, 7),
        (4,),
    ],
)


def test_mean_mode_imputation_with_tied_modes(result):
    actual = result(
        "impute_mean_mode",
        INCOMPLETE_CRASH_COLUMNS,
        "crash_id IN (1, 4)",
        accidents=INCOMPLETE_CRASHES,
    )
    assert actual == approx_rows(
        [
            (1, "date", "X", "a", 3.0, 1.0, None),
            (4, None, "X", "UNKNOWN", 2.0, 10 / 3, None),
        ]
    )


def test_sentinel_value_imputation(result):
    actual = result(
        "impute_markers",
        INCOMPLETE_CRASH_COLUMNS,
        "crash_id IN (1, 4)",
        accidents=INCOMPLETE_CRASHES,
    )
    assert actual == [
        (1, "date", "X", "a", 3, 1, -1.0),
        (4, None, None, "NA", -1, -1, -1.0),
    ]


FLIGHTS = make_rows(
    "flight_id cancelled tail_number origin_airport_id dest_airport_id flight_distance",
    [
        (1, False, "N2", 9, 10, 0),
        (2, False, "N10", 9, 100, 2),
        (3, True, None, 9, 9, 2),
        (4, True, "N2", 9, 9, 4),
    ],
)
REQUESTS = make_rows(
    "request_id sent_at cancelled tail_number origin_airport_id flight_date flight_month operating_airline",
    [
        *[(1, MONDAY, " SÍM ", "N2", 9, "02/01/1970", 4, "AA")] * 2,
        (2, MONDAY, "1.5", "N3", 100, "31-02-2024"),
    ],
)


def test_request_encoding_stream(result):
    columns = "request_id cancelled tail_number origin_airport_id flight_date flight_month_sin operating_airline"
    actual = result(
        "stream_request_encode",
        columns,
        flights=FLIGHTS,
        flight_requests=REQUESTS,
        code_maps=CODE_MAP_ROWS,
    )
    assert actual == [(1, 1, 1, 2, 1.0, 1.0, 4.0), (2, 0, -1, 1, None, None, None)]


def test_request_scoring_stream(result):
    requests = make_rows(
        "request_id sent_at flight_distance",
        [(1, MONDAY, 2.0), (1, MONDAY, 2.0), (2, MONDAY, 3.0)],
    )
    actual = result(
        "stream_request_scoring",
        flights=FLIGHTS,
        flight_requests=requests,
        code_maps=CODE_MAP_ROWS,
    )
    assert actual == approx_rows(
        [(1, MONDAY, 0.5, False), (2, MONDAY, 1 / (1 + math.exp(-2)), True)]
    )


def test_distribution_fits(result):
    flights = make_rows(
        "flight_id taxi_in dep_del15",
        [(1, 0, 0), (2, 10, 1), (3, 10, 1), (4, 40, 0), (5, None, None)],
    )
    observed = {0: 1 / 8, 5: 1 / 4, 19: 1 / 8}

    def expected_densities(centre):
        return (
            math.exp(-((centre - 15) ** 2) / 450) / (15 * math.sqrt(2 * math.pi)),
            math.exp(-centre / 15) / 15,
        )

    assert result("distribution_fits", flights=flights) == approx_rows(
        (
            "taxi_in",
            i,
            2.0 * i + 1,
            observed.get(i, 0.0),
            15.0,
            15.0,
            *expected_densities(2 * i + 1),
        )
        for i in range(20)
    )


def test_class_balance(result):
    flights = make_rows("flight_id cancelled", enumerate([True, *[False] * 8, None]))
    accidents = make_rows("crash_id crash_type", enumerate(["b", "B", None]))
    assert result("class_balance", flights=flights, accidents=accidents) == approx_rows(
        [
            ("accidents", "B", 1, 0.5, True, True, 1.0),
            ("accidents", "b", 1, 0.5, False, False, 1.0),
            ("flights", "false", 8, 8 / 9, False, True, 0.12),
            ("flights", "true", 1, 1 / 9, True, False, 0.12),
        ]
    )


def test_flight_granularity_report(result):
    ranges = [(2, 15, "small"), (1, 0, "early"), (3, None, None)]
    delay_rules = [("flights", "dep_delay", "coarse", *rule) for rule in ranges]
    rules = make_rows(
        "table_name column_name level_name rule_rank up_to group_label", delay_rules
    )
    flights = make_rows("flight_id dep_delay", enumerate([-0.5, 0, 15, 15.5, None]))
    assert result(
        "flight_granularity_report",
        "level_name group_label n",
        flights=flights,
        hierarchy_rules=rules,
    ) == [
        *[("coarse", "15", 1), ("coarse", "early", 2), ("coarse", "small", 1)],
        *[("raw", "-1", 1), ("raw", "0", 1), ("raw", "15", 2)],
    ]


def test_accident_granularity_report(result):
    level = {
        "table_name": "accidents",
        "column_name": "weather_condition",
        "level_name": "kind",
    }
    rules = [
        level | {"rule_rank": 1, "one_of": ["Clear"], "group_label": "dry"},
        level
        | {
            "rule_rank": 2,
            "any_of": ["RAIN", "SLEET"],
            "none_of": ["FREEZ"],
            "group_label": "wet",
        },
        level | {"rule_rank": 3, "all_of": ["FREEZ", "RAIN"], "group_label": "icy"},
    ]
    weather = ["Clear", "CLEAR", "rain ", "Sleet", "freezing rain", None]
    accidents = make_rows("crash_id weather_condition", enumerate(weather))
    tables = {"accidents": accidents, "hierarchy_rules": rules}
    group_counts = result(
        "accident_granularity_report", "group_label n", "level_name = 'kind'", **tables
    )
    assert group_counts == [("dry", 1), ("icy", 1), ("wet", 2)]


def test_date_granularity_counts(result):
    dates = ["31-03-2023", "01/03/2024", "29-02-2023", "2023-03-31", None]
    flights = make_rows("flight_id flight_date", enumerate(dates))
    accidents = make_rows(
        "crash_id crash_date",
        enumerate(["12/31/2020 11:59:59 PM", "12/31/2020 13:00:00 PM"]),
    )
    assert result("date_granularity_counts", flights=flights, accidents=accidents) == [
        *(
            ("accidents", *date_part, 1)
            for date_part in [
                ("day", 31),
                ("month", 12),
                ("quarter", 4),
                ("year", 2020),
            ]
        ),
        *[
            ("flights", "day", 1, 1),
            ("flights", "day", 31, 1),
            ("flights", "month", 3, 2),
        ],
        *[
            ("flights", "quarter", 1, 2),
            ("flights", "year", 2023, 1),
            ("flights", "year", 2024, 1),
        ],
    ]


def test_one_hot_with_missing(result):
    accidents = make_rows(
        "crash_id crash_type damage",
        [(1, "A", "x"), (2, "B", "X"), (3, "B", None), (4, None, "y")],
    )
    rows = result(
        "one_hot_with_missing", "crash_id n_flags hot_names", accidents=accidents
    )
    # The other eleven columns are entirely null, so each contributes a single missing-value indicator.
    assert [(crash_id, n_flags, len(names)) for crash_id, n_flags, names in rows] == [
        (1, 15, 12),
        (2, 15, 13),
        (3, 15, 13),
    ]
    assert [
        {name for name in names if name.startswith(("crash", "damage"))}
        for *_, names in rows
    ] == [*[{"damage_x"}, {"crash_type_B", "damage_X"}, {"crash_type_B", "damage_nan"}]]


def test_traffic_distribution_report(result):
    rows = [
        (i, 1, MONDAY + i * HOUR, total) for i, total in enumerate([1, 2, 3, 4, 10])
    ]
    readings = make_rows("reading_id sensor_id slot_start total", rows)

    def make_histogram(*bin_indices):
        return [bin_indices.count(i) for i in range(20)]

    assert result(
        "traffic_distribution_report", traffic_counts=readings
    ) == approx_rows(
        [
            (
                1,
                1,
                5,
                4.0,
                math.sqrt(12.5),
                1.0,
                2.0,
                3.0,
                4.0,
                10.0,
                make_histogram(0, 2, 4, 6, 19),
            ),
            (1, 4, 2, 10.0, 0.0, *[10.0] * 5, make_histogram(10, 10)),
            *(
                (1, size, 1, 20.0, None, *[20.0] * 5, make_histogram(10))
                for size in (96, 672)
            ),
        ]
    )


def test_traffic_series_prepare(result):
    rows = [(i, 1, MONDAY + i * HOUR, 15 * i) for i in range(17)] + [(20, 2, MONDAY, 5)]
    readings = make_rows("reading_id sensor_id slot_start total", rows)
    assert result("traffic_series_prepare", traffic_counts=readings) == approx_rows(
        (
            1,
            MONDAY + (14 + t) * HOUR,
            t,
            210 + 15 * t,
            105.0 + 15 * t,
            2.0 * t - 1,
            split,
        )
        for t, split in enumerate(["train", "train", "test"])
    )
