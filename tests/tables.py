"""Small input tables with edge-case rows. All values here, including the malformed dates and lines, are synthetic.

Raw tables extend the smallest sample dataset; feature tables and readings are generated with a learnable signal.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

FIRST_SLOT = datetime(2023, 9, 20)
QUARTER_HOUR = timedelta(minutes=15)
VEHICLE_COLUMNS = ["car_count", "bike_count", "bus_count", "truck_count"]


def write_tables(sample_dir: Path, output_dir: Path) -> None:
    builders = {
        "flights": _build_flights,
        "flight_requests": _build_requests,
        "accidents": _build_accidents,
        "accident_lines": _build_lines,
        "prediction_log": _build_predictions,
        "hierarchy_rules": _build_rules,
        "code_maps": lambda rows, _: rows,
        "flight_features": _build_flight_features,
        "crash_features": _build_crash_features,
        "traffic_counts": _build_readings,
        "embeddings": _build_embeddings,
    }
    for name, build in builders.items():
        table, random = pq.read_table(
            sample_dir / f"{name}.parquet"
        ), np.random.default_rng(7)
        rows = build(table.to_pylist(), random)
        shuffled = [rows[index] for index in random.permutation(len(rows))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema.remove_metadata()),
            output_dir / f"{name}.parquet",
        )


def _append_edge_cases(
    rows: list[dict], key_column: str, overrides: list[dict], blank: bool = True
) -> list[dict]:
    """Return ``rows`` plus a modified copy of the first row per override and, if ``blank``, a key-only row."""
    new_rows = [rows[0] | override for override in overrides] + [{}] * blank
    return rows + [
        row | {key_column: row_id}
        for row_id, row in enumerate(new_rows, max(row[key_column] for row in rows) + 1)
    ]


def _build_flights(rows: list[dict], _: np.random.Generator) -> list[dict]:
    overrides = [
        *(
            {"flight_date": text}
            for text in ("29-02-2023", "29/02-2024", "1-2-2023", " 01-02-2023", "")
        ),
        *(
            {"dep_time": time, "crs_dep_time": int(time)}
            for time in (2400.0, 1275.0, -5.0, 959.7)
        ),
        *(
            {"dep_time_blk": block}
            for block in ("TBD", " 0700-0759", "600-659", "0600", "-")
        ),
        *(
            {"tail_number": tail}
            for tail in (
                "UNKNOWN",
                " unknown\t",
                "",
                "É-1",
                "\U0001d7d8",
                "Ａ",
                'a,"b"',
            )
        ),
        {
            "origin_airport_id": 9,
            "dest_airport_id": 100_000,
            "airline": "it's ${odd}\\",
        },
        {"crs_elapsed_time": -83.0, "flight_distance": 1e6, "cancelled": None},
        *[{}] * 300,
    ]
    return _append_edge_cases(rows, "flight_id", overrides)


def _build_requests(rows: list[dict], _: np.random.Generator) -> list[dict]:
    flags = (
        " Sim ",
        "SÍM",
        "sím",
        "não",
        "true\t",
        "-1",
        "+007",
        "00",
        "1.5",
        "",
        None,
        "9" * 30,
    )
    rows = _append_edge_cases(
        rows,
        "request_id",
        [{"cancelled": flag, "tail_number": "never seen"} for flag in flags],
        blank=False,
    )
    return [*rows, *[rows[3]] * 60, {"request_id": 1, "sent_at": FIRST_SLOT}]


def _build_accidents(rows: list[dict], _: np.random.Generator) -> list[dict]:
    dates = (
        "10/01/2023 02:30:00 AM",
        "01/01/2020 12:00:00 AM",
        "01/01/2020 12:00:00 PM",
        "02/30/2021 10:15:00 AM",
    )
    overrides = [
        *(
            {"crash_date": text}
            for text in (*dates, "07/04/2020 13:05:00 PM", "11/12/2018")
        ),
        *(
            {"weather_condition": text}
            for text in ("rain", "RAIN ", "\tunknown", "UNKNOWN", "a.b `c`")
        ),
        {
            "prim_contributory_cause": "très long, " * 900,
            "alignment": "curve on hillcrest grade",
        },
        {"crash_type": None, "first_crash_type": "only without a class"},
        *[{}] * 100,
    ]
    return _append_edge_cases(rows, "crash_id", overrides)


def _build_lines(rows: list[dict], _: np.random.Generator) -> list[dict]:
    header = next(row["line_text"] for row in rows if row["line_no"] == 1)
    valid_line = ",".join(["when", *"abcdefghijklm", "2", *["1.0"] * 6, "3", "4", "5"])
    lines = [
        header,
        valid_line,
        valid_line.replace("a,", '"say ""a"", twice",')
        .replace("b,", " b ,")
        .replace("c,", '"NA",')
        .replace("d,", '"",'),
        valid_line.replace("a,", '"' + 'x"", ' * 5000 + '",'),
        *(
            valid_line.replace(",2,", f",{value},")
            for value in ("2.5", "two", " 2", "9" * 25, "+2", "NULL")
        ),
        *(
            valid_line.replace("1.0", value, 1)
            for value in ("Infinity", "1d", ".5", '"1,0"')
        ),
        valid_line.replace("m,", '"m,'),
        valid_line + ",",
        valid_line[:20],
        "",
        None,
    ]
    edge_case_rows = [
        {"file_name": "odd.csv", "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, 1)
    ]
    headerless_rows = [
        {"file_name": "headless.csv", "line_no": 2, "line_text": valid_line}
    ]
    return _append_edge_cases(
        rows, "line_id", edge_case_rows + headerless_rows, blank=False
    )


def _build_predictions(rows: list[dict], _: np.random.Generator) -> list[dict]:
    overrides = [
        *(
            {
                "model_name": "one_class",
                "split_name": "test",
                "actual": 0,
                "predicted": label,
            }
            for label in (0, 0, 3)
        ),
        {"model_name": "unscored", "actual": None},
    ]
    return (
        _append_edge_cases(rows, "prediction_id", overrides, blank=False)
        + [rows[1]] * 200
    )


def _build_rules(rows: list[dict], _: np.random.Generator) -> list[dict]:
    level = {"table_name": "flights", "column_name": "airline", "level_name": "partial"}
    return [
        *rows,
        level | {"rule_rank": 1, "any_of": [], "group_label": "never"},
        level
        | {"rule_rank": 2, "all_of": ["'S ${", "\\"], "group_label": "it's ${odd}"},
        level | {"rule_rank": 3, "any_of": ["AIR"], "none_of": ["NURL"]},
    ]


def _build_labelled_records(
    rows: list[dict], target: str, values: np.ndarray, signal: np.ndarray
) -> list[dict]:
    """Build records with the sample's schema, duplicating the first feature vector under other IDs in both splits."""
    features = [
        name for name in rows[0] if name not in ("record_id", "split_name", target)
    ]
    values[5::9] = values[0]
    return [
        {
            "record_id": 1000 + 3 * index,
            "split_name": "test" if index % 10 >= 7 else "train",
            target: int(signal[index] > 0),
        }
        | {
            name: None if np.isnan(value) else float(value)
            for name, value in zip(features, vector)
        }
        for index, vector in enumerate(values)
    ]


def _build_flight_features(rows: list[dict], random: np.random.Generator) -> list[dict]:
    values = random.random((450, 28)).round(3)
    values[:, 16:] = random.integers(0, 3, (450, 12)) / 10
    values[:, 4], values[:, 5], values[:, 7] = (
        values[:, 3],
        (values[:, 3] + values[:, 5] / 10).round(3),
        values[:, 6],
    )
    values[:, 9] = 0.25
    return _build_labelled_records(
        rows,
        "cancelled",
        values,
        values[:, 3] + values[:, 1] / 2 - 0.9 + random.normal(0, 0.05, 450),
    )


def _build_crash_features(rows: list[dict], random: np.random.Generator) -> list[dict]:
    values = random.integers(0, 6, (450, 20)).astype(float)
    values[:, 0] = 1.5e9 + 60 * random.integers(0, 10**6, 450)
    values[:, 7], values[:, 11] = random.integers(0, 2, 450), 1.0
    values[:, 12] = values[:, 3] + random.integers(0, 2, 450)
    values[:, 14:] = np.sin(random.integers(0, 12, (450, 6))).round(6) * np.linspace(
        0.3, 1, 6
    )
    signal = values[:, 3] + values[:, 8] / 2 - 4 + random.normal(0, 0.5, 450)
    values[1:40:10, 10] = 40
    values[random.random(values.shape) < 0.02] = np.nan
    values[2, :], values[3, 2:] = np.nan, np.nan
    return _build_labelled_records(rows, "crash_type", values, signal)


def _build_readings(_: list[dict], random: np.random.Generator) -> list[dict]:
    """Build long, medium, short and single-reading series, two constant ones, and one whose only total is nulled."""
    rows = []
    for sensor_id, n_slots, constant_count in (
        (1, 3100, None),
        (2, 640, None),
        (3, 33, None),
        (4, 1, None),
        (5, 480, 0),
        (6, 90, 7),
        (7, 1, None),
    ):
        for slot_index in range(n_slots):
            slot_start = FIRST_SLOT + slot_index * QUARTER_HOUR
            rate = 30 + 20 * np.sin(slot_index * 2 * np.pi / 96) + slot_index / 500
            counts = [
                (
                    int(random.poisson(rate / divisor))
                    if constant_count is None
                    else constant_count
                )
                for divisor in (1, 3, 5, 4)
            ]
            text_fields = {
                "day_name": slot_start.strftime("%A"),
                "traffic_situation": ("low", "high", " LOW", None)[slot_index % 4],
            }
            if not 200 < slot_index < 212:
                rows.append(
                    {
                        "sensor_id": sensor_id,
                        "slot_start": slot_start,
                        **dict(zip(VEHICLE_COLUMNS, counts)),
                        "total": sum(counts),
                        **text_fields,
                    }
                )
    corrections = [row | {"total": row["total"] + 9} for row in rows[:3700:90]]
    null_updates = [row | {"total": None} for row in [*rows[7:3700:400], rows[-1]]] + [
        rows[50] | {"bus_count": None}
    ]
    readings = [
        row
        | {"reading_id": reading_id, "received_at": row["slot_start"] + QUARTER_HOUR}
        for reading_id, row in enumerate(rows + corrections + null_updates)
    ]
    return readings + readings[::70] + [readings[1]] * 1500


def _build_embeddings(_: list[dict], random: np.random.Generator) -> list[dict]:
    vectors = [
        (random.integers(0, 3, 64) + label / 2).tolist()
        for label in range(3)
        for _ in range(40)
    ]
    rows = [
        {"vec_id": index, "embedding": vector, "label": index // 40}
        for index, vector in enumerate(vectors)
    ]
    invalid_vectors = (
        None,
        vectors[0][:63],
        [None, *vectors[0][1:]],
        [float("nan"), *vectors[0][1:]],
        [float("inf")] * 64,
    )
    overrides = [
        *({"embedding": vector} for vector in invalid_vectors),
        {"label": None},
        *({"label": index % 3} for index in range(40)),
    ]
    return _append_edge_cases(rows, "vec_id", overrides)
