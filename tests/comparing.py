"""Helpers for comparing tables regardless of row order."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a query in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that columns and rows match, comparing floats within a relative or absolute tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"Columns {list(actual[0])} instead of {list(expected[0])}"
    sort_cols = [
        name
        for name in expected[0]
        if not any(isinstance(row[name], float | list) for row in actual + expected)
    ]

    def sort_key(row: dict) -> list[str]:
        return [str(row[name]) for name in sort_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in row {sort_key(expected_row)}"


def _close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
