"""Helpers for accessing completed job runs in tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest


def parametrize_job_runs(
    *job_names: str, cramped: bool | Sequence[str] = False
) -> pytest.MarkDecorator:
    """Parametrize the ``run`` fixture over the named jobs.

    Set ``cramped`` to True to also run every job in the constrained session, or pass job names to select a subset.
    """
    run_keys = [(name, "spark") for name in job_names] + [
        (name, "cramped") for name in (job_names if cramped is True else cramped or ())
    ]
    return pytest.mark.parametrize("run", run_keys, indirect=True, ids="-".join)


@dataclass
class JobRun:
    """A completed job's result and its input and output directories."""

    name: str
    table: pa.Table
    data_dir: str
    out_dir: Path

    @cached_property
    def rows(self) -> list[dict]:
        return self.table.to_pylist()

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def input(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.data_dir}/{name}.parquet")

    def output(self, name: str) -> pd.DataFrame:
        return read_output(self.out_dir / name)


def read_output(output_dir: Path) -> pd.DataFrame:
    """Read a Parquet or CSV output directory into a pandas DataFrame."""
    if not (part_files := sorted(output_dir.glob("*.csv"))):
        return pd.read_parquet(output_dir)
    dfs = [
        pd.read_csv(
            path, keep_default_na=False, na_values=[""], float_precision="round_trip"
        )
        for path in part_files
    ]
    return pd.concat([df for df in dfs if len(df)] or dfs, ignore_index=True)
