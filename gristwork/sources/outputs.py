"""Read and write the named outputs in a job's output directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gristwork.functions.sql import quoted
from gristwork.operators.datasets import TrainTestSplit
from gristwork.runtime import run_concurrently, make_temp_path
from gristwork.sources.paths import get_modification_time

# Use standard CSV quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Outputs:
    """A job's output directory. Each write overwrites only the output with the same name."""

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, spark: SparkSession, out_dir: str | None, job_name: str) -> Outputs:
        """The outputs in ``folder``; without one, in a new folder under ``spark.checkpoint.dir``."""
        return cls(
            spark,
            str(out_dir).rstrip("/") if out_dir else make_temp_path(spark, job_name),
        )

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        if not name.isidentifier():
            raise ValueError(f"Not a plain output name: {name!r}")
        return f"{self.folder}/{name}"

    def section(self, name: str) -> Outputs:
        """Return an ``Outputs`` for the subdirectory ``name``."""
        return Outputs(self.spark, self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as CSV files with a header."""
        df.write.mode("overwrite").csv(self.path(name), **CSV_OPTIONS)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back to avoid recomputation."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        return self.read(name, df.schema).selectExpr(*map(quoted, df.columns))

    def write_all(
        self,
        tables: Mapping[str, DataFrame] | None = None,
        csv: Mapping[str, DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write the Parquet ``tables`` and ``csv`` outputs concurrently, and read the Parquet tables back."""
        write_actions = [
            partial(self.write, name, df) for name, df in (tables or {}).items()
        ]
        write_actions += [
            partial(self.write_csv, name, df) for name, df in (csv or {}).items()
        ]
        return dict(zip(tables or {}, run_concurrently(self.spark, *write_actions)))

    def write_pair(self, dataset: TrainTestSplit) -> TrainTestSplit:
        """Write the ``train`` and ``test`` sets as Parquet and read them back."""
        return replace(dataset, **self.write_all(dataset.sides))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table saved with ``write``. Pass ``schema`` to skip schema inference."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    def finished_at(self, name: str) -> int | None:
        """Return the output's completion time in epoch milliseconds, or None if it is missing or incomplete."""
        return get_modification_time(self.spark, f"{self.path(name)}/_SUCCESS")
