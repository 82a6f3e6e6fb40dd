"""Generic jobs to export a table to a single CSV file and ingest a CSV file as a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gristwork.runtime import create_local_table
from gristwork.sources.csv_records import write_csv_file
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import resolve_table_path, read_csv, read_table


def csv_file_export(
    spark: SparkSession, data_dir: str, table: str, out_dir: str | None = None
) -> DataFrame:
    """Write a table, sorted by its first column, to a single new file ``TABLE.csv``. Returns its ``path``."""
    df = read_table(spark, data_dir, table)
    path = f"{Outputs.of(spark, out_dir, 'csv_export').path(table)}.csv"
    write_csv_file(df, path, df.columns[:1])
    return create_local_table(spark, [{"path": path}], "path string")


def csv_file_ingest(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str | None = None,
    separator: str = ",",
    decimal_mark: str = ".",
) -> DataFrame:
    """Load ``TABLE.csv``, allowing multiline quoted fields, and add a zero-based ``row_position`` column.

    Column names come from the header, and types are inferred unless ``schema`` is provided.
    """
    return read_csv(
        spark,
        resolve_table_path(spark, data_dir, table),
        schema,
        separator,
        decimal_mark,
        "row_position",
    )
