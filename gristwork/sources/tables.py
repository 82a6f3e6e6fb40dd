"""Readers for input tables stored as Parquet or as CSV with a header."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from gristwork.functions.sql import literal, quoted
from gristwork.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
from gristwork.operators.datasets import TEST, TRAIN, TrainTestSplit
from gristwork.runtime import materialize
from gristwork.sources.csv_records import CsvRecords, has_multiline_records
from gristwork.sources.dialect import Dialect
from gristwork.sources.paths import exists, glob_paths
from gristwork.sources.schemas import TABLE_SCHEMAS

# Strings that represent missing values in CSV exports.
CSV_NULL_VALUES = ("", "NA", "N/A", "NULL", "NaN")
# An undeclared column is inferred as the first of these types whose pattern matches all of its non-null values.
TYPE_INFERENCE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": DECIMAL_PATTERN,
    "boolean": r"(?i)\A(true|false)\z",
}
STREAM_BATCH_BYTES = 8 << 30
CSV_SEPARATOR = "spark.gristwork.csvSeparator"
CSV_DECIMAL_MARK = "spark.gristwork.csvDecimalMark"


def nullify_missing_sql(field_sql: str) -> str:
    """Return a SQL expression that replaces any of ``CSV_NULL_VALUES`` with null."""
    return f"IF({field_sql} IN ({', '.join(map(literal, CSV_NULL_VALUES))}), NULL, {field_sql})"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``name.parquet``, ``name.csv`` or a job's output ``name``. Each may be a file or a directory.

    ``data_dir`` may be a comma-separated list of directories, in which case the first that contains the table is used.
    """
    for directory in dict.fromkeys([data_dir, *data_dir.split(",")]):
        for suffix in (".parquet", ".csv", ""):
            if exists(spark, path := f"{directory}/{name}{suffix}"):
                return path
    raise FileNotFoundError(f"Neither {name}.parquet nor {name}.csv is in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, generating its row ID column if a CSV export lacks it.

    The ``CSV_SEPARATOR`` and ``CSV_DECIMAL_MARK`` settings apply to CSV exports but not to job outputs.
    """
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet") or glob_paths(spark, f"{path}/*.parquet"):
        return spark.read.parquet(path)
    dialect_args = (
        (spark.conf.get(CSV_SEPARATOR, ","), spark.conf.get(CSV_DECIMAL_MARK, "."))
        if path.endswith(".csv")
        else ()
    )
    df = read_csv(spark, path, TABLE_SCHEMAS.get(name), *dialect_args)
    if (
        name in TABLE_SCHEMAS
        and (id_col := TABLE_SCHEMAS[name].split()[0]) not in df.columns
    ):
        return materialize(df.select(monotonically_increasing_id().alias(id_col), "*"))
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    separator: str = ",",
    decimal_mark: str = ".",
    position_col: str | None = None,
) -> DataFrame:
    """Read CSV files that share one header, matching ``schema`` by column name and inferring the other types.

    Quoted fields may span lines, and large files are still read in parallel. If set, ``position_col`` is appended as a
    0-based record index. Fields that are missing or cannot be cast to their declared type become null, and fields
    beyond the header are ignored. Use ``csv_lines`` to flag such lines instead, or to read files with differing headers.
    """
    dialect = Dialect(separator, decimal_mark)
    position_cols = [quoted(position_col)] if position_col else []
    if position_col or has_multiline_records(spark, path, dialect):
        records = CsvRecords.read(spark, path, dialect)
        columns = _deduplicate_column_names(
            records.names, [position_col] if position_col else []
        )
        field_exprs = (
            f"get(fields, {index}) AS {quoted(name)}"
            for index, name in enumerate(columns)
        )
        raw_df = records.rows.selectExpr(
            *field_exprs, *(f"position AS {name}" for name in position_cols)
        )
    else:
        raw_df = spark.read.csv(
            path, header=True, sep=separator, escape='"', enforceSchema=False
        )
        columns = raw_df.columns
    raw_df = raw_df.selectExpr(
        *(f"{nullify_missing_sql(quoted(name))} AS {quoted(name)}" for name in columns),
        *position_cols,
    )
    column_types = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else {}
    )
    column_types |= _infer_types(
        raw_df, [name for name in columns if name not in column_types], decimal_mark
    )
    cast_exprs = (
        f"{_cast_field_sql(quoted(name), column_types[name], decimal_mark)} AS {quoted(name)}"
        for name in columns
    )
    return raw_df.selectExpr(*cast_exprs, *position_cols)


def read_train_test(
    spark: SparkSession, directory: str, target_col: str | None = None
) -> TrainTestSplit:
    """Read the ``train`` and ``test`` sets that a job wrote as CSV or Parquet.

    The key is the first column, and ``target_col`` defaults to the last. Rows with a null target cannot be used for
    training or evaluation, so they are dropped and their count is logged as a warning.
    """
    if glob_paths(spark, f"{directory}/{TRAIN}/*.parquet"):
        train_df, test_df = (
            spark.read.parquet(f"{directory}/{split}") for split in (TRAIN, TEST)
        )
    else:
        train_df, test_df = (
            read_csv(spark, f"{directory}/{split}") for split in (TRAIN, TEST)
        )
    dataset = TrainTestSplit.of(
        train_df, test_df, train_df.columns[0], target_col or train_df.columns[-1]
    )
    has_target = col(quoted(dataset.target)).isNotNull()
    if unlabelled_count := dataset.stacked().where(~has_target).count():
        logging.getLogger(__name__).warning(
            "Left out %d rows of %s that have no %s",
            unlabelled_count,
            directory,
            dataset.target,
        )
    return dataset.map(lambda df: df.where(has_target))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet table with its declared schema, reading about ``batch_bytes`` of new files per micro-batch."""
    if not exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"{name}.parquet is not in {data_dir}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def normalize_decimal_mark_sql(field_sql: str, decimal_mark: str) -> str:
    """Return SQL that swaps ``decimal_mark`` and ``.``, so that an existing ``.`` is not parsed as a decimal point."""
    if decimal_mark == ".":
        return field_sql
    return f"translate({field_sql}, {literal(decimal_mark + '.')}, {literal('.' + decimal_mark)})"


def _deduplicate_column_names(
    header: list[str], reserved_names: list[str]
) -> list[str]:
    """Append the column index to empty or duplicate names, as Spark's CSV reader does."""
    name_counts = Counter(name.lower() for name in (*header, *reserved_names))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header)
    ]


def _cast_field_sql(field_sql: str, data_type: str, decimal_mark: str) -> str:
    if data_type in ("bigint", "double"):
        field_sql = normalize_decimal_mark_sql(field_sql, decimal_mark)
    if data_type == "bigint":
        # Tools without nullable integer types export integers as floats, e.g. 12.0.
        field_sql = f"regexp_replace({field_sql}, '[.]0*$', '')"
    return f"try_cast({field_sql} AS {data_type})"


def _infer_types(
    raw_df: DataFrame, columns: list[str], decimal_mark: str
) -> dict[str, str]:
    if not columns:
        return {}

    def infer_type_sql(name: str) -> str:
        when_clauses = " ".join(
            f"WHEN every({normalize_decimal_mark_sql(quoted(name), decimal_mark)} RLIKE {literal(pattern)}) THEN '{data_type}'"
            for data_type, pattern in TYPE_INFERENCE_PATTERNS.items()
        )
        return f"CASE WHEN count({quoted(name)}) = 0 THEN 'double' {when_clauses} ELSE 'string' END"

    return dict(zip(columns, raw_df.selectExpr(*map(infer_type_sql, columns)).first()))
