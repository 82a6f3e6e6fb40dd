"""Helpers for selecting, validating and reshaping DataFrame columns and rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from gristwork.functions.sql import literal, quoted
from gristwork.functions.text import UNKNOWN
from gristwork.runtime import create_local_table


def columns_of_type(
    df: DataFrame, *types: type[DataType], without: Iterable[str] = ()
) -> list[str]:
    """Return the names of the columns that have any of the given types, in schema order."""
    excluded = set(without)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def group_columns_by_type(
    df: DataFrame, columns: Iterable[str]
) -> dict[DataType, list[str]]:
    """Group the columns by data type, so that each group can be melted without casting."""
    groups: dict[DataType, list[str]] = defaultdict(list)
    for name in columns:
        groups[df.schema[name].dataType].append(name)
    return groups


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are present in the DataFrame."""
    return [name for name in columns if name in df.columns]


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` that are missing from the DataFrame."""
    return [name for name in columns if name not in df.columns]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing all ``columns`` that are missing from the DataFrame, if there are any."""
    if missing := missing_columns(df, columns):
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, columns))


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, in a single projection."""
    projection = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(
        *(f"{expression} AS {quoted(name)}" for name, expression in projection.items())
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Operators treat only null as missing, so apply this to data that comes from pandas."""
    float_columns = columns_of_type(df, FloatType, DoubleType)
    return with_sql_columns(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in float_columns}
    )


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns. Booleans are not considered numeric."""
    return select_columns(df, columns_of_type(df, NumericType))


def move_column_to_end(df: DataFrame, column: str) -> DataFrame:
    """Move ``column`` to the last position, where modelling tools expect the target."""
    return select_columns(
        df, [*(name for name in df.columns if name != column), column]
    )


def align_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Match the columns of ``reference_df``, dropping extra columns and filling missing ones with 0."""
    zero_columns = {
        name: lit(0).cast(reference_df.schema[name].dataType)
        for name in missing_columns(df, reference_df.columns)
    }
    return select_columns(df.withColumns(zero_columns), reference_df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_non_nulls(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the row count and each column's non-null count, computed in a single scan."""
    num_rows, *counts = df.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in columns)
    ).first()
    return num_rows, dict(zip(columns, counts))


def drop_null_columns(df: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Drop each of ``columns`` in which ``all`` or ``any`` of the values are null, depending on ``how``."""
    num_rows, counts = count_non_nulls(df, columns)
    min_non_nulls = {"all": 1, "any": num_rows}[how]
    return df.drop(*(name for name, count in counts.items() if count < min_non_nulls))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all columns by default)."""
    return df.dropna(
        subset=[quoted(name) for name in (df.columns if columns is None else columns)]
    )


def drop_rows_with_marker(df: DataFrame, marker: str = UNKNOWN) -> DataFrame:
    """Drop rows in which any string column equals ``marker``."""
    string_columns_sql = ", ".join(
        ["NULL", *map(quoted, columns_of_type(df, StringType))]
    )
    return df.where(f"({literal(marker)} IN ({string_columns_sql})) IS NOT TRUE")


def filter_classes(df: DataFrame, target: str, classes: Iterable[Any]) -> DataFrame:
    """Keep the rows whose target is one of ``classes``."""
    return df.where(col(quoted(target)).isin(*classes))


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to one row per cell, with the ``id_columns``, the cell's ``position`` in ``columns`` and its ``value``.

    A grouped aggregation over this long format handles any number of columns with a small query plan and a single scan.
    """
    value_exprs = (
        f"CAST({quoted(name)} AS {as_type})" if as_type else quoted(name)
        for name in columns
    )
    return df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode(array({', '.join(value_exprs)})) AS (position, value)",
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], output_column: str = "column_name"
) -> DataFrame:
    """Add the source column name for each ``position`` in a melted DataFrame."""
    return df.withColumn(output_column, expr(f"string({literal(columns)}[position])"))


def add_missing_summary_rows(
    summary_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the summary row for each of ``columns``, keyed by ``column_name``, with nulls where the summary has none."""
    names_df = create_local_table(
        summary_df.sparkSession,
        ({"column_name": name} for name in columns),
        "column_name string",
    )
    return names_df.join(summary_df, "column_name", "left")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the latest row per key, without ``version_column``. Partial aggregation deduplicates before the shuffle."""
    value_columns = (
        quoted(name) for name in df.columns if name not in (*keys, version_column)
    )
    return df.groupBy(*keys).agg(
        *(
            expr(f"max_by({name}, {quoted(version_column)}) AS {name}")
            for name in value_columns
        )
    )
