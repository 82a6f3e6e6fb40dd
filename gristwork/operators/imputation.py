"""Missing value handling: dropping sparse columns and rows, and imputing nulls."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit, transform
from pyspark.sql.types import BooleanType, NumericType, StringType

from gristwork.functions.sql import literal, quoted
from gristwork.operators.arrays import assemble_vector
from gristwork.operators.columns import (
    columns_of_type,
    count_non_nulls,
    with_column_names,
    with_sql_columns,
)
from gristwork.operators.joins import LookupTable
from gristwork.operators.neighbours import PARTIAL_EUCLIDEAN, nearest_neighbours
from gristwork.operators.statistics import (
    compute_column_modes,
    column_moments,
    find_binary_columns,
)
from gristwork.runtime import run_concurrently, store

# Sentinel values that mark missing data, by column type.
DEFAULT_FILL_VALUES = {NumericType: -1, StringType: "NA", BooleanType: False}


@dataclass(frozen=True)
class Imputer:
    """Replaces nulls with a fill value per column. Call it on any DataFrame that has those columns."""

    values: Mapping[str, Any]

    @classmethod
    def of_markers(cls, frame: DataFrame, columns: Sequence[str]) -> Imputer:
        """Create an imputer that uses sentinel values: -1 for numbers, NA for strings and false for booleans."""
        return cls(
            {
                name: sentinel
                for data_type, sentinel in DEFAULT_FILL_VALUES.items()
                for name in columns_of_type(frame, data_type)
                if name in columns
            }
        )

    @classmethod
    def of_modes(
        cls, frame: DataFrame, columns: Sequence[str], default: Any = None
    ) -> Imputer:
        """Fit an imputer that uses each column's mode (the smallest on a tie), or ``default`` if it is all null."""
        return cls(
            dict.fromkeys(columns, default) | compute_column_modes(frame, columns)
        )

    @classmethod
    def of_means_and_modes(cls, frame: DataFrame, columns: Sequence[str]) -> Imputer:
        """Fit an imputer that uses the mode for categorical and binary columns, and the mean for other numeric ones."""
        moments = column_moments(
            frame,
            [name for name in columns_of_type(frame, NumericType) if name in columns],
        )
        binary_columns = find_binary_columns(frame, moments)
        means = {
            name: stats.mean
            for name, stats in moments.items()
            if name not in binary_columns
        }
        return cls(
            means
            | compute_column_modes(
                frame, [name for name in columns if name not in means]
            )
        )

    def __call__(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {
                name: coalesce(quoted(name), lit(value))
                for name, value in self.values.items()
            }
        )


def find_sparse_columns(
    frame: DataFrame, columns: Sequence[str], min_fraction: Fraction
) -> list[str]:
    """Return the columns whose fraction of non-null values is below ``min_fraction``."""
    row_count, non_null_counts = count_non_nulls(frame, columns)
    return [
        name for name in columns if non_null_counts[name] < min_fraction * row_count
    ]


def drop_sparse(
    frame: DataFrame,
    columns: Sequence[str],
    min_column_fraction: Fraction,
    min_row_fraction: Fraction,
) -> tuple[DataFrame, list[str]]:
    """Drop sparse columns, then rows whose remaining non-nulls cover less than ``min_row_fraction`` of all ``columns``.

    Returns the remaining rows, with their non-null count in ``n_values``, and the names of the dropped columns.
    """
    dropped_columns = find_sparse_columns(frame, columns, min_column_fraction)
    non_null_count_sql = " + ".join(
        [
            "0L",
            *(
                f"int({quoted(name)} IS NOT NULL)"
                for name in columns
                if name not in dropped_columns
            ),
        ]
    )
    counted_df = frame.drop(*dropped_columns).withColumn(
        "n_values", expr(non_null_count_sql)
    )
    return (
        counted_df.where(col("n_values") >= math.ceil(min_row_fraction * len(columns))),
        dropped_columns,
    )


def compute_knn_fills(
    frame: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int = 5,
    uncompared: Sequence[str] = (),
) -> DataFrame:
    """Compute a k-nearest-neighbour imputation for each null value, identified by ``key`` and ``feature``.

    ``filled`` is the mean over the ``n_donors`` nearest rows in which the feature is non-null, or the column mean if
    there are no donors. Distances use the ``columns`` that are non-null in both rows. The ``uncompared`` columns are
    also imputed, but are excluded from distances. A single search covers all of a row's missing features.
    """
    features = [*columns, *uncompared]
    records_df = frame.select(
        col(quoted(key)).alias("id"), assemble_vector(features).alias("cells")
    )
    points_df = records_df.selectExpr(
        "*", "0 AS label", f"slice(cells, 1, {len(columns)}) AS vector"
    )
    missing_indices_sql = "array_compact(transform(cells, (cell, place) -> IF(cell IS NULL, place, NULL))) AS missing"
    incomplete_df = points_df.selectExpr(
        "id AS gap_id", "vector", missing_indices_sql
    ).where("size(missing) > 0")
    non_null_mask = transform("cells", lambda x: x.isNotNull())
    find_neighbours = partial(
        nearest_neighbours,
        incomplete_df,
        points_df,
        k,
        [PARTIAL_EUCLIDEAN],
        needs=col("missing"),
        offers=non_null_mask,
    )
    compute_moments = partial(column_moments, frame, features)
    row_count, moments, neighbours_df = run_concurrently(
        frame.sparkSession, frame.count, compute_moments, find_neighbours
    )
    donors_df = neighbours_df.selectExpr(
        "gap_id", "need AS position", "explode_outer(neighbours.id) AS id"
    )
    lookup = LookupTable(records_df, row_count, row_count * len(features) * 8)
    donors_df = lookup.join(donors_df if lookup.is_small else store(donors_df), "id")
    means_sql = literal([stats.mean for stats in moments.values()])
    fills_df = donors_df.groupBy(col("gap_id").alias(key), "position").agg(
        expr(f"coalesce(avg(cells[position]), {means_sql}[position])").alias("filled"),
        count("id").alias("n_donors"),
    )
    return with_column_names(fills_df, features, "feature").select(
        quoted(key), "feature", "filled", "n_donors"
    )


def apply_fills(
    frame: DataFrame, key: str, columns: Sequence[str], fills_df: DataFrame
) -> DataFrame:
    """Replace nulls with the imputed values from ``compute_knn_fills``."""
    fills_by_key_df = fills_df.groupBy(quoted(key)).agg(
        expr("map_from_entries(collect_list(struct(feature, filled))) AS _fills")
    )
    fill_exprs = {
        name: f"coalesce({quoted(name)}, _fills[{literal(name)}])" for name in columns
    }
    return with_sql_columns(frame.join(fills_by_key_df, key, "left"), fill_exprs).drop(
        "_fills"
    )
