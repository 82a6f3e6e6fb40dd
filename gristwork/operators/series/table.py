"""A table of many time series, with the window, aggregate, fit and predict primitives that operators build on.

The partitioning strategy depends on the longest series. If it fits in one task, the table is shuffled once by key and
all later windows and aggregates are partition-local. Otherwise every series is split into blocks of consecutive
points. Each block is padded with the overlap rows that a window needs, and aggregates are merged across blocks.
Operators are written once and give the same result under either strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.operators.arrays import to_lists
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN
from gristwork.runtime import (
    get_group_split_threshold,
    materialize,
    compute_partition_count,
)

_BLOCK = "_block"
# Long series are numbered within time buckets of this many days, so the sampling rate bounds the bucket size.
_TIME_BUCKET_DAYS = 16
# Series longer than the average partition are also split, unless they are too short to justify the overhead.
_MIN_BLOCK_ROWS = 1 << 14


@dataclass(frozen=True)
class PartitionLayout:
    """Layout of series of up to ``longest`` points in ``tasks`` partitions: by ``keys`` or in ``block_rows`` blocks."""

    keys: tuple[str, ...]
    longest: int
    tasks: int
    block_rows: int | None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> PartitionLayout:
        """Choose a layout from the row counts per key. It is also valid for any table aggregated from this one."""
        spark = df.sparkSession
        total_rows, max_length = (
            df.groupBy(*keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .fillna(0)
            .first()
        )
        num_partitions = compute_partition_count(spark, total_rows)
        split_threshold = min(
            get_group_split_threshold(spark),
            max(total_rows // num_partitions, _MIN_BLOCK_ROWS),
        )
        return cls(
            tuple(keys),
            max_length,
            num_partitions,
            split_threshold if max_length > split_threshold else None,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by key, unless the series are long enough to be split into blocks."""
        return df if self.block_rows else df.repartition(self.tasks, *self.keys)


@dataclass(frozen=True)
class SeriesBlock:
    """Consecutive points of a series from position ``start``, with one row of ``values`` per point.

    The first ``borrowed`` rows overlap earlier blocks. The first ``n_train`` points of the series are its training set.
    """

    values: np.ndarray
    start: int
    borrowed: int
    n_train: int

    @property
    def end(self) -> int:
        """The exclusive end position of the block."""
        return self.start + len(self.values)

    def first_points(self, count: int) -> np.ndarray:
        """Return the first ``count`` points of the series, with zeros for those this block does not own."""
        return self._own_part(0, count)

    def last_points(self, count: int) -> np.ndarray:
        """Return the last ``count`` training points, with zeros for those this block does not own."""
        return self._own_part(self.n_train - count, count)

    def _own_part(self, offset: int, count: int) -> np.ndarray:
        indices = np.arange(offset, offset + count) - self.start
        is_owned = (indices >= self.borrowed) & (indices < len(self.values))
        return np.where(
            is_owned[:, None], self.values[np.where(is_owned, indices, 0)], 0.0
        )


@dataclass(frozen=True)
class Series:
    """Time series with one row per point, identified by non-null ``keys``, with 0-based index ``t`` and length ``n``.

    Offsets are measured in rows rather than elapsed time, so gaps are ignored.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    layout: PartitionLayout

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        layout: PartitionLayout | None = None,
    ) -> Series:
        """Index the points of each series by a date or timestamp column, which must be unique within the series."""
        layout = layout or PartitionLayout.measure(df, keys)
        ordered_window = Window.partitionBy(*keys).orderBy(time_col)
        if not layout.block_rows:
            full_window = ordered_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            index_cols = {
                "t": row_number().over(ordered_window).cast("long") - 1,
                "n": F.count("*").over(full_window),
            }
            return cls(df.withColumns(index_cols), tuple(keys), layout)

        df = materialize(
            df.withColumn(
                "_stretch",
                F.expr(f"floor(unix_date(date({time_col})) / {_TIME_BUCKET_DAYS})"),
            )
        )
        buckets_df = df.groupBy(*keys, "_stretch").agg(F.count("*").alias("_size"))
        running_count = F.sum("_size").over(
            Window.partitionBy(*keys).orderBy("_stretch")
        )
        buckets_df = buckets_df.withColumns(
            {
                "t": running_count - col("_size"),
                "n": F.sum("_size").over(Window.partitionBy(*keys)),
            }
        )
        row_in_bucket = row_number().over(
            Window.partitionBy(*keys, "_stretch").orderBy(time_col)
        )
        indexed_df = df.join(buckets_df, [*keys, "_stretch"]).withColumn(
            "t", col("t") + row_in_bucket - 1
        )
        return cls(indexed_df.drop("_stretch", "_size"), tuple(keys), layout)

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a DataFrame transformation that changes columns or drops entire series."""
        return replace(self, frame=transform(self.frame))

    def where(self, condition: str) -> Series:
        """Filter series by a SQL condition on their keys or per-series aggregates."""
        return self.map(lambda df: df.where(condition))

    def with_columns(self, **expressions: str) -> Series:
        """Add or replace columns using SQL expressions."""
        return self.map(
            lambda df: df.withColumns(
                {name: F.expr(expr) for name, expr in expressions.items()}
            )
        )

    def drop(self, *columns: str) -> Series:
        """Drop the given columns."""
        return self.map(lambda df: df.drop(*columns))

    def materialized(self) -> Series:
        """Materialize the series so that it can be reused without recomputation."""
        return self.map(materialize).map(self.layout.arrange)

    def without_first(self, count: int | str) -> Series:
        """Drop the first ``count`` points of each series and reindex the rest."""
        return self.where(f"t >= {count}").with_columns(
            t=f"t - ({count})", n=f"n - ({count})"
        )

    def with_split(self, train_fraction: Fraction) -> Series:
        """Add a chronological train/test split: the training size ``n_train``, rounded down, and ``split_name``."""
        with_train_size = self.with_columns(
            n_train=f"n * {train_fraction.numerator} div {train_fraction.denominator}"
        )
        return with_train_size.with_columns(
            **{SPLIT_COLUMN: f"IF(t < n_train, '{TRAIN}', '{TEST}')"}
        )

    def train(self) -> Series:
        """Return the training points as standalone series."""
        return (
            self.where("t < n_train")
            .with_columns(n="n_train")
            .drop("n_train", SPLIT_COLUMN)
        )

    def with_window(
        self,
        columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int,
        after: int = 0,
    ) -> Series:
        """Add window columns that read at most ``before`` preceding and ``after`` following rows."""
        window = Window.partitionBy(*self._groups).orderBy("t")
        df = self._padded(before, after).withColumns(dict(columns(window)))
        if self.layout.block_rows:
            df = df.where(f"{_BLOCK} = t div {self.layout.block_rows}").drop(_BLOCK)
        return replace(self, frame=df)

    def with_totals(self, by: Sequence[str] = (), **aggregates: str) -> Series:
        """Add SQL aggregates computed per series, optionally grouped further by the non-null ``by`` columns."""
        if not self.layout.block_rows:
            window = Window.partitionBy(*self.keys, *by)
            window_cols = {
                name: F.expr(expr).over(window) for name, expr in aggregates.items()
            }
            return replace(self, frame=self.frame.withColumns(window_cols))
        series = self.materialized()
        agg_cols = (F.expr(expr).alias(name) for name, expr in aggregates.items())
        return series.join(
            series.frame.groupBy(*self.keys, "n", *by).agg(*agg_cols), by
        )

    def join(self, other_df: DataFrame, by: Sequence[str] = ()) -> Series:
        """Inner join a table that has the keys and ``n`` of each series. Unmatched series are dropped."""
        joined_df = self._padded(0, 0).join(
            self._per_block(other_df), [*self._groups, *by]
        )
        return replace(self, frame=joined_df.drop(_BLOCK))

    def fit(
        self,
        columns: Sequence[str],
        summarise_fn: Callable[[SeriesBlock], np.ndarray],
        solve_fn: Callable[[int, np.ndarray], list[dict[str, Any]]],
        schema: str,
        before: int,
    ) -> DataFrame:
        """Fit a model per series from additive statistics of its training points, or of all points if it has no split.

        ``summarise_fn`` reduces a block of ``columns`` to a short vector, and Spark sums these per series. ``solve_fn``
        maps ``n_train`` and the sum to rows matching ``schema``, which are returned prefixed with the keys and ``n``.
        """
        train = (
            self.where("t < n_train")
            if "n_train" in self.frame.columns
            else self.with_columns(n_train="n")
        )
        meta_cols = [*self.keys, "n", "n_train"]
        block_rows = self.layout.block_rows
        meta_schema = train.frame.select(meta_cols).schema.toNullable().toDDL()
        output_schema = StructType.fromDDL(f"{meta_schema}, {schema}")
        arrow_schema = to_arrow_schema(output_schema)

        def summarise_group(points: pa.Table) -> pa.Table:
            sums = summarise_fn(_build_block(points.sort_by("t"), columns, block_rows))
            meta_rows = points.select(meta_cols).take(np.zeros(len(sums), int))
            return meta_rows.append_column(
                "place", [np.arange(len(sums))]
            ).append_column("amount", [sums])

        def fit_group(sums: pa.Table) -> pa.Table:
            (meta,) = sums.select(meta_cols).slice(0, 1).to_pylist()
            rows = solve_fn(meta["n_train"], sums.sort_by("place")["amount"].to_numpy())
            return pa.Table.from_pylist([meta | row for row in rows], arrow_schema)

        blocks = self._grouped(
            train._padded(before, 0).select(
                *self._groups, "t", "n", "n_train", *columns
            )
        )
        if not block_rows:
            return blocks.applyInArrow(
                lambda points: fit_group(summarise_group(points)), output_schema
            ).drop("n_train")
        partial_sums_df = blocks.applyInArrow(
            summarise_group, f"{meta_schema}, place bigint, amount double"
        )
        totals_df = partial_sums_df.groupBy(*meta_cols, "place").agg(
            F.sum("amount").alias("amount")
        )
        per_series = totals_df.repartition(self.layout.tasks, *self.keys).groupBy(
            *self.keys
        )
        return per_series.applyInArrow(fit_group, output_schema).drop("n_train")

    def predict(
        self,
        columns: Sequence[str],
        predict_fn: Callable[[SeriesBlock, pa.Table | None], np.ndarray],
        before: int,
        models_df: DataFrame | None = None,
    ) -> Series:
        """Add ``predictions`` to split series by applying ``predict_fn`` to each block. Non-finite values become null.

        ``predict_fn`` returns one row per point. If ``models_df``, the output of ``fit``, is given, ``predict_fn`` also
        receives the model rows for the block's series, and series without a model are dropped.
        """
        input_cols = self.frame.columns
        block_rows = self.layout.block_rows
        schema = self.frame.withColumn(
            "predictions", lit(None).cast("array<double>")
        ).schema

        def predict_group(points: pa.Table, model_table: pa.Table | None) -> pa.Table:
            owned_rows = points.slice(0, 0)
            predictions = np.empty((0, 0))
            if len(points) and (model_table is None or len(model_table)):
                points = points.sort_by("t")
                block = _build_block(points, columns, block_rows)
                owned_rows = points.slice(block.borrowed)
                predictions = predict_fn(block, model_table)[block.borrowed :]
            flat_values = pa.array(
                predictions.ravel(), mask=~np.isfinite(predictions.ravel())
            )
            return owned_rows.select(input_cols).append_column(
                "predictions",
                to_lists(flat_values, np.full(len(owned_rows), predictions.shape[1])),
            )

        blocks = self._grouped(self._padded(before, 0))
        if models_df is None:
            return replace(
                self,
                frame=blocks.applyInArrow(
                    lambda points: predict_group(points, None), schema
                ),
            )
        cogrouped = blocks.cogroup(self._grouped(self._per_block(models_df)))
        return replace(self, frame=cogrouped.applyInArrow(predict_group, schema))

    @property
    def _groups(self) -> tuple[str, ...]:
        return (*self.keys, _BLOCK) if self.layout.block_rows else self.keys

    def _padded(self, before: int, after: int) -> DataFrame:
        """Assign each row to its own block and replicate it to every other block whose window overlaps it."""
        if not (block_rows := self.layout.block_rows):
            return self.frame
        block_ids_expr = f"sequence(greatest(t - {after}, 0) div {block_rows}, least(t + {before}, n - 1) div {block_rows})"
        return self.frame.withColumn(_BLOCK, explode(F.expr(block_ids_expr)))

    def _per_block(self, df: DataFrame) -> DataFrame:
        """Replicate each row of a per-series table to every block of its series, to avoid join skew."""
        if block_rows := self.layout.block_rows:
            df = df.withColumn(
                _BLOCK, explode(F.expr(f"sequence(0, (n - 1) div {block_rows})"))
            )
        return df.drop("n")

    def _grouped(self, df: DataFrame) -> GroupedData:
        """Group by series or block. An explicit partition count stops Spark coalescing small but costly partitions."""
        partition_cols = self._groups if self.layout.block_rows else self.layout.keys
        return df.repartition(self.layout.tasks, *partition_cols).groupBy(*self._groups)


def _build_block(
    points: pa.Table, columns: Sequence[str], block_rows: int | None
) -> SeriesBlock:
    start = points["t"][0].as_py()
    overlap = points[_BLOCK][0].as_py() * block_rows - start if block_rows else 0
    values = np.column_stack([points[name].to_numpy() for name in columns]).astype(
        float
    )
    return SeriesBlock(values, start, overlap, points["n_train"][0].as_py())
