"""Row numbers, ranks and running totals computed without moving a whole table or group into one task.

Rows are range-partitioned in the requested order and numbered within each partition, then offset by the totals of
the preceding partitions. The partitioned rows are checkpointed because Spark resamples the range bounds every time
it executes such a plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from gristwork.functions.sql import literal
from gristwork.runtime import materialize

_RANGE = "_range"
_GROUP = "_group"
# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and add a zero-based row number. ``order_by`` must have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = monotonically_increasing_id().bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    partitioned_df = materialize(
        sorted_df.withColumns({_RANGE: spark_partition_id(), output_col: row_offset})
    )
    if partitioned_df.rdd.getNumPartitions() == 1:
        return partitioned_df.drop(_RANGE)
    partition_sizes = dict(partitioned_df.groupBy(_RANGE).count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    return partitioned_df.withColumn(
        output_col, col(output_col) + expr(f"{literal(partition_offsets)}[{_RANGE}]")
    ).drop(_RANGE)


def build_top_n_filter(df: DataFrame, order_by: Sequence[Column], n: int) -> Column:
    """Build a predicate for the first ``n`` rows in ascending order, sorting only the ``order_by`` columns."""
    if n <= 0:
        return lit(False)
    sort_key = struct(*(column.alias(f"part_{i}") for i, column in enumerate(order_by)))
    positions_df = with_position(
        df.select(sort_key.alias("sort_key")), ["sort_key"], "position"
    )
    cutoff_key = (
        positions_df.where(col("position") < n).agg(F.max("sort_key")).first()[0]
    )
    if cutoff_key is None:
        return lit(False)
    key_schema = positions_df.schema["sort_key"].dataType
    return sort_key <= struct(
        *(
            lit(cutoff_key[field.name]).cast(field.dataType).alias(field.name)
            for field in key_schema
        )
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add each amount's cumulative sum per group, including the current row. ``order_by`` must have no ties."""
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    running_window = (
        Window.partitionBy(_RANGE, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums_df = partitioned_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    if partitioned_df.rdd.getNumPartitions() == 1:
        return partial_sums_df.drop(_RANGE)

    offset_cols = {name: f"_carried_{name}" for name in amounts}
    preceding_window = (
        Window.partitionBy(_GROUP)
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    offsets_df = (
        partitioned_df.groupBy(struct(*group_by).alias(_GROUP), _RANGE)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            _GROUP,
            _RANGE,
            *(
                F.sum(name).over(preceding_window).alias(offset_cols[name])
                for name in amounts
            ),
        )
        .dropna(how="all", subset=list(offset_cols.values()))
    )
    joined_df = partial_sums_df.withColumn(_GROUP, struct(*group_by)).join(
        broadcast(offsets_df), [_GROUP, _RANGE], "left"
    )
    totals = {name: col(name) + zeroifnull(offset_cols[name]) for name in amounts}
    return joined_df.withColumns(totals).drop(_GROUP, _RANGE, *offset_cols.values())


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number within each group. ``order_by`` must have no ties."""
    return with_running_totals(df, group_by, order_by, {output_col: lit(1)})
