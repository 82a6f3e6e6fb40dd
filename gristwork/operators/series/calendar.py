"""Reindex time series to a continuous calendar by inserting a row for each missing period."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, zeroifnull

from gristwork.functions.dates import periods_between, add_periods
from gristwork.operators.series.table import Series
from gristwork.runtime import (
    get_group_split_threshold,
    materialize,
    compute_partition_count,
)


def insert_missing_periods(
    series: Series,
    time_col: str,
    grain: str,
    forward_fill: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert a row for each missing period within each series. ``time_col`` must hold period starts at ``grain``.

    Inserted rows have ``is_gap`` set, null values, and the length of their gap in ``gap_length``, which is 0 for
    existing rows. ``forward_fill`` maps new column names to source columns, copied and forward-filled across gaps.

    Gaps are split into bounded chunks and repartitioned before being exploded into rows, so that a multi-year gap
    does not cause task skew.
    """
    with_next_df = series.with_window(
        lambda window: {"_next": lead(time_col).over(window)}, before=0, after=1
    ).frame
    gap_length = coalesce(
        periods_between(col(time_col), col("_next"), grain) - 1, lit(0)
    )
    fill_cols = {name: col(column) for name, column in (forward_fill or {}).items()}
    points_df = materialize(
        with_next_df.withColumns({"gap_length": gap_length, **fill_cols}).drop(
            "t", "n", "_next"
        )
    )

    chunk_size = get_group_split_threshold(points_df.sparkSession)
    gaps_df = points_df.select(*series.keys, time_col, "gap_length", *fill_cols)
    num_partitions = compute_partition_count(
        points_df.sparkSession, gaps_df.agg(zeroifnull(F.sum("gap_length"))).first()[0]
    )
    chunks_df = gaps_df.where("gap_length > 0").selectExpr(
        "*", f"explode(sequence(1L, gap_length, {chunk_size}L)) AS _from"
    )
    steps_df = chunks_df.repartition(
        num_partitions, *series.keys, time_col, "_from"
    ).selectExpr(
        "*",
        f"explode(sequence(_from, least(_from + {chunk_size - 1}, gap_length))) AS _step",
    )
    missing_df = steps_df.withColumn(
        time_col, add_periods(col(time_col), col("_step"), grain)
    ).drop("_from", "_step")
    filled_df = points_df.withColumn("gap_length", lit(0).cast("long")).unionByName(
        missing_df, allowMissingColumns=True
    )
    return filled_df.withColumn("is_gap", col("gap_length") > 0)
