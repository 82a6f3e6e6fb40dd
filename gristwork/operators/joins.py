"""Joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, zeroifnull

from gristwork.runtime import (
    get_broadcast_threshold,
    get_group_split_threshold,
    materialize,
)

SALT_COLUMN = "_salt"
# Keys beyond this many most frequent ones account for too small a fraction of the rows to cause a straggler task.
MAX_HOT_KEYS = 100_000
# Per-row memory overhead of a broadcast hash table, excluding the values.
ROW_OVERHEAD_BYTES = 64


def salt_hot_keys(
    frame: DataFrame, table: DataFrame, key: str, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, targeting at most ``limit`` rows of ``frame`` per key and salt.

    Each hot key gets as many salts as it needs, and only hot-key rows of ``table`` are replicated, once per salt.
    Every key has salt 0; additional salts are numbered consecutively from 1 across all keys.
    """
    limit = limit or get_group_split_threshold(frame.sparkSession)
    hot_keys_df = (
        frame.groupBy(key)
        .count()
        .where(col("count") > limit)
        .orderBy(desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = ceil(col("count") / limit)
    preceding_window = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    salt_offset = zeroifnull(F.sum(num_salts - 1).over(preceding_window))
    hot_keys_df = materialize(
        hot_keys_df.select(
            col(key).alias("_hot"),
            num_salts.alias("_salts"),
            salt_offset.alias("_taken"),
        )
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = df.join(
            broadcast(hot_keys_df), col(key).eqNullSafe(col("_hot")), "left"
        ).fillna(1, "_salts")
        salted_df = joined_df.withColumn(SALT_COLUMN, expr(salt_sql)).withColumn(
            SALT_COLUMN, expr(f"IF({SALT_COLUMN} = 0, 0, _taken + {SALT_COLUMN})")
        )
        return salted_df.drop("_hot", "_salts", "_taken")

    return add_salt(frame, "pmod(xxhash64(*), _salts)"), add_salt(
        table, "explode(sequence(0L, _salts - 1))"
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per key and a known size, which determines the join strategy."""

    table: DataFrame
    rows: int
    value_bytes: int

    @classmethod
    def measured(cls, table: DataFrame) -> LookupTable:
        """Create a lookup table, scanning ``table`` to count its rows and estimate its size in bytes."""
        return cls(
            table,
            *table.selectExpr(
                "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
            ).first(),
        )

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return (
            self.value_bytes + self.rows * ROW_OVERHEAD_BYTES
            <= get_broadcast_threshold(self.table.sparkSession)
        )

    def join(
        self, frame: DataFrame, key: str, skew_threshold: int | None = None
    ) -> DataFrame:
        """Left-join the table to ``frame``, using a broadcast join if it fits and a salted shuffle join otherwise.

        Salting first counts the keys of ``frame``, so materialize it if it is expensive to compute. For the same
        reason, a stream must be joined one micro-batch at a time. ``skew_threshold`` overrides the row count above
        which a key is salted, for DataFrames whose rows are too large for the default.
        """
        if self.is_small:
            return frame.join(broadcast(self.table), key, "left")
        salted_df, replicated_df = salt_hot_keys(frame, self.table, key, skew_threshold)
        return salted_df.join(replicated_df, [key, SALT_COLUMN], "left").drop(
            SALT_COLUMN
        )
