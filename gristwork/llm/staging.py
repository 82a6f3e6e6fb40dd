"""Helpers to materialise intermediate tables in shared storage and build keys for joining them back to their input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, struct, xxhash64

from gristwork.operators.joins import LookupTable
from gristwork.runtime import store

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# For rows holding megabytes of already compressed data: one Parquet page per value, with no further compression.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    # Vectored reads allocate an off-heap buffer as large as the whole column.
    "parquet.hadoop.vectored.io.enabled": False,
}


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, all outside the executor heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "2500000")


def stored(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage, where it survives executor loss.

    The upstream shuffle files are never needed again, so shuffle cleanup is enabled to free their disk space at once.
    If the session had cleanup disabled, that setting is restored afterwards, even when threads call concurrently.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF) == "true":
        return store(df, options)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return store(df, options)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, "false")


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Materialise the smaller side of a join, adding a broadcast hint only if its measured size is small enough.

    Otherwise both sides are reshuffled, which lets adaptive query execution split skewed keys on the larger side.
    """
    lookup = LookupTable.measured(stored(df))
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash of a text or vector, so that duplicates can be grouped without shuffling their content."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def wrap_in_struct(df: DataFrame) -> DataFrame:
    """Nest all columns in a single struct column, ``row``, so that temporary columns cannot clash with the caller's."""
    return df.select(struct("*").alias("row"))
