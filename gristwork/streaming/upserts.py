"""Merge-on-read upserts on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from gristwork.operators.columns import get_latest_rows
from gristwork.runtime import create_local_table, materialize
from gristwork.sources.paths import glob_paths

# Tiered compaction: every 16th batch also includes the previous 15 batches, every 256th the previous 255, and so on.
# Readers therefore scan few directories, and each row is rewritten only a few times even in a long-running stream.
MERGE_FACTOR = 16
NUM_BUCKETS = 64


@dataclass(frozen=True)
class UpsertTable:
    """A table stored as one directory of changed rows per micro-batch; reads return the latest row for each key.

    A replayed batch overwrites only its own directory, which gives upserts exactly-once semantics.
    ``schema`` must list the key columns first. If ``bucket_by`` names one of them, each batch is hash-partitioned
    on that column, so lookups of a few values can prune most files.
    """

    path: str
    keys: Sequence[str]
    schema: str
    bucket_by: str | None = None

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's changed rows, which must be unique per key. Every batch must be written, in order."""
        if _count_covered_batches(batch_id) > 1:
            previous_df = self._changes(
                changes_df.sparkSession,
                batch_id - _count_covered_batches(batch_id) + 1,
                batch_id - 1,
            )
            changes_df = get_latest_rows(
                previous_df.unionByName(changes_df.withColumn("batch", lit(batch_id))),
                self.keys,
                "batch",
            )
        writer = changes_df.write
        if self.bucket_by:
            writer = (
                changes_df.withColumn("bucket", self._bucket)
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/batch={batch_id}"
        )

    def merge(
        self, changes_df: DataFrame, batch_id: int, group_cols: Sequence[str]
    ) -> DataFrame:
        """Upsert ``changes_df`` and return all current rows of the affected groups.

        ``group_cols`` must be functionally dependent on the keys and include ``bucket_by``.
        """
        changes_df = materialize(changes_df)
        self.upsert(changes_df, batch_id)
        if batch_id == 0:
            return changes_df
        buckets = [
            row[0] for row in changes_df.select(self._bucket).distinct().collect()
        ]
        affected_df = self._changes(changes_df.sparkSession, 0, batch_id, buckets).join(
            changes_df, list(group_cols), "left_semi"
        )
        return get_latest_rows(affected_df, self.keys, "batch")

    def read(self, spark: SparkSession) -> DataFrame:
        """Return a snapshot of the table as of the last committed batch."""
        success_markers = glob_paths(spark, f"{self.path}/batch=*/_SUCCESS")
        if not success_markers:
            return create_local_table(spark, [], self.schema)
        last_batch_id = max(
            int(marker.split("/")[-2].removeprefix("batch="))
            for marker in success_markers
        )
        changelog_df = self._changes(spark, 0, last_batch_id)
        return (
            changelog_df.drop("batch")
            if _count_covered_batches(last_batch_id) > last_batch_id
            else get_latest_rows(changelog_df, self.keys, "batch")
        )

    @property
    def _bucket(self) -> Column:
        return pmod(xxhash64(self.bucket_by), NUM_BUCKETS)

    def _changes(
        self,
        spark: SparkSession,
        first: int,
        last: int,
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        batch_dirs = []
        while last >= first:
            batch_dirs.append(f"{self.path}/batch={last}")
            last -= _count_covered_batches(last)
        reader = spark.read.schema(
            f"{self.schema}, batch bigint, bucket bigint"
        ).option("basePath", self.path)
        changelog_df = reader.parquet(*batch_dirs)
        return (
            changelog_df
            if buckets is None
            else changelog_df.where(col("bucket").isin(buckets))
        ).drop("bucket")


def _count_covered_batches(batch_id: int) -> int:
    """Return the number of batches compacted into this batch's directory, including the batch itself."""
    num_batches = 1
    while (batch_id + 1) % (num_batches * MERGE_FACTOR) == 0:
        num_batches *= MERGE_FACTOR
    return num_batches
