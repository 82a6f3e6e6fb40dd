"""Cluster execution utilities: size limits, shared storage, checkpointing and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

from gristwork.sources.paths import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

BROADCAST_BYTES_KEY = "spark.gristwork.broadcastBytes"
GROUP_ROWS_KEY = "spark.gristwork.groupRows"
ROWS_PER_TASK = 1_000_000
MAX_CONCURRENT_ACTIONS = 12


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def get_group_split_threshold(spark: SparkSession) -> int:
    """Return the row count at which a series, join key or search cell is split across multiple tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, str(1 << 16)))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="gristwork-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/gristwork/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def store(frame: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """Write ``frame`` to Parquet under the checkpoint directory and read it back, applying ``options`` to both steps.

    Unlike a checkpoint, this supports column pruning. It also avoids Catalyst constraint propagation, where the number
    of constraints doubles with every rewritten column referenced by a single filter.
    """
    path = make_temp_path(frame.sparkSession, "table")
    frame.write.options(**options or {}).parquet(path)
    return (
        frame.sparkSession.read.options(**options or {})
        .schema(frame.schema)
        .parquet(path)
    )


class ScratchTable:
    """Temporary table for iterative operators that retains only its latest version.

    Only directories created by this instance are deleted: each once the next version is written, and the last on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_: object) -> None:
        self._release()

    def fill(self, write_fn: Callable[[str], object]) -> str:
        """Write the next version to a new directory and return its path. ``write_fn`` may read the current version."""
        path = make_temp_path(self._spark, "scratch")
        write_fn(path)
        self._release()
        self._made = path
        return path

    def replace(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` as the next version and read it back."""
        return self._spark.read.schema(frame.schema).parquet(
            self.fill(frame.write.parquet)
        )

    def _release(self) -> None:
        if self._made:
            fs, hadoop_path = resolve_hadoop_path(self._spark, self._made)
            fs.delete(hadoop_path, True)
            self._made = None


def compute_partition_count(
    spark: SparkSession, num_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that uses every core, with at most about ``rows_per_task`` rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_task)
    )


def compute_balanced_task_count(
    num_items: int, max_items_per_task: int, num_cores: int
) -> int:
    """Return the minimum task count for equal-cost items that leaves no core idle in the last wave of tasks."""
    return min(
        num_items, num_cores * math.ceil(num_items / max_items_per_task / num_cores)
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores before costly per-row work. Others are unchanged."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small_scan = (
        2 * len(scan_df.inputFiles()) < num_cores
        and scan_df.rdd.getNumPartitions() <= num_cores
    )
    return scan_df.repartition(num_cores) if is_small_scan else scan_df


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, e.g. one row per feature, ignoring keys not in ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Each action gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given Spark actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
