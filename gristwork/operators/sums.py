"""Tree aggregation of per-partition arrays, which limits how many any one task or the driver receives."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 32


def sum_batch_summaries(
    frame: DataFrame, summarise: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Apply ``summarise`` to each batch and return the flattened element-wise sum, or None if there are no rows.

    The arrays must all have the same size. Each task emits one array, regardless of how many rows it reads.
    ``frame`` should be materialized, because this function reads its partition count.
    """
    partial_sums = frame.mapInArrow(
        lambda batches: _sum_to_record_batch(
            summarise(batch) for batch in batches if len(batch)
        ),
        "sums binary",
    )
    num_partitions = frame.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        repartitioned = partial_sums.withColumn(
            "lane", spark_partition_id() % num_partitions
        ).repartitionById(num_partitions, "lane")
        partial_sums = repartitioned.mapInArrow(
            lambda batches: _sum_to_record_batch(_decode_arrays(batches)), "sums binary"
        )
    return _sum_arrays(np.frombuffer(row.sums) for row in partial_sums.collect())


def _decode_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(sums.as_buffer()) for batch in batches for sums in batch["sums"]
    )


def _sum_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray | None:
    total = None
    for array in arrays:
        total = (
            array.astype(float).ravel()
            if total is None
            else np.add(total, array.ravel(), out=total)
        )
    return total


def _sum_to_record_batch(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if (total := _sum_arrays(arrays)) is not None:
        yield pa.record_batch({"sums": [total.tobytes()]})
