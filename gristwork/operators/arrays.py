"""Convert vectors between Spark columns, Arrow arrays and NumPy matrices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from gristwork.functions.sql import quoted

MAX_MODEL_BYTES = 256 << 20


def assemble_vector(columns: Iterable[str]) -> Column:
    """Combine the columns, in order, into one array of doubles."""
    return expr(
        f"CAST(array({', '.join(f'double({quoted(name)})' for name in columns)}) AS array<double>)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix. Null values become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive Arrow lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def release_memory() -> None:
    """Return freed memory to the operating system.

    Python workers are reused across tasks. Without this, Arrow's allocator and libc's (used by NumPy and the
    tokenizer) would each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def make_broadcast_udf(
    spark: SparkSession, model: Any, function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with a broadcast ``model`` followed by the input columns.

    The model is deserialised once per task. Models larger than ``MAX_MODEL_BYTES`` are rejected, since every task would
    have to hold a copy in memory.
    """
    pickled_model = cloudpickle.dumps(model)
    if len(pickled_model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(pickled_model)} bytes is too large to broadcast"
        )
    model_broadcast = spark.sparkContext.broadcast(pickled_model)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(model_broadcast.value)
        for columns in batches:
            yield function(
                local_model, *(columns if isinstance(columns, tuple) else [columns])
            )

    return arrow_udf(apply, returns)


def apply_model(
    spark: SparkSession,
    model: Callable[[np.ndarray], Any],
    vectors: Column | str,
    returns: str,
) -> Column:
    """Apply a fitted model to batches of vectors. The model must return one value, or one row of values, per vector."""

    def predict_batch(
        fitted_model: Callable[[np.ndarray], Any], batch: pa.Array
    ) -> pa.Array:
        result = fitted_model(to_matrix(batch))
        return from_matrix(result) if result.ndim == 2 else pa.array(result)

    return make_broadcast_udf(spark, model, predict_batch, returns)(vectors)
