"""Helpers for processing large rows, such as whole shards, one at a time and for serialising the values they hold."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.operators.arrays import release_memory

# Buffered records are flushed to Spark once they exceed this size.
BATCH_BYTES = 2 << 20


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. In its output, missing columns are null and extra keys are ignored."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    column_names = arrow_schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in func(iter_records(batches)):
            buffer.append(record)
            buffer_bytes += sum(
                getattr(value, "nbytes", 0) or sys.getsizeof(value)
                for value in map(record.get, column_names)
            )
            if buffer_bytes > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dictionary. Numeric lists become NumPy arrays, and null lists become empty arrays."""
    for batch in batches:
        column_names = batch.schema.names
        yield from (
            dict(zip(column_names, row))
            for row in zip(*map(_column_values, batch.columns))
        )
        release_memory()


def serialise(value: Any, level: int = 1) -> bytes:
    """Pickle and zstd-compress plain values and arrays, as Spark's shuffle and Parquet codecs barely compress text."""
    data = pickle.dumps(value)
    return len(data).to_bytes(4, "little") + pa.Codec("zstd", level).compress(
        data, asbytes=True
    )


def deserialise(data: bytes) -> Any:
    """Decompress and unpickle the output of ``serialise``."""
    return pickle.loads(
        pa.Codec("zstd").decompress(memoryview(data)[4:], uncompressed_size(data))
    )


def uncompressed_size(data: bytes) -> int:
    """Return the uncompressed size in bytes of the output of ``serialise``."""
    return int.from_bytes(data[:4], "little")


def _column_values(column: pa.Array) -> Iterable:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return (column[row : row + 1].flatten().to_numpy() for row in range(len(column)))
