"""Aggregate per-shard counts of hashed keys and return the global totals to each shard.

Keys are shuffled as packed arrays, one per shard and hash bucket, so even a hot key costs only one entry per shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gristwork.llm.batches import iter_groups, flatten_bytes, run_offsets, to_binary

PARTIAL_COUNTS_SCHEMA = "shard long, bucket long, keys binary, counts binary"


def build_partial_counts(
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
    num_buckets: int,
    scope_hash: int = 0,
) -> pa.RecordBatch:
    """Pack a shard's key counts into one row per bucket.

    ``keys`` must be non-empty and distinct. Shards with the same ``scope_hash`` must use the same ``num_buckets``.
    """
    bucket_ids = (keys % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    return pa.record_batch(
        {
            "shard": np.full(len(offsets) - 1, shard),
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64) ^ scope_hash,
            "keys": to_binary(keys[order], offsets),
            "counts": to_binary(counts[order].astype(np.int64), offsets),
        }
    )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Replace each shard's partial counts with global totals, keeping only keys that occur in multiple shards."""
    return (
        partial_counts.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_sum_bucket_counts, PARTIAL_COUNTS_SCHEMA)
    )


def with_totals(
    keys: np.ndarray, counts: np.ndarray, totals: pa.RecordBatch
) -> np.ndarray:
    """Return global counts for a shard's sorted ``keys``, from its ``counts`` and its ``merge_partial_counts`` rows."""
    counts = counts.astype(np.int64)
    shared_idx = np.searchsorted(keys, flatten_bytes(totals["keys"])[0].view(np.uint64))
    counts[shared_idx] = flatten_bytes(totals["counts"])[0].view(np.int64)
    return counts


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in iter_groups(batches, ["bucket"]):
        data, offsets = flatten_bytes(bucket["keys"])
        keys = data.view(np.uint64)
        counts = flatten_bytes(bucket["counts"])[0].view(np.int64)
        key_ids = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(key_ids, counts).astype(np.int64)[key_ids]
        shared_idx = np.flatnonzero(totals > counts)
        shared_offsets = np.searchsorted(shared_idx, offsets // keys.itemsize)
        columns = [
            bucket["shard"],
            bucket["bucket"],
            to_binary(keys[shared_idx], shared_offsets),
            to_binary(totals[shared_idx], shared_offsets),
        ]
        yield pa.record_batch(columns, bucket.schema.names).filter(
            np.diff(shared_offsets) > 0
        )
