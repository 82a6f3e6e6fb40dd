"""Near-duplicate embedding detection: cross-polytope LSH candidates, verified by double-precision cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, zeroifnull

from gristwork.llm.cross_polytope import CrossPolytopeLSH
from gristwork.llm.links import (
    deduplicate_nodes,
    build_duplicate_clusters,
    plan_tiles,
    verify_tiles,
)
from gristwork.llm.staging import fingerprint, stored
from gristwork.llm.vectors import split_by_dimension, l2_normalise, validate_vectors
from gristwork.operators.arrays import from_matrix, to_matrix
from gristwork.operators.columns import union_by_name

HASH_BATCH_SIZE = 1024


def find_duplicate_embeddings(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.9999,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the row's connected component. Pairs below ``cosine`` are never linked, and
    pairs at or above it are linked with probability at least ``recall``. Invalid vectors have no links. Each row is
    treated as a separate vector, so duplicate rows link to each other; a row with a null id links like any other but
    never supplies the component id. Empty input gives an empty result. Vectors are compared with all others of the
    same dimension.
    """
    return union_by_name(
        _find_duplicates(same_dim_df, cosine, recall, block_rows, seed)
        for same_dim_df in split_by_dimension(embeddings)
    )


def _find_duplicates(
    embeddings: DataFrame, cosine: float, recall: float, block_rows: int, seed: int
) -> DataFrame:
    vectors, num_rows, dimension = validate_vectors(embeddings)
    lsh = CrossPolytopeLSH.tuned(num_rows, dimension, cosine, recall, seed)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(HASH_BATCH_SIZE):
                buckets = lsh.buckets(l2_normalise(to_matrix(chunk["vector"])))
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "buckets": from_matrix(buckets.reshape(len(chunk), -1)),
                    }
                )

    def compare(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        return (
            l2_normalise(to_matrix(left["vector"]))
            @ l2_normalise(to_matrix(right["vector"])).T
            >= cosine
        )

    fingerprinted = vectors.select(
        col("vec_id").alias("id"), fingerprint("vector").alias("fingerprint"), "vector"
    )
    nodes = deduplicate_nodes(fingerprinted.where("vector IS NOT NULL"))
    node_buckets = stored(
        nodes.select("node", "vector").mapInArrow(
            assign_buckets, "node long, buckets array<long>"
        )
    )
    bucket_members = node_buckets.select(
        "node", posexplode("buckets").alias("probe", "bucket")
    ).select(
        "node",
        lit(1).alias("weight"),
        "bucket",
        (col("probe") % lsh.probes == 0).alias("resides"),
    )
    tiles = plan_tiles(bucket_members, block_rows).join(
        nodes.select("node", "copies", "vector"), "node"
    )
    component_id = coalesce("class_id", "id")
    return fingerprinted.join(
        build_duplicate_clusters(nodes, verify_tiles(tiles, compare)),
        "fingerprint",
        "left",
    ).select(
        col("id").alias("vec_id"),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )
