"""Verify candidate links from hash buckets and cluster them, without materialising a row per pair.

Exact duplicates collapse into one node. Nodes that share a bucket are packed into blocks of bounded weight, with likely
matches co-located. A tile is a pair of blocks with a bucket in common, and only nodes in such buckets are sent to it.
Each candidate pair is thus compared in exactly one tile, however many buckets it shares, and a skewed bucket is spread
over many tiles. A tile emits one row per linked node: its link count and an edge to the smallest reachable node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from gristwork.llm.batches import align_batches_to_groups
from gristwork.llm.components import find_component_roots, with_connected_components
from gristwork.llm.staging import materialise_lookup, stored

# Minimum bucket size at which it is worth pruning nodes before shuffling them to tiles.
LARGE_BUCKET_FACTOR = 4
# Returns a boolean matrix of which rows in the first batch are linked to which rows in the second.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def deduplicate_nodes(df: DataFrame) -> DataFrame:
    """Return one ``node`` per ``fingerprint``, with its ``first_id``, number of ``copies`` and remaining columns."""
    other_columns = [
        first(name).alias(name)
        for name in df.columns
        if name not in ("id", "fingerprint")
    ]
    nodes = df.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"), count("*").alias("copies"), *other_columns
    )
    return stored(
        nodes.sortWithinPartitions("fingerprint").withColumn(
            "node", monotonically_increasing_id()
        )
    )


def plan_tiles(
    members: DataFrame,
    block_weight: int,
    find_unlinkable: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Assign each ``node`` with a candidate to a ``block``, and list the blocks to compare it with in ``others``.

    ``members`` has ``node``, ``weight``, ``bucket`` and ``resides``, which is false if the node only probes the bucket.
    ``find_unlinkable`` receives the nodes of large buckets together with all their candidates, and may return those
    that provably have no link among them.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"),
        (F.max("resides") & (F.min("node") < F.max("node"))).alias("is_shared"),
        (count("*") >= LARGE_BUCKET_FACTOR).alias("is_crowded"),
    )
    candidates = stored(
        members.drop("resides").join(
            materialise_lookup(bucket_stats.where("is_shared").drop("is_shared")),
            "bucket",
        )
    )
    if (
        find_unlinkable
        and not (
            hot_nodes := materialise_lookup(
                candidates.where("is_crowded").select("node").distinct()
            )
        ).isEmpty()
    ):
        affected_buckets = materialise_lookup(
            candidates.join(hot_nodes, "node").select("bucket").distinct()
        )
        pruned_nodes = find_unlinkable(
            candidates.join(affected_buckets, "bucket").select("node").distinct()
        ).join(hot_nodes, "node")
        candidates = candidates.join(
            materialise_lookup(pruned_nodes), "node", "left_anti"
        )

    node_anchors = candidates.groupBy("node").agg(
        F.min("anchor").alias("anchor"), F.max("weight").alias("weight")
    )
    split_counts = (
        node_anchors.groupBy("anchor")
        .agg(ceil(F.sum("weight") / block_weight).alias("parts"))
        .where("parts > 1")
    )
    block_id = xxhash64("anchor", pmod(xxhash64("node"), "parts"))
    node_blocks = materialise_lookup(
        node_anchors.join(materialise_lookup(split_counts), "anchor", "left").select(
            "node", block_id.alias("block")
        )
    )

    assigned = candidates.join(node_blocks, "node")
    bucket_blocks = materialise_lookup(
        assigned.groupBy("bucket").agg(collect_set("block").alias("others"))
    )
    other_blocks = array_distinct(flatten(collect_list("others")))
    return (
        assigned.join(bucket_blocks, "bucket")
        .groupBy("node", "block")
        .agg(other_blocks.alias("others"))
    )


def verify_tiles(planned: DataFrame, compare: Comparison) -> DataFrame:
    """Compare both blocks of each tile. ``planned`` is the plan plus ``copies`` and the columns ``compare`` reads."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in align_batches_to_groups(batches, ["low", "high"]):
            is_high = batch["is_high"].to_numpy(zero_copy_only=False)
            pairs = [
                _find_matching_pairs(batch, start, stop, is_high, compare)
                for start, stop in pairwise(offsets)
            ]
            yield _summarise_links(batch, *np.concatenate(pairs).T)

    tile_columns = {
        "low": least("block", "other"),
        "high": greatest("block", "other"),
        "is_high": expr("block > other"),
    }
    exploded = (
        planned.withColumn("other", explode("others"))
        .withColumns(tile_columns)
        .drop("block", "other", "others")
    )
    tiles = exploded.repartition("low", "high").sortWithinPartitions(
        "low", "high", "is_high"
    )
    return stored(
        tiles.mapInArrow(verify_partition, "node long, links long, root long")
    )


def build_duplicate_clusters(nodes: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``n_links`` per row, ``class_id`` and the ``leads`` flag for each ``fingerprint`` whose rows have links.

    A cluster's ``class_id`` is its smallest id, and ``leads`` marks one node with that id as its representative.
    """
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    members = (
        nodes.select("node", "fingerprint", "first_id", "copies")
        .join(link_counts, "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
        .where("n_links > 0")
    )
    members = stored(
        with_connected_components(
            members, verified.where("root < node").select("node", "root")
        )
    )
    representative = F.min(struct(isnull("first_id"), "first_id", "fingerprint")).alias(
        "leader"
    )
    representatives = (
        members.groupBy("component")
        .agg(representative)
        .select("component", "leader.first_id", "leader.fingerprint")
    )
    clustered = members.join(
        materialise_lookup(representatives.toDF("component", "class_id", "leader")),
        "component",
    )
    return materialise_lookup(
        clustered.select(
            "fingerprint",
            "n_links",
            "class_id",
            expr("fingerprint = leader").alias("leads"),
        )
    )


def _find_matching_pairs(
    batch: pa.RecordBatch,
    start: int,
    stop: int,
    is_high: np.ndarray,
    compare: Comparison,
) -> np.ndarray:
    high_start = stop - np.count_nonzero(is_high[start:stop])
    low_block = batch.slice(start, high_start - start)
    if high_start == stop:
        return np.argwhere(np.triu(compare(low_block, low_block), 1)) + start
    return np.argwhere(
        compare(low_block, batch.slice(high_start, stop - high_start))
    ) + (start, high_start)


def _summarise_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    copies = batch["copies"].to_numpy()
    link_counts = np.bincount(node_idx[left], copies[right], len(nodes)) + np.bincount(
        node_idx[right], copies[left], len(nodes)
    )
    roots = nodes[find_component_roots(node_idx[left], node_idx[right], len(nodes))]
    return pa.record_batch(
        {"node": nodes, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)
