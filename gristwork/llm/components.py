"""Connected components by iterative graph contraction, without collecting a component onto one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from gristwork.llm.staging import materialise_lookup, stored


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """For each node ID below ``num_nodes``, return the smallest ID in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def with_connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component`` column with the smallest node ID in each node's connected component.

    Each edge must point from a ``node`` to a smaller ``root``. Every iteration merges each node into its smallest
    neighbour, then compresses paths within each batch of edges. If node IDs are independent of the graph structure,
    the number of iterations is logarithmic in the length of the longest path.
    """
    nodes_df = nodes_df.withColumn("component", col("node"))
    while not edges_df.isEmpty():
        parents_df = materialise_lookup(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        nodes_df = _merged(nodes_df, "component", parents_df)
        remaining_df = _merged(
            _merged(edges_df, "node", parents_df), "root", parents_df
        ).where("node != root")
        remaining_df = remaining_df.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        edges_df = stored(
            remaining_df.distinct().mapInArrow(_compress_paths, "node long, root long")
        )
    return nodes_df


def _merged(df: DataFrame, column: str, parents_df: DataFrame) -> DataFrame:
    joined_df = df.join(parents_df.toDF(column, "parent"), column, "left")
    return joined_df.withColumn(column, coalesce("parent", column)).drop("parent")


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            [batch["node"].to_numpy(), batch["root"].to_numpy()], return_inverse=True
        )
        roots = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "root": roots[roots < nodes]}
        )
