"""Approximate nearest neighbour search by inner product, with one robust-pruned graph per shard.

Spark hash-partitions the vectors into shards of bounded size, builds their graphs in parallel and materialises them.
Queries are run against every shard in blocks, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from gristwork.llm.batches import iter_groups
from gristwork.llm.pruned_graph import (
    ENTRY_NODES,
    SEARCH_BATCH_SIZE,
    GraphBuilder,
    beam_search,
)
from gristwork.llm.staging import stored
from gristwork.llm.vectors import l2_normalise, validate_vectors
from gristwork.operators.arrays import from_matrix, to_matrix

# Partitions per group of rows, so that two groups rarely hash to the same partition.
EXTRA_TASKS = 4


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per distinct valid vector: ``shard``, ``node``, ``ids`` and ``edges``."""

    nodes: DataFrame
    shards: int
    dimension: int
    neighbours: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        neighbours: int = 20,
        shard_rows: int = 8192,
        builder: GraphBuilder = GraphBuilder(),
    ) -> GraphIndex:
        """Index every valid vector with a non-null id, for searches that return ``neighbours`` results.

        Identical vectors share one node, which keeps only as many of their smallest ids as can appear in a result
        after tie-breaking. Duplicate rows count once, but different vectors with the same id are separate candidates.
        """

        def build_graphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in iter_groups(batches, ["shard"]):
                edges = from_matrix(
                    builder.edges(to_matrix(shard["vector"])).astype(np.int32)
                )
                yield shard.append_column(
                    "node", pa.array(np.arange(len(shard)))
                ).append_column("edges", edges)

        vectors, num_rows, dimension = validate_vectors(embeddings)
        num_shards = max(1, math.ceil(num_rows / shard_rows))
        sharded = (
            vectors.dropna()
            .withColumn(
                "place",
                dense_rank().over(Window.partitionBy("vector").orderBy("vec_id")),
            )
            .where(col("place") <= neighbours + 1)
            .groupBy("vector")
            .agg(sort_array(collect_set("vec_id")).cast("array<long>").alias("ids"))
            .withColumn("shard", pmod(xxhash64("vector"), num_shards))
            .repartition(EXTRA_TASKS * num_shards, "shard")
            .sortWithinPartitions("shard", "ids", "vector")
        )
        schema = f"vector {dict(vectors.dtypes)['vector']}, ids array<long>, shard long, node long, edges array<int>"
        return cls(
            stored(sharded.mapInArrow(build_graphs, schema)),
            num_shards,
            dimension,
            neighbours,
        )

    def search(
        self,
        queries: DataFrame,
        recall: float = 0.95,
        trial_queries: int = 100,
        block_rows: int = 32_768,
    ) -> DataFrame:
        """Return each query's neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

        For each shard and block, the beam is widened until a sample of ``trial_queries`` queries reaches ``recall``
        against a brute-force search of the shard. Scores are exact in double precision, and ties are broken by the
        smaller id. A query never matches its own id. Queries with a null id, or without a valid vector of the index's
        dimension, produce no rows; if several share an id, the smallest vector is used. An empty index returns no rows.
        """
        neighbours = self.neighbours

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for group in iter_groups(batches, ["shard", "block"]):
                num_queries = group["node"].null_count
                if 0 < num_queries < len(group):
                    yield from _ShardGraph(group[num_queries:], neighbours).answer(
                        group[:num_queries], recall, trial_queries
                    )

        query_vectors, num_rows, _ = validate_vectors(
            queries.where(size("embedding") == self.dimension)
        )
        num_blocks = max(1, math.ceil(num_rows / block_rows))
        query_vectors = (
            query_vectors.dropna()
            .groupBy(col("vec_id").alias("query_id"))
            .agg(F.min("vector").alias("vector"))
        )
        query_vectors = query_vectors.withColumn(
            "block", pmod(xxhash64("query_id"), num_blocks)
        )
        candidates = (
            query_vectors.withColumn(
                "shard", expr(f"explode(sequence(0L, {self.shards - 1}))")
            )
            .unionByName(
                self.nodes.withColumn(
                    "block", expr(f"explode(sequence(0L, {num_blocks - 1}))")
                ),
                True,
            )
            .repartition(EXTRA_TASKS * self.shards * num_blocks, "shard", "block")
            .sortWithinPartitions("shard", "block", "node", xxhash64("query_id"))
            .mapInArrow(search_shards, "query_id long, ids array<long>, score double")
            .select("query_id", explode("ids").alias("vec_id"), "score")
            .where("vec_id != query_id")
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= neighbours)


class _ShardGraph:
    """One shard's graph, held in memory by a task. Nodes are sorted by id."""

    def __init__(self, rows: pa.RecordBatch, neighbours: int):
        self._ids = rows["ids"]
        self._edges = to_matrix(rows["edges"]).astype(np.intp)
        self._vectors = to_matrix(rows["vector"]).astype(float)
        self._points = (self._vectors / np.abs(self._vectors).max()).astype(np.float32)
        self._entries = np.argsort(-np.square(self._points).sum(axis=1), kind="stable")[
            :ENTRY_NODES
        ]
        # Fetch one extra neighbour, since a query may match itself.
        self._wanted = min(neighbours + 1, len(rows))

    def answer(
        self, queries: pa.RecordBatch, recall: float, trial_queries: int
    ) -> Iterator[pa.RecordBatch]:
        vectors = to_matrix(queries["vector"]).astype(float)
        beam_width = self._sufficient_width(vectors[:trial_queries], recall)
        for start in range(0, len(vectors), SEARCH_BATCH_SIZE):
            nodes, scores = self._nearest(
                vectors[start : start + SEARCH_BATCH_SIZE], beam_width
            )
            query_id = queries["query_id"].take(
                start + np.arange(nodes.size) // self._wanted
            )
            yield pa.record_batch(
                {
                    "query_id": query_id,
                    "ids": self._ids.take(nodes.ravel()),
                    "score": scores.ravel(),
                }
            )

    def _sufficient_width(self, sample_queries: np.ndarray, recall: float) -> int:
        kth_scores = np.partition(
            sample_queries @ self._vectors.T, -self._wanted, axis=1
        )[:, -self._wanted, None]
        beam_width = 2 * self._wanted
        while beam_width < len(self._vectors):
            scores = self._nearest(sample_queries, beam_width)[1]
            if (
                np.mean(
                    (scores >= kth_scores)
                    | np.isclose(scores, kth_scores, rtol=1e-12, atol=0)
                )
                >= recall
            ):
                break
            beam_width += beam_width // 2
        return beam_width

    def _nearest(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top nodes and scores. The graph has a cycle through all nodes, so beams always fill."""
        beam_width = min(beam_width, len(self._vectors))
        beams = beam_search(
            self._points,
            self._edges,
            self._entries,
            l2_normalise(queries).astype(np.float32),
            beam_width,
        )
        scores = np.column_stack(
            [np.einsum("ij,ij->i", self._vectors[nodes], queries) for nodes in beams.T]
        )
        top_k = np.lexsort((beams, -scores))[:, : self._wanted]
        return np.take_along_axis(beams, top_k, axis=1), np.take_along_axis(
            scores, top_k, axis=1
        )
