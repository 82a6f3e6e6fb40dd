"""Similarity self-join on word n-grams: an LSH forest generates candidates and exact Jaccard similarity verifies them.

Only the forest's labels are shuffled to find the subtries that contain at least two texts. Only the texts in those
subtries are then shuffled to tiles, where the tries are searched and the full shingle sets are compared. Shared
boilerplate causes skew by filling subtries with otherwise dissimilar texts. In those subtries, texts with too many
unique shingles to reach the threshold are pruned before the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    shiftright,
    zeroifnull,
)

from gristwork.llm.batches import (
    split_batches_by_bytes,
    byte_lengths,
    offsets_to_segment_ids,
)
from gristwork.llm.links import (
    deduplicate_nodes,
    build_duplicate_clusters,
    plan_tiles,
    verify_tiles,
)
from gristwork.llm.lsh_forest import LSHForest
from gristwork.llm.shingles import jaccard_matrix, shingle_hashes
from gristwork.llm.staging import (
    wrap_in_struct,
    fingerprint,
    materialise_lookup,
    use_small_batches,
)
from gristwork.operators.arrays import from_matrix, to_matrix

SLICE_BYTES = 1 << 19
BLOCK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which limits the number of texts in a block.
TEXT_OVERHEAD_BYTES = 2048
LABELLED_SCHEMA = "id long, fingerprint struct<high: long, low: long>, weight long, labels array<long>"


@dataclass(frozen=True)
class JaccardJoin:
    """Cluster documents whose shingle sets have a Jaccard similarity at or above the forest's threshold.

    Texts are lower-cased and split on ASCII whitespace, and a text shorter than a shingle counts as one shingle. A
    text that is null or has no words matches nothing. Each row is a separate document, so duplicate rows match each
    other. A row with a null id is matched like any other but never provides the cluster id. Empty input gives empty
    output.
    """

    classes: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        forest: LSHForest = LSHForest(),
        shingle_words: int = 5,
        block_bytes: int = BLOCK_BYTES,
    ) -> JaccardJoin:
        """Find all matching pairs. A task compares at most two blocks of about ``block_bytes`` at a time."""

        def compute_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
                shingles, offsets = shingle_hashes(batch["text"], shingle_words)
                has_words = np.diff(offsets) > 0
                weighted = batch.append_column(
                    "weight",
                    pa.array(byte_lengths(batch["text"]) + TEXT_OVERHEAD_BYTES),
                )
                labels = from_matrix(forest.labels(shingles, offsets[:-1][has_words]))
                yield weighted.drop_columns("text").filter(has_words).append_column(
                    "labels", labels
                )

        def match_pairs(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
            is_candidate = forest.candidates(
                to_matrix(left["labels"]), to_matrix(right["labels"])
            )
            return is_candidate & (
                jaccard_matrix(left["text"], right["text"], shingle_words)
                >= forest.threshold
            )

        use_small_batches(docs.sparkSession)
        texts = docs.select(
            col("doc_id").cast("long").alias("id"),
            fingerprint("text").alias("fingerprint"),
            make_valid_utf8("text").alias("text"),
        )
        nodes = deduplicate_nodes(texts.mapInArrow(compute_labels, LABELLED_SCHEMA))
        subtries = nodes.select(
            "node", "weight", explode("labels").alias("label")
        ).select(
            "node",
            "weight",
            shiftright("label", forest.shifts()[-1]).alias("bucket"),
            lit(True).alias("resides"),
        )

        def join_texts(selected_nodes: DataFrame, *columns: str) -> DataFrame:
            lookup = materialise_lookup(
                selected_nodes.join(
                    nodes.select("node", "fingerprint", "first_id", *columns), "node"
                )
            )
            return (
                texts.join(lookup, "fingerprint")
                .where("id <=> first_id")
                .drop("id", "first_id", "fingerprint")
            )

        def find_unmatchable(skewed_nodes: DataFrame) -> DataFrame:
            return _find_unmatchable_nodes(
                join_texts(skewed_nodes), shingle_words, forest.threshold
            )

        tiled_texts = join_texts(
            plan_tiles(subtries, block_bytes, find_unmatchable), "copies", "labels"
        )
        return cls(
            build_duplicate_clusters(
                nodes, verify_tiles(tiled_texts.dropDuplicates(["node"]), match_pairs)
            )
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and the ``kept`` flag for each row.

        ``class_id`` is the smallest id in the row's connected component, and the document with that id is kept.
        ``n_links`` includes exact duplicates.
        """
        class_id = coalesce("class_id", "row.doc_id")
        return self._beside(docs).select(
            "row.doc_id",
            class_id.alias("class_id"),
            zeroifnull("n_links").alias("n_links"),
            class_id.eqNullSafe(col("row.doc_id")).alias("kept"),
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping unmatched rows and one row with the smallest id per cluster, all unchanged."""
        joined = self._beside(docs)
        representatives = joined.where(
            "leads AND row.doc_id <=> class_id"
        ).dropDuplicates(["fingerprint"])
        return (
            joined.where("leads IS NULL").unionByName(representatives).select("row.*")
        )

    def _beside(self, docs: DataFrame) -> DataFrame:
        return (
            wrap_in_struct(docs)
            .withColumn("fingerprint", fingerprint("row.text"))
            .join(self.classes, "fingerprint", "left")
        )


def _find_unmatchable_nodes(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each ``node`` that shares less than ``threshold`` of its shingles with all other texts combined."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            hashes, offsets = shingle_hashes(batch["text"], shingle_words)
            grouped = pa.table(
                {
                    "row": offsets_to_segment_ids(offsets),
                    "shingle": hashes.view(np.int64),
                }
            ).group_by(["row", "shingle"])
            row_idx, shingles = (
                column.to_numpy() for column in grouped.aggregate([]).columns
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(row_idx),
                    "size": np.bincount(row_idx)[row_idx],
                    "shingle": shingles,
                }
            )

    agg_exprs = (
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.max("size").alias("size"),
    )
    shingle_stats = (
        texts.mapInArrow(explode_shingles, "node long, size long, shingle long")
        .groupBy("shingle")
        .agg(*agg_exprs)
    )
    unique_counts = shingle_stats.where("node = last").groupBy("node", "size").count()
    return unique_counts.where(
        (col("size") - col("count")) / col("size") < threshold
    ).select("node")
