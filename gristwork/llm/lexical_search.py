"""Ranked BM25 search in integer arithmetic that deduplicates equivalent documents before scoring.

For a given set of queries, a document's score depends only on its query term frequencies and its length factor.
Documents are reduced to that bag of words map-side, so no text is ever shuffled. Equal bags form an equivalence class,
grouped by hash and confirmed by their bytes. Each class is scored once, and the top classes are expanded to documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from gristwork.llm.batches import (
    chunk_ranges_by_size,
    split_batches_by_bytes,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    to_binary,
)
from gristwork.llm.staging import stored
from gristwork.llm.terms import SLICE_BYTES, tokenize_terms
from gristwork.operators.columns import union_by_name
from gristwork.operators.ordering import with_running_totals
from gristwork.operators.sums import sum_batch_summaries

# Fixed overhead added to each query's text size, which bounds the number of queries per block.
ITEM_OVERHEAD_BYTES = 64
# Chunk size for scoring within a task, counted as (class, query) pairs plus their term matches.
CELLS_AT_ONCE = 1 << 20
# A bag is a packed array of these entries, sorted by term id.
BAG_ENTRY_DTYPE = np.dtype([("term", "<u4"), ("count", "<u4")])
BAGS_SCHEMA = "doc_id long, length long, bag binary"
TOP_HITS_SCHEMA = "item_no long, score long, doc_id long"
HIT_SORT_KEYS = [
    ("item_no", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]


class _QueryBlock(NamedTuple):
    """Inverted index of queries: ``bounds`` holds per-term offsets into ``items`` and term frequencies ``repeats``."""

    item_ids: pa.Array
    vocabulary: pa.Array
    bounds: np.ndarray
    items: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table) -> _QueryBlock:
        terms, offsets = tokenize_terms(queries["text"].combine_chunks())
        encoded = terms.dictionary_encode()
        num_queries = max(len(queries), 1)
        keys = encoded.indices.to_numpy().astype(
            np.int64
        ) * num_queries + offsets_to_segment_ids(offsets)
        keys, term_freqs = np.unique(keys, return_counts=True)
        term_offsets = lengths_to_offsets(np.bincount(keys // num_queries))
        return cls(
            queries["item_id"].combine_chunks(),
            encoded.dictionary,
            term_offsets,
            keys % num_queries,
            term_freqs,
        )


@dataclass(frozen=True)
class LexicalSearch:
    """Finds the top ``hits`` documents for each query by BM25, with k1 in tenths and b in hundredths.

    Given N non-empty documents and L terms in total, a term's IDF weight is floor(1000 ln((2N + 2) / (2df + 1))).
    A document of n terms has the length factor m = 100 - b + (b n N) div L, and each query term, including repeats,
    adds its weight times (10^9 tf) div (1000 tf + k1 m). Only scores above 0 are hits.

    Ties are broken by ascending ``doc_id``, nulls last. A null or empty text has no terms: such a document is excluded
    from corpus statistics and results, and such a query returns no hits. Duplicate rows all count, and texts are never
    truncated. Other columns are ignored, and the result is empty if either input is empty.

    Queries are broadcast in blocks of ``block_bytes``, and each block scans the corpus once. The result does not
    depend on the block size.
    """

    hits: int = 20
    k1_tenths: int = 12
    b_hundredths: int = 25
    block_bytes: int = 8 << 20

    def search(self, docs: DataFrame, queries: DataFrame) -> DataFrame:
        """Return one row per hit with the query's ``item_id``, the 1-based ``rank``, ``doc_id`` and ``score``."""
        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        return union_by_name(
            self._search(texts, _QueryBlock.of(block.toArrow()))
            for block in self._blocks(queries)
        )

    def _blocks(self, queries: DataFrame) -> list[DataFrame]:
        """Split the queries into blocks that exceed ``block_bytes`` by at most one query."""
        queries = queries.select("item_id", col("text").cast("string"))
        size = zeroifnull(octet_length("text")).cast("long") + ITEM_OVERHEAD_BYTES
        if queries.agg(zeroifnull(F.sum(size))).first()[0] <= self.block_bytes:
            return [queries]
        numbered = stored(
            queries.withColumns(
                {"place": monotonically_increasing_id(), "whole": lit(0)}
            )
        )
        with_offsets = with_running_totals(
            numbered, ["whole"], ["place"], {"end": size}
        )
        assigned = stored(
            with_offsets.withColumn(
                "block", floor((col("end") - size) / self.block_bytes)
            )
        )
        return [
            assigned.where(col("block") == row.block)
            for row in assigned.select("block").distinct().collect()
        ]

    def _search(self, texts: DataFrame, block: _QueryBlock) -> DataFrame:
        sc = texts.sparkSession.sparkContext
        vocab_size = len(block.vocabulary)
        # Broadcast a plain tuple so that executors without this package can deserialise it.
        block_bc = sc.broadcast(tuple(block))
        bags = stored(
            texts.mapInArrow(
                lambda batches: _build_term_bags(batches, _QueryBlock(*block_bc.value)),
                BAGS_SCHEMA,
            )
        )
        stats = sum_batch_summaries(
            bags.select("length", "bag"),
            lambda batch: _compute_corpus_stats(batch, vocab_size),
        )
        num_docs, total_length, *doc_freqs = (
            [0, 1, *[0] * vocab_size]
            if stats is None
            else stats.astype(np.int64).tolist()
        )
        idfs = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in doc_freqs
        ]
        weights_bc = sc.broadcast(np.array(idfs, np.int64))

        b = self.b_hundredths
        length_factor = expr(
            f"{100 - b} + CAST(length AS decimal(19)) * {b * num_docs} div {total_length}"
        )
        classes = self._classes(
            bags.where(length("bag") > 0).withColumn("factor", length_factor)
        )
        local_hits = classes.mapInArrow(
            lambda batches: self._leaders(
                batches, _QueryBlock(*block_bc.value), weights_bc.value
            ),
            TOP_HITS_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("item_no").orderBy(
                desc("score"), asc_nulls_last("doc_id")
            )
        )
        id_lookup = pa.table(
            {"item_no": np.arange(len(block.item_ids)), "item_id": block.item_ids}
        )
        ranked = local_hits.withColumn("rank", rank).where(col("rank") <= self.hits)
        with_ids = ranked.join(
            broadcast(texts.sparkSession.createDataFrame(id_lookup)), "item_no"
        )
        return stored(with_ids.select("item_id", "rank", "doc_id", "score"))

    def _classes(self, bags: DataFrame) -> DataFrame:
        """Group by ``bag`` and ``factor``, keeping as ``members`` only the smallest ids, since no others can be hits.

        Spark also applies this limit before the shuffle, so even a class with a third of all rows costs few per task.
        """
        group_keys = ["hash", "bag", "factor"]
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(asc_nulls_last("doc_id"))
        )
        ranked = bags.withColumn("hash", xxhash64("bag", "factor")).withColumn(
            "place", row_number
        )
        members = collect_list(struct("doc_id"))["doc_id"].alias("members")
        return (
            ranked.where(col("place") <= self.hits)
            .groupBy(*group_keys)
            .agg(members)
            .drop("hash")
        )

    def _leaders(
        self, batches: Iterator[pa.RecordBatch], block: _QueryBlock, weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k documents for each query within one partition of classes."""
        top_hits = []
        min_scores = np.ones(len(block.item_ids), np.int64)
        for batch in split_batches_by_bytes(batches, "bag", SLICE_BYTES):
            entries, offsets = _entries(batch["bag"])
            match_counts = np.add.reduceat(
                np.diff(block.bounds)[entries["term"]], offsets[:-1]
            )
            for start, stop in chunk_ranges_by_size(
                match_counts + len(min_scores), CELLS_AT_ONCE
            ):
                classes = batch[start:stop]
                scores = self._scores(classes, block, weights)
                if not top_hits and len(classes) >= self.hits:
                    min_scores = np.maximum(
                        min_scores, np.partition(scores, -self.hits, axis=0)[-self.hits]
                    )
                class_idx, query_idx = np.nonzero(scores >= min_scores)
                members = classes["members"].take(class_idx)
                parent_idx = pc.list_parent_indices(members).to_numpy()
                candidates = {
                    "item_no": query_idx[parent_idx],
                    "score": scores[class_idx, query_idx][parent_idx],
                    "doc_id": members.flatten(),
                }
                merged = pa.concat_batches(
                    [*top_hits, pa.record_batch(candidates)]
                ).sort_by(HIT_SORT_KEYS)
                query_idx = merged["item_no"].to_numpy()
                rank = (
                    np.arange(len(query_idx))
                    - np.searchsorted(query_idx, query_idx)
                    + 1
                )
                min_scores[query_idx[rank == self.hits]] = merged["score"].to_numpy()[
                    rank == self.hits
                ]
                top_hits = [merged.filter(rank <= self.hits)]
        yield from top_hits

    def _scores(
        self, classes: pa.RecordBatch, block: _QueryBlock, weights: np.ndarray
    ) -> np.ndarray:
        """Compute the BM25 score matrix, with one row per class and one column per query."""
        entries, offsets = _entries(classes["bag"])
        class_idx = offsets_to_segment_ids(offsets)
        term_ids = entries["term"]
        tf = entries["count"].astype(np.int64)
        term_scores = weights[term_ids] * (
            10**9
            * tf
            // (1000 * tf + self.k1_tenths * classes["factor"].to_numpy()[class_idx])
        )
        posting_counts = np.diff(block.bounds)[term_ids]
        posting_idx = concat_ranges(block.bounds[term_ids], posting_counts)
        scores = np.zeros((len(classes), len(block.item_ids)), np.int64)
        flat_idx = (
            np.repeat(class_idx * scores.shape[1], posting_counts)
            + block.items[posting_idx]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(term_scores, posting_counts) * block.repeats[posting_idx],
        )
        return scores


def _build_term_bags(
    batches: Iterator[pa.RecordBatch], block: _QueryBlock
) -> Iterator[pa.RecordBatch]:
    """Yield each non-empty document's ``length`` in terms and its ``bag`` of words over the block's vocabulary."""
    vocab_size = max(len(block.vocabulary), 1)
    for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
        terms, offsets = tokenize_terms(batch["text"])
        term_ids = pc.index_in(terms, block.vocabulary).fill_null(-1).to_numpy()
        keys, counts = np.unique(
            (offsets_to_segment_ids(offsets) * vocab_size + term_ids)[term_ids >= 0],
            return_counts=True,
        )
        entries = np.empty(len(keys), BAG_ENTRY_DTYPE)
        entries["term"], entries["count"] = keys % vocab_size, counts
        bags = to_binary(
            entries.view(np.uint64),
            np.searchsorted(keys, np.arange(len(offsets)) * vocab_size),
        )
        lengths = np.diff(offsets)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "length": lengths, "bag": bags}
        ).filter(lengths > 0)


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(bags)
    return data.view(BAG_ENTRY_DTYPE), offsets // BAG_ENTRY_DTYPE.itemsize


def _compute_corpus_stats(bags: pa.RecordBatch, vocab_size: int) -> np.ndarray:
    """Return the document count, the total document length and each term's document frequency."""
    doc_freqs = np.bincount(_entries(bags["bag"])[0]["term"], minlength=vocab_size)
    return np.concatenate([[len(bags), bags["length"].to_numpy().sum()], doc_freqs])
