"""Store a corpus as shards of token ids and postings, and build each row's query from corpus-wide statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from gristwork.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    iter_groups,
    run_offsets,
)
from gristwork.llm.bm25 import CorpusStats, Postings, downcast_unsigned, extract_terms
from gristwork.llm.corpus_search import QUERY_TERM_DTYPE
from gristwork.llm.records import serialise, iter_records, deserialise
from gristwork.llm.staging import LARGE_ROW_WRITE_OPTIONS, materialise_lookup, stored
from gristwork.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    merge_partial_counts,
    build_partial_counts,
    with_totals,
)
from gristwork.llm.tokenizing import WordEncoder, PreTokenizedTexts
from gristwork.operators.arrays import release_memory
from gristwork.runtime import compute_balanced_task_count

# Fixed overhead added to each row's text size, which bounds the number of rows per shard.
ROW_OVERHEAD_BYTES = 128
# Pre-tokenization needs tens of bytes of memory per input byte, so each shard is encoded in slices.
SLICE_BYTES = 1 << 20
# Maximum number of shards per task. Shards in the same task share one cache of encoded words.
SHARDS_PER_TASK = 10
# Duplicates of a text go to the same shard unless they would exceed this fraction of the shard size.
SKEW_SHARE_THRESHOLD = 1 / 8
SHARDS_SCHEMA = (
    "shard long, texts long, words long, contents array<long>, tokens array<long>, vocabulary binary, holders binary, "
    "postings binary, ids binary"
)


@dataclass(frozen=True)
class TokenShards:
    """A tokenized and indexed corpus, with one ``SHARDS_SCHEMA`` row for each of ``count`` shards.

    Shard assignment and row order depend only on texts and ids, except that rows duplicated often enough to skew a
    shard are salted by position. Duplicate texts count once per shard, both in the ``corpus`` statistics and in a
    term's document frequency (``holders``).
    """

    table: DataFrame
    count: int
    corpus: CorpusStats

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizer_json: str, end_id: int, shard_bytes: int
    ) -> TokenShards:
        """Tokenize and index every row, using the tokenizer serialised in ``tokenizer_json``."""
        sc = docs.sparkSession.sparkContext
        tokenizer_broadcast, (sharded_df, num_shards) = sc.broadcast(
            tokenizer_json
        ), _dealt(docs, shard_bytes)
        num_tasks = compute_balanced_task_count(
            num_shards, SHARDS_PER_TASK, sc.defaultParallelism
        )
        sorted_df = sharded_df.repartitionById(num_tasks, "shard").sortWithinPartitions(
            "shard", "content", "doc_id"
        )
        encoded_df = sorted_df.mapInArrow(
            lambda batches: _encode_shards(batches, tokenizer_broadcast.value, end_id),
            SHARDS_SCHEMA,
        )
        table = stored(encoded_df, LARGE_ROW_WRITE_OPTIONS)
        return cls(
            table,
            num_shards,
            CorpusStats(*table.agg(F.sum("texts"), F.sum("words")).first()),
        )

    def queries(self, limit: int | None) -> DataFrame:
        """Return each ``shard`` with its ``contents``, ``tokens`` and packed ``queries`` (byte offsets in ``bounds``)."""
        corpus, num_shards = self.corpus, self.count
        num_tasks = compute_balanced_task_count(
            num_shards,
            SHARDS_PER_TASK,
            self.table.sparkSession.sparkContext.defaultParallelism,
        )

        def emit_partial_doc_freqs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in iter_records(batches):
                if shard["vocabulary"]:
                    yield build_partial_counts(
                        shard["shard"],
                        load_vocabulary(shard),
                        deserialise(shard["holders"]),
                        num_shards,
                    )

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_groups(batches, ["shard"]):
                (shard,) = iter_records([rows.filter(rows["postings"].is_valid())])
                doc_freqs = with_totals(
                    load_vocabulary(shard), deserialise(shard["holders"]), rows
                )
                term_ids, offsets = load_postings(shard).queries(
                    corpus, doc_freqs, limit
                )
                entries = np.empty(len(term_ids), QUERY_TERM_DTYPE)
                entries["hash"], entries["rarity"] = load_vocabulary(shard)[
                    term_ids
                ], corpus.rarities(doc_freqs[term_ids])
                passthrough = {
                    name: [shard[name]] for name in ("shard", "contents", "tokens")
                }
                yield pa.record_batch(
                    passthrough
                    | {
                        "queries": [entries.tobytes()],
                        "bounds": [offsets * entries.itemsize],
                    }
                )

        totals_df = merge_partial_counts(
            self.table.select("shard", "vocabulary", "holders").mapInArrow(
                emit_partial_doc_freqs, PARTIAL_COUNTS_SCHEMA
            )
        )
        combined_df = self.table.drop("ids").unionByName(
            totals_df.drop("bucket"), allowMissingColumns=True
        )
        partitioned_df = combined_df.repartitionById(
            num_tasks, col("shard").cast("int")
        ).sortWithinPartitions("shard")
        schema = "shard long, contents array<long>, tokens array<long>, queries binary, bounds array<long>"
        return stored(
            partitioned_df.mapInArrow(build_queries, schema), LARGE_ROW_WRITE_OPTIONS
        )


def load_vocabulary(shard: dict) -> np.ndarray:
    """Return a stored shard's term hashes in ascending order."""
    return np.frombuffer(shard["vocabulary"], np.uint64)


def load_postings(shard: dict) -> Postings:
    """Deserialise a stored shard's postings."""
    return Postings(*deserialise(shard["postings"]))


def _dealt(docs: DataFrame, shard_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with their text hash (``content``) and assigned ``shard``, along with the number of shards."""
    texts_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    hashed_df = texts_df.withColumns(
        {"content": xxhash64("text"), "position": monotonically_increasing_id()}
    )
    row_size = F.max(zeroifnull(octet_length("text")) + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    row_counts_df = hashed_df.groupBy("content", "doc_id").agg(
        row_size, F.count("*").alias("rows")
    )
    text_aggs = (
        F.max("size").alias("size"),
        F.sum("rows").alias("copies"),
        F.max("rows").alias("repeats"),
    )
    text_stats_df = stored(row_counts_df.groupBy("content").agg(*text_aggs))
    num_shards = max(
        1,
        math.ceil(
            text_stats_df.selectExpr("coalesce(sum(size * copies), 0)").first()[0]
            / shard_bytes
        ),
    )

    def skew_predicate(count_column: str) -> str:
        return f"size * ({count_column} - 1) > {SKEW_SHARE_THRESHOLD * shard_bytes}"

    skewed_df = materialise_lookup(
        text_stats_df.where(skew_predicate("copies")).selectExpr(
            "content", f"{skew_predicate('repeats')} AS by_position"
        )
    )
    salted_hash = xxhash64(
        "content",
        expr("CASE by_position WHEN TRUE THEN position WHEN FALSE THEN doc_id END"),
    )
    shard_id = pmod(salted_hash, lit(num_shards)).cast("int").alias("shard")
    return (
        hashed_df.join(skewed_df, "content", "left").select(
            shard_id, "content", "doc_id", "text"
        ),
        num_shards,
    )


def _encode_shards(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield one ``SHARDS_SCHEMA`` row per shard. Texts are streamed, so a shard's text is never fully in memory."""
    encoder = None
    for shard_id, slices in groupby(
        _iter_shard_slices(batches), lambda batch: batch["shard"][0].as_py()
    ):
        encoder = encoder or WordEncoder(tokenizer_json)
        yield pa.RecordBatch.from_pylist(
            [
                _build_shard_record(
                    shard_id,
                    (_encode_slice(batch, encoder, end_id) for batch in slices),
                )
            ]
        )
        release_memory()
    del encoder
    release_memory()


def _iter_shard_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the batches into size-bounded slices that never cross a shard boundary."""
    for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
        yield from (
            batch[start:stop]
            for start, stop in pairwise(run_offsets(batch["shard"].to_numpy()))
        )


def _build_shard_record(shard_id: int, slices: Iterator[tuple]) -> dict:
    (
        doc_ids,
        content_hashes,
        token_ids,
        token_counts,
        term_hashes,
        local_term_ids,
        doc_lengths,
    ) = zip(*slices)
    release_memory()
    content_hashes, (vocabulary, term_ids) = np.concatenate(
        content_hashes
    ), _merge_vocabularies(term_hashes, local_term_ids)
    postings = Postings.of(term_ids, np.concatenate(doc_lengths))
    is_first = np.append(True, content_hashes[1:] != content_hashes[:-1])
    del term_hashes, local_term_ids, term_ids
    record = {
        "shard": shard_id,
        "texts": np.count_nonzero(is_first),
        "words": int(postings.lengths[is_first].sum()),
        "contents": content_hashes,
        "tokens": np.concatenate(token_counts),
        "vocabulary": vocabulary.tobytes(),
        "holders": serialise(
            postings.holders_among(is_first).astype(postings.holders.dtype)
        ),
        "postings": serialise(tuple(postings)),
        "ids": serialise(([*chain.from_iterable(doc_ids)], np.concatenate(token_ids))),
    }
    release_memory()
    return record


def _merge_vocabularies(
    term_hashes: Sequence[np.ndarray], local_term_ids: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-slice ``term_hashes`` into one vocabulary and return it with the remapped, concatenated term ids."""
    vocabulary, inverse = np.unique(np.concatenate(term_hashes), return_inverse=True)
    id_mappings = np.split(
        inverse.astype(np.int32), lengths_to_offsets([*map(len, term_hashes)])[1:-1]
    )
    return vocabulary, np.concatenate(
        [mapping.take(ids) for mapping, ids in zip(id_mappings, local_term_ids)]
    )


def _encode_slice(batch: pa.RecordBatch, encoder: WordEncoder, end_id: int) -> tuple:
    """Return a slice's ``doc_id`` and ``content`` values, token ids, per-row token counts and ``extract_terms`` output."""
    words = PreTokenizedTexts.of(batch["text"])
    (token_ids, offsets), (term_hashes, term_ids, doc_lengths) = encoder.encode(
        words, end_id
    ), extract_terms(words)
    # Copy the column, because a view would keep the whole batch's texts in memory.
    row_keys = batch["doc_id"].to_pylist(), batch["content"].to_numpy().copy()
    return (
        *row_keys,
        downcast_unsigned(token_ids),
        np.diff(offsets),
        term_hashes,
        downcast_unsigned(term_ids),
        doc_lengths,
    )
