"""Retrieval-based packing of related documents into fixed-length training sequences.

Each document first fills as many full sequences as it can. The remaining tokens, its remainder, are packed
iteratively: unpacked documents are sampled as seeds, the sharded BM25 index retrieves each seed's top unpacked
neighbours across the corpus, and these fill the seed's window in rank order. The neighbour that overflows the window
is split, and its leftover tokens stay unpacked. A document retrieved by several seeds is assigned to the first, and
the others fall back to their next candidate. Iterations exchange only row ids and token counts, and each is
materialised, so losing an executor recomputes only part of one iteration.

Each iteration fills a fraction of the remaining windows. The last few are packed sequentially within each shard by the
same rule, so that only one sequence per shard needs padding. A single-shard corpus uses only this local packing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lag,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
)

from gristwork.llm.batches import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
    to_binary,
)
from gristwork.llm.bm25 import CorpusStats, InvertedIndex
from gristwork.llm.corpus_search import (
    CANDIDATES_SCHEMA,
    POSITION_BITS,
    SeedBatch,
    Shard,
)
from gristwork.llm.records import iter_records, deserialise
from gristwork.llm.staging import materialise_lookup, stored, use_small_batches
from gristwork.llm.token_shards import TokenShards, load_postings, load_vocabulary
from gristwork.runtime import create_local_table, compute_balanced_task_count

# Fraction of the unfilled windows seeded per iteration. More seeds would compete for the same neighbours.
SEEDED_SHARE = 1 / 3
# Size budget for the seed queries broadcast per iteration. A large corpus runs more iterations, not larger ones.
QUERY_BYTES = 12 << 20
# Windows' worth of tokens retrieved per seed. Over-fetching makes up for neighbours assigned to other seeds.
REQUESTED_WINDOWS = 1.5
SHARDS_PER_SEARCH = 64
IDS_PER_BATCH = 1 << 17
# Base id for sequences packed locally within a shard. The shard id is stored above the low 32 bits.
FIRST_STANDALONE_SEQUENCE_ID = 1 << 62
FILLS_SCHEMA = "node long, length long, sequence_id long, offset long"
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, instance long, ids binary"


@dataclass(frozen=True)
class RetrievalPacker:
    """Splits documents into pieces and packs them into sequences of ``window`` token ids.

    ``end_id`` is appended to each document, so a null or empty text yields that single token. Every row is packed,
    including duplicates and rows with a null id; duplicate texts are not treated as neighbours. A long text spans as
    many sequences as it needs. Other columns are ignored, and empty input produces empty output.

    Each seed queries with its ``query_terms`` highest-weighted terms, or with all terms if that is None. Iteration
    stops once only ``own_share`` of the windows remain for shard-local packing, or once few seeds fill their window.
    Ties are broken by the smaller text hash, so the result is independent of the cluster, the partitioning and the
    Arrow batch size, unless one row has so many duplicates that they crowd a shard.
    """

    tokenizer_path: str
    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 8 << 20
    query_terms: int | None = 32
    own_share: float = 0.05

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per piece, with its ``ids`` encoded as little-endian uint32.

        ``start`` and ``length`` locate the piece within the ``doc_tokens`` tokens of ``doc_id``, and ``offset`` within
        ``sequence_id``. ``instance`` identifies the input row, which distinguishes duplicates of a document.
        """
        use_small_batches(docs.sparkSession)
        shards = TokenShards.of(
            docs,
            Path(self.tokenizer_path).read_text("utf-8"),
            self.end_id,
            self.shard_bytes,
        )
        joined_df = shards.table.join(
            _group_fills_by_shard(self._fills(shards), shards), "shard", "left"
        )
        return joined_df.mapInArrow(
            lambda batches: chain.from_iterable(
                map(self._pieces, iter_records(batches))
            ),
            PIECES_SCHEMA,
        )

    def sequences(self, pieces: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble pieces into rows of ``sequence_id``, unpadded ``length``, and ``ids`` padded to the window."""
        sorted_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
        ids = aggregate(sorted_ids, lit(b""), lambda acc, x: concat(acc, x))
        padded_ids = rpad(ids, 4 * self.window, lit(pad_id.to_bytes(4, "little")))
        return pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("length"), padded_ids.alias("ids")
        )

    def _fills(self, shards: TokenShards) -> DataFrame:
        """Run all iterations and return the fills (``FILLS_SCHEMA``), which assign remainder tokens to sequences."""
        fills_df = create_local_table(shards.table.sparkSession, [], FILLS_SCHEMA)
        if shards.count == 1 or self.own_share >= 1:
            return fills_df
        queries_df = shards.queries(self.query_terms)
        windows_expr = f"sum(aggregate(tokens, 0L, (so_far, more) -> so_far + more % {self.window})) / {self.window}"
        num_windows, query_bytes = queries_df.selectExpr(
            windows_expr, "sum(element_at(bounds, -1))"
        ).first()
        num_unfilled, next_sequence_id = num_windows, 0
        for iteration in count():
            if num_unfilled <= self.own_share * num_windows:
                break
            assigned_df = _group_fills_by_shard(
                fills_df.select("node", "length"), shards
            )
            fraction = min(
                SEEDED_SHARE,
                QUERY_BYTES / max(query_bytes * num_unfilled / num_windows, 1),
            )
            seeds = self._drawn(
                queries_df.join(assigned_df, "shard", "left"), iteration, fraction
            )
            if not len(seeds):
                break
            new_fills_df = self._step(
                shards, assigned_df, SeedBatch.of(seeds), next_sequence_id
            )
            num_filled = new_fills_df.where("offset = 0").count()
            fills_df = fills_df.unionByName(new_fills_df)
            num_unfilled = num_unfilled - num_filled
            next_sequence_id = next_sequence_id + len(seeds)
            if num_filled < len(seeds) / 4:
                break
        return fills_df

    def _drawn(
        self, queries_df: DataFrame, iteration: int, fraction: float
    ) -> pa.Table:
        """Sample seeds for ``fraction`` of the unfilled windows, weighting each row by its remainder length."""

        def sample_shard(shard: dict) -> pa.RecordBatch:
            remainders = self._rests(shard)
            bounds = shard["bounds"]
            nodes = np.arange(len(remainders)) + (shard["shard"] << POSITION_BITS)
            random_values = (
                splitmix64(splitmix64(nodes.view(np.uint64)) + np.uint64(iteration + 1))
                / 2.0**64
            )
            queries = to_binary(np.frombuffer(shard["queries"], np.uint8), bounds)
            batch = pa.record_batch(
                {
                    "node": nodes,
                    "content": shard["contents"],
                    "rest": remainders,
                    "query": queries,
                }
            )
            return batch.filter(random_values < fraction * remainders / self.window)

        schema = "node long, content long, rest long, query binary"
        return queries_df.mapInArrow(
            lambda batches: map(sample_shard, iter_records(batches)), schema
        ).toArrow()

    def _step(
        self,
        shards: TokenShards,
        assigned_df: DataFrame,
        seeds: SeedBatch,
        first_sequence_id: int,
    ) -> DataFrame:
        """Run one iteration and return the materialised fills of the seed windows that were completely filled."""
        spark = shards.table.sparkSession
        corpus = shards.corpus
        seeds_broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(seeds))

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shards = (
                Shard(
                    row["shard"],
                    row["contents"],
                    self._rests(row),
                    load_vocabulary(row),
                    load_postings(row),
                )
                for row in iter_records(batches)
            )
            return cloudpickle.loads(seeds_broadcast.value).search(
                loaded_shards, corpus, int(REQUESTED_WINDOWS * self.window)
            )

        index_df = _limit_partitions(shards.table.drop("ids", "holders"), shards)
        selected_df = self._won(
            index_df.join(assigned_df, "shard", "left").mapInArrow(
                search_partition, CANDIDATES_SCHEMA
            )
        )
        length_expr = f"least(rest, {self.window} - offset) AS length"
        sequence_expr = f"seed + {first_sequence_id} AS sequence_id"
        fills_df = stored(
            _limit_partitions(
                selected_df.selectExpr("node", length_expr, sequence_expr, "offset"),
                shards,
            )
        )
        seeds_broadcast.destroy()
        return fills_df

    def _won(self, offers: DataFrame) -> DataFrame:
        """Select the candidates that fill windows, with their ``offset``. Over-fetched ones have lowest priority."""
        seed_window = Window.partitionBy("seed")
        rank_window = seed_window.orderBy(desc("score"), "content", "node")
        offset = F.sum("rest").over(
            rank_window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("rest")
        assigned_seed = F.min(struct(col("offset") >= self.window, "seed")).over(
            Window.partitionBy("node")
        )["seed"]
        is_full = (F.sum("rest").over(seed_window) >= self.window) & (
            F.max("score").over(seed_window) == float("inf")
        )
        return (
            offers.withColumn(
                "is_copy", lag("content").over(rank_window).eqNullSafe(col("content"))
            )
            .where("NOT is_copy")
            .withColumn("offset", offset)
            .where(col("offset") < int(REQUESTED_WINDOWS * self.window))
            .withColumn("taker", assigned_seed)
            .where("taker = seed")
            .withColumns({"offset": offset, "is_full": is_full})
            .where(col("is_full") & (col("offset") < self.window))
        )

    def _rests(self, shard: dict) -> np.ndarray:
        """Return each row's remainder: the number of tokens not yet assigned to a full sequence or a fill."""
        assigned_tokens = np.bincount(
            shard["node"] % (1 << POSITION_BITS), shard["length"], len(shard["tokens"])
        )
        return shard["tokens"] % self.window - assigned_tokens.astype(np.int64)

    def _pieces(self, shard: dict) -> Iterator[pa.RecordBatch]:
        """Yield each row's pieces in order: full sequences, then cross-shard fills, then shard-local fills."""
        token_counts = shard["tokens"]
        first_id = FIRST_STANDALONE_SEQUENCE_ID + (shard["shard"] << 32)
        local_rows, local_lengths = self._own_fills(shard)
        local_sequences, local_offsets = np.divmod(
            lengths_to_offsets(local_lengths)[:-1], self.window
        )
        full_rows = offsets_to_segment_ids(
            lengths_to_offsets(token_counts // self.window)
        )
        fill_order = np.argsort(shard["sequence_id"])
        parts = [
            (
                full_rows,
                np.full(len(full_rows), self.window),
                first_id + len(local_rows) + np.arange(len(full_rows)),
                np.zeros_like(full_rows),
            ),
            [
                shard[name][fill_order]
                for name in ("node", "length", "sequence_id", "offset")
            ],
            (local_rows, local_lengths, first_id + local_sequences, local_offsets),
        ]
        rows, *columns = map(np.concatenate, zip(*parts))
        order = np.argsort(rows % (1 << POSITION_BITS), kind="stable")
        rows, lengths, sequence_ids, offsets = rows[order] % (1 << POSITION_BITS), *(
            column[order] for column in columns
        )
        (doc_ids, token_ids), bounds = deserialise(
            shard.pop("ids")
        ), lengths_to_offsets(lengths)
        pieces = pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(rows),
                "start": bounds[:-1] - lengths_to_offsets(token_counts)[rows],
                "length": lengths,
                "doc_tokens": token_counts[rows],
                "sequence_id": sequence_ids,
                "offset": offsets,
                "instance": rows + (shard["shard"] << POSITION_BITS),
            }
        )
        for start, stop in chunk_ranges_by_size(lengths, IDS_PER_BATCH):
            ids_uint32 = token_ids[bounds[start] : bounds[stop]].astype("<u4")
            yield pieces[start:stop].append_column(
                "ids", to_binary(ids_uint32, bounds[start : stop + 1] - bounds[start])
            )

    def _own_fills(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        """Pack a shard's remainders contiguously and return the row index and length of each resulting piece."""
        remainders = self._rests(shard)
        corpus = CorpusStats(shard["texts"], shard["words"])
        index = InvertedIndex(
            load_postings(shard).among(remainders > 0),
            corpus,
            deserialise(shard["holders"]),
        )
        order = self._order(index, remainders, shard["contents"])
        starts = lengths_to_offsets(remainders[order])
        bounds = np.union1d(starts, np.arange(0, starts[-1], self.window))
        return order[np.searchsorted(starts, bounds[:-1], "right") - 1], np.diff(bounds)

    def _order(
        self, index: InvertedIndex, remainders: np.ndarray, content_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the remainders' packing order. A seed falls back to all terms once its top terms match nothing."""
        is_unpacked = remainders > 0
        order = []
        filled_tokens = 0
        seed, scores, is_exhaustive = None, None, False
        for _ in range(np.count_nonzero(is_unpacked)):
            if seed is not None and not is_exhaustive and scores.max() <= 0:
                scores = np.where(scores < 0, scores, index.scores(seed))
                is_exhaustive = True
            document = (
                is_unpacked.argmax()
                if seed is None or scores.max() < 0
                else scores.argmax()
            )
            is_unpacked[document] = False
            order.append(document)
            overflows, filled_tokens = divmod(
                filled_tokens + remainders[document], self.window
            )
            if not filled_tokens:
                seed = None
                continue
            if seed is None or overflows:
                seed, is_exhaustive = document, False
                scores = np.where(
                    is_unpacked, index.scores(seed, self.query_terms), -1.0
                )
            scores[content_hashes == content_hashes[document]] = -1
        return np.array(order, np.int64)


def _limit_partitions(df: DataFrame, shards: TokenShards) -> DataFrame:
    """Coalesce to a partition count based on the available cores and the corpus size."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        compute_balanced_task_count(shards.count, SHARDS_PER_SEARCH, cores)
    )


def _group_fills_by_shard(fills_df: DataFrame, shards: TokenShards) -> DataFrame:
    """Aggregate the fills into one row per shard, collecting each column into an array."""
    shard = shiftright("node", POSITION_BITS).alias("shard")
    grouped_df = _limit_partitions(
        fills_df.groupBy(shard).agg(
            collect_list(struct(*fills_df.columns)).alias("fills")
        ),
        shards,
    )
    return materialise_lookup(
        grouped_df.select(
            "shard", *(col("fills")[name].alias(name) for name in fills_df.columns)
        )
    )
