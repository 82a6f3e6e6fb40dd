"""Top-scoring unused BM25 neighbours for a batch of seed documents, across all shards of a corpus.

The shards are not shuffled; the batch is broadcast along with the corpus-wide IDF of its terms. Each task processes
one shard at a time and keeps, per seed, only the top documents needed to fill the seed's context window. The lowest
kept score becomes the threshold for later shards. Rare terms are accumulated posting by posting, and common terms as
dense rows. The search is exact, and for queries with common terms it takes O(seeds * corpus size) time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gristwork.llm.batches import (
    chunk_ranges_by_size,
    lengths_to_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from gristwork.llm.bm25 import CorpusStats, Postings, group_score_sort_key

# A row's ``node`` id packs its shard number in the high bits and its position in the shard in this many low bits.
POSITION_BITS = 24
# A query is a packed array of these (term hash, IDF) entries.
QUERY_TERM_DTYPE = np.dtype([("hash", "<u8"), ("rarity", "<f4")])
CANDIDATES_SCHEMA = "seed long, node long, content long, rest long, score float"
# A term is common in a shard if its posting count exceeds both this value and the unused text count divided by it.
COMMON_TERM_RATIO = 24
# Number of query terms looked up per chunk.
ENTRIES_PER_CHUNK = 1 << 16
# Number of postings accumulated per chunk, and the number of (seed, document) score cells allowed per posting.
HITS_AT_ONCE, CELLS_PER_HIT = 1 << 15, 16


class Shard(NamedTuple):
    """A shard's inverted index, with each row's text hash and its count of tokens not yet in a window (``rests``)."""

    number: int
    contents: np.ndarray
    rests: np.ndarray
    vocabulary: np.ndarray
    postings: Postings


class NeighbourCandidates(NamedTuple):
    """Candidate (seed, document) pairs. Seeds are identified by their index in the batch."""

    seed: np.ndarray
    node: np.ndarray
    content: np.ndarray
    rest: np.ndarray
    score: np.ndarray

    def leading(
        self, order: np.ndarray, token_budgets: np.ndarray
    ) -> NeighbourCandidates:
        """Take candidates in ``order``, deduplicated by text, until each seed's token budget is reached."""
        order = order[run_offsets(self.seed[order], self.content[order])[:-1]]
        seeds = self.seed[order]
        token_offsets = lengths_to_offsets(self.rest[order])
        seed_offsets = run_offsets(seeds)
        order = order[
            token_offsets[:-1]
            - np.repeat(token_offsets[seed_offsets[:-1]], np.diff(seed_offsets))
            < token_budgets[seeds]
        ]
        return NeighbourCandidates(*(column[order] for column in self))


class SeedBatch(NamedTuple):
    """A batch of seeds. ``bounds`` delimits their queries, whose entries hold a ``seed`` and an index into ``terms``."""

    own: NeighbourCandidates
    bounds: np.ndarray
    terms: np.ndarray
    term: np.ndarray
    seed: np.ndarray
    rarities: np.ndarray

    @classmethod
    def of(cls, seed_table: pa.Table) -> SeedBatch:
        """Build a batch from a table of ``node``, ``content``, ``rest`` and ``query``, indexing seeds in node order."""
        seed_table = seed_table.sort_by("node")
        data, offsets = flatten_bytes(seed_table["query"].combine_chunks())
        entries = data.view(QUERY_TERM_DTYPE)
        offsets = offsets // QUERY_TERM_DTYPE.itemsize
        terms, term_ids = np.unique(entries["hash"], return_inverse=True)
        seed_columns = (
            seed_table[name].to_numpy() for name in ("node", "content", "rest")
        )
        self_matches = NeighbourCandidates(
            np.arange(len(seed_table)),
            *seed_columns,
            np.full(len(seed_table), np.inf, np.float32),
        )
        idf = np.empty(len(terms), np.float32)
        idf[term_ids] = entries["rarity"]
        return cls(
            self_matches,
            offsets,
            terms,
            term_ids.astype(np.int32),
            offsets_to_segment_ids(offsets).astype(np.int32),
            idf,
        )

    def search(
        self, shards: Iterable[Shard], corpus_stats: CorpusStats, tokens: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the seeds stored in ``shards`` and the top documents needed to bring each seed up to ``tokens``.

        Rows follow ``CANDIDATES_SCHEMA``. Duplicate texts are returned once, and never for a seed with the same text.
        Ties are broken by the smaller hash, then the smaller node.
        """
        token_budgets, thresholds, results = (
            tokens - self.own.rest,
            np.zeros(len(self.own.seed), np.float32),
            [],
        )
        for shard in shards:
            yield pa.record_batch(self.own._asdict()).filter(
                self.own.node >> POSITION_BITS == shard.number
            )
            if not len(shard.vocabulary) or not shard.rests.any():
                continue
            for candidates in _ShardSearcher(
                self, shard, corpus_stats, thresholds
            ).matches():
                results.append(
                    candidates.leading(
                        np.argsort(
                            group_score_sort_key(candidates.seed, candidates.score),
                            kind="stable",
                        ),
                        token_budgets,
                    )
                )
            if sum(len(candidates.seed) for candidates in results) > 2 * len(
                results[0].seed if results else ()
            ):
                best = _merged(results, token_budgets)
                is_full = (
                    np.bincount(best.seed, best.rest, len(token_budgets))
                    >= token_budgets
                )
                last = run_offsets(best.seed)[1:] - 1
                results, thresholds[best.seed[last]] = [best], best.score[
                    last
                ] * is_full[best.seed[last]]
        if results:
            yield pa.record_batch(_merged(results, token_budgets)._asdict())


class _ShardSearcher:
    """Searches one shard's unused documents, pruning by each seed's current score threshold."""

    def __init__(
        self,
        seeds: SeedBatch,
        shard: Shard,
        corpus_stats: CorpusStats,
        thresholds: np.ndarray,
    ):
        self.seeds = seeds
        self.shard = shard
        self.floors = thresholds
        # Duplicate texts are adjacent, so the first unused one represents the whole group.
        unused = np.flatnonzero(shard.rests)
        is_candidate = np.zeros(len(shard.rests), bool)
        self.offered = unused[run_offsets(shard.contents[unused])[:-1]]
        is_candidate[self.offered] = True
        num_docs = len(self.offered)
        self.sizes = np.zeros(len(seeds.terms), np.int32)
        query_term_ids, shard_term_ids = _intersect_sorted(
            seeds.terms, shard.vocabulary
        )
        postings = shard.postings.of_terms(shard_term_ids).among(is_candidate)
        self.columns = (np.cumsum(is_candidate, dtype=np.int32) - 1).take(
            postings.documents
        )
        self.weights = np.repeat(
            seeds.rarities[query_term_ids], postings.holders
        ) * postings.saturations(corpus_stats)
        self.sizes[query_term_ids] = postings.holders
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes

        self.is_held, self.is_common = self.sizes > 0, self.sizes > max(
            COMMON_TERM_RATIO, num_docs // COMMON_TERM_RATIO
        )
        common_terms = np.flatnonzero(self.is_common)
        hits = concat_ranges(self.starts[common_terms], self.sizes[common_terms])
        dense_rows = np.zeros((len(common_terms), num_docs), np.float32)
        dense_rows[
            offsets_to_segment_ids(lengths_to_offsets(self.sizes[common_terms])),
            self.columns[hits],
        ] = self.weights[hits]
        self.rows = dict(zip(common_terms.tolist(), dense_rows))
        self.sizes[common_terms] = 0
        self.totals = np.zeros(max(HITS_AT_ONCE * CELLS_PER_HIT, num_docs), np.float32)

    def matches(self) -> Iterator[NeighbourCandidates]:
        """Yield the documents that meet each seed's threshold, in chunks of seeds, ordered by seed and position."""
        seeds, shard = self.seeds, self.shard
        for start, stop in chunk_ranges_by_size(
            np.diff(seeds.bounds), ENTRIES_PER_CHUNK
        ):
            chunk = slice(*seeds.bounds[[start, stop]])
            is_dense = np.zeros(stop, bool)
            entries = chunk.start + np.flatnonzero(self.is_held.take(seeds.term[chunk]))
            is_dense[seeds.seed[chunk][self.is_common.take(seeds.term[chunk])]] = True
            has_common = is_dense.take(seeds.seed.take(entries))
            for seed_ids, positions, scores in chain(
                self._scored(entries[has_common]), self._scored(entries[~has_common])
            ):
                non_self = np.flatnonzero(
                    shard.contents[positions] != seeds.own.content[seed_ids]
                )
                positions, nodes = positions[non_self], positions[non_self] + (
                    shard.number << POSITION_BITS
                )
                yield NeighbourCandidates(
                    seed_ids[non_self].astype(int),
                    nodes,
                    shard.contents[positions],
                    shard.rests[positions],
                    scores[non_self],
                )

    def _scored(
        self, entries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (seed, position, score) for pairs that meet the threshold, given all query entries of some seeds."""
        term_ids = self.seeds.term.take(entries)
        seed_ids = self.seeds.seed.take(entries)
        num_docs = len(self.offered)
        starts = self.starts.take(term_ids)
        sizes = self.sizes.take(term_ids)
        seed_offsets = run_offsets(seed_ids)
        hits_per_seed = np.diff(lengths_to_offsets(sizes)[seed_offsets])
        for low, high in chunk_ranges_by_size(
            hits_per_seed + num_docs // CELLS_PER_HIT + 1, HITS_AT_ONCE
        ):
            chunk = slice(seed_offsets[low], seed_offsets[high])
            chunk_seeds = seed_ids[seed_offsets[low:high]]
            scores = self.totals[: len(chunk_seeds) * num_docs]
            thresholds = self.floors[chunk_seeds]
            hits = concat_ranges(starts[chunk], sizes[chunk])
            cells = np.repeat(
                np.arange(0, len(scores), num_docs), hits_per_seed[low:high]
            ) + self.columns.take(hits)
            np.add.at(scores, cells, self.weights.take(hits))
            if len(common_entries := np.flatnonzero(sizes[chunk] == 0)):
                score_matrix = scores.reshape(-1, num_docs)
                self._add_common(
                    score_matrix,
                    offsets_to_segment_ids(seed_offsets[low : high + 1])[
                        common_entries
                    ],
                    term_ids[chunk][common_entries],
                )
                thresholds = np.maximum(thresholds, np.finfo(np.float32).tiny)
                matched_rows = np.flatnonzero(score_matrix.max(axis=1) >= thresholds)
                row, column = np.divmod(
                    np.flatnonzero(
                        score_matrix[matched_rows] >= thresholds[matched_rows, None]
                    ),
                    num_docs,
                )
                matched_cells = matched_rows[row] * num_docs + column
                cells = slice(None)
            else:
                matched_cells = np.sort(
                    cells[
                        scores.take(cells)
                        >= np.repeat(thresholds, hits_per_seed[low:high])
                    ].astype(np.int32)
                )
                matched_cells = matched_cells[run_offsets(matched_cells)[:-1]]
            yield chunk_seeds[matched_cells // num_docs], self.offered[
                matched_cells % num_docs
            ], scores[matched_cells]
            scores[cells] = 0

    def _add_common(
        self, score_matrix: np.ndarray, row_ids: np.ndarray, term_ids: np.ndarray
    ) -> None:
        """Add common-term weights to the score rows in place, so each row stays in the CPU cache for all its terms."""
        score_rows = list(score_matrix)
        weights = self.rows
        for row_id, term_id in zip(row_ids.tolist(), term_ids.tolist()):
            score_rows[row_id] += weights[term_id]


def _intersect_sorted(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values shared by two strictly ascending arrays, merging them with a stable sort."""
    combined = np.concatenate([left, right])
    order = np.argsort(combined, kind="stable")
    duplicates = np.flatnonzero(np.diff(combined.take(order)) == 0)
    return order[duplicates], order[duplicates + 1] - len(left)


def _merged(
    results: list[NeighbourCandidates], token_budgets: np.ndarray
) -> NeighbourCandidates:
    candidates = NeighbourCandidates(*map(np.concatenate, zip(*results)))
    keys = group_score_sort_key(candidates.seed, candidates.score)
    order = np.argsort(keys, kind="stable")
    run_lengths = np.diff(run_offsets(keys[order]))
    tied = order[is_tied := np.repeat(run_lengths > 1, run_lengths)]
    order[is_tied] = tied[
        np.lexsort((candidates.node[tied], candidates.content[tied], keys[tied]))
    ]
    return candidates.leading(order, token_budgets)
