"""BM25 inverted index over one shard of documents, which also serve as the queries."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from gristwork.llm.batches import (
    PrefixHashes,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from gristwork.llm.tokenizing import PreTokenizedTexts

# Standard BM25 parameters for term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75


class CorpusStats(NamedTuple):
    """The number of distinct texts in the corpus and their total word count."""

    texts: int
    words: int

    def rarities(self, holders: np.ndarray) -> np.ndarray:
        """Compute each term's inverse document frequency (IDF) from its document frequency in ``holders``."""
        return np.log((self.texts + 1) / (holders + 0.5)).astype(np.float32)


class Postings(NamedTuple):
    """Posting lists in flat arrays, ordered by term.

    ``holders`` is the document frequency of each term, ``documents`` and ``frequencies`` are the document ID and term
    frequency of each posting, and ``lengths`` is the length of each document.
    """

    holders: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, term_ids: np.ndarray, doc_lengths: np.ndarray) -> Postings:
        """Build posting lists from the term ID of every word and the length of each document."""
        doc_bits = len(doc_lengths).bit_length()
        dtype = np.min_scalar_type((int(term_ids.max(initial=0)) + 1) << doc_bits)
        packed_keys = term_ids.astype(dtype)
        packed_keys <<= doc_bits
        packed_keys |= np.repeat(np.arange(len(doc_lengths), dtype=dtype), doc_lengths)
        packed_keys.sort()
        offsets = downcast_unsigned(run_offsets(packed_keys))
        packed_keys = packed_keys[offsets[:-1]]
        term_freqs = downcast_unsigned(np.diff(offsets))
        doc_ids = downcast_unsigned(packed_keys & (1 << doc_bits) - 1)
        packed_keys >>= doc_bits
        return cls(
            downcast_unsigned(np.bincount(packed_keys.astype(np.intp))),
            doc_ids,
            term_freqs,
            downcast_unsigned(doc_lengths),
        )

    def holders_among(self, doc_mask: np.ndarray) -> np.ndarray:
        """Return each term's document frequency within the documents selected by ``doc_mask``."""
        return np.add.reduceat(
            doc_mask.take(self.documents),
            lengths_to_offsets(self.holders)[:-1],
            dtype=np.int64,
        )

    def among(self, doc_mask: np.ndarray) -> Postings:
        """Filter the postings to the documents selected by ``doc_mask``, preserving term and document IDs."""
        indices = np.flatnonzero(doc_mask.take(self.documents))
        doc_freqs = np.diff(np.searchsorted(indices, lengths_to_offsets(self.holders)))
        return Postings(
            doc_freqs, self.documents[indices], self.frequencies[indices], self.lengths
        )

    def of_terms(self, term_ids: np.ndarray) -> Postings:
        """Select the postings for ``term_ids``, renumbering the terms by their position in that array."""
        doc_freqs = self.holders[term_ids].astype(np.int64)
        indices = concat_ranges(lengths_to_offsets(self.holders)[term_ids], doc_freqs)
        return Postings(
            doc_freqs,
            self.documents.take(indices),
            self.frequencies.take(indices),
            self.lengths,
        )

    def saturations(self, corpus: CorpusStats) -> np.ndarray:
        """Compute the BM25 term frequency component of each posting, before IDF weighting."""
        length_norms = (
            K1 * (1 - B + B * self.lengths / max(corpus.words / corpus.texts, 1))
        ).astype(np.float32)
        term_freqs = self.frequencies.astype(np.float32)
        return term_freqs * (K1 + 1) / (term_freqs + length_norms.take(self.documents))

    def queries(
        self, corpus: CorpusStats, holders: np.ndarray, max_terms: int | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's query term IDs and the per-document offsets into them.

        A query has up to ``max_terms`` terms in descending order of BM25 weight. It includes only terms whose document
        frequency in ``holders`` is greater than 1.
        """
        term_ids = np.repeat(np.arange(len(self.holders), dtype=np.int32), self.holders)
        weights = (corpus.rarities(holders) * (holders > 1))[
            term_ids
        ] * self.saturations(corpus)
        order = np.argsort(group_score_sort_key(self.documents, weights), kind="stable")
        term_counts = np.bincount(self.documents, minlength=len(self.lengths))
        shared_counts = term_counts - np.bincount(
            self.documents[weights == 0], minlength=len(term_counts)
        )
        query_lengths = (
            shared_counts if max_terms is None else np.minimum(shared_counts, max_terms)
        )
        return term_ids[
            order[concat_ranges(lengths_to_offsets(term_counts)[:-1], query_lengths)]
        ], lengths_to_offsets(query_lengths)


class InvertedIndex:
    """Scores a shard's documents against each other, using the corpus document frequencies in ``holders``."""

    def __init__(self, postings: Postings, corpus: CorpusStats, holders: np.ndarray):
        self._postings = postings
        self._sizes = postings.holders.astype(np.int64)
        self._starts = lengths_to_offsets(self._sizes)
        self._weights = np.repeat(
            corpus.rarities(holders), self._sizes
        ) * postings.saturations(corpus)
        self._terms, self._own = postings.queries(corpus, holders, None)

    def scores(self, seed: int, query_terms: int | None = None) -> np.ndarray:
        """Return the BM25 score of every document, using document ``seed`` as the query.

        The query includes all terms that ``seed`` shares with other documents, or the top ``query_terms`` by weight.
        """
        term_ids = self._terms[self._own[seed] : self._own[seed + 1]][:query_terms]
        hits = concat_ranges(self._starts[term_ids], self._sizes[term_ids])
        return np.bincount(
            self._postings.documents[hits], self._weights[hits], len(self._own) - 1
        ).astype(float)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def group_score_sort_key(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Build a key that sorts by group ascending, then score descending. Scores must be non-negative float32."""
    return groups.astype(np.int64) << 32 | ~scores.view(np.uint32)


def extract_terms(
    words: PreTokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, the term ID of every word, and the word count of each text.

    A term is a lowercased word with surrounding punctuation stripped.
    """
    data, offsets = flatten_bytes(
        pc.utf8_lower(
            pc.ascii_trim(words.distinct, string.whitespace + string.punctuation)
        )
    )
    lengths = np.diff(offsets).astype(np.uint64)
    hashes = splitmix64(PrefixHashes(data).of(offsets[:-1], offsets[1:]) + lengths)
    word_to_term_id = np.full(len(lengths), -1, np.int32)
    vocabulary, word_to_term_id[lengths > 0] = np.unique(
        hashes[lengths > 0], return_inverse=True
    )
    term_ids = word_to_term_id[words.numbers]
    return (
        vocabulary,
        term_ids[term_ids >= 0],
        np.diff(lengths_to_offsets(term_ids >= 0)[words.bounds]),
    )
