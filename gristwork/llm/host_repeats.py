"""Find token n-grams (runs) shared by distinct pages, using a suffix array over all the pages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gristwork.llm.batches import (
    GOLDEN_RATIO_64,
    chunk_ranges_by_size,
    lengths_to_offsets,
    byte_lengths,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    hash_words,
)
from gristwork.llm.html_blocks import Page

# Bytes hashed per batch, sized so that the prefix hashes fit in the CPU cache.
HASH_BATCH_SIZE = 1 << 16


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of at least ``depth`` tokens by their first ``depth`` tokens, using prefix doubling.

    Return the suffix order and the offsets of the intervals with equal prefixes.
    """
    keys, prefix_length = tokens, 1
    while True:
        order = np.argsort(keys)
        intervals = run_offsets(keys[order])
        if prefix_length == depth:
            return order, intervals
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = offsets_to_segment_ids(intervals)
        step = min(prefix_length, depth - prefix_length)
        keys = ranks[:-step] * len(intervals) + ranks[step:]
        prefix_length = prefix_length + step


class RepeatedRuns(NamedTuple):
    """N-gram hashes (``runs``) and the number of ``pages`` that contain each."""

    runs: np.ndarray
    pages: np.ndarray


class TokenStream:
    """The concatenated tokens of a set of pages.

    Each block is prefixed with a token for its ``place`` (tag and class), so a menu of one-word items forms a long
    sequence. Padding separates the pages and lets a short first or last block form an n-gram too.
    """

    def __init__(self, pages: Sequence[Page], ngram_size: int):
        blocks = [
            f"<{block.place}> {block.text}" for page in pages for block in page.blocks
        ]
        texts = pa.array(blocks, pa.large_string())
        hashed_chunks = [
            hash_words(texts[start:stop])
            for start, stop in chunk_ranges_by_size(
                byte_lengths(texts), HASH_BATCH_SIZE
            )
        ]
        tokens = np.concatenate([hashes for hashes, _ in hashed_chunks])
        self._block_bounds = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in hashed_chunks])
        )
        page_lengths = np.diff(
            self._block_bounds[lengths_to_offsets([len(page.blocks) for page in pages])]
        )
        # N-grams never span two pages, so a page has the same n-grams regardless of its position in the stream.
        self._padding = ngram_size - 1
        self._pages = len(pages)
        page_offsets = lengths_to_offsets(page_lengths + self._padding)
        self._page, self._positions = offsets_to_segment_ids(
            page_offsets
        ), concat_ranges(page_offsets[:-1] + self._padding, page_lengths)
        self._tokens = np.zeros(page_offsets[-1] + self._padding, np.uint64)
        self._tokens[self._positions] = tokens
        hashes = np.zeros(page_offsets[-1], np.uint64)
        for shift in range(ngram_size):
            hashes = (
                hashes * np.uint64(GOLDEN_RATIO_64)
                + self._tokens[shift : shift + len(hashes)]
            )
        self._runs = hashes.view(np.int64)

    def repeats(self, min_pages: float) -> RepeatedRuns:
        """Return the n-grams that occur on at least ``min_pages`` pages. Each is an interval of the suffix array."""
        order, intervals = build_suffix_array(self._tokens, self._padding + 1)
        page_counts = self._pages_of(
            offsets_to_segment_ids(intervals), order, len(intervals) - 1
        )
        return RepeatedRuns(
            self._runs[order[intervals[:-1][page_counts >= min_pages]]],
            page_counts[page_counts >= min_pages],
        )

    def count(self, ngram_hashes: np.ndarray) -> RepeatedRuns:
        """Count the pages that contain each given n-gram, dropping n-grams that never occur."""
        page_counts = self._pages_of(*self._sightings(ngram_hashes), len(ngram_hashes))
        return RepeatedRuns(ngram_hashes[page_counts > 0], page_counts[page_counts > 0])

    def support(self, repeats: RepeatedRuns) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's highest page count among the n-grams covering it (1 if none), and the block offsets."""
        (ngram_ids, positions), size = self._sightings(repeats.runs), len(self._runs)
        page_counts = np.ones(size + self._padding, np.int64)
        page_counts[positions + self._padding] = repeats.pages[ngram_ids]
        support = np.maximum.reduce(
            [page_counts[shift : shift + size] for shift in range(self._padding + 1)]
        )
        block_offsets = self._block_bounds
        return np.delete(
            support[self._positions], block_offsets[:-1]
        ), block_offsets - np.arange(len(block_offsets))

    def _sightings(self, ngram_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngram_ids = (
            pc.index_in(self._runs, pa.array(ngram_hashes, pa.int64()))
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        return ngram_ids[ngram_ids >= 0], np.flatnonzero(ngram_ids >= 0)

    def _pages_of(
        self, ngram_ids: np.ndarray, positions: np.ndarray, num_ngrams: int
    ) -> np.ndarray:
        pairs = np.sort(ngram_ids * self._pages + self._page[positions])
        return np.bincount(
            pairs[run_offsets(pairs)[:-1]] // self._pages, minlength=num_ngrams
        )
