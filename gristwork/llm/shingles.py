"""Hashed word n-gram shingles and exact Jaccard similarity between shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gristwork.llm.batches import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    hash_words,
)

# Maximum number of cells of the text-by-shingle matrix held in memory at once.
MAX_MATRIX_CELLS = 1 << 22


def shingle_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every lower-cased word n-gram, and each text's offsets into the hashes.

    A text with fewer than ``ngram_size`` words produces one shingle, and a text without words produces none.
    """
    word_hashes, offsets = hash_words(pc.utf8_lower(texts))
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + ngram_size - 1)
    padded = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[i : i + len(hashes)]
    shingle_counts = np.maximum(
        word_counts - ngram_size + 1, np.minimum(word_counts, 1)
    )
    return splitmix64(
        hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def jaccard_matrix(left: pa.Array, right: pa.Array, ngram_size: int) -> np.ndarray:
    """Return the pairwise Jaccard similarity of the left and right texts' shingle sets; 0 where both are empty."""
    hashes, offsets = shingle_hashes(pa.concat_arrays([left, right]), ngram_size)
    num_texts = len(left) + len(right)
    pair_keys = np.sort(
        np.unique(hashes, return_inverse=True)[1] * num_texts
        + offsets_to_segment_ids(offsets)
    )
    shingle_ids, text_ids = np.divmod(pair_keys[run_offsets(pair_keys)[:-1]], num_texts)
    set_sizes = np.bincount(text_ids, minlength=num_texts)

    left_counts = np.bincount(shingle_ids, text_ids < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
    column_ids = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_ids = text_ids[is_shared[shingle_ids]]
    intersection = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(is_shared)
    chunk_size = MAX_MATRIX_CELLS // num_texts
    for chunk_start in range(0, num_columns, chunk_size):
        chunk = slice(
            *np.searchsorted(column_ids, [chunk_start, chunk_start + chunk_size])
        )
        incidence = np.zeros(
            (num_texts, min(chunk_size, num_columns - chunk_start)), np.float32
        )
        incidence[text_ids[chunk], column_ids[chunk] - chunk_start] = 1
        intersection += incidence[: len(left)] @ incidence[len(left) :].T
    return intersection / np.maximum(
        set_sizes[: len(left), None] + set_sizes[len(left) :] - intersection, 1
    )
