"""Compact stylometric feature vectors for texts: character classes, word lengths, repetition and vocabulary."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from gristwork.llm.batches import (
    GOLDEN_RATIO_64,
    PrefixHashes,
    flatten_bytes,
    offsets_to_segment_ids,
    run_offsets,
    splitmix64,
)
from gristwork.llm.terms import tokenize_terms

# ASCII character classes whose frequencies are measured. Two extra classes cover other symbols and all non-ASCII bytes.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n",
    ".",
    ",;:",
    "!?",
    "'\"()-",
)
# Inclusive upper bounds, in bytes, of the word length histogram bins. A final bin holds all longer words.
WORD_LENGTHS = (3, 7, 15)
# Word n-gram sizes for which repetition is measured.
NGRAM_LENGTHS = (1, 2, 5)
NUM_STYLE_FEATURES = (
    (len(CHARACTER_CLASSES) + 2) + (len(WORD_LENGTHS) + 1) + 2 * len(NGRAM_LENGTHS) + 2
)
_TEXT_BITS = 24


def extract_text_features(texts: pa.Array, num_word_buckets: int) -> np.ndarray:
    """Return ``NUM_STYLE_FEATURES`` style features per text, followed by its hashed bag-of-words frequencies.

    A text without words gets all zeros. Frequencies are square-root transformed to stabilise the variance across rare
    and common features.
    """
    data, offsets = flatten_bytes(texts)
    words, word_offsets = tokenize_terms(texts)
    word_bytes, byte_offsets = flatten_bytes(words)
    word_hashes = splitmix64(
        PrefixHashes(word_bytes).of(byte_offsets[:-1], byte_offsets[1:])
    )
    word_counts = np.diff(word_offsets)
    features = np.column_stack(
        [
            _sqrt_frequencies(
                _build_character_class_table().take(data),
                offsets,
                len(CHARACTER_CLASSES) + 2,
            ),
            _sqrt_frequencies(
                np.searchsorted(WORD_LENGTHS, np.diff(byte_offsets)),
                word_offsets,
                len(WORD_LENGTHS) + 1,
            ),
            *(
                _repetition_ratios(word_hashes, word_offsets, ngram_size)
                for ngram_size in NGRAM_LENGTHS
            ),
            np.log1p(word_counts),
            np.log1p(np.diff(offsets) / np.maximum(word_counts, 1)),
            _sqrt_frequencies(
                (word_hashes % np.uint64(num_word_buckets)).astype(np.int64),
                word_offsets,
                num_word_buckets,
            ),
        ]
    )
    return features * (word_counts > 0)[:, None]


def _build_character_class_table() -> np.ndarray:
    table = np.repeat(np.array([0, 1], np.uint8) + len(CHARACTER_CLASSES), 128)
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _sqrt_frequencies(
    class_ids: np.ndarray, offsets: np.ndarray, num_classes: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_idx = np.repeat(np.arange(len(sizes)) * num_classes, sizes)
    flat_idx += class_ids
    return np.sqrt(
        np.bincount(flat_idx, minlength=len(sizes) * num_classes).reshape(
            -1, num_classes
        )
        / np.maximum(sizes, 1)[:, None]
    )


def _repetition_ratios(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return each text's total duplicate n-grams and duplicates of its most frequent n-gram, divided by word count."""
    text_ids = offsets_to_segment_ids(offsets)
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(num_ngrams, np.uint64)
    for i in range(ngram_size):
        ngram_hashes = (ngram_hashes + word_hashes[i : i + num_ngrams]) * np.uint64(
            GOLDEN_RATIO_64
        )
    keys = (
        text_ids[:num_ngrams].astype(np.uint64) << 64 - _TEXT_BITS
        | ngram_hashes >> _TEXT_BITS
    )
    keys = np.sort(keys[text_ids[:num_ngrams] == text_ids[ngram_size - 1 :]])
    group_offsets = run_offsets(keys)
    text_ids = (keys[group_offsets[:-1]] >> 64 - _TEXT_BITS).astype(np.int64)
    duplicate_counts = np.diff(group_offsets) - 1
    max_duplicates = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_duplicates, text_ids, duplicate_counts)
    return (
        np.column_stack(
            [
                np.bincount(text_ids, duplicate_counts, len(max_duplicates)),
                max_duplicates,
            ]
        )
        / np.maximum(np.diff(offsets), 1)[:, None]
    )
