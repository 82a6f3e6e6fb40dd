"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman 1998).

Each n-gram is packed into an unsigned 64-bit integer, 16 bits per character, with the predicted character in the most
significant bits.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gristwork.llm.batches import lengths_to_offsets, splitmix64, to_strings

ORDER = 4
SYMBOL_BITS = 16
SEPARATOR_SYMBOL = ord(" ")
# Code points that do not fit in 16 bits are mapped into the Unicode surrogate range, where they may collide.
SURROGATES = range(0xD800, 0xE000)
# Discounts are clipped to this range in case the counts are too sparse for a reliable estimate.
DISCOUNT_RANGE = (0.1, 0.9)


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character and the offsets that delimit each text's n-grams.

    Letters are lower-cased, and each run of other characters is collapsed into a single word separator.
    """
    padded = [f"{' ' * (ORDER - 1)}{text} " for text in to_strings(texts)]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    symbol_table = np.bincount(code_points).astype(bool).astype(np.uint16)
    symbol_table[symbol_table > 0] = [
        _encode_symbol(chr(code_point)) for code_point in np.flatnonzero(symbol_table)
    ]
    symbols = symbol_table[code_points]

    keep_mask = symbols != SEPARATOR_SYMBOL
    keep_mask[1:] |= symbols[:-1] != SEPARATOR_SYMBOL
    keep_mask[starts[:, None] + np.arange(ORDER - 1)] = True
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
    symbols = symbols[keep_mask]
    ngrams = np.ndarray(
        len(symbols) - ORDER + 1 if len(symbols) >= ORDER else 0,
        "<u8",
        symbols,
        strides=2,
    )
    cross_text_idx = (np.cumsum(lengths)[:, None] - np.arange(1, ORDER)).ravel()
    return np.delete(
        ngrams, cross_text_idx[cross_text_idx < len(ngrams)]
    ), lengths_to_offsets(lengths - (ORDER - 1))


@dataclass(frozen=True)
class SortedHashMap:
    """A read-only map stored as two parallel arrays: key hashes in ascending order and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashMap:
        """Build a map from ``keys``, which must be distinct, and their ``values``."""
        hashes = splitmix64(keys)
        sort_idx = np.argsort(hashes)
        return cls(hashes[sort_idx], values[sort_idx])

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up each hash by binary search, returning ``default`` for missing ones."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        positions = np.minimum(
            np.searchsorted(self.hashes, hashes), len(self.hashes) - 1
        )
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights for each order, starting at 1."""

    shares: tuple[SortedHashMap, ...]
    backoffs: tuple[SortedHashMap, ...]

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> KneserNeyModel:
        """Estimate the model from the counts of distinct highest-order n-grams."""
        order_stats = []
        for order in range(ORDER, 0, -1):
            context_idx = np.unique(_ngram_context(ngrams, order), return_inverse=True)[
                1
            ]
            context_totals = np.bincount(context_idx, counts)[context_idx]
            order_stats.append(
                (
                    ngrams,
                    counts,
                    context_totals,
                    np.sum(counts == 1),
                    np.sum(counts == 2),
                )
            )
            # Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
            ngrams, counts = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
        return cls.of_orders(reversed(order_stats))

    @classmethod
    def of_orders(
        cls, order_stats: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, int, int]]
    ) -> KneserNeyModel:
        """Build the model from per-order statistics, starting at order 1.

        Each entry holds the retained n-grams, their counts, their context totals, and the numbers of n-grams seen
        exactly once and exactly twice. The last three are computed over all n-grams, before any pruning. The
        probability mass of pruned n-grams goes to the next lower order.
        """
        probs_by_order, backoffs_by_order = [], []
        for order, (ngrams, counts, context_totals, n_once, n_twice) in enumerate(
            order_stats, 1
        ):
            probs = (
                counts - np.clip(n_once / max(n_once + 2 * n_twice, 1), *DISCOUNT_RANGE)
            ) / context_totals
            contexts, context_idx = np.unique(
                _ngram_context(ngrams, order), return_inverse=True
            )
            probs_by_order.append(SortedHashMap.of(ngrams, probs))
            backoffs_by_order.append(
                SortedHashMap.of(contexts, 1 - np.bincount(context_idx, probs))
            )
        return cls(tuple(probs_by_order), tuple(backoffs_by_order))


def compute_surprisals(
    models: Iterable[KneserNeyModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """For each model, yield the surprisal in bits of the last character of each n-gram."""
    lookup_keys = []
    for order in range(1, ORDER + 1):
        suffixes = ngrams >> (SYMBOL_BITS * (ORDER - order))
        lookup_keys.append(
            [
                np.unique(splitmix64(key), return_inverse=True)
                for key in (suffixes, _ngram_context(suffixes, order))
            ]
        )
    for model in models:
        probs = 2.0**-SYMBOL_BITS
        for discounted, backoffs, ((hashes, ngram_idx), (contexts, context_idx)) in zip(
            model.shares, model.backoffs, lookup_keys
        ):
            probs = (
                discounted.get(hashes, 0.0)[ngram_idx]
                + backoffs.get(contexts, 1.0)[context_idx] * probs
            )
        yield -np.log2(probs)


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


def _encode_symbol(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return SEPARATOR_SYMBOL
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << SYMBOL_BITS
        else SURROGATES[code_point % len(SURROGATES)]
    )
