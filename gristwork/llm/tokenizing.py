"""Batch tokenization that encodes each distinct word only once.

A byte-level BPE tokenizer never merges across a word boundary, so texts are split into words and their token ids are
assembled from those of the distinct words. The result is identical to encoding each text in full.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gristwork.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    is_whitespace,
    to_binary,
)
from gristwork.operators.arrays import to_lists

PUNCTUATION_BYTES = b".,;:?"
CACHED_WORDS = 1 << 20
# Most distinct words never recur, so cached words with no hits are evicted once their number exceeds this limit.
WORDS_ON_TRIAL = 1 << 17
# Latin letters with an optional leading space form a single pre-token and can be passed directly to the BPE model.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏ]+\z"
LATIN_1_LEAD_BYTE = 0xC3
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_TO_UNICODE = "".join(
    chr(256 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class PreTokenizedTexts:
    """Texts dictionary-encoded as indices into their ``distinct`` words. Each word includes its leading whitespace."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PreTokenizedTexts:
        """Split valid UTF-8 texts before whitespace, after a single line feed, and between a letter and punctuation."""
        data, text_offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        space_starts = np.flatnonzero(is_whitespace(data[1:]) & (data[:-1] > 32)) + 1
        # All non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
        is_word_start[space_starts] = (data[space_starts - 2] != 0xC2) & (
            data[space_starts - 3] - np.uint8(0xE1) > 2
        )
        line_starts = np.flatnonzero(data[:-1] == ord("\n")) + 1
        is_word_start[line_starts] = is_word_start[line_starts - 1] & (
            _is_ascii_letter(data[line_starts])
            | (data[line_starts] == LATIN_1_LEAD_BYTE)
        )
        punct_positions = (
            np.flatnonzero(
                np.logical_or.reduce([data[1:] == byte for byte in PUNCTUATION_BYTES])
            )
            + 1
        )
        # Every character with this lead byte is a letter, except the multiplication and division signs.
        is_accented = (data[punct_positions - 2] == LATIN_1_LEAD_BYTE) & (
            data[punct_positions - 1] | 32 != 0xB7
        )
        is_word_start[punct_positions] = (
            _is_ascii_letter(data[punct_positions - 1]) | is_accented
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary(data, word_offsets).dictionary_encode()
        return cls(
            words.dictionary.view(pa.string()),
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


class WordEncoder:
    """A byte-level BPE tokenizer that caches the token ids of up to ``CACHED_WORDS`` words."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens_intact = len(
            PreTokenizedTexts.of(
                pa.array([token.content for token in added_tokens], pa.string())
            ).numbers
        ) == len(added_tokens)
        added_tokens_isolated = not any(
            token.rstrip or token.content.strip().isalpha() for token in added_tokens
        )
        if tokenizer.normalizer or not (
            splits_words and added_tokens_intact and added_tokens_isolated
        ):
            raise ValueError(
                "Expected a byte-level BPE tokenizer that splits at words and has no normalizer"
            )
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._known = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._recurs = np.empty(0, bool)

    def encode(
        self, words: PreTokenizedTexts, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        if np.count_nonzero(~self._recurs) > WORDS_ON_TRIAL:
            self._keep(np.flatnonzero(self._recurs))
        if len(self._known) + len(words.distinct) > CACHED_WORDS:
            self._keep(np.empty(0, int))
        cache_indices = np.full(len(words.distinct), -1)
        batch_indices = (
            pc.index_in(self._known, words.distinct).fill_null(-1).to_numpy()
        )
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.distinct.take(misses), PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        num_plain = np.count_nonzero(is_plain)
        new_words, cache_indices[misses] = words.distinct.take(misses), len(
            self._known
        ) + np.arange(len(misses))
        word_list = new_words.to_numpy(zero_copy_only=False).tolist()
        token_ids = []
        word_offsets = [0]
        for word_token_ids in chain(
            self._encode_plain(word_list[:num_plain]),
            self._encode_any(word_list[num_plain:]),
        ):
            token_ids += word_token_ids
            word_offsets.append(len(token_ids))
        self._known = pa.concat_arrays([self._known, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, to_lists(np.array(token_ids, np.uint32), np.diff(word_offsets))]
        )
        self._recurs = np.append(
            self._recurs | (batch_indices >= 0), np.zeros(len(misses), bool)
        )

        encoded = self._ids.take(cache_indices).take(words.numbers)
        text_offsets = encoded.offsets.to_numpy()[words.bounds]
        return np.insert(
            encoded.flatten().to_numpy(), text_offsets[1:], end_id
        ), lengths_to_offsets(np.diff(text_offsets) + 1)

    def _keep(self, indices: np.ndarray) -> None:
        self._known, self._ids, self._recurs = (
            self._known.take(indices),
            self._ids.take(indices),
            self._recurs[indices],
        )

    def _encode_plain(self, words: list[str]) -> Iterator[Iterable[int]]:
        byte_level_text = codecs.charmap_decode(
            "".join(f"{word}," for word in words).encode(), "strict", BYTE_TO_UNICODE
        )[0]
        return (
            map(attrgetter("id"), tokens)
            for tokens in map(
                self._tokenizer.model.tokenize, byte_level_text.split(",")[:-1]
            )
        )

    def _encode_any(self, words: list[str]) -> Iterator[Iterable[int]]:
        return (
            self._tokenizer.encode(word, add_special_tokens=False).ids for word in words
        )


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 32) - np.uint8(ord("a")) < 26
