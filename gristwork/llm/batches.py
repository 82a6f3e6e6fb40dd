"""Executor-side helpers for rechunking Arrow batches and processing text as flat byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gristwork.operators.arrays import release_memory

# An odd multiplier with evenly spread bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``max_size``. An oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` has at most ``max_bytes`` in each. An oversized row gets its own batch."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch.slice(start, stop - start)
        release_memory()


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk batches sorted by numeric ``keys`` so that no group spans two, yielding each with its group offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        if not len(batch):
            continue
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
        remainder = batch.slice(offsets[-2])
        if len(offsets) > 2:
            yield batch.slice(0, offsets[-2]), offsets[:-1]
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])
    release_memory()


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group. The input must be sorted by the numeric ``keys``."""
    for batch, offsets in align_batches_to_groups(batches, keys):
        for start, stop in pairwise(offsets):
            yield batch.slice(start, stop - start)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments of ``data`` delimited by ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, treating nulls as empty and using replacement characters for invalid UTF-8."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    positions = np.repeat(starts - ends + lengths, lengths)
    positions += np.arange(len(positions))
    return positions


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any interval. Starts and ends must both be sorted."""
    starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [size]]
    ).astype(np.int64)
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def powers_mod_2_64(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2^64."""
    return np.cumprod(np.full(count, base, np.uint64))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 32) | (data - np.uint8(9) < 5)


class PrefixHashes:
    """Polynomial prefix hashes of a byte string, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = GOLDEN_RATIO_64):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(powers_mod_2_64(base, len(data)) * data, out=self._sums[1:])
        self._unshift = powers_mod_2_64(pow(base, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return position-independent substring hashes. Trailing zero bytes do not affect the hash."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of every full window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Find the longest common extension of each position pair, up to ``max_length``, by binary search on hashes."""
        sides = [(pos, self._sums[pos], self._unshift[pos]) for pos in (left, right)]
        match_lengths = np.zeros_like(left)
        for bit in reversed(range(max_length.bit_length())):
            candidate_lengths = np.minimum(match_lengths + (1 << bit), max_length)
            is_match = np.equal(
                *(
                    (self._sums[pos + candidate_lengths] - prefix) * inverse
                    for pos, prefix, inverse in sides
                )
            )
            match_lengths = np.where(is_match, candidate_lengths, match_lengths)
        return match_lengths


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each whitespace-delimited word and each text's offsets into those hashes."""
    data, offsets = flatten_bytes(texts)
    is_space = is_whitespace(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] != is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)
    ends = np.flatnonzero(is_boundary[1:] & ~is_space) + 1
    hashes = PrefixHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64)
    return splitmix64(hashes), np.searchsorted(starts, offsets)
