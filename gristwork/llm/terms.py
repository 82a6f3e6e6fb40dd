"""Tokenise texts into terms: runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gristwork.llm.batches import flatten_bytes, to_binary

# Number of bytes of text that a task tokenises at a time.
SLICE_BYTES = 4 << 20
# Maps each UTF-8 byte to its case-folded value, or to 0 if it is a delimiter.
CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 0
        for byte in bytes(range(256)).lower()
    ],
    np.uint8,
)


def tokenize_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the terms of all texts as UTF-8 bytes, and each text's offsets into them. Null texts have no terms."""
    data, offsets = flatten_bytes(texts)
    folded = CASE_FOLD_TABLE.take(data)
    is_term_byte = folded != 0
    follows_boundary = np.append(True, ~is_term_byte)
    follows_boundary[offsets] = True
    is_term_start = is_term_byte & follows_boundary[:-1]
    term_bytes = folded[is_term_byte]
    terms = to_binary(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return terms, np.searchsorted(np.flatnonzero(is_term_start), offsets)
