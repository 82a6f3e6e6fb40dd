"""Tests for Python worker memory usage during and after shard encoding."""

import os
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa

from gristwork.llm import token_shards, tokenizing
from gristwork.llm.jobs import TOKENIZER_FILE
from gristwork.llm.records import iter_records, deserialise


def read_tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text("utf-8")


def test_shard_texts_are_encoded_without_buffering(monkeypatch):
    consumed_batches = []
    batch_counts_at_encode = []
    original_encode = tokenizing.WordEncoder.encode

    def generate_batches():
        for i in range(6):
            consumed_batches.append(i)
            yield pa.record_batch(
                {"shard": [i // 4], "content": [i], "doc_id": [i], "text": ["a b"]}
            )

    def encode_spy(*args):
        batch_counts_at_encode.append(len(consumed_batches))
        return original_encode(*args)

    monkeypatch.setattr(tokenizing.WordEncoder, "encode", encode_spy)
    shards = list(
        iter_records(
            token_shards._encode_shards(generate_batches(), read_tokenizer_json(), 0)
        )
    )
    assert [deserialise(shard["ids"])[0] for shard in shards] == [[0, 1, 2, 3], [4, 5]]
    assert batch_counts_at_encode == [1, 2, 3, 4, 5, 6]


def test_words_seen_once_are_evicted_from_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "WORDS_ON_TRIAL", 50)
    encoder = tokenizing.WordEncoder(read_tokenizer_json())
    for start in range(0, 1000, 20):
        text = " ".join(f"the item{i}" for i in range(start, start + 20))
        ids, _ = encoder.encode(tokenizing.PreTokenizedTexts.of(pa.array([text])), 0)
        assert ids.tolist() == [
            *encoder._tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]
    assert len(encoder._known) < 80 and " the" in encoder._known.to_pylist()


def test_fragmented_heap_memory_is_released_to_os():
    def get_rss_bytes():
        return (
            int(Path("/proc/self/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            if is_glibc
            else 0
        )

    is_glibc = platform.libc_ver()[0] == "glibc"
    for _ in iter_records([pa.record_batch({"shard": [0]})]):
        arrays = [np.ones(8000) for _ in range(2000)]
        peak_rss = get_rss_bytes()
        arrays = arrays[99::100]
    assert peak_rss - get_rss_bytes() >= is_glibc * (64 << 20) and len(arrays) == 20
