"""Tests for repeated substring removal against a brute-force reference, and for the underlying suffix sort."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristwork.llm.batches import GOLDEN_RATIO_64
from gristwork.llm.repeats import RepeatedSubstringRemover
from gristwork.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import documents, get_test_data_dir, sort_rows, generate_text


def brute_force_repeats(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return sort_rows(results[row] for row in rows)


def removed(docs, remover):
    rows = remover.remove(docs).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(list, row.removed)), bytes(row.kept))
        for row in rows
    )


def test_matches_brute_force_on_shared_passages_duplicates_and_edge_cases(either):
    shared = (
        generate_text("passage", 60),
        generate_text("line", 9),
        generate_text("nearly long enough", 30)[:99],
    )
    texts = [
        f"{generate_text(i, 20)}\n{shared[i % 3]}{i}{generate_text(-i, 20)}"
        for i in range(150)
    ]
    texts += [
        None,
        "",
        "short",
        "short",
        "a" * 99,
        "a" * 100,
        "a" * 5000,
        texts[0],
        texts[1],
        texts[1],
    ]
    texts += ["né😀" * 400, "é" * 50 + "è", "é" * 50 + "ê"]
    texts += [
        generate_text("cut", 40)[:90],
        generate_text("cut", 40)[90:],
        generate_text("cut", 40),
        "\0" * 150,
    ]
    texts.append(generate_text("long", 40_000) + generate_text("long", 100))
    ids = random.Random(10).sample(range(-50, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (ids[5], texts[5]),
        (None, f"{generate_text(6, 20)} without an id"),
    ]
    assert removed(
        documents(either, rows), RepeatedSubstringRemover(crowded_segments=8)
    ) == brute_force_repeats(rows, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_matches_brute_force_on_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(80))))
        for doc_id in range(100)
    ]
    assert removed(
        documents(spark, rows), RepeatedSubstringRemover(length, crowded_segments=20)
    ) == brute_force_repeats(rows, length)


def test_matches_brute_force_on_sample_documents(spark):
    docs = spark.read.parquet(f"{get_test_data_dir()}/documents.parquet")
    assert removed(docs, RepeatedSubstringRemover()) == brute_force_repeats(
        [row[:2] for row in docs.collect()], 100
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert removed(
        documents(spark, rows), RepeatedSubstringRemover()
    ) == brute_force_repeats(rows, 100)


@given(
    st.lists(st.sampled_from(b"\0a\xff"), min_size=8, max_size=90), st.integers(0, 90)
)
def test_suffix_sort_is_stable_within_groups(values, split):
    data = bytes(values)
    starts = list(range(len(values) - 4))
    groups = [
        sorted(part, key=lambda start: data[start : start + 5])
        for part in (starts[:split], starts[split:])
    ]
    order, is_repeat = sort_suffixes(
        np.frombuffer(data, np.uint8),
        np.array(starts),
        np.array(list(map(len, groups))),
        5,
    )
    assert order.tolist() == groups[0] + groups[1]
    assert np.count_nonzero(~is_repeat) == sum(
        len({data[start : start + 5] for start in group}) for group in groups
    )


def test_suffix_sort_detects_hash_collisions_and_retries():
    data = np.frombuffer(b"abcabacbbacbcaacb", np.uint8)
    starts = np.arange(12)
    # With base 1, all anagrams collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(data, starts, np.array([12]), 6, bases=[1])
    order, _ = sort_suffixes(
        data, starts, np.array([12]), 6, bases=[1, GOLDEN_RATIO_64]
    )
    assert order.tolist() == sorted(
        starts, key=lambda start: data[start : start + 6].tobytes()
    )
