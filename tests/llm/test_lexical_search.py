"""Test ranked lexical search against a brute-force BM25 implementation."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristwork.catalog import load_equivalent_sql
from gristwork.llm import lexical_search
from gristwork.llm.jobs import benchmark_matches
from gristwork.llm.lexical_search import LexicalSearch
from gristwork.llm.terms import tokenize_terms
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    get_executed_plan,
    get_test_data_dir,
    sort_rows,
    plain_terms,
    generate_text,
    table,
)


def brute_force_bm25(docs, queries, top_k=20, k1=12, b=25):
    bags = [
        (doc_id, Counter(plain_terms(text)))
        for doc_id, text in docs
        if plain_terms(text)
    ]
    num_docs = len(bags)
    total_length = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)

    def bm25_score(terms, bag):
        length_norm = 100 - b + b * bag.total() * num_docs // total_length
        idfs = (
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        )
        return sum(
            idf * (10**9 * bag[term] // (1000 * bag[term] + k1 * length_norm))
            for term, idf in zip(terms, idfs)
        )

    results = []
    for item_id, text in queries:
        scores = [(doc_id, bm25_score(plain_terms(text), bag)) for doc_id, bag in bags]
        ranked_hits = sorted(
            (hit for hit in scores if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )
        results += [
            (item_id, rank, *hit) for rank, hit in enumerate(ranked_hits[:top_k], 1)
        ]
    return sort_rows(results)


def run_lexical_search(spark, docs, queries, **settings):
    queries_df = table(spark, queries, "item_id long, text string")
    return sort_rows(
        LexicalSearch(**settings).search(documents(spark, docs), queries_df).collect()
    )


@given(st.lists(st.none() | st.text() | st.text("aZ9 _É-\0"), max_size=5))
def test_tokenize_terms_matches_reference(texts):
    terms, offsets = tokenize_terms(pa.array(texts, pa.string()))
    terms_per_text = [
        terms[start:stop].cast(pa.string()).to_pylist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert terms_per_text == list(map(plain_terms, texts))


@pytest.mark.parametrize("block_bytes", [1_000, 1 << 20])
def test_ranking_matches_brute_force_on_edge_cases(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "CELLS_AT_ONCE", 900)
    docs = [(i, f"the {generate_text(i, i % 90)}") for i in range(300)]
    docs += [(1000 + i, f"Kalo,MINE unasked{i}") for i in range(150)]
    docs += [
        (None, "kalo mine x"),
        (None, "ÉCOLE"),
        (2000, None),
        (2001, ""),
        (2002, "?!"),
        (2003, "école_2"),
    ]
    docs += [(2004, f"{generate_text('long', 60_000)} ending"), docs[7], docs[7]]
    queries = [(i, generate_text(("item", i), 12)) for i in range(8)]
    queries += [
        (20, "kalo mine kalo"),
        (21, "École ending 2"),
        (22, None),
        (23, ""),
        (24, "nowhere"),
        (None, "the"),
    ]
    queries += [(25, docs[7][1])] * 2
    assert run_lexical_search(
        spark, docs, queries, block_bytes=block_bytes
    ) == brute_force_bm25(docs, queries)


def test_custom_bm25_parameters(cramped):
    docs = [(i, generate_text(i, 5 + i)) for i in range(80)]
    queries = [(1, generate_text("item", 60))]
    assert run_lexical_search(
        cramped, docs, queries, hits=3, k1_tenths=9, b_hundredths=75
    ) == brute_force_bm25(docs, queries, 3, 9, 75)


def test_groups_documents_differing_only_in_non_query_terms(spark):
    rows = [(i, b"same", 100) for i in range(50)] + [
        (50, b"same", 101),
        (51, b"other", 100),
    ]
    classes_df = LexicalSearch(hits=3)._classes(
        spark.createDataFrame(rows, "doc_id long, bag binary, factor long")
    )
    assert sorted(sorted(row.members) for row in classes_df.collect()) == [
        [0, 1, 2],
        [50],
        [51],
    ]
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(classes_df))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])]
)
def test_empty_or_null_input_returns_no_hits(spark, docs, items):
    assert run_lexical_search(spark, docs, items) == []


def test_job_matches_equivalent_sql(spark):
    result_df = benchmark_matches(spark, get_test_data_dir())
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df.toArrow().to_pylist(),
        run_sql(load_equivalent_sql(benchmark_matches), get_test_data_dir()),
    )
