"""Test lossless sequence packing, along with the BM25 index and token encoder it uses."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gristwork.llm import packing, tokenizing
from gristwork.llm.bm25 import CorpusStats, InvertedIndex, Postings
from gristwork.llm.corpus_search import (
    POSITION_BITS,
    QUERY_TERM_DTYPE,
    SeedBatch,
    Shard,
)
from gristwork.llm.jobs import TOKENIZER_FILE, packed_documents
from gristwork.llm.packing import RetrievalPacker
from gristwork.llm.records import iter_records, deserialise
from gristwork.llm.token_shards import TokenShards, load_postings, load_vocabulary
from gristwork.llm.tokenizing import WordEncoder, PreTokenizedTexts
from tests.conftest import CONSTRAINED_SPARK_CONF
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    sort_rows,
    generate_text,
    words,
)

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000\u1680.,:?'sé×ßÿ漢😀7\0a",
    "'ll",
    "<|endoftext|>",
    "word",
    "e\u0301",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(TOKENIZER_PATH.read_text("utf-8"))


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def group_pieces(pieces, key_col, offset_col):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


def shard_of(piece):
    return piece.instance >> POSITION_BITS


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(PreTokenizedTexts.of(pa.array(texts, pa.string())), 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_encoding_is_correct_after_cache_reset(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 50)
    for text in (generate_text(i // 2, 20) for i in range(8)):
        assert encoder.encode(PreTokenizedTexts.of(pa.array([text])), 0)[
            0
        ].tolist() == encode_with_eos(tokenizer, text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        WordEncoder(TOKENIZER_PATH.with_name("word_bpe_49k.json").read_text("utf-8"))


def test_packs_each_token_once_into_contiguous_sequences(spark, tokenizer):
    texts = [
        *(generate_text(i, i * 3) for i in range(80)),
        None,
        "",
        " ",
        generate_text("long", 20_000),
        "é😀" * 200,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(7, texts[7])] * 40]
    packer = RetrievalPacker(str(TOKENIZER_PATH), window=128, shard_bytes=20_000)
    pieces_df = packer.pieces(documents(spark, rows))
    pieces = pieces_df.collect()

    instances = group_pieces(pieces, "instance", "start").values()
    assert sort_rows(
        (group[0].doc_id, concat_token_ids(group)) for group in instances
    ) == sort_rows((doc_id, encode_with_eos(tokenizer, text)) for doc_id, text in rows)
    assert all(
        {piece.doc_tokens for piece in group} == {len(concat_token_ids(group))}
        for group in instances
    )
    sequences = {
        sequence_id: concat_token_ids(group)
        for sequence_id, group in group_pieces(pieces, "sequence_id", "offset").items()
    }
    lengths = Counter(map(len, sequences.values()))
    assert max(lengths) == 128 and lengths.total() - lengths[128] <= len(
        set(map(shard_of, pieces))
    )
    assert {
        row.sequence_id: concat_token_ids([row])
        for row in packer.sequences(pieces_df, pad_id=7).collect()
    } == {
        sequence_id: ids + [7] * (128 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_sequences_group_documents_by_topic_and_avoid_duplicates(spark):
    rng = np.random.default_rng(11)
    rows = [
        (doc_id, "the " + " ".join(rng.choice(words(doc_id % 10, 30), 15)))
        for doc_id in range(300)
    ] * 2
    pieces = (
        RetrievalPacker(str(TOKENIZER_PATH), window=256)
        .pieces(documents(spark, rows))
        .collect()
    )
    sequences = [
        [piece.doc_id for piece in group]
        for group in group_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert (
        np.mean(
            [
                doc_id % 10 == seed_id % 10
                for seed_id, *neighbour_ids in sequences
                for doc_id in neighbour_ids
            ]
        )
        > 0.9
    )
    assert np.mean([len(set(doc_ids)) == len(doc_ids) for doc_ids in sequences]) > 0.95


@pytest.mark.parametrize("query_terms", [None, 32])
def test_packs_top_unused_bm25_neighbours_across_shards(spark, query_terms):
    rng = np.random.default_rng(5)
    topic_word_lists = (
        rng.choice(words(("topic", i % 25), 60), 45).tolist() for i in range(1000)
    )
    bags = [
        Counter([*topic_words, *rng.choice(words("common", 25), 30).tolist()])
        for topic_words in topic_word_lists
    ]
    term_freqs = pd.DataFrame(bags).fillna(0).to_numpy()
    idfs = np.log((len(bags) + 1) / (np.count_nonzero(term_freqs, axis=0) + 0.5))
    scores = (term_freqs > 0) @ (idfs * term_freqs * 2.2 / (term_freqs + 1.2)).T
    assert min(map(len, bags)) > 32

    rows = [(doc_id, " ".join(bag.elements())) for doc_id, bag in enumerate(bags)]
    packer = RetrievalPacker(
        str(TOKENIZER_PATH), window=600, shard_bytes=40_000, query_terms=query_terms
    )
    pieces = packer.pieces(documents(spark, rows)).collect()
    is_unused = np.ones(len(bags), bool)
    is_top_match = []
    for _, (seed, *neighbours) in sorted(
        group_pieces(pieces, "sequence_id", "offset").items()
    ):
        is_unused[seed.doc_id] = False
        for neighbour in neighbours:
            is_top_match.append(
                scores[seed.doc_id, neighbour.doc_id]
                >= 0.99 * scores[seed.doc_id, is_unused].max(initial=0)
            )
            is_unused[neighbour.doc_id] = False
    assert (
        len(set(map(shard_of, pieces))) > 15
        and len(is_top_match) > 900
        and np.mean(is_top_match) >= 0.9
    )


def test_sharded_search_matches_bm25_over_unused_documents(spark):
    bags = [Counter(words(i, 1 + i % 60)) for i in range(400)]
    doc_freqs = Counter(term for bag in bags for term in bag)
    avg_doc_length = np.mean([bag.total() for bag in bags])

    def bm25_score(query_bag, doc_bag):
        length_norm = 1.2 * (0.25 + 0.75 * doc_bag.total() / avg_doc_length)
        idfs = {
            term: math.log(401 / (doc_freqs[term] + 0.5))
            for term in query_bag.keys() & doc_bag.keys()
        }
        return sum(
            idf * doc_bag[term] * 2.2 / (doc_bag[term] + length_norm)
            for term, idf in idfs.items()
        )

    rows = [(doc_id, " ".join(bag.elements())) for doc_id, bag in enumerate(bags)]
    token_shards = TokenShards.of(
        documents(spark, rows * 2), TOKENIZER_PATH.read_text("utf-8"), 0, 10_000
    )
    shards, doc_id_by_node, seed_rows = [], {}, []
    joined_df = token_shards.table.join(
        token_shards.queries(None), ["shard", "contents", "tokens"]
    )
    for row in iter_records(joined_df.toArrow().to_batches()):
        ids = np.array(deserialise(row["ids"])[0])
        shards.append(
            Shard(
                row["shard"],
                row["contents"],
                np.sign(ids % 3),
                load_vocabulary(row),
                load_postings(row),
            )
        )
        for position, (start, stop) in enumerate(pairwise(row["bounds"])):
            doc_id_by_node[node := (row["shard"] << POSITION_BITS) + position] = ids[
                position
            ]
            query = row["queries"][start:stop]
            seed_rows.append(
                {
                    "node": node,
                    "content": row["contents"][position],
                    "rest": 1,
                    "query": query,
                }
            )
    seeds = SeedBatch.of(pa.Table.from_pylist(seed_rows))
    *_, candidates = seeds.search(shards, token_shards.corpus, tokens=4)
    scores_by_seed = candidates.to_pandas().groupby("seed").score.agg(list)
    assert len(shards) > 20
    for i, seed_id in enumerate(map(doc_id_by_node.get, seeds.own.node)):
        expected_scores = (
            bm25_score(bags[seed_id], bag)
            for doc_id, bag in enumerate(bags)
            if doc_id % 3 and doc_id != seed_id
        )
        assert scores_by_seed.get(i, []) == pytest.approx(
            sorted(filter(None, expected_scores), reverse=True)[:3], rel=1e-5
        )


def test_job_checksums_match_full_text_tokenization(spark, tokenizer):
    pieces = packed_documents(spark, get_test_data_dir()).collect()
    texts = dict(
        spark.read.parquet(f"{get_test_data_dir()}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert group_pieces(pieces, "doc_id", "start").keys() == texts.keys()
    for piece in pieces:
        ids = np.array(encode_with_eos(tokenizer, texts[piece.doc_id]), "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    assert len(group_pieces(pieces, "sequence_id", "offset")) == math.ceil(
        sum(piece.length for piece in pieces) / 1024
    )


def test_packs_documents_without_terms(spark):
    pieces_df = RetrievalPacker(str(TOKENIZER_PATH)).pieces(
        documents(spark, [(1, None), (2, ""), (3, "?!")])
    )
    assert sorted(piece.doc_id for piece in pieces_df.collect()) == [1, 2, 3]


def test_packing_is_independent_of_row_order_partitioning_and_session_config(spark):
    rows = [(i, generate_text(i, 60)) for i in range(200)]
    packer = RetrievalPacker(
        str(TOKENIZER_PATH), window=128, shard_bytes=5_000, own_share=0.4
    )
    baseline = packer.pieces(documents(spark, rows + rows[:20])).collect()
    session = spark.newSession()
    for name, value in {
        **CONSTRAINED_SPARK_CONF,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
    }.items():
        session.conf.set(name, value)
    actual = packer.pieces(
        documents(session, rows[:20] + rows[::-1]).repartition(7)
    ).collect()
    assert sort_rows(baseline) == sort_rows(actual)
    assert len(set(map(shard_of, baseline))) > 20


def test_heavily_duplicated_row_does_not_skew_shards(either):
    rows = [(i, generate_text(i, 60)) for i in range(400)] + [
        (-1, generate_text("hot", 60))
    ] * 200
    pieces_df = RetrievalPacker(
        str(TOKENIZER_PATH), shard_bytes=15_000, own_share=0.8
    ).pieces(documents(either, rows))
    first_pieces = pieces_df.where("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    copies_per_shard = Counter(
        shard_of(piece) for piece in first_pieces if piece.doc_id == -1
    )
    assert len(copies_per_shard) > 20 and max(copies_per_shard.values()) < 20


def test_handles_empty_input(spark):
    assert RetrievalPacker(str(TOKENIZER_PATH)).pieces(documents(spark, [])).isEmpty()


def test_scores_match_bm25_formula():
    docs = [[0, 1, 1, 2, 5], [1, 1, 1, 3], [0, 2], [4], []]
    postings = Postings.of(np.concatenate(docs[:-1]), np.array([*map(len, docs)]))
    index = InvertedIndex(postings, CorpusStats(5, 12), postings.holders)

    def bm25_weight(term, doc):
        doc_freq = sum(term in other for other in docs)
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / 2.4)
        idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
        return idf * doc.count(term) * 2.2 / (doc.count(term) + length_norm)

    assert index.scores(0)[1:] == pytest.approx(
        [sum(bm25_weight(term, doc) for term in {*docs[0]}) for doc in docs[1:]]
    )
    assert index.scores(0, query_terms=1)[1:] == pytest.approx(
        [bm25_weight(1, doc) for doc in docs[1:]]
    )


def test_search_scores_only_query_term_postings(monkeypatch):
    # Every document contains term 0 and one unique term; documents 7 and 57 also share term 8.
    terms = np.column_stack(
        [np.zeros(100, int), 1 + np.arange(100) % 50, 51 + np.arange(100)]
    )
    postings = Postings.of(terms.ravel(), np.full(100, 3))
    shard = Shard(
        0, np.arange(100), np.ones(100, int), np.arange(151, dtype=np.uint64), postings
    )
    query = np.array([(8, 4.0), (0, 0.5), (999, 9.0)], QUERY_TERM_DTYPE).tobytes()
    seeds = SeedBatch.of(
        pa.Table.from_pylist([{"node": 7, "content": 7, "rest": 1, "query": query}])
    )
    posting_counts = []
    original_saturations = Postings.saturations
    monkeypatch.setattr(
        Postings,
        "saturations",
        lambda *args: posting_counts.append(len(args[0].documents))
        or original_saturations(*args),
    )
    *_, candidates = seeds.search([shard], CorpusStats(100, 300), tokens=4)
    assert candidates["node"].to_pylist() == [57, 0, 1] and candidates[
        "score"
    ].to_pylist() == pytest.approx([4.5, 0.5, 0.5])
    assert posting_counts == [102]


def test_search_partition_count_is_a_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.range(
        num_shards := packing.SHARDS_PER_SEARCH * num_cores + 1,
        numPartitions=num_shards,
    )
    assert (
        packing._limit_partitions(
            df, TokenShards(df, num_shards, CorpusStats(1, 1))
        ).rdd.getNumPartitions()
        == 2 * num_cores
    )
