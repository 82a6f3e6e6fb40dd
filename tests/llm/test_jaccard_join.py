"""Tests for the Jaccard similarity join against a brute-force reference, and for its LSH forest."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gristwork.llm import jaccard_join
from gristwork.llm.jaccard_join import JaccardJoin
from gristwork.llm.lsh_forest import DEPTH, DIGIT_BITS, LSHForest
from gristwork.llm.shingles import jaccard_matrix
from tests.llm.corpus import (
    documents,
    expected_connected_components,
    sort_rows,
    generate_text,
    jaccard_similarity_matrix,
    words,
)


def make_edited_text(seed, num_words, edit_positions):
    return " ".join(
        f"edit{seed}{i}" if i in edit_positions else word
        for i, word in enumerate(words("base", num_words))
    )


def test_link_counts_and_components_match_brute_force(either):
    texts = [generate_text(seed, 60) for seed in range(40)]
    texts += [
        make_edited_text(seed, 100, {seed % 100, seed * 7 % 100 * (seed % 2)})
        for seed in range(90)
    ]
    texts += [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        generate_text("edge", 14),
        generate_text("edge", 12),
        generate_text("edge", 11),
        texts[0],
        texts[0].upper().replace(" ", "\n\t"),
    ]
    texts += [
        generate_text("long", 60_000),
        generate_text("long", 59_000),
        generate_text("long", 30_000) + generate_text("tail", 30_000),
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "two  words",
        "two",
        *[texts[1]] * 20,
    ]
    ids = np.random.default_rng(7).permutation(len(texts)).tolist()
    rows = [
        *zip(ids, texts),
        (None, texts[2]),
        (ids[3], texts[3]),
        (ids[4], generate_text("same id", 9)),
        (None, "alone"),
    ]
    docs_df = documents(either, rows)

    join = JaccardJoin.of(docs_df, block_bytes=60_000)
    report_rows = join.report(docs_df).collect()
    adjacency = (
        jaccard_similarity_matrix([text for _, text in rows]) >= 0.8
    ) & ~np.eye(len(rows), dtype=bool)
    expected = expected_connected_components([doc_id for doc_id, _ in rows], adjacency)
    assert (
        sort_rows((row.doc_id, row.n_links, row.class_id) for row in report_rows)
        == expected
    )

    deduplicated_df = join.keep_one_per_class(docs_df)
    representative_ids = [
        (doc_id,) for doc_id, _, class_id in expected if doc_id == class_id
    ]
    representative_ids.remove((ids[3],))
    assert deduplicated_df.columns == docs_df.columns and sort_rows(
        deduplicated_df.select("doc_id").collect()
    ) == sort_rows(representative_ids)


def test_texts_sharing_only_a_template_are_pruned_before_verification(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify_tiles = jaccard_join.verify_tiles

    def verify_tiles_spy(planned_df, compare):
        candidate_counts.append(planned_df.selectExpr("sum(size(others))").first()[0])
        return original_verify_tiles(planned_df, compare)

    monkeypatch.setattr(jaccard_join, "verify_tiles", verify_tiles_spy)
    texts = [
        f"{generate_text('template', 120)} {generate_text(seed, 80)}"
        for seed in range(2000)
    ]
    texts += [f"{texts[i]} {generate_text('more', 30)}" for i in range(30)]
    docs_df = documents(spark, enumerate(texts))
    matched_rows = (
        JaccardJoin.of(docs_df, block_bytes=60_000)
        .report(docs_df)
        .where("n_links > 0")
        .collect()
    )
    assert sorted(row[:3] for row in matched_rows) == [
        (doc_id, doc_id % 2000, 1) for doc_id in (*range(30), *range(2000, 2030))
    ]
    assert candidate_counts[0] < len(texts)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone")]])
def test_empty_or_single_row_input_has_no_matches(spark, rows):
    docs_df = documents(spark, rows)
    assert JaccardJoin.of(docs_df).report(docs_df).collect() == [
        (doc_id, doc_id, 0, True) for doc_id, _ in rows
    ]


@given(st.lists(st.text("abÉ\0 \n", max_size=30), min_size=1, max_size=5))
def test_jaccard_matrix_matches_brute_force(texts):
    assert np.array_equal(
        jaccard_matrix(pa.array(texts), pa.array(texts), 2),
        jaccard_similarity_matrix(texts, 2),
    )


@pytest.mark.parametrize("recall", [0.5, 0.8, 0.99])
def test_shortens_prefixes_until_target_recall_is_reached(recall):
    forest = LSHForest(recall=recall, trees=6)
    shingles = np.random.default_rng(8).integers(0, 1 << 63, (2000, 50), np.uint64)
    left, right = (
        forest.labels(subset.ravel(), np.arange(2000) * 45)
        for subset in (shingles[:, :45], shingles[:, 5:])
    )
    candidate_mask = forest.candidates(left, right)
    depth = DEPTH + 1 - len(forest.shifts())
    false_positives = candidate_mask.sum() - np.trace(candidate_mask)
    assert (
        recall
        <= np.trace(candidate_mask) / 2000
        == pytest.approx(forest.recall_at(depth), abs=0.03)
    )
    assert false_positives == pytest.approx(
        candidate_mask.size * forest.trees / 2 ** (DIGIT_BITS * depth), rel=0.1, abs=3
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=4)
