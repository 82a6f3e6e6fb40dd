"""Test water-filling allocation of per-source targets and the document resampling used to meet them."""

from collections import Counter

import pytest

from gristwork.llm.mixing import (
    Mixture,
    round_robin_weights,
    explicit_weights,
    water_fill,
)
from tests.llm.corpus import documents, sort_rows, generate_text


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [
        (0.04, [20, 10, 10, 0]),
        (1.0, [20, 380, 600, 0]),
        (5.0, [20, 380, 1400, 0]),
        (0.0, [0, 0, 0, 0]),
    ],
)
def test_water_fill_clamping_cascades_across_sources(spark, budget_share, targets):
    sources_df = spark.createDataFrame(
        [(10, 2.0), (190, 1.0), (700, 1.0), (100, 0.0)],
        "source_size long, weight double",
    )
    assert [
        row.target for row in water_fill(sources_df, budget_share, 2).collect()
    ] == pytest.approx(targets)


def test_document_sampling_approximates_source_targets(either):
    doc_counts = {"B": 30, "a": 600, "é": 150, None: 120}
    records = [
        (generate_text(i, 1 + i % 19), source)
        for source, count in doc_counts.items()
        for i in range(count)
    ]
    records += [
        (None, "a"),
        ("", "a"),
        (" \t\n\x0b\x0c\r", "a"),
        ("one\xa0word  two", "a"),
        (None, "ÿ"),
    ]
    rows = [(doc_id, *record) for doc_id, record in enumerate(records)] + [
        (None, "no id", "a"),
        (0, *records[0]),
    ]
    docs_df = documents(either, rows, "source")
    mixture = Mixture.of(
        docs_df, round_robin_weights(3, 1, 2), budget_share=1.5, max_epochs=2
    )
    report = mixture.report().collect()

    sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row.taken
        assert row.copies <= 2 and row.taken == row.copies * row["size"]
    assert sort_rows(row[:2] for row in report) == sort_rows(
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows
    )
    targets = {source: 2 * size for source, size in sizes.items() if source != "a"}
    targets["a"] = 1.5 * sizes.total() - sum(targets.values())
    assert {row.source: row.source_size for row in report} == sizes
    assert {row.source: row.target for row in report} == pytest.approx(targets)
    assert sampled_sizes == pytest.approx(targets, abs=1)

    mixed_df = mixture.repeat(docs_df)
    copies = {row.doc_id: row.copies for row in report}
    assert mixed_df.columns == docs_df.columns
    assert sort_rows(row[:3] for row in mixed_df.collect()) == sort_rows(
        row for row in rows for _ in range(copies[row[0]])
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rows = [(doc_id, "one two", "ab"[doc_id % 2]) for doc_id in range(200)] + [
        (200, "long " * 300_000, "c")
    ]
    docs_df = documents(spark, rows, "source")

    def sample_doc_ids(df, seed):
        mixture = Mixture.of(
            df,
            explicit_weights({"a": 3, "b": 1}),
            budget_share=200 / 300_400,
            seed=seed,
        )
        return {row.doc_id for row in mixture.report().where("copies = 1").collect()}

    baseline_ids = sample_doc_ids(docs_df, 1)
    assert Counter(doc_id % 2 for doc_id in baseline_ids) == {0: 75, 1: 25}
    assert (
        baseline_ids
        == sample_doc_ids(docs_df.repartition(7), 1)
        != sample_doc_ids(docs_df, 2)
    )


def test_handles_empty_input(spark):
    docs_df = documents(spark, [], "source")
    mixture = Mixture.of(docs_df, round_robin_weights(1))
    assert mixture.report().isEmpty() and mixture.repeat(docs_df).isEmpty()
