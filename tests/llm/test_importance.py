"""Tests for importance resampling against weights and ranks computed row by row."""

import hashlib
import math
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from gristwork.catalog import load_equivalent_sql
from gristwork.llm.cutoffs import first_n_filter
from gristwork.llm.importance import ImportanceResampler
from gristwork.llm.jobs import importance_sample
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    get_test_data_dir,
    sort_rows,
    plain_terms,
    generate_text,
)

TOPIC_SYLLABLES = ["ul", "om", "iz"]


def brute_force_importance(rows, targets, settings):
    def hash_ngrams(text):
        terms = plain_terms(text)
        ngrams = (
            terms[i : i + n]
            for n in range(1, settings.max_words + 1)
            for i in range(len(terms) - n + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % settings.buckets for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(bucket for _, text in corpus for bucket in hash_ngrams(text))
        for corpus in (rows, targets)
    )
    smoothed_totals = (
        source_counts.total() + settings.buckets,
        target_counts.total() + settings.buckets,
    )
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * smoothed_totals[0]
                / ((source_counts[b] + 1) * smoothed_totals[1])
            )
        )
        for b in source_counts
    }
    report, eligible_rows = [], []
    for doc_id, text in rows:
        digest = hashlib.sha256(
            f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        log_weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        report.append(
            [
                doc_id,
                len(hash_ngrams(text)),
                log_weight,
                log_weight + gumbel_noise,
                None,
            ]
        )
        eligible_rows += report[-1:] * (len(plain_terms(text)) >= settings.min_words)
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    for rank, row in enumerate(
        eligible_rows[: math.floor(settings.share * len(eligible_rows))], 1
    ):
        row[4] = rank
    return sort_rows(report)


@pytest.mark.parametrize(
    "settings",
    [ImportanceResampler(), ImportanceResampler(Fraction(2, 3), 2, 3, 97, seed=5)],
)
def test_weights_and_sample_match_brute_force_on_edge_cases(cramped, settings):
    rows = [(doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(200)]
    rows += [
        (None, generate_text("no id", 30, TOPIC_SYLLABLES)),
        (300, None),
        (301, ""),
        (302, "É é_A,a"),
        (303, generate_text("long", 60_000)),
    ]
    rows += [(304, generate_text("repeated", 40, TOPIC_SYLLABLES))] * 100
    targets = [
        (1, generate_text("target", 400, TOPIC_SYLLABLES)),
        (2, None),
        (3, generate_text("mixed", 100)),
    ]
    report_df = settings.report(documents(cramped, rows), documents(cramped, targets))
    assert sort_rows(report_df.collect()) == brute_force_importance(
        rows, targets, settings
    )


@pytest.mark.parametrize("count", [0, 1, 20, 33, 60, 99])
def test_first_n_filter_breaks_ties_by_next_sort_key(spark, count):
    rows = [((i % 3 - 1) * 2**62, -i * 1001) for i in range(60)]
    df = spark.range(60, numPartitions=2).selectExpr(
        f"(id % 3 - 1) * {2**62} AS first", "-id * 1001 AS second"
    )
    filtered_df = df.where(first_n_filter(df, [col("first"), col("second")], count))
    assert sorted(map(tuple, filtered_df.collect())) == sorted(rows)[:count]


def test_samples_documents_on_target_topic(spark):
    docs_df = documents(
        spark,
        [
            (
                i,
                (
                    generate_text(i, 40, TOPIC_SYLLABLES)
                    if i % 5 == 0
                    else generate_text(i, 40)
                ),
            )
            for i in range(200)
        ],
    )
    sampled_df = ImportanceResampler().resample(
        docs_df,
        documents(spark, [(1, generate_text("target", 3_000, TOPIC_SYLLABLES))]),
    )
    assert (
        sampled_df.columns == docs_df.columns
        and [row.doc_id % 5 for row in sampled_df.collect()] == [0] * 20
    )


@pytest.mark.parametrize(
    ("rows", "targets"),
    [([], [(1, "a")]), ([(i, generate_text(i, 20)) for i in range(25)], [])],
)
def test_handles_empty_source_or_target(spark, rows, targets):
    report_df = ImportanceResampler().report(
        documents(spark, rows), documents(spark, targets)
    )
    assert sort_rows(report_df.collect()) == brute_force_importance(
        rows, targets, ImportanceResampler()
    )


def test_job_matches_equivalent_sql(spark):
    report_df = importance_sample(spark, get_test_data_dir())
    assert {dtype for _, dtype in report_df.dtypes} == {"bigint"}
    assert_same_rows(
        report_df.toArrow().to_pylist(),
        run_sql(load_equivalent_sql(importance_sample), get_test_data_dir()),
    )
