"""Test language identification on held-out data and its n-gram models against the Kneser-Ney formula."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gristwork.llm import language_id
from gristwork.llm.jobs import document_languages
from gristwork.llm.kneser_ney import (
    KneserNeyModel,
    character_ngrams,
    compute_surprisals,
)
from gristwork.llm.language_id import LanguageIdentifier
from tests.llm.corpus import SYLLABLES, documents, get_test_data_dir, generate_text

LANGUAGE_SYLLABLES = {
    "one": SYLLABLES,
    "two": "ak ol im en us ar it ov".split(),
    "три": "жа ло ми не су ра 𐐨 𐐩".split(),
}


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_ngram_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
            0.1,
        ),
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def extract_four_grams(text):
    return [f"   {text} "[i : i + 4] for i in range(len(text) + 1)]


def test_model_matches_kneser_ney_formula():
    training_texts = [generate_text(i, 40) for i in range(3)]
    model = KneserNeyModel.of(
        *np.unique(character_ngrams(pa.array(training_texts))[0], return_counts=True)
    )
    ngrams, offsets = character_ngrams(pa.array([None, "KALO, 12 mine?! Qué", "..."]))
    counts = Counter(
        ngram for text in training_texts for ngram in extract_four_grams(text)
    )
    expected = [
        -math.log2(reference_ngram_probability(counts, ngram))
        for ngram in extract_four_grams("kalo mine qué")
    ]
    assert offsets.tolist() == [0, 0, 14, 14]
    assert next(compute_surprisals([model], ngrams)) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("max_grams", [None, 3000])
def test_predictions_and_rejections(spark, max_grams):
    rows = [
        (0, generate_text((lang, i), 80, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for i in range(80)
    ]
    labelled_df = documents(
        spark,
        [*rows, (None, None, "void"), (1, "123", "digits"), (2, "unlabelled", None)],
        "lang",
    )
    identifier = LanguageIdentifier.fit(labelled_df, max_grams=max_grams)
    assert identifier.languages == tuple(LANGUAGE_SYLLABLES)
    assert sum(len(model.shares[-1].hashes) for model in identifier.models) <= (
        max_grams or math.inf
    )

    lang_by_text = {
        generate_text(count, count, syllables): lang
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for count in (5, 50, 500)
    }
    lang_by_text[
        f"{generate_text(1, 2000)} {generate_text(2, 400_000, LANGUAGE_SYLLABLES['two'])}"
    ] = "two"
    non_alpha_texts = [None, "", "12 + 34 …"]
    unknown_lang_texts = [
        "The quick brown fox jumps over the lazy dog",
        "ありがとうございます",
    ]
    docs_df = documents(
        spark, enumerate([*lang_by_text, *non_alpha_texts, *unknown_lang_texts])
    )
    predictions = identifier.identify(docs_df).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.rejected) for row in predictions[:-5]] == [
        (lang, False) for lang in lang_by_text.values()
    ]
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[-5:-2]] == [
        ("und", 0.0, True)
    ] * 3
    assert all(
        row.lang_pred in LANGUAGE_SYLLABLES and row.rejected for row in predictions[-2:]
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        identifier.keep_accepted(docs_df.union(docs_df)).collect()
        == docs_df.take(len(lang_by_text)) * 2
    )


def test_prunes_only_above_max_grams_and_preserves_unpruned_estimates(spark):
    text = generate_text("large", 2000)
    docs_df = documents(spark, [(1, text, "large"), (2, "ak ol", "small")], "lang")
    ngrams, counts = np.unique(
        character_ngrams(pa.array([text]))[0], return_counts=True
    )
    full_model = KneserNeyModel.of(ngrams, counts)
    assert len(
        LanguageIdentifier.fit(docs_df, max_grams=len(ngrams) + 6)
        .models[0]
        .shares[-1]
        .hashes
    ) == len(ngrams)

    identifier = LanguageIdentifier.fit(docs_df, max_grams=600)
    pruned_model = identifier.models[0]
    highest_order = identifier.models[0].shares[-1]
    assert 580 < len(highest_order.hashes) <= 594 < len(ngrams)
    assert highest_order.values == pytest.approx(
        full_model.shares[-1].get(highest_order.hashes, 0.0)
    )
    for pruned_table, full_table in zip(pruned_model.shares[:-1], full_model.shares):
        assert pruned_table.values == pytest.approx(full_table.values)
    successors = (np.arange(1 << 16, dtype=np.uint64) << 48) | (
        ngrams[counts.argmax()] & np.uint64((1 << 48) - 1)
    )
    assert np.exp2(
        -next(compute_surprisals([pruned_model], successors))
    ).sum() == pytest.approx(1)
    assert identifier.usual_bits[0] == pytest.approx(
        np.average(next(compute_surprisals([pruned_model], ngrams)), weights=counts)
    )


def test_fit_samples_rows_and_raises_instead_of_pruning_implicitly(spark, monkeypatch):
    rows = [(i, chr(0x4E00 + i) * 4, "large") for i in range(400)] + [
        (1, "ab", "small")
    ]
    docs_df = documents(spark, rows, "lang")
    large_count, small_count = (
        len(model.shares[-1].hashes)
        for model in LanguageIdentifier.fit(docs_df, max_rows=100).models
    )
    assert large_count % 5 == 0 and 70 < large_count / 5 < 130 and small_count == 3
    monkeypatch.setattr(language_id, "MAX_GRAMS", 1000)
    with pytest.raises(ValueError, match="lower max_rows"):
        LanguageIdentifier.fit(docs_df)


def test_handles_ties_and_empty_training_set(spark):
    docs_df = documents(
        spark, [(1, "same text", "b"), (None, "same text", "a")], "lang"
    )
    assert {
        row[1:3] for row in LanguageIdentifier.fit(docs_df).identify(docs_df).collect()
    } == {("a", 0.5)}
    empty_identifier = LanguageIdentifier.fit(docs_df.limit(0))
    assert {
        (row.lang_pred, row.rejected)
        for row in empty_identifier.identify(docs_df).collect()
    } == {("und", False)}
    assert empty_identifier.identify(docs_df.limit(0)).isEmpty()


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    docs_df = spark.read.parquet(f"{get_test_data_dir('sf0.01')}/documents.parquet")
    masked_df = docs_df.selectExpr(
        "doc_id", "text", "IF(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages(spark, str(tmp_path))
        .join(docs_df, "doc_id")
        .where("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.01
