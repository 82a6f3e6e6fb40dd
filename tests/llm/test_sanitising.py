"""Tests for PII detection against reference regexes, and for redaction of terms with high disclosure risk."""

import hashlib
import math
import random
import re
from collections import defaultdict
from dataclasses import replace

import pytest

from gristwork.llm.identifiers import IDENTIFIER_DETECTORS, named_entity_detector
from gristwork.llm.jobs import personal_data
from gristwork.llm.sanitising import Sanitiser, compute_disclosure_risk
from tests.llm.corpus import documents, get_executed_plan, sort_rows, generate_text

# These addresses and numbers are synthetic test data.
MAIL = "kim.9@mail.example.com"
ADDRESS = "192.0.2.7"
CARD = "4111 1111-1111 1111"
PHONE = "+1 (202) 555-0143"


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    products = (
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(product, 10)) for product in products) % 10 == 0
    )


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_pii_spans(text):
    matches = [
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def test_personal_data_job_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        MAIL,
        ADDRESS,
        CARD,
        PHONE,
        "a@b.c",
        "256",
        "000000000000000000000001",
        *"  ..-_@+x7é😀\n\ufeff",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)),
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = personal_data(spark, str(tmp_path))
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    rows = result.collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_pii_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_PII_PATTERNS))
        ] == spans
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PII_PATTERNS
        )


def test_redacts_edge_case_and_very_long_texts(spark):
    cases = {
        None: None,
        "": "",
        f"😀{MAIL}\ufeff, {ADDRESS}; é {CARD}. {PHONE}": "😀[EMAIL]\ufeff, [IP]; é [CARD]. [PHONE]",
        f"{ADDRESS} 4111111111111111 {PHONE} {ADDRESS}": "[IP] [NUMBER] [NUMBER] [IP]",
        f"x@{ADDRESS} 1.2.3.256, 4111111111111112": "[EMAIL] 1.2.3.256, 4111111111111112",
        f"{'7' * 300_000} {'a' * 300_000} {MAIL}": f"{'7' * 300_000} {'a' * 300_000} [EMAIL]",
        f"a@b{'.c' * 100_000}": "[EMAIL]",
        f"{MAIL} — " * 8000: "[EMAIL] — " * 8000,
    }
    rows = [*enumerate(cases), (None, ""), (2, list(cases)[2])]
    docs = documents(spark, rows)
    result = Sanitiser.fit(docs, max_disclosure=1.5).sanitise(docs)
    assert result.columns == docs.columns
    assert sort_rows(row[:2] for row in result.collect()) == sort_rows(
        (doc_id, cases[text]) for doc_id, text in rows
    )


@pytest.fixture
def revealing(either):
    texts = [
        f"{generate_text(i, 4)} the Lighthouse keeper of pier 73 is {MAIL}"
        for i in range(9)
    ]
    texts += [f"the keeper {generate_text(i, 30)}" for i in range(9, 94)]
    texts += ["a lighthouse", *[f"copied sentence with {ADDRESS}"] * 5]
    return documents(either, enumerate(texts))


def test_disclosure_risk_is_pmi_over_information_content(revealing):
    risk_by_term = dict(compute_disclosure_risk(revealing).collect())
    for term, doc_freq in {"pier": 9, "lighthouse": 10, "keeper": 94}.items():
        assert risk_by_term[term] == pytest.approx(
            math.log(100 / doc_freq) / math.log(100 / 9)
        )
    assert "copied" not in risk_by_term


def test_risky_terms_are_generalised_or_removed(revealing):
    taxonomy = [
        ("Lighthouse", "building"),
        ("lighthouse", "keeper"),
        ("pier", "lighthouse"),
        (None, "x"),
    ]
    taxonomy_df = revealing.sparkSession.createDataFrame(
        taxonomy, "term string, broader string"
    )
    original = dict(revealing.select("doc_id", "text").collect())
    sanitised = dict(
        Sanitiser.fit(revealing, broader_terms=taxonomy_df)
        .findings(revealing)
        .drop("spans")
        .collect()
    )
    assert (
        sanitised[0]
        == f"{generate_text(0, 4)} the building keeper [REMOVED] [REMOVED] [NUMBER] [REMOVED] [EMAIL]"
    )
    assert all(sanitised[doc_id] == original[doc_id] for doc_id in range(9, 94))
    assert sanitised[94] == "a building"
    assert sanitised[95] == "copied sentence with [IP]"


def test_detects_risky_terms_far_from_the_identifier(spark):
    # These documents and the names in them are synthetic test data.
    body = generate_text("body", 100)
    texts = [f"Zorbina {generate_text(i, 2)} {body} {MAIL}" for i in range(3)]
    docs = documents(
        spark, enumerate([*texts, f"Quillon {body} {ADDRESS}", *[body] * 30])
    )
    assert (
        Sanitiser.fit(docs)
        .sanitise(docs)
        .where("doc_id = 0")
        .first()
        .text.startswith("[REMOVED] ")
    )
    risky_terms = {
        row.term for row in Sanitiser.fit(docs, min_support=1).risky_terms.collect()
    }
    assert {"zorbina", "quillon"} <= risky_terms and not risky_terms & set(body.split())


def test_redacts_named_entities_and_correlated_terms_in_all_documents(spark):
    texts = [
        *(f"{generate_text(i, 3)} Blue Fever, zorbitol" for i in range(20)),
        "takes zorbitol",
        "blue feverish",
    ]
    docs = documents(spark, enumerate([*texts, *["other"] * 80]))
    sanitiser = Sanitiser.fit(
        docs, [*IDENTIFIER_DETECTORS, named_entity_detector(["blue fever"])]
    )
    sanitised = dict(sanitiser.sanitise(docs).select("doc_id", "text").collect())
    assert (sanitised[0], sanitised[20], sanitised[22]) == (
        f"{generate_text(0, 3)} [ENTITY], [REMOVED]",
        "takes [REMOVED]",
        "other",
    )
    assert (
        replace(sanitiser, everywhere=False)
        .sanitise(docs)
        .where("doc_id = 20")
        .first()
        .text
        == "takes zorbitol"
    )


def test_disclosure_risk_matches_brute_force_over_all_pairs(spark):
    rng = random.Random(3)
    entities = [f"192.0.2.{i}" for i in range(6)]
    rows = [
        rng.sample(entities, rng.randint(0, 2)) + rng.sample("abcdefghijkl", 3)
        for _ in range(90)
    ]
    rows = [
        row + ["twin", "192.0.2.9"] * (entities[0] in row) + ["twin"] * (len(row) == 3)
        for row in rows + rows[:9]
    ]
    doc_terms = [
        tuple(dict.fromkeys(re.findall(r"\w+", " ".join(row)))) for row in rows
    ]
    postings = defaultdict(set)
    for doc_id, row in enumerate(rows):
        for token in (*row, *doc_terms[doc_id]):
            postings[token].add(doc_id)
    expected = {}
    for entity in (token for token in postings if "." in token):
        for term in (token for token in postings if "." not in token):
            if (
                len({doc_terms[doc_id] for doc_id in postings[entity] & postings[term]})
                >= 3
            ):
                lift = (
                    len(postings[entity] & postings[term])
                    * len(rows)
                    / len(postings[entity])
                    / len(postings[term])
                )
                risk = math.log(lift) / math.log(len(rows) / len(postings[entity]))
                expected[term] = max(expected.get(term, risk), risk)
    assert dict(
        compute_disclosure_risk(
            documents(spark, enumerate(map(" ".join, rows)))
        ).collect()
    ) == pytest.approx(expected)


def test_near_duplicate_address_lists_avoid_pairwise_explosion(spark):
    addresses = " ".join(f"user{i}@example.com" for i in range(10_000))
    near_duplicates = [f"edition{i} {addresses}" for i in range(3)]
    docs = documents(spark, enumerate(near_duplicates + ["example com"] * 20))
    assert Sanitiser.fit(docs).risky_terms.count() == 10_000


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert Sanitiser.fit(docs).findings(docs).isEmpty()
