"""Information-theoretic sanitisation of personal data (Sánchez and Batet 2016), using only DataFrame functions.

Masking an identifier is not enough when its context allows re-identification. A protected entity c has information
content IC(c) = -log p(c), of which a term t discloses PMI(c; t) = log p(c, t) / (p(c) p(t)). Probabilities are relative
document frequencies; c and t co-occur if a document contains both, at any distance. A term whose disclosure PMI / IC
exceeds a threshold for any entity is risky, and is generalised or removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from gristwork.llm.identifiers import (
    IDENTIFIER_DETECTORS,
    EMBEDDED_NUMBER_DETECTORS,
    TERM_CHARACTER,
    IdentifierDetector,
    find_identifier_spans,
    make_span,
)
from gristwork.llm.spans import let, find_match_spans, running_max_ends, replace_spans
from gristwork.llm.staging import (
    wrap_in_struct,
    fingerprint,
    materialise_lookup,
    stored,
)

TERM_PATTERN = f"{TERM_CHARACTER}+"
ANY_NUMBER, REMOVED = "[NUMBER]", "[REMOVED]"


def compute_disclosure_risk(
    docs: DataFrame,
    identifiers: Sequence[IdentifierDetector] = IDENTIFIER_DETECTORS,
    min_support: int = 3,
    threshold: float | None = None,
) -> DataFrame:
    """Return each lower-cased ``term`` with its ``disclosure``, the maximum PMI / IC over all entities.

    A term-entity pair counts only if it occurs in at least ``min_support`` documents with different terms, since
    duplicates of one text are not evidence of association. If ``threshold`` is set, only terms above it are returned.

    Entities that occur in exactly the same documents are grouped under one key (the ``company`` column), as are terms.
    Each pair of groups is joined once, so multiple versions of a long address list have linear, not quadratic, cost.
    """
    docs_with_entities = stored(_extract_entity_mentions(docs, identifiers))
    mentions = docs_with_entities.select(
        "document", "wording", explode("entities").alias("entity")
    )
    is_supported = (count_distinct("wording") >= min_support).alias("is_supported")
    doc_set_hash = struct(
        *(bit_xor(xxhash64(lit(salt), "document")).alias(salt) for salt in "ab")
    ).alias("company")
    entities = mentions.groupBy("entity").agg(
        count("*").alias("with_entity"), is_supported, doc_set_hash
    )
    entities = (
        entities.where("is_supported")
        .groupBy("company", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    mentions = materialise_lookup(
        mentions.join(materialise_lookup(entities.drop("company")), "entity")
    )
    cooccurring_terms = docs_with_entities.join(
        mentions, "document", "left_semi"
    ).select("document", explode("terms").alias("term"))
    term_groups = stored(cooccurring_terms.groupBy("term").agg(doc_set_hash))

    terms = docs.select(explode(array_distinct(_terms(col("text")))).alias("term"))
    terms = terms.join(
        materialise_lookup(term_groups.select("term")), "term", "left_semi"
    )
    doc_frequencies = stored(
        terms.groupBy("term")
        .agg(count("*").alias("with_term"))
        .join(term_groups, "term")
    )
    representative_terms = doc_frequencies.groupBy("company").agg(
        F.min("term").alias("term"), F.min("with_term").alias("with_term")
    )
    information_content = log(lit(docs.count()) / col("with_entity"))

    def compute_disclosure(pair_count: Column) -> Column:
        return zeroifnull(
            try_divide(
                information_content + log(pair_count / col("with_term")),
                information_content,
            )
        )

    def exceeds_threshold(disclosure: Column) -> Column:
        return lit(True) if threshold is None else disclosure > threshold

    return (
        cooccurring_terms.join(representative_terms, "term")
        .repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "term"
        )
        .join(mentions, "document")
        # Prune early: a pair's co-occurrence count cannot exceed the smaller of its two document frequencies.
        .where(exceeds_threshold(compute_disclosure(least("with_term", "with_entity"))))
        .groupBy("entity", "company", "with_entity")
        .agg(count("*").alias("together"), is_supported)
        .where("is_supported")
        .groupBy("company", "with_entity")
        .agg(F.max("together").alias("together"))
        .join(doc_frequencies, "company")
        .groupBy("term")
        .agg(F.max(compute_disclosure(col("together"))).alias("disclosure"))
        .where(exceeds_threshold(col("disclosure")))
    )


@dataclass(frozen=True)
class Sanitiser:
    """Masks identifiers with their kind, and generalises or redacts risky terms.

    Texts are never truncated. A null text has no spans and stays null. Ids do not affect the result, so null ids and
    duplicate rows are handled like any other row, and empty input produces empty output. A disclosure equal to the
    threshold is safe, and ties between broader terms are broken by code point order. Other columns may have any name.
    """

    identifiers: Sequence[IdentifierDetector]
    risky_terms: DataFrame
    everywhere: bool

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        identifiers: Sequence[IdentifierDetector] = IDENTIFIER_DETECTORS,
        max_disclosure: float = 0.9,
        broader_terms: DataFrame | None = None,
        everywhere: bool = True,
        min_support: int = 3,
    ) -> Sanitiser:
        """Find the terms in ``docs`` whose disclosure of any entity exceeds ``max_disclosure``.

        Each risky term is replaced by its safe ``broader`` term in ``broader_terms`` with the lowest disclosure. If
        there is none, a number becomes ``[NUMBER]`` and a word is redacted. Replacements apply to all documents or,
        if ``everywhere`` is false, only to those that mention a protected entity.

        A term and an entity must co-occur in at least ``min_support`` differently worded documents. With a value of 1,
        an entity that is mentioned once makes every word unique to its document risky.
        """
        # Ranking broader terms also requires the disclosure scores of safe terms.
        threshold = max_disclosure if broader_terms is None else None
        disclosures = stored(
            compute_disclosure_risk(docs, identifiers, min_support, threshold)
        )
        risky_terms = disclosures.where(col("disclosure") > max_disclosure)
        replacement = when(col("term").rlike(r"^\p{N}+$"), ANY_NUMBER).otherwise(
            REMOVED
        )
        if broader_terms is not None:
            candidates = broader_terms.select(
                lower("term").alias("narrow"), lower("broader").alias("term")
            ).dropna()
            candidates = (
                candidates.join(disclosures, "term", "left")
                .fillna(0.0)
                .where(col("disclosure") <= max_disclosure)
            )
            best_candidates = candidates.groupBy("narrow").agg(
                F.min(struct("disclosure", "term"))["term"]
            )
            risky_terms = risky_terms.join(
                best_candidates.toDF("term", "broader"), "term", "left"
            )
            replacement = coalesce("broader", replacement)
        return cls(
            identifiers,
            materialise_lookup(
                risky_terms.select("term", replacement.alias("replacement"))
            ),
            everywhere,
        )

    def findings(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its ``spans`` sorted by start, and the sanitised ``text``.

        A span has ``start``, ``end``, ``kind``, ``value`` and ``replacement``. Identifier spans may overlap.
        Spans of kind ``number`` and ``term`` are included only if no earlier span covers them.
        """
        return self._marked(docs).select(
            "row.doc_id", "spans", _sanitised_text().alias("text")
        )

    def sanitise(self, docs: DataFrame) -> DataFrame:
        """Return ``docs`` with ``text`` sanitised, preserving all rows and other columns."""
        return (
            self._marked(docs)
            .select(col("row").withField("text", _sanitised_text()).alias("row"))
            .select("row.*")
        )

    def _marked(self, docs: DataFrame) -> DataFrame:
        text = col("row.text")
        num_identifiers = len(self.identifiers)
        rows = wrap_in_struct(docs).withColumns(
            {
                "fingerprint": fingerprint(text),
                "spans": find_identifier_spans(text, self.identifiers),
            }
        )
        target_rows = rows if self.everywhere else rows.where(size("spans") > 0)
        replacement_maps = materialise_lookup(
            target_rows.select(
                "fingerprint", explode(array_distinct(_terms(text))).alias("term")
            )
            .join(self.risky_terms, "term")
            .groupBy("fingerprint")
            .agg(
                map_from_entries(collect_set(struct("term", "replacement"))).alias(
                    "replacements"
                )
            )
        )

        def make_term_span(match: Column) -> Column:
            term = lower(match["value"])
            return make_span(
                match,
                num_identifiers + len(EMBEDDED_NUMBER_DETECTORS),
                "term",
                term,
                try_element_at("replacements", term),
            )

        def drop_covered_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: (span["rank"] < num_identifiers)
                    | (span["end"] > max_ends[i]),
                )

            return when(
                size(spans) > 1, let(running_max_ends(spans), filter_spans)
            ).otherwise(spans)

        term_spans = F.filter(
            transform(find_match_spans(text, TERM_PATTERN), make_term_span),
            lambda span: span["replacement"].isNotNull(),
        )
        term_spans = when(col("replacements").isNotNull(), term_spans).otherwise(
            array()
        )
        all_spans = sort_array(
            concat(
                "spans",
                find_identifier_spans(text, EMBEDDED_NUMBER_DETECTORS, num_identifiers),
                term_spans,
            )
        )
        return rows.join(replacement_maps, "fingerprint", "left").select(
            "row", let(all_spans, drop_covered_spans).alias("spans")
        )


def _sanitised_text() -> Column:
    return replace_spans(col("row.text"), col("spans"))


def _terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def _extract_entity_mentions(
    docs: DataFrame, identifiers: Sequence[IdentifierDetector]
) -> DataFrame:
    """Return each ``document`` with a mention, its hashed ``entities``, its ``terms`` and their hash, ``wording``."""
    entity_hashes = transform(
        find_identifier_spans(col("text"), identifiers),
        lambda span: xxhash64(span["kind"], span["value"]),
    )
    document_id = monotonically_increasing_id().alias("document")
    entities = array_distinct(entity_hashes).alias("entities")
    docs_with_entities = docs.select("text", document_id, entities).where(
        size("entities") > 0
    )
    terms = array_distinct(_terms(col("text"))).alias("terms")
    return docs_with_entities.select("document", "entities", terms).withColumn(
        "wording", xxhash64("terms")
    )
