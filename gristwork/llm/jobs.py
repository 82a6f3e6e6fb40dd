"""Jobs that apply the corpus operators to full tables with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from gristwork.llm.embedding_dedup import find_duplicate_embeddings
from gristwork.llm.graph_search import GraphIndex
from gristwork.llm.identifiers import IDENTIFIER_DETECTORS
from gristwork.llm.importance import ImportanceResampler
from gristwork.llm.jaccard_join import JaccardJoin
from gristwork.llm.language_id import MAX_LABELLED_ROWS, LanguageIdentifier
from gristwork.llm.lexical_search import LexicalSearch
from gristwork.llm.main_text import MainTextExtractor
from gristwork.llm.mixing import Mixture, round_robin_weights
from gristwork.llm.packing import RetrievalPacker
from gristwork.llm.quality import QualityClassifier, measured
from gristwork.llm.repeats import RepeatedSubstringRemover
from gristwork.llm.sanitising import Sanitiser
from gristwork.llm.staging import materialise_lookup
from gristwork.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from gristwork.llm.vectors import split_by_dimension
from gristwork.operators.columns import union_by_name
from gristwork.runtime import create_local_table
from gristwork.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 same-dimension neighbours by inner product for each embedding whose id is divisible by 20."""
    tables = split_by_dimension(read_table(spark, data_dir, "embeddings"))
    return union_by_name(
        GraphIndex.build(table, neighbours=20).search(table.where("vec_id % 20 = 0"))
        for table in tables
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match embeddings with cosine similarity of at least 0.95 and keep the smallest id per connected component."""
    return find_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), cosine=0.95
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule in ``URL_RULES``, allowing pages that match none."""
    rules = create_local_table(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with round-robin weights 3, 1 and 2, a budget of 1.5x the total words and at most two epochs each."""
    return Mixture.of(
        docs, round_robin_weights(3, 1, 2), budget_share=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's size, its source's size and target, and the words it contributes to the training mix."""
    return build_training_mixture(read_table(spark, data_dir, "documents")).report()


def document_languages(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = MAX_LABELLED_ROWS,
    max_grams: int | None = None,
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training by id hash.

    Each language is trained on at most about ``max_rows`` texts. N-grams are pruned only if ``max_grams`` is set.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = LanguageIdentifier.fit(
        docs.where(~held_out), max_rows=max_rows, max_grams=max_grams
    ).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs).report(docs)


def personal_data(
    spark: SparkSession, data_dir: str, everywhere: bool = True, min_support: int = 3
) -> DataFrame:
    """Count and locate each document's personal identifiers and the terms that reveal them, without outputting either.

    A term must co-occur with an identifier in at least ``min_support`` differently worded documents. It is then
    detected in all documents or, if ``everywhere`` is false, only in those that contain an identifier.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in IDENTIFIER_DETECTORS]

    def filter_spans(*span_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*span_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    findings = Sanitiser.fit(
        docs, everywhere=everywhere, min_support=min_support
    ).findings(docs)
    return findings.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, **settings: float | None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and a checksum of its token ids."""
    packer = RetrievalPacker(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        **settings,
    )
    chunks = packer.pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "instance",
    )


def packed_documents(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    query_terms: int = RetrievalPacker.query_terms,
    own_share: float = RetrievalPacker.own_share,
) -> DataFrame:
    """Pack all documents with their lexical neighbours. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.

    Each seed document queries with its ``query_terms`` highest-weighted terms, or with all terms if that is 0. The
    last ``own_share`` fraction of the windows is filled within each shard; if that is 0, the whole corpus is searched
    for as long as the seeds retrieve enough documents.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_dir, query_terms=query_terms or None, own_share=own_share
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occurred earlier; report per-document removal counts and a hash of the rest."""
    deduplicated = RepeatedSubstringRemover(length=100).remove(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing markup and boilerplate repeated across its host."""
    texts = MainTextExtractor().extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalSearch(hits=20).search(docs, items)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark's word distribution and rank the 10% sample."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return ImportanceResampler().report(docs, target)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using those labelled good as positives, except a third held out by id hash."""
    docs = measured(read_table(spark, data_dir, "documents"))
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    positive_ids = (
        read_table(spark, data_dir, "labels")
        .where(~held_out & (col("quality") == 1))
        .select("doc_id")
    )
    scores = QualityClassifier.fit(
        docs.join(materialise_lookup(positive_ids), "doc_id", "left_semi"), docs
    ).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


JOBS = {
    job.__name__: job
    for job in (
        url_verdicts,
        page_main_text,
        document_languages,
        near_duplicate_documents,
        repeated_passages,
        personal_data,
        source_mix,
        packed_documents,
        near_duplicate_embeddings,
        embedding_neighbours,
        benchmark_matches,
        importance_sample,
        document_quality,
    )
}
