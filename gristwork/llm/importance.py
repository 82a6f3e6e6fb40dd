"""Select documents that resemble a target corpus using importance resampling (DSIR, Xie et al. 2023).

N-grams from both corpora are counted into hash buckets, and a bucket's log importance weight is the log ratio of its
two relative frequencies. These weights form a small broadcast array that tasks use to compute each document's weight.
Adding Gumbel noise and taking the top scores samples without replacement. The cutoff is found by binary search over
the materialised scores, so only the sampled rows are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    expr,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    nvl,
    sha2,
    substring,
)

from gristwork.llm.batches import (
    split_batches_by_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from gristwork.llm.cutoffs import first_n_filter
from gristwork.llm.staging import wrap_in_struct, materialise_lookup, stored
from gristwork.llm.terms import SLICE_BYTES, tokenize_terms
from gristwork.operators.ordering import with_position
from gristwork.operators.sums import sum_batch_summaries

# Limits the size of the broadcast bucket weights, which take eight bytes per bucket.
MAX_BUCKETS = 1 << 20
MAX_ID = (1 << 63) - 1


@dataclass(frozen=True)
class ImportanceResampler:
    """Sample a fraction of the documents, favouring those that resemble the target corpus.

    The sample size is ``share`` of the documents with at least ``min_words`` words, rounded down. A text's features
    are its n-grams of 1 to ``max_words`` words, joined by a space and hashed with CRC-32 into ``buckets`` buckets.
    Bucket weights, document weights and scores are natural logarithms scaled by 1,000 and rounded down. The noise
    depends only on ``seed`` and ``doc_id``, with a null id treated as an empty string.

    Ties are broken by ascending ``doc_id``, nulls last. Every row is counted and reported; if the cutoff falls among
    duplicate rows, only enough of them to reach the sample size are selected. A null or empty text has weight 0, and
    texts are never truncated. Other columns are ignored. Empty input gives empty output, and an empty target is
    treated as a uniform distribution over the buckets.
    """

    share: Fraction = Fraction(1, 10)
    min_words: int = 20
    max_words: int = 1
    buckets: int = 10_000
    seed: int = 2024

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= MAX_BUCKETS:
            raise ValueError(f"There must be 1 to {MAX_BUCKETS} buckets")

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's weight: the log ratio of its add-one smoothed frequency in ``target`` to ``docs``."""
        target_counts = self._counts(target)
        doc_counts = self._counts(docs)
        ratios = (
            (target_counts + 1)
            * (doc_counts.sum() + self.buckets)
            / ((doc_counts + 1) * (target_counts.sum() + self.buckets))
        )
        return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])

    def report(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score`` and, if sampled, 1-based ``rank``."""
        bucket_weights = docs.sparkSession.sparkContext.broadcast(
            self.gains(docs, target)
        )
        weighted = docs.select(
            col("doc_id").cast("long"), col("text").cast("string")
        ).mapInArrow(
            lambda batches: self._weigh(batches, bucket_weights.value),
            "doc_id long, n_words long, n_features long, weight long",
        )
        score = col("weight") + self._noise()
        row_id = monotonically_increasing_id()
        scored = stored(weighted.withColumns({"score": score, "row_no": row_id}))

        is_eligible = col("n_words") >= self.min_words
        eligible = scored.where(is_eligible)
        sort_keys = [-col("score"), nvl("doc_id", lit(MAX_ID)), col("row_no")]
        is_sampled = is_eligible & first_n_filter(
            eligible, sort_keys, math.floor(self.share * eligible.count())
        )
        ranked = with_position(scored.where(is_sampled), sort_keys, "rank").withColumn(
            "rank", col("rank") + 1
        )
        all_rows = ranked.unionByName(
            scored.where(~is_sampled), allowMissingColumns=True
        )
        return all_rows.select("doc_id", "n_features", "weight", "score", "rank")

    def resample(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose id was sampled, with all their columns."""
        sampled_ids = (
            self.report(docs, target)
            .where("rank IS NOT NULL")
            .select("doc_id")
            .distinct()
        )
        return (
            wrap_in_struct(docs)
            .join(
                materialise_lookup(sampled_ids),
                expr("row.doc_id <=> doc_id"),
                "left_semi",
            )
            .select("row.*")
        )

    def _counts(self, docs: DataFrame) -> np.ndarray:
        def count_buckets(batch: pa.RecordBatch) -> np.ndarray:
            chunks = split_batches_by_bytes([batch], "text", SLICE_BYTES)
            hashed = (
                bucket_ids
                for chunk in chunks
                for bucket_ids, _ in self._features(chunk["text"])
            )
            return sum(
                np.bincount(bucket_ids, minlength=self.buckets) for bucket_ids in hashed
            )

        counts = sum_batch_summaries(
            docs.select(col("text").cast("string")), count_buckets
        )
        return np.zeros(self.buckets) if counts is None else counts

    def _weigh(
        self, batches: Iterator[pa.RecordBatch], bucket_weights: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            ngram_counts, weights = [], []
            for bucket_ids, offsets in self._features(batch["text"]):
                ngram_counts.append(np.diff(offsets))
                weights.append(
                    np.diff(lengths_to_offsets(bucket_weights[bucket_ids])[offsets])
                )
            columns = {
                "n_words": ngram_counts[0],
                "n_features": sum(ngram_counts),
                "weight": sum(weights),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    def _features(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the n-grams' bucket ids and the offsets that delimit each text's n-grams."""
        words, offsets = tokenize_terms(texts)
        yield self._hashed(words), offsets
        for n in range(2, self.max_words + 1):
            ngram_counts = np.maximum(np.diff(offsets) - n + 1, 0)
            starts = concat_ranges(offsets[:-1], ngram_counts)
            ngrams = pc.binary_join_element_wise(
                *(words.take(starts + i) for i in range(n)), b" "
            )
            yield self._hashed(ngrams), lengths_to_offsets(ngram_counts)

    def _hashed(self, ngrams: pa.Array) -> np.ndarray:
        encoded = ngrams.dictionary_encode()
        checksums = np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return (checksums % self.buckets)[encoded.indices.to_numpy()]

    def _noise(self) -> Column:
        digest = sha2(concat_ws("", lit(f"{self.seed}:"), "doc_id"), 256)
        uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + lit(0.5)) / lit(
            2.0**32
        )
        return floor(-1000 * ln(-ln(uniform)))
