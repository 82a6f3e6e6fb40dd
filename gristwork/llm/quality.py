"""A text quality classifier trained on trusted documents and unlabelled web text, with no negative examples.

Texts are read once to build a materialised feature table. Training and scoring read only that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from gristwork.llm.batches import (
    chunk_ranges_by_size,
    byte_lengths,
    flatten_bytes,
    to_binary,
)
from gristwork.llm.positive_unlabelled import (
    TrainingExamples,
    fit_density_ratios,
    estimate_prior,
    minimise_risk,
    sigmoid,
)
from gristwork.llm.staging import stored
from gristwork.llm.text_measures import NUM_STYLE_FEATURES, extract_text_features
from gristwork.operators.sums import sum_batch_summaries

WORD_BUCKETS = 128
NUM_FEATURES = NUM_STYLE_FEATURES + WORD_BUCKETS
# Feature extraction uses tens of bytes of memory per byte of text, plus a few kilobytes per text.
SLICE_BYTES, TEXT_OVERHEAD_BYTES = 1 << 20, 100
# Lower bound on the standard deviation of each style feature across the trusted documents.
MIN_STDDEV = 0.02
# Margin that the initial weights give to a document that is certain to be high quality.
INITIAL_MARGIN = 3.0


def measured(docs: DataFrame) -> DataFrame:
    """Materialise each row's ``doc_id`` and the features of its full text (``measures``). Other columns are ignored."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "measures": _encode_features(batch["text"])}
            )

    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return stored(texts_df.mapInArrow(extract_features, "doc_id long, measures binary"))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model over a text's vocabulary and its deviations, in either direction, from the trusted style.

    ``prior`` is the estimated fraction of high-quality documents in the web text. Scores depend only on the text, so
    duplicates score the same, and a score of exactly 0.5 is classified as high quality. Null, empty and wordless texts
    score 0 and are excluded from training. If the trusted or web set is empty, all other texts score 0.5.
    """

    centre: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted_df: DataFrame,
        web_df: DataFrame,
        prior: float | None = None,
        l2_penalty: float = 2.0,
        max_iter: int = 30,
    ) -> QualityClassifier:
        """Train on all rows of two ``measured`` tables, which may overlap. ``prior`` is estimated unless given.

        ``l2_penalty`` weights the L2 regularisation against the summed loss of the trusted rows. Optimisation makes up
        to ``max_iter`` passes over the features and stops early once the risk converges.
        """
        labelled_df = trusted_df.withColumn("is_positive", lit(True)).unionByName(
            web_df.withColumn("is_positive", lit(False))
        )
        non_empty_df = labelled_df.where(
            col("measures") != lit(np.zeros(NUM_FEATURES, np.float16).tobytes())
        )
        # Assign folds by feature hash, so that duplicate texts cannot leak across folds.
        train_df = stored(
            non_empty_df.select(
                "measures",
                "is_positive",
                pmod(xxhash64("measures"), lit(2)).alias("half"),
            )
        )
        sums = sum_batch_summaries(train_df, _sum_style_features)
        weights = np.zeros(NUM_STYLE_FEATURES + NUM_FEATURES + 1)
        if sums is None or not sums[:2].all():
            return cls(
                np.zeros(NUM_STYLE_FEATURES), np.ones(NUM_STYLE_FEATURES), weights, 1.0
            )
        mean, mean_squares = sums[2:].reshape(2, -1) / sums[0]
        untrained = cls(
            mean,
            np.sqrt(np.maximum(mean_squares - mean**2, MIN_STDDEV**2)),
            weights,
            1.0,
        )

        sizes = len(weights), int(sums[0]), int(sums[1])
        examples = TrainingExamples(
            train_df,
            lambda batch: untrained.features(_decode_features(batch["measures"])),
            *sizes,
        )
        ratio_weights = fit_density_ratios(examples, l2_penalty)
        prior = estimate_prior(examples, ratio_weights) if prior is None else prior
        # The prior times the density ratio is the probability of the positive class.
        initial_weights = 2 * INITIAL_MARGIN * prior * ratio_weights.mean(axis=0)
        initial_weights[-1] -= INITIAL_MARGIN
        return replace(
            untrained,
            weights=minimise_risk(
                examples, prior, initial_weights, l2_penalty, max_iter
            ),
            prior=prior,
        )

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        """Build the model inputs. Style features are 0 within one standard deviation and log-scaled beyond it."""
        z_scores = (raw_features[:, :NUM_STYLE_FEATURES] - self.centre) / self.deviation
        log_deviations = np.log(np.maximum(np.hstack([z_scores, -z_scores]), 1))
        return np.column_stack(
            [
                log_deviations,
                raw_features[:, NUM_STYLE_FEATURES:],
                np.ones(len(raw_features)),
            ]
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] and the ``predicted`` class for each row of a ``measured`` table."""
        scored_df = features_df.select(
            "doc_id", arrow_udf(self._scores, "double")("measures").alias("score")
        )
        return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, keeping all columns. Supports streaming."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return self._scores(_encode_features(texts))

        return docs.where(
            arrow_udf(score_texts, "double")(col("text").cast("string")) >= min_score
        )

    def _scores(self, encoded_features: pa.Array) -> pa.Array:
        matrix = _decode_features(encoded_features)
        return pa.array(
            sigmoid((self.features(matrix) * self.weights).sum(axis=1))
            * matrix.any(axis=1)
        )


def _encode_features(texts: pa.Array) -> pa.Array:
    chunks = chunk_ranges_by_size(
        byte_lengths(texts) + TEXT_OVERHEAD_BYTES, SLICE_BYTES
    )
    matrix = np.vstack(
        [
            extract_text_features(texts[start:stop], WORD_BUCKETS).astype(np.float16)
            for start, stop in chunks
        ]
    )
    return to_binary(matrix.ravel(), np.arange(len(texts) + 1) * NUM_FEATURES)


def _decode_features(encoded_features: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(encoded_features)[0]
        .view(np.float16)
        .reshape(-1, NUM_FEATURES)
        .astype(float)
    )


def _sum_style_features(batch: pa.RecordBatch) -> np.ndarray:
    """Return the trusted and unlabelled row counts, then the sums and sums of squares of the trusted style features."""
    style = _decode_features(batch["measures"].filter(batch["is_positive"]))[
        :, :NUM_STYLE_FEATURES
    ]
    return np.concatenate(
        [
            [len(style), len(batch) - len(style)],
            style.sum(axis=0),
            np.square(style).sum(axis=0),
        ]
    )
