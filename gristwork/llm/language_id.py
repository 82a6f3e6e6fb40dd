"""Language identification by one character language model per language.

Spark counts the n-grams of all labelled texts. A text belongs to the language whose model needs the fewest bits per
character, and is rejected if even that is far more than texts of the language need. How much is too much is
calibrated on labelled texts that a first set of models has not seen.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gristwork.llm.batches import (
    chunk_ranges_by_size,
    split_batches_by_bytes,
    lengths_to_offsets,
    byte_lengths,
)
from gristwork.llm.kneser_ney import (
    ORDER,
    SYMBOL_BITS,
    KneserNeyModel,
    character_ngrams,
    compute_surprisals,
)
from gristwork.llm.staging import materialise_lookup, stored, use_small_batches
from gristwork.operators.arrays import MAX_MODEL_BYTES, make_broadcast_udf
from gristwork.operators.statistics import count_rows_per_class

UNDETERMINED = "und"
SLICE_BYTES = 1 << 20
MAX_LABELLED_ROWS = 1_000_000
# Each n-gram takes 16 bytes, plus about the same again for its context and lower orders.
MAX_GRAMS = MAX_MODEL_BYTES // 32
# The labelled texts are hashed into this many folds, one of which is held out for calibration.
CALIBRATION_FOLDS = 10
# Text length at which sampling noise affects bits per character about as much as the topic does.
NOISY_CHARACTERS = 100
PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_char double, excess double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A model, baseline bits per character and rejection threshold for each language, in code point order."""

    languages: tuple[str, ...]
    models: tuple[KneserNeyModel, ...]
    usual_bits: tuple[float, ...]
    limits: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        accepted_share: float = 0.99,
        margin_bits: float = 1.0,
        max_rows: int = MAX_LABELLED_ROWS,
        max_grams: int | None = None,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of rows that have a non-null ``lang`` and contain at least one letter.

        A language with more than ``max_rows`` rows is downsampled by text hash to about that many. By default the
        models keep every n-gram of these rows, and a ``ValueError`` is raised if they would be too large for one task.
        If ``max_grams`` is set, each order is pruned to that many n-grams: the languages with the most n-grams drop
        their rarest, which then back off to the lower orders.

        A language's rejection threshold is the ``accepted_share`` quantile of its calibration texts' excess over the
        baseline, plus ``margin_bits``. A language without calibration texts has no threshold.
        """
        use_small_batches(labelled.sparkSession)
        texts = labelled.where(
            _is_sampled(labelled, max_rows) & _has_letter(col("text"))
        ).select(
            col("lang").cast("string"),
            "text",
            (pmod(xxhash64("text"), CALIBRATION_FOLDS) == 0).alias("aside"),
        )
        counts = _ngram_counts_by_language(texts)
        preliminary = cls._estimate(
            counts.selectExpr("lang", "gram", "unless_aside AS count").where(
                "count > 0"
            ),
            max_grams,
        )
        predictions = texts.where("aside").select(
            "lang",
            preliminary.verdict(texts.sparkSession, col("text")).alias("verdict"),
        )
        # Round to limit the number of distinct values that the exact percentile keeps in memory.
        excess = when(
            col("verdict.lang_pred") == col("lang"), F.round("verdict.excess", 2)
        )
        quantiles = (
            predictions.groupBy("verdict.lang_pred")
            .agg(percentile(excess, accepted_share).alias("bits"))
            .dropna()
        )
        thresholds = {
            language: max(bits, 0.0) + margin_bits
            for language, bits in quantiles.collect()
        }
        final = cls._estimate(counts.select("lang", "gram", "count"), max_grams)
        return replace(
            final,
            limits=tuple(
                thresholds.get(language, math.inf) for language in final.languages
            ),
        )

    @classmethod
    def _estimate(cls, counts: DataFrame, max_grams: int | None) -> LanguageIdentifier:
        n_ngrams = counts.count()
        if min(n_ngrams, max_grams or n_ngrams) > MAX_GRAMS:
            raise ValueError(
                f"The models would hold over {MAX_GRAMS} n-grams: lower max_rows or max_grams"
            )
        if max_grams is None or n_ngrams <= max_grams:
            return cls._of_counts(counts.toArrow().sort_by("gram"))
        models = _fit_pruned_models(counts, max_grams)
        baseline_bits = tuple(map(_baseline_bits_per_char(counts, models).get, models))
        return cls(
            tuple(models),
            tuple(models.values()),
            baseline_bits,
            (math.inf,) * len(models),
        )

    @classmethod
    def _of_counts(cls, table: pa.Table) -> LanguageIdentifier:
        languages = sorted(table["lang"].unique().to_pylist())
        models = []
        baseline_bits = []
        for language in languages:
            language_rows = table.filter(pc.field("lang") == language)
            ngrams = language_rows["gram"].to_numpy().view(np.uint64)
            counts = language_rows["count"].to_numpy()
            models.append(KneserNeyModel.of(ngrams, counts))
            baseline_bits.append(
                float(
                    np.average(
                        next(compute_surprisals(models[-1:], ngrams)), weights=counts
                    )
                )
            )
        return cls(
            tuple(languages),
            tuple(models),
            tuple(baseline_bits),
            (math.inf,) * len(languages),
        )

    def verdict(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score``, ``bits_per_char``, ``excess`` and ``rejected`` for each text.

        Texts are scored in full. The score is the predicted language's posterior probability among the trained
        languages, and ties go to the first language. A text that is null or has no letters is labelled ``und`` with
        score 0 and is rejected. If no languages were trained, all other texts are also ``und`` but are not rejected.
        """
        return make_broadcast_udf(
            spark, self, LanguageIdentifier._judge, PREDICTION_SCHEMA
        )(when(_has_letter(text), text))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the ``verdict`` fields for every row, including duplicates and rows with a null id."""
        predictions = docs.select(
            "doc_id", self.verdict(docs.sparkSession, col("text")).alias("verdict")
        )
        return predictions.select("doc_id", "verdict.*")

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows and return the rest unchanged."""
        return docs.where(~self.verdict(docs.sparkSession, col("text"))["rejected"])

    def _judge(self, texts: pa.Array) -> pa.Array:
        # The last row is a sentinel for an undetermined language, selected only when there is nothing to score.
        bits = np.zeros((len(self.models) + 1, len(texts)))
        lengths = np.ones(len(texts))
        bits[:-1] = np.inf
        for start, stop in (
            chunk_ranges_by_size(byte_lengths(texts), SLICE_BYTES)
            if self.models
            else ()
        ):
            ngrams, offsets = character_ngrams(texts[start:stop])
            non_empty_idx = np.flatnonzero(np.diff(offsets))
            encoded = pa.array(ngrams).dictionary_encode()
            ngram_idx = encoded.indices.to_numpy().astype(np.intp)
            for model_bits, surprisals in zip(
                bits, compute_surprisals(self.models, encoded.dictionary.to_numpy())
            ):
                model_bits[start + non_empty_idx] = np.add.reduceat(
                    surprisals[ngram_idx], offsets[non_empty_idx]
                )
            bits[-1, start + non_empty_idx], lengths[start + non_empty_idx] = (
                np.inf,
                np.diff(offsets)[non_empty_idx],
            )

        best_idx = bits.argmin(axis=0)
        min_bits = bits.min(axis=0)
        is_undetermined = best_idx == len(self.models)
        excess = (
            min_bits / lengths - np.array([*self.usual_bits, 0])[best_idx]
        ) / np.sqrt(1 + NOISY_CHARACTERS / lengths)
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": pa.array(
                np.where(is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0))
            ),
            "bits_per_char": pa.array(min_bits / lengths, mask=is_undetermined),
            "excess": pa.array(excess, mask=is_undetermined),
            "rejected": pc.or_(
                texts.is_null(),
                pa.array(excess > np.array([*self.limits, np.inf])[best_idx]),
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _is_sampled(labelled: DataFrame, max_rows: int) -> Column:
    sizes = count_rows_per_class(labelled, "lang")
    fractions = (
        when(col("lang") == language, max_rows / size)
        for language, size in sizes.items()
        if size > max_rows
    )
    uniform = pmod(xxhash64(lit("drawn"), "text"), lit(1 << 52)) / (1 << 52)
    return col("lang").isNotNull() & (uniform < coalesce(*fractions, lit(1.0)))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_counts_by_language(texts: DataFrame) -> DataFrame:
    """Count each language's n-grams, both over all texts and excluding the calibration fold."""
    return stored(
        texts.mapInArrow(
            _count_batch_ngrams, "lang string, aside boolean, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(
            F.sum("count").alias("count"),
            expr("sum(IF(aside, 0, count))").alias("unless_aside"),
        )
    )


def _fit_pruned_models(counts: DataFrame, max_grams: int) -> dict[str, KneserNeyModel]:
    """Fit a pruned model per language, computing each order's statistics in Spark over all n-grams before pruning."""
    stats_by_language = defaultdict(list)
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            counts = stored(
                counts.groupBy(
                    "lang", shiftrightunsigned("gram", SYMBOL_BITS).alias("gram")
                ).count()
            )
        counts_of_counts = (count_if(col("count") == frequency) for frequency in (1, 2))
        sizes = sorted(
            counts.groupBy("lang")
            .agg(count("*").alias("grams"), *counts_of_counts)
            .collect()
        )
        with_context = counts.withColumn(
            "context", col("gram").bitwiseAND((1 << SYMBOL_BITS * (order - 1)) - 1)
        )
        context_totals = with_context.groupBy("lang", "context").agg(
            F.sum("count").alias("total")
        )
        retained = _select_frequent_ngrams(
            with_context, [row.grams for row in sizes], max_grams
        )
        retained = (
            retained.join(context_totals, ["lang", "context"]).toArrow().sort_by("gram")
        )
        for language, _, n_once, n_twice in sizes:
            language_rows = retained.filter(pc.field("lang") == language)
            ngrams, ngram_counts, totals = (
                language_rows[name].to_numpy() for name in ("gram", "count", "total")
            )
            stats_by_language[language].append(
                (ngrams.view(np.uint64), ngram_counts, totals, n_once, n_twice)
            )
    return {
        language: KneserNeyModel.of_orders(reversed(stats))
        for language, stats in stats_by_language.items()
    }


def _select_frequent_ngrams(
    counts: DataFrame, sizes: list[int], max_grams: int
) -> DataFrame:
    """Keep each language's most frequent n-grams, at most ``max_grams`` in total.

    ``sizes`` holds the number of n-grams per language. Quota that a language does not use goes to the others.
    """
    if sum(sizes) <= max_grams:
        return counts
    quota = int(
        (
            (max_grams - lengths_to_offsets(sorted(sizes))[:-1])
            // np.arange(len(sizes), 0, -1)
        ).max()
    )
    # Split tied counts into tiers by hash, so that a language whose n-grams are all equally rare still keeps some.
    tiered = counts.withColumn(
        "tier", struct("count", pmod(xxhash64("gram"), 1024).alias("lot"))
    )
    running_total = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("tier"))
    )
    tiers = (
        tiered.groupBy("lang", "tier")
        .agg(count("*").alias("grams"))
        .withColumn("grams", running_total)
    )
    cutoffs = (
        tiers.where(col("grams") <= quota)
        .groupBy("lang")
        .agg(F.min("tier").alias("floor"))
    )
    return (
        tiered.join(materialise_lookup(cutoffs), "lang")
        .where("tier >= floor")
        .select(*counts.columns)
    )


def _baseline_bits_per_char(
    counts: DataFrame, models: dict[str, KneserNeyModel]
) -> dict[str, float]:
    """Compute each model's mean bits per character over all its language's n-grams, including pruned ones."""
    bits = make_broadcast_udf(
        counts.sparkSession, models, _own_language_surprisals, "double"
    )(struct("lang", "gram"))
    weighted = counts.withColumn("bits", bits * col("count"))
    return dict(weighted.groupBy("lang").agg(F.sum("bits") / F.sum("count")).collect())


def _own_language_surprisals(
    models: dict[str, KneserNeyModel], rows: pa.StructArray
) -> pa.Array:
    languages = rows.field("lang").dictionary_encode()
    ngrams = rows.field("gram").to_numpy().view(np.uint64)
    bits = np.empty(len(rows))
    for language_idx, language in enumerate(languages.dictionary.to_pylist()):
        mask = languages.indices.to_numpy() == language_idx
        bits[mask] = next(compute_surprisals([models[language]], ngrams[mask]))
    return pa.array(bits)


def _count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch.select(["lang", "aside"]))
            .group_by(["lang", "aside"])
            .aggregate([])
            .to_pylist()
        ):
            rows = batch.filter(
                pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
            )
            partial_counts = [
                np.unique(character_ngrams(chunk["text"])[0], return_counts=True)
                for chunk in split_batches_by_bytes([rows], "text", SLICE_BYTES)
            ]
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
            key_columns = {
                name: pa.repeat(value, len(ngrams)) for name, value in group.items()
            }
            totals = np.bincount(ngram_idx, counts).astype(np.int64)
            yield pa.record_batch(
                {**key_columns, "gram": ngrams.view(np.int64), "count": totals}
            )
