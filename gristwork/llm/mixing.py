"""Mix data sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. Each source is capped at ``max_epochs`` repetitions, and any excess
is redistributed to the others by weight. A source's target is then met with full epochs over all its documents, plus a
fractional epoch sampled in a seeded order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gristwork.llm.staging import wrap_in_struct, stored
from gristwork.operators.joins import LookupTable
from gristwork.operators.ordering import with_position, with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def explicit_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_idx = (col("position") % len(weights)).cast("int")
        ordered = with_position(sources, [asc_nulls_last("source")], "position")
        return ordered.withColumn(
            "weight", lit(list(map(float, weights)))[weight_idx]
        ).drop("position")

    return add_weights


def water_fill(sources: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source_size`` and ``weight``.

    If the budget exceeds the combined caps of all weighted sources, each is clamped to its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    words_per_weight, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = weight * words_per_weight > cap
        num_clamped, remaining_budget, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(size) * budget_share - F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped == prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, remaining_budget / unclamped_weight)
        prev_num_clamped = num_clamped


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that sets each document's copy count, stored as one row of cutoffs per source.

    Documents are never truncated, so a source misses its target by at most half a document. Null text counts as zero
    words, null is a valid source, and sources without words are excluded. A document's position in the seeded order
    depends only on its id, which may be null, and its text. Results are therefore deterministic under any partitioning,
    and duplicate rows are sampled together as if they were one document. Empty input yields no rows.
    """

    sizes: DataFrame
    quotas: LookupTable
    seed: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        budget_share: float = 1.0,
        max_epochs: int = 4,
        seed: int = 0,
    ) -> Mixture:
        """Plan a mix of ``budget_share`` times the word count of ``docs``, which must have a ``source`` column."""
        sizes = stored(
            _with_sampling_hash(docs, seed).select(
                "row.doc_id",
                "key",
                "draw",
                zeroifnull(regexp_count("row.text", lit(WORD_PATTERN))).alias("size"),
            )
        )
        sources = stored(
            sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
        )
        epochs = zeroifnull(floor(try_divide("target", "source_size")))
        targets = water_fill(weight_fn(sources), budget_share, max_epochs).select(
            struct("source").alias("key"),
            "source_size",
            "target",
            epochs.alias("epochs"),
        )
        return cls(sizes, _source_lookup(_with_sampling_cutoffs(sizes, targets)), seed)

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``copies`` per document."""
        size = col("size").cast("long")
        return self.quotas.join(self.sizes, "key").select(
            "doc_id",
            size.alias("size"),
            "source_size",
            "target",
            (size * _copy_count()).alias("taken"),
            "key.source",
            _copy_count().alias("copies"),
        )

    def repeat(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with each row unchanged and repeated by its planned copy count."""
        with_quotas = self.quotas.join(_with_sampling_hash(docs, self.seed), "key")
        return with_quotas.select(
            "row", explode(array_repeat(lit(0), _copy_count()))
        ).select("row.*")


def _source_lookup(df: DataFrame) -> LookupTable:
    """Build a per-source lookup. If there are too many sources to broadcast (e.g. web hosts), large ones are salted."""
    return LookupTable.measured(stored(df))


def _with_sampling_hash(docs: DataFrame, seed: int) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(col("row.source").cast("string").alias("source"))
    return wrap_in_struct(docs).withColumns(
        {"key": join_key, "draw": xxhash64(lit(seed), "row.doc_id", "row.text")}
    )


def _with_sampling_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the last sampling hash within each source's fractional epoch, and the later one that best fills the gap."""
    hash_sizes = sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    hash_sizes = with_running_totals(
        hash_sizes, ["key"], ["draw"], {"so_far": col("size")}
    )
    remaining_words = col("target") - col("epochs") * col("source_size")
    within_budget = (col("so_far") <= remaining_words) & (remaining_words > 0)
    cutoffs = (
        _source_lookup(targets)
        .join(hash_sizes, "key")
        .groupBy(*targets.columns)
        .agg(
            F.max(when(within_budget, col("draw"))).alias("last_draw"),
            (
                remaining_words - zeroifnull(F.max(when(within_budget, col("so_far"))))
            ).alias("gap"),
        )
    )
    abs_error = F.abs(col("size") - col("gap"))
    best_fit_hash = F.min(
        when(~within_budget & (abs_error < col("gap")), struct(abs_error, "draw"))
    )["draw"]
    return (
        _source_lookup(cutoffs)
        .join(hash_sizes, "key")
        .groupBy(*cutoffs.columns)
        .agg(best_fit_hash.alias("filling_draw"))
    )


def _copy_count() -> Column:
    in_fractional_epoch = (col("draw") <= col("last_draw")) | (
        col("draw") == col("filling_draw")
    )
    return (col("epochs") + when(in_fractional_epoch, 1).otherwise(0)).cast("int")
