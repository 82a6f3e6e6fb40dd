"""Seeded, exact-size samples and splits.

Each row gets a random key, the hash of its unique key, so results depend on neither row order nor partitioning. The
rows with the smallest random keys are selected. The cutoff is found from histograms of the random keys, after which
sampling is a plain filter: the table itself is never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright, when

from gristwork.functions.sql import literal, quoted
from gristwork.operators.datasets import SPLIT_COLUMN, TEST, TRAIN
from gristwork.operators.ordering import build_top_n_filter, with_position
from gristwork.operators.statistics import MAX_CLASSES
from gristwork.runtime import collect_bounded

SEED = 42
_RANDOM_KEY_BITS = 63
_BITS_PER_PASS = 10


def build_random_key_sql(key: str, seed: int, purpose: str) -> str:
    """Build SQL for a uniform non-negative hash of ``key``, salted so that each ``purpose`` is independent."""
    return f"shiftrightunsigned(xxhash64({literal(seed)}, {literal(purpose)}, {quoted(key)}), 1)"


class RowSampler:
    """Samples rows without replacement from each class of ``stratify_by``, or from the whole table."""

    def __init__(
        self,
        frame: DataFrame,
        key: str,
        stratify_by: str | None = None,
        seed: int = SEED,
        purpose: str = "draw",
    ):
        self._stratum = quoted(stratify_by) if stratify_by else "TRUE"
        self._lot = build_random_key_sql(key, seed, purpose)
        self._lots = frame.selectExpr(
            f"{self._stratum} AS stratum", f"{self._lot} AS lot"
        ).dropna()
        self._coarse = self._histograms(self._lots, _RANDOM_KEY_BITS - _BITS_PER_PASS)
        self.sizes = {
            label: sum(counts.values())
            for label, counts in sorted(self._coarse.items())
        }
        self.total = sum(self.sizes.values())

    @property
    def lots(self) -> Column:
        """Each row's random key. Rows are sampled in ascending order of this key."""
        return expr(self._lot)

    def winners(self, quotas: Mapping[Any, int] | int) -> Column:
        """Build a predicate matching exactly each class's quota. A smaller quota selects a subset of a larger one."""
        quotas = (
            quotas if isinstance(quotas, Mapping) else dict.fromkeys(self.sizes, quotas)
        )
        cutoffs = {
            label: 2**_RANDOM_KEY_BITS - 1
            for label, size in self.sizes.items()
            if quotas.get(label, 0) >= size
        }
        cutoffs |= self._last_lots(
            {
                label: n
                for label, n in quotas.items()
                if 0 < n < self.sizes.get(label, 0)
            }
        )
        predicates = (
            f"{self._stratum} <=> {literal(label)} AND {self._lot} <= {cutoff}L"
            for label, cutoff in cutoffs.items()
        )
        return expr(" OR ".join(predicates) or "FALSE")

    def _last_lots(self, remaining: dict[Any, int]) -> dict[Any, int]:
        """Find each class's cutoff by refining the histogram bucket that contains it down to a single random key."""
        histograms, shift = self._coarse, _RANDOM_KEY_BITS - _BITS_PER_PASS
        while True:
            buckets = {}
            for label in remaining:
                for bucket, count in sorted(histograms[label].items()):
                    if count >= remaining[label]:
                        buckets[label] = bucket
                        break
                    remaining[label] -= count
            if shift == 0 or not remaining:
                return buckets
            bucket_filters = [
                f"stratum = {literal(label)} AND shiftright(lot, {shift}) = {bucket}L"
                for label, bucket in buckets.items()
            ]
            max_bucket_size = max(
                histograms[label][bucket] for label, bucket in buckets.items()
            )
            shift = (
                max(shift - _BITS_PER_PASS, 0)
                if max_bucket_size > 2**_BITS_PER_PASS
                else 0
            )
            histograms = self._histograms(
                self._lots.where(" OR ".join(bucket_filters)), shift
            )

    @staticmethod
    def _histograms(random_keys_df: DataFrame, shift: int) -> dict[Any, dict[int, int]]:
        counts_df = random_keys_df.groupBy("stratum", shiftright("lot", shift)).count()
        histograms: dict[Any, dict[int, int]] = defaultdict(dict)
        for label, bucket, count in collect_bounded(
            counts_df, MAX_CLASSES << _BITS_PER_PASS, "buckets over all classes"
        ):
            histograms[label][bucket] = count
        return histograms


def allocate_proportional_quotas(
    class_sizes: Mapping[Any, int], fraction: Fraction
) -> dict[Any, int]:
    """Allocate ``fraction`` of all rows, rounded down, to classes by largest remainder. Ties go to the first class."""
    total = sum(class_sizes.values())
    sample_size = math.floor(fraction * total)
    exact_quotas = {
        label: Fraction(sample_size * size, total or 1)
        for label, size in class_sizes.items()
    }
    unallocated = sample_size - sum(map(math.floor, exact_quotas.values()))
    rounded_up = sorted(exact_quotas, key=lambda label: -(exact_quotas[label] % 1))[
        :unallocated
    ]
    return {
        label: math.floor(quota) + (label in rounded_up)
        for label, quota in exact_quotas.items()
    }


def lookup_class_count(target: str, counts: Mapping[Any, int]) -> Column:
    """Return a column that maps each row's class to its value in ``counts``."""
    cases = "".join(
        f"WHEN {literal(label)} THEN {count} " for label, count in counts.items()
    )
    return expr(f"CASE {quoted(target)} {cases}END" if counts else "NULL").cast("long")


def sample_rows(
    frame: DataFrame, key: str, size: int | Fraction, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of an exact row count, or of a fraction rounded to the nearest row."""
    sampler = RowSampler(frame, key, seed=seed, purpose="sample")
    return frame.where(sampler.winners(_resolve_sample_size(size, sampler.total)))


def sample_per_class(
    frame: DataFrame,
    key: str,
    target: str,
    sizes: Mapping[Any, int | Fraction],
    seed: int = SEED,
) -> DataFrame:
    """Return a stratified sample with the given row count or fraction of each listed class."""
    sampler = RowSampler(frame, key, target, seed, "sample")
    quotas = {
        label: _resolve_sample_size(size, sampler.sizes.get(label, 0))
        for label, size in sizes.items()
    }
    return frame.where(sampler.winners(quotas))


def shuffle_rows(
    frame: DataFrame, key: str, output_col: str, seed: int = SEED
) -> DataFrame:
    """Sort the rows in random order and add a zero-based row number."""
    return with_position(
        frame,
        [expr(build_random_key_sql(key, seed, "shuffle")), quoted(key)],
        output_col,
    )


def split_stratified(
    frame: DataFrame, key: str, target: str, train_fraction: Fraction, seed: int = SEED
) -> DataFrame:
    """Add a ``split_name`` column that gives train and test the same class proportions."""
    sampler = RowSampler(frame, key, target, seed, "split")
    return _with_split(
        frame,
        sampler.winners(allocate_proportional_quotas(sampler.sizes, train_fraction)),
    )


def split_in_order(
    frame: DataFrame, order_by: Sequence[Column], train_fraction: Fraction
) -> DataFrame:
    """Add a ``split_name`` column that assigns the earliest rows to train, to prevent temporal leakage."""
    return _with_split(
        frame,
        build_top_n_filter(frame, order_by, math.floor(train_fraction * frame.count())),
    )


def _resolve_sample_size(size: int | Fraction, row_count: int) -> int:
    return size if isinstance(size, int) else round(size * row_count)


def _with_split(frame: DataFrame, is_train: Column) -> DataFrame:
    return frame.withColumn(SPLIT_COLUMN, when(is_train, TRAIN).otherwise(TEST))
