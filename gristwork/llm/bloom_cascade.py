"""Exact set membership using a Bloom filter cascade (Larisch et al. 2017), built only from DataFrame functions.

The first level stores the member keys. The second stores the non-members that pass the first, the third stores the
members that pass the second, and so on until a level has no false positives. The first level that rejects a key
determines its membership. Lookups are exact for the universe of keys the cascade was built over, and it needs only a
few bytes per member regardless of the number of non-members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    forall,
    getbit,
    lit,
    pmod,
    split,
    transform,
    when,
    xxhash64,
)

from gristwork.llm.staging import stored
from gristwork.runtime import materialize

WORD_BITS = 64
# Caps each level's false positive rate at 1 in 2^MIN_HASHES, which keeps the cascade short.
MIN_HASHES = 4
MAX_BYTES = 64 << 20


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level, with ``hashes`` hash functions over a bit array of ``size`` 64-bit words."""

    seed: int
    hashes: int
    size: int
    words: tuple[int, ...] = ()

    @classmethod
    def sized(cls, seed: int, num_keys: int, num_negatives: int) -> BloomFilter:
        """Size an empty filter for ``num_keys`` keys and at most about as many false positives in ``num_negatives``."""
        num_hashes = max(
            MIN_HASHES, math.ceil(math.log2(max(num_negatives, 1) / num_keys))
        )
        return cls(
            seed, num_hashes, math.ceil(num_keys * num_hashes / math.log(2) / WORD_BITS)
        )

    def holding(self, keys_df: DataFrame) -> BloomFilter:
        """Return a copy populated from the ``key`` column. Only the bit array is collected to the driver."""
        bits_df = keys_df.select(
            explode(
                transform(
                    self._numbers(),
                    lambda hash_index: self._bit(col("key"), hash_index),
                )
            )
        )
        words_df = bits_df.groupBy(expr(f"col DIV {WORD_BITS}")).agg(
            expr(f"bit_or(1L << int(col % {WORD_BITS}))")
        )
        words = dict(words_df.collect())
        return replace(
            self, words=tuple(words.get(index, 0) for index in range(self.size))
        )

    def may_hold(self, key: Column) -> Column:
        """Check whether the filter might contain ``key``. False positives are possible; false negatives are not."""
        # Catalyst constant-folds this into one array much faster than it would with one literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(hash_index: Column) -> Column:
            bit = self._bit(key, hash_index)
            return (
                getbit(
                    words[floor(bit / WORD_BITS).cast("int")],
                    (bit % WORD_BITS).cast("int"),
                )
                == 1
            )

        return forall(self._numbers(), is_set)

    def _numbers(self) -> Column:
        return lit(list(range(self.hashes)))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return pmod(xxhash64(lit(self.seed), hash_index, key), self.size * WORD_BITS)


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternately store member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls, members_df: DataFrame, universe_df: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BloomCascade:
        """Build a cascade that separates the keys in ``members_df`` from all other keys in ``universe_df``.

        Both need a ``key`` column, which may contain duplicates. The filters are sent to every task as part of the
        query plan, so this raises ``ValueError`` if they would exceed ``max_bytes``.
        """
        members_df = materialize(members_df.select("key").dropna().distinct())
        num_keys = members_df.count()
        num_negatives = universe_df.count()
        levels: list[BloomFilter] = []
        keys_df = unresolved_df = members_df
        while num_keys:
            level = BloomFilter.sized(len(levels), num_keys, num_negatives)
            if (
                sum(bloom_filter.size for bloom_filter in [*levels, level])
                * WORD_BITS
                // 8
                > max_bytes
            ):
                raise ValueError(
                    f"The filter cascade needs more than {max_bytes} bytes"
                )
            levels.append(level.holding(keys_df))
            passes_filter = levels[-1].may_hold(col("key"))
            is_member_level = len(levels) % 2 == 1
            if len(levels) == 1:
                candidates_df = (
                    universe_df.select("key", lit(False).alias("listed"))
                    .dropna()
                    .where(passes_filter)
                )
                labelled_df = candidates_df.unionByName(
                    members_df.withColumn("listed", lit(True))
                )
                unresolved_df = stored(
                    labelled_df.groupBy("key").agg(F.max("listed").alias("listed"))
                )
            else:
                unresolved_df = unresolved_df.where(passes_filter)
            keys_df = unresolved_df.where(col("listed") != is_member_level)
            num_keys, num_negatives = keys_df.count(), num_keys
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether a key from the universe is a member. Null keys return false."""
        is_member = when(key.isNull(), False)
        for index, level in enumerate(self.levels):
            is_member = is_member.when(~level.may_hold(key), index % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
