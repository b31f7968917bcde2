"""Bloom filters and Bloom filter cascades, built by aggregation and queried with column expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from labelgrove.functions.sql import constant_array
from labelgrove.plans.limits import BROADCAST_BYTES
from labelgrove.plans.lineage import stage, temporary_work

# Gives a false positive rate of about 1%.
BITS_PER_KEY = 10


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``. Lookups can return false positives but never false negatives."""

    words: list[int]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, n_words: int, seed: int = 0
    ) -> BloomFilter:
        """Build a filter from the ``n_keys`` values in column ``key``, collecting at most ``n_words`` rows."""
        n_hashes = min(max(round(math.log(2) * 64 * n_words / max(n_keys, 1)), 1), 8)
        bit_indices = array(
            *[_bit_index(col("key"), lit(i), seed, n_words) for i in range(n_hashes)]
        )
        words_df = (
            keys.select(explode(bit_indices).alias("bit"))
            .groupBy(shiftright("bit", 6))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        )
        words = dict(words_df.collect())
        return cls([words.get(index, 0) for index in range(n_words)], n_hashes, seed)

    def might_contain(self, key: Column) -> Column:
        words = constant_array(self.words, "bigint")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, hash_index, self.seed, len(self.words))
            return (
                bit_get(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(lit(list(range(self.probes))), is_bit_set)


def _bit_index(key: Column, hash_index: Column, seed: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * n_words))


def required_word_count(n_keys: int, bits_per_key: float = BITS_PER_KEY) -> int:
    return max(1, math.ceil(n_keys * bits_per_key / 64))


@dataclass(frozen=True)
class BloomFilterCascade:
    """A set membership test that is exact for every key in the universe it was built from.

    Level 0 encodes the members, level 1 the non-members that are false positives at level 0, level 2 the members that
    are false positives at level 1, and so on until a level has no false positives. The first level to reject a key
    determines its membership.
    """

    levels: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = when(level.might_contain(key), ~is_member).otherwise(False)
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, bits_per_key: float = BITS_PER_KEY
) -> BloomFilterCascade | None:
    """Build a cascade from two DataFrames with a ``key`` column, or return None if it is too large to broadcast.

    The universe is scanned once and may contain duplicates; only the few keys that pass the first level are shuffled.
    """
    remaining_words = BROADCAST_BYTES.of(members_df.sparkSession) // 8
    levels = []
    with temporary_work():
        level_keys_df = members_df = members_df.select("key", lit(True).alias("listed"))
        while n_keys := level_keys_df.count():
            n_words = required_word_count(n_keys, bits_per_key)
            remaining_words -= n_words
            if remaining_words < 0:
                return None
            levels.append(
                BloomFilter.of(level_keys_df, n_keys, n_words, seed=len(levels))
            )
            is_match = levels[-1].might_contain(col("key"))
            if len(levels) == 1:
                matched_df = (
                    universe_df.select("key", lit(False).alias("listed"))
                    .filter(is_match)
                    .unionByName(members_df)
                )
                candidates_df = stage(
                    matched_df.groupBy("key").agg(F.max("listed").alias("listed"))
                )
            else:
                candidates_df = stage(candidates_df.filter(is_match))
            level_keys_df = candidates_df.filter(
                col("listed") == (len(levels) % 2 == 0)
            )
    return BloomFilterCascade(levels)
