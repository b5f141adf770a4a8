"""Exact set membership with a Bloom filter cascade (Larisch et al., IEEE S&P 2017), using only SQL functions.

The first level encodes the member keys. The second encodes the first level's false positives within a known
universe, the third encodes the members that are false positives of the second, and so on until none remain.
A key in the universe is a member if and only if an odd number of consecutive levels accept it.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    when,
    xxhash64,
)

from chargelens.distributed.workspace import materialize_with_metrics

_MAX_FALSE_POSITIVE_RATE = 1 / 16


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would be too large to send to every task."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter stored as 64-bit words. Each ``depth`` uses different hash functions."""

    depth: int
    n_hashes: int
    words: tuple[int, ...]

    def accepts(self, key: Column) -> Column:
        # Spark constant-folds this into an array; one string is much faster to pass to the JVM than many literals.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.depth, hash_index, len(self.words))
            return (
                getbit(words[shiftright(bit, 6).cast("int")], (bit % 64).cast("int"))
                == 1
            )

        return forall(sequence(lit(1), lit(self.n_hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that alternately encode member keys and false positives."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. The result is exact for keys in the universe, and false for null."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.accepts(key), level.depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = 8 << 20
) -> BloomCascade:
    """Build a cascade for the keys of ``members`` within ``universe``. Both must be single-column DataFrames.

    Nulls and duplicates are ignored. Each level's false positive rate is the ratio of the keys it encodes to those it
    must reject, so the size grows with the member count but only logarithmically with the universe. Each level is
    sized before it is built, and ``CascadeTooLargeError`` is raised if the total would exceed ``max_bytes``.
    """
    flagged = [
        df.toDF("key").withColumn("listed", lit(flag))
        for df, flag in ((members, True), (universe, False))
    ]
    keys = (
        DataFrame.union(*flagged)
        .dropna()
        .groupBy("key")
        .agg(F.max("listed").alias("listed"))
    )
    levels = []
    while True:
        is_encoded = col("listed") == (len(levels) % 2 == 0)
        keys, (n_encoded, n_excluded) = materialize_with_metrics(
            keys, count_if(is_encoded), count_if(~is_encoded)
        )
        if not n_encoded:
            return BloomCascade(tuple(levels))
        n_hashes = math.ceil(
            -math.log2(min(_MAX_FALSE_POSITIVE_RATE, n_encoded / max(n_excluded, 1)))
        )
        n_words = math.ceil(n_encoded * n_hashes / math.log(2) / 64)
        if 8 * (n_words + sum(len(level.words) for level in levels)) > max_bytes:
            raise CascadeTooLargeError(
                f"The Bloom filters would take more than {max_bytes} bytes."
            )
        levels.append(
            _build_level(keys.filter(is_encoded), len(levels), n_hashes, n_words)
        )
        keys = keys.filter(is_encoded | levels[-1].accepts(col("key")))


def _build_level(
    keys: DataFrame, depth: int, n_hashes: int, n_words: int
) -> BloomLevel:
    exploded = keys.select(
        "key", explode(sequence(lit(1), lit(n_hashes))).alias("number")
    )
    bits = exploded.select(
        _bit_index(col("key"), depth, col("number"), n_words).alias("bit")
    )
    words = dict(
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .collect()
    )
    return BloomLevel(
        depth, n_hashes, tuple(words.get(index, 0) for index in range(n_words))
    )


def _bit_index(key: Column, depth: int, hash_index: Column, n_words: int) -> Column:
    return pmod(xxhash64(lit(depth), hash_index, key), lit(64 * n_words))
