"""Null-safe joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chargelens.distributed.workspace import materialize_if_large, task_count

# Target rows per salt bucket for each key and side. Joining two buckets yields about this many rows squared.
_BLOCK_ROWS = 512


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted inner join that distributes each key's output across tasks. Both sides are scanned twice.

    Spark detects skew by input bytes, so it misses keys with few input rows but a large fan-out. This join hashes
    each side's rows into salt buckets per key and makes every pair of buckets a separate join key.
    """
    sides = {"_left": left, "_right": right}
    key_dfs = [df.select(key, lit(side).alias("_side")) for side, df in sides.items()]
    n_buckets = [
        ceil(count_if(col("_side") == side) / _BLOCK_ROWS).alias(side) for side in sides
    ]
    salt_counts = materialize_if_large(
        DataFrame.union(*key_dfs).groupBy(key).agg(*n_buckets).filter(least(*sides) > 0)
    )
    n_partitions = max(map(task_count, sides.values()))

    def add_salt(side: str, other_side: str) -> DataFrame:
        df = sides[side]
        salted = df.join(salt_counts, key).withColumn(
            side, pmod(xxhash64(*df.columns), side)
        )
        replicated = salted.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        return replicated.repartition(n_partitions, key, *sides)

    return (
        add_salt("_left", "_right")
        .join(add_salt("_right", "_left").hint("merge"), [key, *sides])
        .drop(*sides)
    )
