"""Exact nearest-neighbour search over token sets using Jaccard similarity.

This extends prefix filtering (Xiao et al., WWW 2008) with suffix deduplication. With tokens sorted by ascending
frequency, the intersection of two sets lies entirely in their *suffixes* starting at the first shared token.
Sets with the same size and suffix are therefore interchangeable and are compared once. Thousands of drugs ending
in ``40 mg prefilled pen`` collapse to a single row, whereas plain prefix filtering would generate every pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sha1,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from chargelens.distributed.joins import join_many_to_many
from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)


def find_best_matches(
    queries: DataFrame, targets: DataFrame, threshold: float, within: Sequence[str] = ()
) -> DataFrame:
    """Return the nearest target's ``choice`` and ``similarity`` for each distinct ``words`` value in ``queries``.

    ``words`` must be a sorted, deduplicated array in both inputs, and both are scanned twice. Queries with no
    match at or above ``threshold`` are dropped, and ties are broken by the smallest ``choice``. ``within`` lists
    blocking keys: a query is only compared with targets that have the same values in those columns.
    """
    ordered = materialize(
        _sort_tokens_by_frequency(
            queries.select("words").union(targets.select("words"))
        )
    )
    suffix_keys = [*within, "tail", "size"]
    query_suffixes, target_suffixes = run_concurrently(
        queries.sparkSession,
        lambda: materialize(
            _explode_suffixes(
                queries.select(*within, "words").distinct(), ordered, threshold
            )
        ),
        lambda: materialize(
            _explode_suffixes(targets, ordered, threshold)
            .groupBy(*suffix_keys)
            .agg(F.min("choice").alias("choice"))
        ),
    )
    join_key = xxhash64(*within, col("tail")[0]).alias("lead")
    pairs = join_many_to_many(
        query_suffixes.select(*suffix_keys, join_key).distinct(),
        target_suffixes.select(
            join_key, struct(*suffix_keys, "choice").alias("target")
        ),
        key="lead",
    )

    def jaccard(overlap: Column) -> Column:
        return overlap / (col("size") + col("target.size") - overlap)

    is_candidate = jaccard(least(F.size("tail"), F.size("target.tail"))) >= threshold
    for column in within:
        is_candidate &= col(column) == col("target")[column]
    similarity = jaccard(F.size(array_intersect("tail", "target.tail")))
    best_match = F.min(
        struct((-similarity).alias("negated"), col("target.choice").alias("choice"))
    )
    suffix_matches = (
        pairs.filter(is_candidate)
        .groupBy(*suffix_keys)
        .agg(best_match.alias("best"))
        .filter(-col("best.negated") >= threshold)
    )
    query_matches = (
        query_suffixes.join(materialize_if_large(suffix_matches), suffix_keys)
        .groupBy(*within, "words")
        .agg(F.min("best").alias("best"))
    )
    return query_matches.select(
        *within, "words", "best.choice", (-col("best.negated")).alias("similarity")
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    set_id = unhex(sha1(array_join("words", " "))).alias("set_id")
    tokens = token_sets.distinct().select(set_id, explode("words").alias("word"))
    frequencies = materialize_if_large(tokens.groupBy("word").count())
    sorted_tokens = sort_array(collect_list(struct("count", "word")))["word"]
    ordered = (
        tokens.join(frequencies, "word")
        .groupBy("set_id")
        .agg(sorted_tokens.alias("by_rarity"))
    )
    return ordered.select(sort_array("by_rarity").alias("words"), "by_rarity")


def _explode_suffixes(df: DataFrame, ordered: DataFrame, threshold: float) -> DataFrame:
    size = F.size("words")
    lengths = F.filter(
        sequence(lit(1), size), lambda length: length / size >= threshold
    )
    suffixes = transform(lengths, lambda length: F.slice("by_rarity", -length, length))
    return df.join(ordered, "words").select(
        *df.columns, size.alias("size"), explode(suffixes).alias("tail")
    )
