"""Multi-pattern substring search over services using equi-joins.

Testing every term against every text is a cross join, and an n-gram index degrades into one when terms
share common n-grams. Instead, each text position probes a prefix index for the *lengths* of terms that could
start there. Substrings of exactly those lengths are then extracted and joined to the terms. The cost scales
with the length of the texts and the number of true matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    greatest,
    left,
    lit,
    lower,
    sequence,
    struct,
    substr,
    transform,
    xxhash64,
)

from chargelens.distributed.workspace import (
    materialize,
    materialize_if_large,
    task_count,
)
from chargelens.functions.text import trim_whitespace
from chargelens.operators.site import get_top_spreads

# Each term is indexed by its prefix, using the largest of these lengths that fits the term.
_PREFIX_LENGTHS = (1, 3, 8)


def search_services(
    spreads: DataFrame, requests: DataFrame, limit: int = 12
) -> DataFrame:
    """Return the first ``limit`` matches for each distinct search term, ranked by service key.

    A trimmed, lowercased term matches if it occurs in the lowercased description or in the billing
    code. A blank term returns the services with the widest spread.
    """
    spreads = materialize(spreads)
    normalized_term = lower(trim_whitespace(coalesce("term", lit(""))))
    terms = materialize_if_large(
        requests.groupBy(normalized_term.alias("needle")).agg(
            count("*").alias("n_requests")
        )
    )

    searchable_text = explode(array(lower("canonical_description"), "billing_code"))
    candidates = _extract_candidate_substrings(
        spreads.select("service_key", searchable_text.alias("text")),
        terms,
        "service_key",
    )
    # Identical substrings all match or all fail, so rank before joining: each task then shuffles only its local top-k.
    rank = dense_rank().over(Window.partitionBy("needle").orderBy("service_key"))
    top_candidates = (
        candidates.withColumn("result_rank", rank)
        .filter(col("result_rank") <= limit)
        .distinct()
    )
    default_results = get_top_spreads(spreads).select(
        lit("").alias("needle"), "service_key", "result_rank"
    )

    results = (
        top_candidates.unionByName(default_results)
        .join(terms, "needle")
        .join(spreads, "service_key")
    )
    return results.select(
        "needle",
        "result_rank",
        "n_requests",
        "service_key",
        "canonical_description",
        "spread",
    )


def _extract_candidate_substrings(
    texts: DataFrame, terms: DataFrame, key: str
) -> DataFrame:
    """Return each text's ``key`` and distinct substrings (``needle``) that match a term's prefix and length."""
    term_length = F.length("needle")
    prefix_lengths = lit(list(_PREFIX_LENGTHS))
    prefix = left(
        "needle",
        array_max(F.filter(prefix_lengths, lambda length: length <= term_length)),
    )
    prefix_index = (
        terms.filter(term_length > 0)
        .select(prefix.alias("anchor"), term_length.alias("length"))
        .distinct()
    )

    texts = texts.withColumn("text_id", xxhash64("text")).repartition(
        task_count(texts), key, "text_id"
    )
    positions = texts.withColumn(
        "start", explode(sequence(lit(1), greatest(F.length("text"), lit(1))))
    )
    probes = positions.select(
        key,
        "text_id",
        "start",
        substr("text", "start", lit(max(_PREFIX_LENGTHS))).alias("ahead"),
    ).withColumn(
        "anchor",
        explode(
            array_distinct(array(*[left("ahead", lit(n)) for n in _PREFIX_LENGTHS]))
        ),
    )
    prefix_matches = probes.join(materialize_if_large(prefix_index), "anchor")
    spans = prefix_matches.groupBy(key, "text_id").agg(
        collect_list(struct("start", "length")).alias("cuts")
    )
    substrings = array_distinct(
        transform("cuts", lambda span: substr("text", span["start"], span["length"]))
    )
    return spans.join(texts, [key, "text_id"]).select(
        key, explode(substrings).alias("needle")
    )
