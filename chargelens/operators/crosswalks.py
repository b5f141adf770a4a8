"""Entity resolution crosswalks for codes, payers and services."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    struct,
    substr,
    when,
)

from chargelens.distributed.graphs import with_connected_component
from chargelens.distributed.similarity import find_best_matches
from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)
from chargelens.functions import ColumnOrName
from chargelens.functions.codes import (
    BILLABLE_TYPES,
    CODE_SLOTS,
    billing_code,
    code_key,
)
from chargelens.functions.text import WORD_CHARACTERS, to_sorted_set, words

# Code systems that are standard across hospitals: the billable types and National Drug Codes.
NATIONAL_TYPES = (*BILLABLE_TYPES, "NDC")

# Below this length, names one edit apart are more likely to be different payers than typos.
MIN_FUZZY_LENGTH = 8


def code_families(charges: DataFrame) -> DataFrame:
    """Assign each national code to a family: a connected component of codes that co-occur on an item."""
    keys = [
        when(col(code_type).isin(*NATIONAL_TYPES), code_key(code, code_type)).alias(
            code
        )
        for code, code_type in CODE_SLOTS
    ]
    code_pairs = materialize(charges.select(*keys).distinct())
    codes = (
        code_pairs.select(explode(array(*code_pairs.columns)).alias("code_key"))
        .dropna()
        .distinct()
    )
    members = materialize_if_large(
        with_connected_component(codes, "code_key", code_pairs.dropna())
    )
    families = members.groupBy("component").agg(
        F.min("code_key").alias("family_key"), count("*").alias("family_size")
    )
    return members.join(materialize_if_large(families), "component").drop("component")


def normalize_payer_name(name: ColumnOrName) -> Column:
    """Lowercase a payer name and strip punctuation, whitespace and a trailing ``Inc``."""
    return regexp_replace(
        regexp_replace(lower(name), f"[^{WORD_CHARACTERS}]", ""), r"inc\z", ""
    )


def payer_name_groups(charges: DataFrame) -> DataFrame:
    """Map each payer name to a canonical name, the most frequent spelling in its group.

    Names are grouped transitively if their normalized forms are equal or, when long enough, one edit apart.
    """
    counts = (
        charges.filter(col("payer_name").isNotNull())
        .groupBy("payer_name")
        .agg(count("*").alias("n_rows"))
    )
    names = materialize(counts.withColumn("form", normalize_payer_name("payer_name")))
    fuzzy_candidates = (
        names.select("form").filter(length("form") >= MIN_FUZZY_LENGTH).distinct()
    )
    # Names with no letters or digits, or just "Inc", normalize to "". Use the raw name instead, with a
    # leading space so it cannot collide with a normalized name.
    node = when(col("form") == "", concat(lit(" "), "payer_name")).otherwise(
        col("form")
    )
    members = materialize_if_large(
        with_connected_component(
            names.withColumn("node", node), "node", _one_edit_links(fuzzy_candidates)
        )
    )
    most_frequent = F.min(struct(-col("n_rows"), "payer_name"))["payer_name"]
    groups = members.groupBy("component").agg(
        most_frequent.alias("canonical_name"), count("*").alias("n_spellings")
    )
    return members.join(materialize_if_large(groups), "component").select(
        "payer_name", "n_rows", "canonical_name", "n_spellings"
    )


def match_uncoded_items(
    charges: DataFrame, services: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Match each description without a billing code to the most similar service by token overlap."""
    uncoded = (
        charges.filter(billing_code().isNull())
        .groupBy("description")
        .agg(count("*").alias("n_rows"))
    )
    items, candidates = run_concurrently(
        charges.sparkSession,
        lambda: materialize(
            uncoded.withColumn("words", to_sorted_set(words("description")))
        ),
        lambda: materialize(
            services.select(
                to_sorted_set(words("canonical_description")).alias("words"),
                col("service_key").alias("choice"),
            )
        ),
    )
    matched = items.join(
        materialize_if_large(find_best_matches(items, candidates, threshold)),
        "words",
        "left",
    )
    return matched.select(
        "description", "n_rows", col("choice").alias("service_key"), "similarity"
    )


def _one_edit_links(normalized_names: DataFrame) -> DataFrame:
    """Build edges connecting names at edit distance 1, without enumerating every such pair.

    Two names are one edit apart if and only if they match the same single-wildcard pattern. A pattern matches
    at most one name per character, and each match is linked to the lexicographically smallest one.
    """
    positions = normalized_names.withColumn(
        "gap", explode(sequence(lit(0), length("form")))
    )
    insertion_pattern, substitution_pattern = (
        concat(left("form", "gap"), lit("*"), substr("form", col("gap") + offset))
        for offset in (1, 2)
    )
    patterns = positions.select(
        "form", explode(array(insertion_pattern, substitution_pattern)).alias("pattern")
    )
    return patterns.select("form", F.min("form").over(Window.partitionBy("pattern")))
