"""Identify equivalent services that are billed under different codes.

Matching is based on hospital descriptions. Co-occurrence of two codes on an item is not sufficient: a drug
is listed with its infusion, and a stay with its procedure. Each service links to at most two others, so
no pairwise comparison is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count,
    desc,
    lit,
    regexp_extract,
    size,
    struct,
    upper,
)

from chargelens.distributed.graphs import with_connected_component
from chargelens.distributed.groups import first_per_group, aggregate_groups
from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)
from chargelens.functions.text import tokenize_description
from chargelens.operators.benchmarks import filter_positive_offers
from chargelens.operators.models import Models
from chargelens.operators.star import build_fact_table, deduplicate_services

# A code whose most common description covers less than this share of its listings is a catch-all, such as
# "unclassified drug". It identifies no specific service and would transitively link unrelated ones.
MIN_LEADING_SHARE = 0.2

# Minimum share of listings, or of description tokens, that must match to link two services.
MIN_AGREEMENT = 0.5

# Matches a code without its hospital-specific suffix, such as ".01" or "-TC". A single digit after a
# hyphen is a severity level and is kept.
_CODE_STEM = r"\A[\p{L}\p{Nd}]*+(?:-[0-9](?![\p{L}\p{Nd}]))?"


def equivalent_services(models: Models) -> DataFrame:
    """Return one row per service that has an equivalent, comparing its cash prices with its group's.

    ``equivalent_key`` is the group's most widely listed service. ``evidence`` and ``agreement`` describe
    the service's strongest outgoing link, and are null if it has only incoming links.
    """
    listings = build_fact_table(
        models.charges, ["service_key", "billing_code", "description", "hospital_id"]
    ).distinct()
    listing_counts = listings.groupBy(
        "service_key", "billing_code", "description"
    ).count()
    descriptions, priced_offers = run_concurrently(
        models.charges.sparkSession,
        lambda: materialize(
            listing_counts.groupBy(
                "service_key", tokenize_description("description").alias("words")
            ).agg(
                F.sum("count").alias("listings"),
                F.min("billing_code").alias("billing_code"),
            )
        ),
        lambda: materialize(filter_positive_offers(models.offers)),
    )
    profiles = materialize(_profile_specific_services(descriptions))
    links = materialize(
        _link_by_description(descriptions, profiles).unionByName(
            _link_code_variants(profiles)
        )
    )
    group_members = materialize(_build_equivalence_groups(profiles, links))

    service_stats = aggregate_groups(
        priced_offers,
        ["service_key"],
        count("*").alias("n_priced"),
        medians={"median_cash_price": "cash_price"},
    )
    group_stats = aggregate_groups(
        priced_offers.join(group_members, "service_key"),
        ["equivalent_key"],
        medians={"group_median_cash_price": "cash_price"},
        distinct_counts={"group_n_priced": "hospital_id"},
    )
    strongest_links = first_per_group(
        links, ["service_key"], [desc("agreement"), desc("evidence")]
    )
    return (
        group_members.join(deduplicate_services(models.services), "service_key")
        .join(strongest_links, "service_key", "left")
        .join(service_stats, "service_key", "left")
        .join(materialize_if_large(group_stats), "equivalent_key", "left")
        .fillna(0, ["n_priced", "group_n_priced"])
        .select(
            "service_key",
            "billing_code_type",
            "canonical_description",
            "equivalent_key",
            "n_services",
            "evidence",
            "agreement",
            "n_priced",
            "median_cash_price",
            "group_n_priced",
            "group_median_cash_price",
            (col("median_cash_price") / col("group_median_cash_price")).alias(
                "price_ratio"
            ),
        )
    )


def _profile_specific_services(descriptions: DataFrame) -> DataFrame:
    """Return each service's total listings and most common description, excluding catch-all codes."""
    profiles = (
        descriptions.filter(size("words") > 0)
        .groupBy("service_key")
        .agg(
            F.sum("listings").alias("total"),
            F.min("billing_code").alias("billing_code"),
            F.max(struct("listings", "words")).alias("leading"),
        )
    )
    specific_services = profiles.filter(
        col("leading.listings") >= MIN_LEADING_SHARE * col("total")
    )
    return specific_services.select(
        "service_key", "billing_code", "total", "leading.words"
    )


def _link_by_description(descriptions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Link a service to a more widely listed one that shares the descriptions of most of its listings."""
    usage = descriptions.join(
        profiles.select("service_key", "total"), "service_key"
    ).filter(size("words") > 0)
    top_services = first_per_group(
        usage, ["words"], [desc("listings"), desc("total"), "service_key"]
    )
    matches = usage.join(
        materialize_if_large(
            top_services.select("words", col("service_key").alias("linked_key"))
        ),
        "words",
    )
    shares = matches.groupBy("service_key", "linked_key").agg(
        (F.sum("listings") / F.max("total")).alias("agreement")
    )
    return _build_links(shares, "same_wording")


def _link_code_variants(profiles: DataFrame) -> DataFrame:
    """Link a code to its most listed variant, ignoring case, suffix and type, if their descriptions are similar."""
    stems = profiles.withColumn(
        "stem", upper(regexp_extract("billing_code", _CODE_STEM, 0))
    )
    primary_codes = first_per_group(
        stems.filter(col("stem") != ""), ["stem"], [desc("total"), "service_key"]
    ).select(
        "stem", col("service_key").alias("linked_key"), col("words").alias("main_words")
    )
    jaccard = size(array_intersect("words", "main_words")) / size(
        array_union("words", "main_words")
    )
    return _build_links(
        stems.join(materialize_if_large(primary_codes), "stem").withColumn(
            "agreement", jaccard
        ),
        "code_variant",
    )


def _build_links(candidates: DataFrame, evidence: str) -> DataFrame:
    links = candidates.filter(
        (col("service_key") != col("linked_key")) & (col("agreement") >= MIN_AGREEMENT)
    )
    return links.select(
        "service_key", "linked_key", lit(evidence).alias("evidence"), "agreement"
    )


def _build_equivalence_groups(profiles: DataFrame, links: DataFrame) -> DataFrame:
    members = with_connected_component(
        profiles, "service_key", links.select("service_key", "linked_key")
    )
    most_listed = F.min(struct(-col("total"), "service_key"))["service_key"]
    groups = members.groupBy("component").agg(
        most_listed.alias("equivalent_key"), count("*").alias("n_services")
    )
    multi_service_groups = materialize_if_large(groups.filter(col("n_services") > 1))
    return members.join(multi_service_groups, "component").select(
        "service_key", "equivalent_key", "n_services"
    )
