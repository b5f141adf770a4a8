"""Estimate dollar amounts for rates that are published only as free-text formulas."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    least,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import materialize, materialize_if_large
from chargelens.functions.codes import code_key
from chargelens.functions.money import round_half_away_from_zero
from chargelens.operators.star import with_service_key

# Values for an estimate's basis, from most to least reliable.
COMPUTED = "computed"
LOOKED_UP = "looked_up"
ASSUMED = "assumed"
PROXY = "proxy"
CONFLICTING = "conflicting"

_DOLLARS = r"\$\s*+([0-9](?:,?[0-9])*+(?:\.[0-9]++)?+)"
_PERCENT = r"([0-9]++(?:\.[0-9]++)?)\s*+(?:%|percent)"
_PER_DIEM_DAYS = r"([0-9]++)\s++(?:nights?|days?)\b"
_PER_DIEM = r"\s++(?:per|a|each)\s++(?:diem|day|night)"
_SCHEDULE = r"regional schedule\s++([0-9]++)"
_LIST_PRICE = (
    r"(?:%|percent)\s++of\s++(?:the\s++|total\s++)?(?:list|billed|gross|charges)"
)
_BUNDLED = (
    r"(?<!not )(?<!never )\b(?:folded into|bundled|packaged|included in)|not separately"
)

# Phrases that adjust a clause's base price. A sentence starting with one is part of the previous clause.
_CAP_WORDS = (
    r"capped at|not to exceed|no more than|at most|up to|(?:a )?maximum(?: of)?"
)
_FLOOR_WORDS = r"at least|no less than|(?:a )?minimum(?: of)?"
_ADJUSTMENTS = {
    "cap": rf"\b(?:{_CAP_WORDS})\s*+{_DOLLARS}(?!{_PER_DIEM})",
    "floor": rf"\b(?:{_FLOOR_WORDS})\s*+{_DOLLARS}(?!{_PER_DIEM})",
    "added_after": rf"\bplus\s++{_DOLLARS}(?!{_PER_DIEM})",
    "added_before": rf"{_DOLLARS},?\s++plus\b",
}
_CLAUSE_END = rf"(?<=\.)\s++(?!(?:{_CAP_WORDS}|{_FLOOR_WORDS}|plus)\b)"


class _ClauseTerms(NamedTuple):
    """Inputs to a pricing rule: the numbers parsed from a clause and the item's reference values."""

    dollars: Column
    further_dollars: Column
    share: Column
    covered_nights: Column
    gross: Column
    fee: Column
    cost: Column
    nights: Column


class _PricingRule(NamedTuple):
    """A clause type's regex, expected number of dollar amounts and percentages, basis and price function."""

    pattern: str
    n_dollars: int
    n_shares: int
    basis: str
    price: Callable[[_ClauseTerms], Column]


def _combine_if_both_present(
    combine: Callable[..., Column], left: Column, right: Column
) -> Column:
    return when(left.isNotNull() & right.isNotNull(), combine(left, right))


# Order matters: a clause is priced by the first rule whose pattern and amount counts both match.
RULES = {
    "greater_of": _PricingRule(
        rf"\A(?=.*(?:higher|greater)).*{_LIST_PRICE}",
        1,
        1,
        COMPUTED,
        lambda t: _combine_if_both_present(greatest, t.dollars, t.share * t.gross),
    ),
    "capped_percent": _PricingRule(
        rf"\A(?=.*(?:lesser|lower)).*{_LIST_PRICE}",
        1,
        1,
        COMPUTED,
        lambda t: _combine_if_both_present(least, t.dollars, t.share * t.gross),
    ),
    "percent_of_list": _PricingRule(
        _LIST_PRICE, 0, 1, COMPUTED, lambda t: t.share * t.gross
    ),
    "percent_of_schedule": _PricingRule(
        r"(?:%|percent)\s++of\b.*(?:schedule|medicare|medicaid)",
        0,
        1,
        PROXY,
        lambda t: t.share * t.fee,
    ),
    "cost_plus": _PricingRule(
        rf"(?:cost|invoice)\s++plus\s++{_PERCENT}",
        0,
        1,
        PROXY,
        lambda t: t.cost * (1 + t.share),
    ),
    "stay": _PricingRule(
        rf"{_DOLLARS}.*?{_PER_DIEM_DAYS}.*{_DOLLARS}",
        2,
        0,
        ASSUMED,
        lambda t: t.dollars
        + t.further_dollars * greatest(t.nights - t.covered_nights, lit(0)),
    ),
    "per_diem": _PricingRule(
        _DOLLARS + _PER_DIEM,
        1,
        0,
        ASSUMED,
        lambda t: t.dollars * greatest(t.nights, lit(1)),
    ),
    "flat": _PricingRule(
        r"case rate|flat|per case|per visit", 1, 0, COMPUTED, lambda t: t.dollars
    ),
    "bundled": _PricingRule(_BUNDLED, 0, 0, COMPUTED, lambda t: lit(0.0)),
}

_ITEM_KEYS = [
    "hospital_id",
    "service_key",
    "description",
    "setting",
    "payer_name",
    "plan_name",
    "gross_charge",
]


def price_formulas(
    charges: DataFrame,
    fee_schedules: DataFrame,
    purchase_costs: DataFrame,
    typical_stays: DataFrame,
    nights: float = 4,
    cost_share: float = 0.3,
) -> DataFrame:
    """Estimate a rate for each distinct item, plan and formula that has neither a dollar rate nor a percentage.

    A clause is a sentence plus any caps, floors and add-ons that follow it. ``estimated_rate`` is the value of the
    first clause containing an amount, or null if that clause cannot be priced using all its amounts. A formula is
    priced at $0 only if it contains no amounts and its first clause says the item is bundled. ``low_estimate`` and
    ``high_estimate`` are the minimum and maximum over all priced clauses. The estimate's ``basis`` is one of:

    - ``computed``: derived from the formula text and the item's gross charge.
    - ``looked_up``: uses the median fee in the named schedule, or this hospital's median purchase cost.
    - ``assumed``: uses the service's typical length of stay, falling back to ``nights``.
    - ``proxy``: the fee or cost is unknown. A fee falls back to ``market_rate``, the service's median rate. A cost
      falls back to other hospitals' median, then to ``cost_share`` of the gross charge.
    - ``conflicting``: another clause in the formula yields a different value.
    """
    keyed_charges = with_service_key(charges)
    formula_only = coalesce("negotiated_dollar", "negotiated_percentage").isNull()
    items = keyed_charges.filter(formula_only & col("negotiated_algorithm").isNotNull())
    items = materialize_if_large(
        items.groupBy(*_ITEM_KEYS, "negotiated_algorithm").agg(
            count("*").alias("n_rows")
        )
    )
    # Formulas repeat across a plan's items, so parse each distinct formula only once.
    formulas = (
        items.select("negotiated_algorithm")
        .distinct()
        .withColumn("clauses", _parse_clauses("negotiated_algorithm"))
    )
    service_lookup, hospital_costs = _reference_amounts(
        keyed_charges,
        *map(_with_service_key, (fee_schedules, purchase_costs, typical_stays)),
    )
    enriched = (
        items.join(materialize(formulas), "negotiated_algorithm")
        .join(service_lookup, "service_key", "left")
        .join(hospital_costs, ["hospital_id", "service_key"], "left")
    )

    priced = enriched.withColumn(
        "clauses",
        transform("clauses", lambda clause: _price_clause(clause, nights, cost_share)),
    )
    clauses_with_amounts = F.filter("clauses", lambda clause: clause["has_amount"])
    with_leading_clause = priced.withColumn(
        "leading", coalesce(get(clauses_with_amounts, 0), get("clauses", 0))
    )
    estimate = col("leading.value")
    low = array_min("clauses.value")
    high = array_max("clauses.value")
    return with_leading_clause.select(
        *_ITEM_KEYS,
        "negotiated_algorithm",
        "n_rows",
        size("clauses").alias("n_clauses"),
        size(array_compact("clauses.value")).alias("n_priced_clauses"),
        coalesce("leading.kind", lit("unrecognized")).alias("kind"),
        when(
            estimate.isNotNull(),
            when(low < high, CONFLICTING).otherwise(col("leading.basis")),
        ).alias("basis"),
        estimate.alias("estimated_rate"),
        low.alias("low_estimate"),
        high.alias("high_estimate"),
        "market_rate",
        (estimate / col("market_rate")).alias("ratio_to_market"),
    )


def _with_service_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "service_key", code_key("billing_code", "billing_code_type")
    ).dropna(subset="service_key")


def _reference_amounts(
    charges: DataFrame, fees: DataFrame, purchases: DataFrame, stays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build two lookups: median rate, schedule fees, cost and stay per service, and cost per hospital and service."""

    def compute_positive_median(
        rows: DataFrame, column: str, alias: str, *keys: str
    ) -> DataFrame:
        return aggregate_groups(
            rows.filter(col(column) > 0),
            ["service_key", *keys],
            medians={alias: column},
        )

    hospital_costs = materialize_if_large(
        compute_positive_median(purchases, "unit_cost", "own_cost", "hospital_id")
    )
    schedule_fees = compute_positive_median(
        fees.dropna(subset="schedule_no"), "amount", "fee", "schedule_no"
    )
    fee_map = map_from_entries(
        collect_list(struct(col("schedule_no").cast("double"), "fee"))
    )
    service_lookup = (
        compute_positive_median(
            charges.dropna(subset="service_key"), "negotiated_dollar", "market_rate"
        )
        .join(
            schedule_fees.groupBy("service_key").agg(fee_map.alias("fees")),
            "service_key",
            "full",
        )
        .join(
            compute_positive_median(hospital_costs, "own_cost", "usual_cost"),
            "service_key",
            "full",
        )
        .join(
            aggregate_groups(
                stays, ["service_key"], medians={"typical_nights": "nights"}
            ),
            "service_key",
            "full",
        )
    )
    return materialize_if_large(service_lookup), hospital_costs


def _parse_clauses(formula_column: str) -> Column:
    def extract_numbers(text: Column, pattern: str) -> Column:
        matches = regexp_extract_all(text, lit(pattern), 1)
        return transform(
            matches, lambda digits: replace(digits, lit(",")).cast("double")
        )

    def extract_adjustments(text: Column) -> Column:
        amounts, base_text = [], text
        for name, pattern in _ADJUSTMENTS.items():
            amounts.append(extract_numbers(base_text, pattern).alias(name))
            base_text = regexp_replace(base_text, pattern, " ")
        return struct(
            base_text.alias("rest"),
            text.rlike(f"{_DOLLARS}|{_PERCENT}").alias("has_amount"),
            *amounts,
        )

    def parse_clause(clause: Column) -> Column:
        base_text = clause["rest"]
        dollars = extract_numbers(base_text, _DOLLARS)
        percentages = extract_numbers(base_text, _PERCENT)

        def matches_rule(rule: _PricingRule) -> Column:
            counts_match = (size(dollars) == rule.n_dollars) & (
                size(percentages) == rule.n_shares
            )
            needs_amount = rule.n_dollars + rule.n_shares > 0
            return (
                base_text.rlike(f"(?s){rule.pattern}")
                & counts_match
                & (clause["has_amount"] == needs_amount)
            )

        add_on_total = aggregate(
            concat(clause["added_after"], clause["added_before"]),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return struct(
            coalesce(
                *[when(matches_rule(rule), name) for name, rule in RULES.items()]
            ).alias("kind"),
            clause["has_amount"].alias("has_amount"),
            get(dollars, 0).alias("dollars"),
            get(dollars, 1).alias("further_dollars"),
            (get(percentages, 0) / 100).alias("share"),
            get(extract_numbers(base_text, _PER_DIEM_DAYS), 0).alias("covered_nights"),
            get(extract_numbers(base_text, _SCHEDULE), 0).alias("schedule_no"),
            array_min(clause["cap"]).alias("cap"),
            array_max(clause["floor"]).alias("floor"),
            add_on_total.alias("added"),
        )

    clause_texts = array_remove(split(lower(formula_column), _CLAUSE_END), "")
    return transform(transform(clause_texts, extract_adjustments), parse_clause)


def _price_clause(clause: Column, nights: float, cost_share: float) -> Column:
    """Evaluate a clause against the current row's item and return its kind, basis and value."""
    kind = clause["kind"]
    gross = col("gross_charge")
    schedule_fee = try_element_at("fees", clause["schedule_no"])
    terms = _ClauseTerms(
        *[
            clause[name]
            for name in ("dollars", "further_dollars", "share", "covered_nights")
        ],
        gross=gross,
        fee=coalesce(schedule_fee, "market_rate"),
        cost=coalesce("own_cost", "usual_cost", gross * cost_share),
        nights=coalesce("typical_nights", lit(nights)),
    )
    price = (
        coalesce(
            *[when(kind == name, rule.price(terms)) for name, rule in RULES.items()]
        )
        + clause["added"]
    )
    clamped_price = when(
        price.isNotNull(), least(greatest(price, clause["floor"]), clause["cap"])
    )
    lookup_value = when(kind == "percent_of_schedule", schedule_fee).when(
        kind == "cost_plus", col("own_cost")
    )
    basis_exprs = [when(kind == name, rule.basis) for name, rule in RULES.items()]
    is_capped_percent = (kind == "percent_of_list") & clause["cap"].isNotNull()
    return struct(
        when(is_capped_percent, "capped_percent").otherwise(kind).alias("kind"),
        clause["has_amount"].alias("has_amount"),
        coalesce(when(lookup_value.isNotNull(), LOOKED_UP), *basis_exprs).alias(
            "basis"
        ),
        round_half_away_from_zero(clamped_price, 2).alias("value"),
    )
