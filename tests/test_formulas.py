"""Tests for pricing free-text contract formulas, using synthetic examples."""

from chargelens.queries import prices
from tests.support.build import charge, write_input_tables
from tests.support.compare import collect_rows, read_table_rows

# Expected (kind, basis, estimated_rate) per formula, given a gross charge of 1,000 and a market rate of 400.
FORMULAS = {
    "Plan pays 80% of list price, capped at $650.": (
        "capped_percent",
        "computed",
        650.0,
    ),
    "Lesser of 42.5 percent of billed charges or $1,200.50": (
        "capped_percent",
        "computed",
        425.0,
    ),
    "Whichever is higher, $1,225 or 83 percent of list.": (
        "greater_of",
        "computed",
        1225.0,
    ),
    "65% OF TOTAL BILLED CHARGES": ("percent_of_list", "computed", 650.0),
    "120% of regional schedule 3.": ("percent_of_schedule", "proxy", 480.0),
    "150% of Medicare": ("percent_of_schedule", "proxy", 600.0),
    "Purchase cost plus 10% handling.": ("cost_plus", "proxy", 330.0),
    "$1,000 covers 2 nights; each further night adds $250.": (
        "stay",
        "assumed",
        1500.0,
    ),
    "$1,000 covers 6 nights; each further night adds $250.": (
        "stay",
        "assumed",
        1000.0,
    ),
    "$900 per diem": ("per_diem", "assumed", 3600.0),
    "Case rate of $2,000": ("flat", "computed", 2000.0),
    'Folded into the main service; see exhibit "D".': ("bundled", "computed", 0.0),
    "See the agreement. 50% of charges.": ("percent_of_list", "computed", 500.0),
    "80% of billed charges, implants included in the rate.": (
        "percent_of_list",
        "computed",
        800.0,
    ),
    "Case rate of $2,000; supplies not separately payable": (
        "flat",
        "computed",
        2000.0,
    ),
    "Not bundled; 60% of billed charges": ("percent_of_list", "computed", 600.0),
    "$500 plus 10% of billed charges": ("percent_of_list", "computed", 600.0),
    "Plan pays 80% of list price. Not to exceed $500.": (
        "capped_percent",
        "computed",
        500.0,
    ),
    "10% of charges. Plus $25. At least $200.": ("percent_of_list", "computed", 200.0),
    "Folded into the main service. 50% of charges.": (
        "percent_of_list",
        "conflicting",
        500.0,
    ),
    "50% of charges less a copay of $40.": ("unrecognized", None, None),
    "$12 for each unit. Folded into the main service.": ("unrecognized", None, None),
    "See the agreement. Supplies are bundled.": ("unrecognized", None, None),
    "Not bundled.": ("unrecognized", None, None),
    "See the agreement.": ("unrecognized", None, None),
    "": ("unrecognized", None, None),
}
MARKET_CHARGES = [
    charge("other", negotiated_dollar=rate) for rate in (300.0, 400.0, 9e9)
]


def run_formula_pricing(spark, input_dir, charges, **tables):
    return prices.price_contract_formulas(
        spark,
        write_input_tables(
            input_dir, standard_charges=charges + MARKET_CHARGES, **tables
        ),
    )


def test_classifies_and_prices_each_clause_kind(spark, tmp_path):
    charges = [
        charge("h", gross_charge=1000.0, negotiated_algorithm=formula)
        for formula in FORMULAS
    ]
    rows = run_formula_pricing(spark, tmp_path, charges).collect()
    assert {
        row.negotiated_algorithm: (row.kind, row.basis, row.estimated_rate)
        for row in rows
    } == FORMULAS


def test_multiple_clauses_yield_range_and_missing_inputs_yield_null_estimate(
    spark, tmp_path
):
    formula = "Plan pays 80% of list price, capped at $650. 50% of regional schedule 3."
    items = [("100", 1000.0), ("100", None), (None, None)]
    charges = [
        charge("h", code, gross_charge=gross, negotiated_algorithm=formula)
        for code, gross in items
    ]
    estimates = run_formula_pricing(spark, tmp_path, charges).orderBy(
        "n_priced_clauses"
    )
    assert estimates.select(
        "estimated_rate", "low_estimate", "high_estimate"
    ).collect() == [
        (None, None, None),
        (None, 200.0, 200.0),
        (650.0, 200.0, 650.0),
    ]


def test_uses_fee_cost_and_length_of_stay_lookup_tables(spark, tmp_path):
    service = {"billing_code": "100", "billing_code_type": "CPT"}
    expected = {
        ("h", "120% of regional schedule 3."): ("looked_up", 180.0),
        ("h", "120% of regional schedule 4."): ("proxy", 480.0),
        ("h", "Purchase cost plus 10% handling."): ("looked_up", 22.0),
        ("buys_nothing", "Purchase cost plus 10% handling."): ("proxy", 22.0),
        ("h", "$1,000 covers 2 nights; each further night adds $250."): (
            "assumed",
            1125.0,
        ),
    }
    fees = [(3, 100.0), (3, 200.0), (3, 0.0), (4, None), (None, 5.0)]
    rows = run_formula_pricing(
        spark,
        tmp_path,
        [
            charge(hospital_id, negotiated_algorithm=formula)
            for hospital_id, formula in expected
        ],
        fee_schedules=[
            service | {"schedule_no": schedule_no, "amount": fee}
            for schedule_no, fee in fees
        ],
        purchase_costs=[
            service | {"hospital_id": "h", "unit_cost": cost}
            for cost in (0.0, 19.0, 20.0, 2000.0, None)
        ],
        typical_stays=[service | {"nights": nights} for nights in (2.0, 3.0, None)],
    ).collect()
    assert {
        (row.hospital_id, row.negotiated_algorithm): (row.basis, row.estimated_rate)
        for row in rows
    } == expected


def test_covers_all_formula_only_rows_and_prices_most(spark, sample_dir):
    rows = collect_rows(prices.price_contract_formulas(spark, sample_dir))
    formula_only = [
        row
        for row in read_table_rows(sample_dir, "standard_charges")
        if row["negotiated_algorithm"]
        and row["negotiated_dollar"] is None
        and row["negotiated_percentage"] is None
    ]
    assert sum(row["n_rows"] for row in rows) == len(formula_only)
    assert sum(row["estimated_rate"] is not None for row in rows) > 0.85 * len(rows)
