"""Tests for models, scorecards, data quality checks and site queries on twelve charges, with hand-computed results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargelens.operators import checks, site, star
from chargelens.operators.models import Models
from chargelens.plans.build import build
from chargelens.plans.export import export_cards
from chargelens.queries import get_catalog
from tests.support.build import day, write_input_tables

MRI = "70551-CPT"
PANEL = "80048-CPT"
SHOT = "J1-HCPCS"
LONE = "470-MS-DRG"

FILE_METADATA = {
    "n": ("North", "2026-01-15", "3.0"),
    "s": ("South", "4/1/2026", "2.0"),
    "w": ("West", "2026/02/03", None),
}
COLUMNS = "description setting code_1 code_1_type code_2 code_2_type gross_charge discounted_cash payer_name".split()
CHARGES = [
    (
        "n",
        "MRI head",
        "outpatient",
        "70551",
        "CPT",
        None,
        None,
        1000.0,
        400.0,
        "Acme",
        500.0,
    ),
    (
        "n",
        "MRI head",
        "outpatient",
        "70551",
        "CPT",
        None,
        None,
        1200.0,
        300.0,
        "Best",
        700.25,
    ),
    ("n", "Panel", None, "80048", "CPT", None, None, 90.0, 30.0, "Acme", 30.0),
    ("n", "Shot", "both", "J1", "HCPCS", None, None, None, 0.0, None, None),
    (
        "s",
        "Brain MRI",
        "inpatient",
        "0611",
        "RC",
        "70551",
        "CPT",
        2000.0,
        1300.0,
        "Acme",
        100.0,
    ),
    (
        "s",
        "Brain MRI",
        "inpatient",
        "0611",
        "RC",
        "70551",
        "CPT",
        2000.0,
        1300.0,
        "Acme",
        100.0,
    ),
    ("s", "Brain MRI", "both", "70551", "CPT", None, None, 2000.0, None, "Acme", 900.0),
    ("s", "Panel", "both", "80048", "CPT", None, None, 50.0, 40.0, None, 2540.5),
    ("s", "Gauze", "both", "0270", "RC", None, None, 5.0, None, None, None),
    ("s", "Knee", "inpatient", "470", "MS-DRG", "9", "CDM", None, 9000.0, None, None),
    ("w", "MRI", None, "70551", "CPT", None, None, 800.0, None, None, None),
    ("w", "Shot", "both", "J1", "HCPCS", None, None, None, 8.0, None, None),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    column_names = [
        "hospital_name",
        "last_updated_on",
        "mrf_version",
        "hospital_id",
        *COLUMNS,
        "negotiated_dollar",
    ]
    search_terms = [" MRI", "mri", "0", "head", None]
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        standard_charges=[
            dict(zip(column_names, FILE_METADATA[row[0]] + row)) for row in CHARGES
        ],
        hospitals=[{"hospital_id": "n"}, {"hospital_id": "s"}],
        short_names=[{"hospital_name": "North", "short_name": "N."}],
        search_requests=[
            {"request_id": request_id, "term": term}
            for request_id, term in enumerate(search_terms)
        ],
    )


# Query name -> (filter condition, selected columns, expected rows).
EXPECTED_RESULTS = {
    "quality_scorecard": (
        "true",
        "*",
        [
            ("n", "North", "3.0", 4, 100.0, 75.0, 75.0, 100.0, 3, 3),
            # Gauze has one non-matching code type and one null, so the denominator excludes it: 4/5, not 4/6.
            ("s", "South", "2.0", 6, 66.7, 83.3, 66.7, 80.0, 4, 2),
            ("w", "West", None, 2, 50.0, 50.0, 0.0, 100.0, 2, 1),
        ],
    ),
    "scorecard_csv": (
        "hospital_id = 'w'",
        "*",
        [("w", "West", None, 2, 50.0, 50.0, 0.0, 100.0, 2, 1)],
    ),
    "hospital_quality": (
        "true",
        "hospital_name, mrf_last_updated, total_rows",
        [
            ("North", day("2026-01-15"), 4),
            ("South", None, 6),
            ("West", day("2026-02-03"), 2),
        ],
    ),
    "staging_parquet": (
        "code_1 = '0611'",
        "hospital_id, code_2, gross_charge",
        [("s", "70551", 2000.0)] * 2,
    ),
    "resolve_billing_code": (
        "code_1_type = 'RC'",
        "code_1, service_key",
        [("0611", MRI)] * 2 + [("0270", None)],
    ),
    "stg_standard_charges": (
        "description IN ('Gauze', 'Knee', 'MRI')",
        "description, billing_code, billing_code_type, last_updated_on",
        [
            ("Gauze", None, None, None),
            ("Knee", "470", "MS-DRG", None),
            ("MRI", "70551", "CPT", day("2026-02-03")),
        ],
    ),
    "dim_hospital": (
        "true",
        "*",
        [
            ("n", "North", "3.0", day("2026-01-15")),
            ("s", "South", "2.0", None),
            ("w", "West", None, day("2026-02-03")),
        ],
    ),
    # Covers ties: two MRI descriptions have two rows each, and two panel settings (one null) have one row each.
    "dim_service": (
        "true",
        "service_key, canonical_description, setting",
        [
            (MRI, "Brain MRI", "inpatient"),
            (PANEL, "Panel", "both"),
            (SHOT, "Shot", "both"),
            (LONE, "Knee", "inpatient"),
        ],
    ),
    "fct_standard_charges": (
        "hospital_id = 's'",
        "service_key",
        [(MRI,), (MRI,), (MRI,), (PANEL,), (LONE,)],
    ),
    "hospital_service_prices": (
        f"service_key = '{MRI}'",
        "hospital_id, gross_charge, cash_price, min_negotiated, max_negotiated, median_negotiated, n_payers",
        [
            ("n", 1200.0, 400.0, 500.0, 700.25, 600.125, 2),
            ("s", 2000.0, 1300.0, 100.0, 900.0, 100.0, 1),
            ("w", 800.0, None, None, None, None, 0),
        ],
    ),
    "mart_cash_price_comparison": (
        "gross_charge = 1200",
        "*",
        [
            (
                MRI,
                "70551",
                "CPT",
                "Brain MRI",
                "inpatient",
                "North",
                1200.0,
                400.0,
                500.0,
                700.25,
                600.125,
                2,
                "n",
            )
        ],
    ),
    "mart_price_variation": (
        "true",
        "service_key, n_hospitals, min_cash_price, max_cash_price, spread_ratio, absolute_spread",
        [
            (MRI, 2, 400.0, 1300.0, 3.25, 900.0),
            (PANEL, 2, 30.0, 40.0, 1.33, 10.0),
            (SHOT, 2, 0.0, 8.0, None, 8.0),
        ],
    ),
    "mart_cash_vs_negotiated": (
        "true",
        "service_key, hospital_name, cash_minus_median_negotiated, cash_beats_insurance",
        [
            (PANEL, "South", -2500.5, True),
            (MRI, "North", -200.13, True),
            (PANEL, "North", 0.0, False),
            (MRI, "South", 1200.0, False),
        ],
    ),
    "comparable_services": (
        "hospital_id > 'n'",
        "service_key, hospital_id",
        [(MRI, "s"), (MRI, "w"), (PANEL, "s"), (SHOT, "w")],
    ),
    "export_json": (
        "hospital_id = 'w'",
        "service_key, cash_price, n_payers",
        [(MRI, None, 0), (SHOT, 8.0, 0)],
    ),
    "service_rollup": (
        "true",
        "service_key, n_offers, n_priced, spread, is_wide, hospital_ids",
        [
            (MRI, 3, 2, 3.25, True, "n,s,w"),
            (PANEL, 2, 2, 4 / 3, False, "n,s"),
            (SHOT, 2, 2, None, False, "n,w"),
        ],
    ),
    "export_service_cards": (
        f"service_key = '{MRI}'",
        "offer_no, page_no, n_pages, hospital_name, median_negotiated",
        [
            (1, 1, 1, "North", 600.125),
            (2, 1, 1, "South", 100.0),
            (3, 1, 1, "West", None),
        ],
    ),
    "offer_ranking": (
        f"service_key = '{MRI}'",
        "hospital_id, offer_rank, is_best, price_position",
        [("n", 1, True, 0.0), ("s", 2, False, 1.0), ("w", 3, False, None)],
    ),
    "top_spread_services": (
        "true",
        "result_rank, service_key",
        [(1, MRI), (2, PANEL), (3, SHOT)],
    ),
    "top_price_variation": (
        "true",
        "result_rank, spread_ratio",
        [(1, 3.25), (2, 1.33), (3, None)],
    ),
    "top_cash_wins": (
        "true",
        "result_rank, service_key, hospital_name",
        [(1, PANEL, "South"), (2, MRI, "North")],
    ),
    "cash_win_summary": ("true", "*", [(2, 4)]),
    "search_services": (
        "true",
        "needle, result_rank, n_requests, service_key",
        [("mri", 1, 2, MRI), ("0", 1, 1, MRI), ("0", 2, 1, PANEL)]
        + [("", 1, 1, MRI), ("", 2, 1, PANEL), ("", 3, 1, SHOT)],
    ),
    "report_labels": (
        f"service_key = '{PANEL}' OR cash_label = '—'",
        "hospital_label, cash_label, median_label, difference_label",
        [
            ("N.", "$30", "$30", "$0"),
            ("South", "$40", "$2,541", "$-2,501"),
            ("West", "—", "—", "—"),
        ],
    ),
    "check_relationships": ("true", "*", [("standard_charges", "w", 2)]),
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(spark, folder, name):
    condition, columns, expected = EXPECTED_RESULTS[name]
    rows = (
        get_catalog()[name](spark, folder)
        .filter(condition)
        .select(*columns.split(", "))
        .collect()
    )
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_sorted_marts_preserve_order_across_files(spark, folder, warehouse, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    build(Models.read(spark, folder).charges, warehouse)

    def read_mart_column(mart, column):
        paths = sorted(Path(warehouse.path("marts", mart)).glob("*.parquet"))
        assert len(paths) > 1
        return [
            value for path in paths for value in pq.read_table(path)[column].to_pylist()
        ]

    assert read_mart_column("mart_price_variation", "spread_ratio") == [
        3.25,
        1.33,
        None,
    ]
    assert read_mart_column(
        "mart_cash_vs_negotiated", "cash_minus_median_negotiated"
    ) == [-2500.5, -200.13, 0.0, 1200.0]


def test_nested_offer_includes_hospital_name_and_negotiated_prices(spark, folder):
    models = Models.read(spark, folder)
    card = (
        site.service_cards(models.prices, models.services, models.hospitals)
        .filter(f"service_key = '{MRI}'")
        .first()
    )
    assert card.offers[0] == ("n", "North", 1200.0, 400.0, 500.0, 700.25, 600.125, 2)


def test_card_export_is_paginated_and_overwrites_previous_export(
    spark, folder, warehouse
):
    comparable_df = Models.read(spark, folder).comparable
    export_cards(comparable_df, warehouse, page_size=1)
    export_cards(comparable_df, warehouse, page_size=2)
    paths = Path(warehouse.path("exports", "service_cards")).glob("*.json")
    pages = [
        json.loads(line) for path in paths for line in path.read_text().splitlines()
    ]
    actual = [
        (
            page["service_key"],
            page["page_no"],
            page["n_pages"],
            [offer["cash_price"] for offer in page["offers"]],
        )
        for page in pages
    ]
    assert sorted(actual) == [
        (MRI, 1, 2, [400, 1300]),
        (MRI, 2, 2, [None]),
        (PANEL, 1, 1, [30, 40]),
        (SHOT, 1, 1, [0, 8]),
    ]


def test_all_data_quality_checks_detect_violations(spark, table):
    coded_charge = {"code_1": "1", "code_1_type": "CPT", "description": "x"}
    charges = [coded_charge] + [{"hospital_id": "uncoded", "gross_charge": -1.0}] * 2
    charges += [
        coded_charge | {"hospital_id": "orphan", "gross_charge": gross}
        for gross in (-0.01, -5.0, -5.0, 0.0, None)
    ]
    hospitals_df = spark.createDataFrame(
        [("a",), ("a",), ("a",), (None,), (None,)], "hospital_id string"
    )
    services_df = spark.createDataFrame(
        [("k",), ("k",), ("l",), ("l",), (None,)], "service_key string"
    )
    row_counts = checks.row_counts(
        star.build_staging_view(table("standard_charges", charges))
    )
    assert sorted(
        checks.run_checks(row_counts, hospitals_df, services_df)
        .drop("severity")
        .collect()
    ) == [
        ("dim_hospital", "hospital_id", "not_null", 2, "error"),
        ("dim_hospital", "hospital_id", "unique", 1, "error"),
        ("dim_service", "service_key", "not_null", 1, "error"),
        ("dim_service", "service_key", "unique", 2, "error"),
        ("fct_standard_charges", "gross_charge", "accepted_range", 3, "warn"),
        ("fct_standard_charges", "hospital_id", "relationships", 5, "error"),
        ("stg_standard_charges", "description", "not_null", 2, "error"),
        ("stg_standard_charges", "hospital_id", "not_null", 1, "error"),
    ]
