"""Tests for scalar column functions, with explicit expected values."""

import pytest
from pyspark.sql.functions import expr

from chargelens.functions.cells import clean_text, parse_amount, valid_price
from chargelens.functions.codes import billing_code, billing_code_type, service_key
from chargelens.functions.dates import stated_date
from chargelens.functions.money import format_dollars, round_half_away_from_zero
from chargelens.functions.text import tokenize_description
from chargelens.sources.tall_csv import normalize_header_expr
from tests.support.build import day


@pytest.fixture
def assert_maps(spark):
    def check(expression, input_type, expected):
        df = spark.createDataFrame([(cell,) for cell in expected], f"cell {input_type}")
        assert dict(df.select("cell", expression).collect()) == expected

    return check


def test_parses_and_validates_prices(assert_maps):
    prices = {
        "$2,480.75": 2480.75,
        " 42 ": 42,
        "0": 0,
        "-0": 0,
        "100\xa0200": 100200,
        "9999999999": 9999999999,
    }
    invalid = [
        None,
        "",
        "N/A",
        "100-200",
        "80%",
        ".5",
        "5.",
        "1e3",
        "-5",
        "$999,999,999.00",
        "٣",
        "NaN",
        "1d",
        "9" * 400,
    ]
    assert_maps(
        expr(valid_price(parse_amount("cell"))),
        "string",
        prices | dict.fromkeys(invalid),
    )


def test_clean_text_trims_whitespace_and_nulls_placeholders(assert_maps):
    valid = {
        "  a  b\r\n": "a  b",
        "n.a.": "n.a.",
        "007": "007",
        "--": "--",
        "\u200bna": "\u200bna",
        "Nones": "Nones",
    }
    null_placeholders = [None, "", "\t", " NA ", "nOnE", "-", "\xa0N/a", "NULL"]
    assert_maps(
        expr(clean_text("cell")), "string", valid | dict.fromkeys(null_placeholders)
    )


def test_parses_year_first_dates(assert_maps):
    valid = ["2026-04-01", "2026/4/1", " 2026-4-01T08:30:00\n", "2026-04-01 or so"]
    invalid = [
        None,
        "4/1/2026",
        "2026-04",
        "2026",
        "2025-02-30",
        "2026-04-011",
        "2026-04-01x",
    ]
    invalid += ["0000-01-01", "26-04-01"]
    assert_maps(
        stated_date("cell"),
        "string",
        dict.fromkeys(valid, day("2026-04-01")) | dict.fromkeys(invalid),
    )


def test_rounds_half_away_from_zero_in_double_precision(assert_maps):
    assert_maps(
        round_half_away_from_zero("cell", 2),
        "double",
        {1.005: 1.0, 0.125: 0.13, -0.125: -0.13, None: None},
    )


def test_formats_dollars(assert_maps):
    labels = {
        1234.5: "$1,235",
        2.5: "$3",
        -9003.6: "$-9,004",
        -0.3: "$-0",
        0.0: "$0",
        1e10: "$10,000,000,000",
    }
    assert_maps(format_dollars("cell"), "double", labels | {None: "—"})


def test_normalizes_headers(assert_maps):
    headers = {
        "Code |\xa01 | Type ": "code|1|type",
        " ": "",
        "a||": "a||",
        "N/A": "n/a",
    }
    assert_maps(expr(normalize_header_expr("cell")), "string", headers)


def test_tokenizes_descriptions(assert_maps):
    expected_tokens = {
        "Open appproach, 100 mg ref 567": ["100", "aproach", "mg", "open"],
        "?": [],
    }
    assert_maps(tokenize_description("cell"), "string", expected_tokens)


def test_code_and_type_may_come_from_different_slots(spark):
    cases = {
        (None, "CPT", "123", "MS-DRG"): ("123", "CPT", "123-CPT"),
        ("0360", "RC", "001", "DRG"): ("001", "DRG", "001-DRG"),
        (None, "CPT", "9", "NDC"): (None, "CPT", None),
        ("1", "cpt", "2", None): (None, None, None),
    }
    charges = spark.createDataFrame(
        list(cases),
        "code_1 string, code_1_type string, code_2 string, code_2_type string",
    )
    assert charges.select(
        billing_code(), billing_code_type(), service_key()
    ).collect() == list(cases.values())
