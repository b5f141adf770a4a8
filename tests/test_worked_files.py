"""Tests for discovery, parsing and cleaning of synthetic files and charge lines, with hand-computed results."""

import gzip

import pytest

from chargelens.queries import get_catalog, files
from tests.support.build import (
    day,
    download,
    charge_line,
    parse_utc_timestamp,
    raw_file_row,
    write_input_tables,
)

TALL_CSV = b"""hospital_name,last_updated_on,version
North,2026-01-15,3.0.0
description,setting,code|1,code|1|type,code|2,code|2|type,standard_charge|gross,standard_charge|discounted_cash,\
payer_name,plan_name,standard_charge|negotiated_dollar,standard_charge|negotiated_percentage,\
standard_charge|negotiated_algorithm,standard_charge|methodology,standard_charge|min,standard_charge|max
"MRI, head",Both,0611,rc,70551,cpt,"$1,000",400,Acme,Gold,500,60,by formula,fee schedule,100,900
"""
NESTED_JSON = b"""{"hospital_name": "South", "version": "2.0", "standard_charge_information": [{"description": "MRI",
  "code_information": [{"code": 611, "type": "RC"}, {"code": "J1", "type": "HCPCS"}, {"code": "70551", "type": "CPT"}],
  "standard_charges": [{"setting": "both", "gross_charge": 12e2, "discounted_cash": "$800", "minimum": 1, "maximum": 2,
    "payers_information": [{"payer_name": "Best", "plan_name": "PPO", "methodology": "other",
      "standard_charge_dollar": 3, "standard_charge_percentage": 4, "standard_charge_algorithm": "five"}]}]}]}"""
WIDE_CSV = b"""hospital_name
West
Description,payer_name,standard_charge|methodology,standard_charge|acme|gold|negotiated_dollar,\
Standard_Charge | ACME | Gold | methodology,standard_charge|Best|N/A|negotiated_percentage,\
standard_charge|Best|N/A|negotiated_percentage,standard_charge|a|b|c|negotiated_dollar
both,,usual,$10,case rate,99,0,7
neither,Own,usual,n/a,case rate,99
,,
"""
POINTER_FILE_TEXT = """location-name: Old name
Location-Name:  north \r
mrf-url: https://x.example/n.csv.gz
location-name: SOUTH
MRF-URL:
  https://x.example/s.json
 location-name: West
mrf-url: https://x.example/w.csv
mrf-url: """
NORTH = "raw/n/2026-02-01/p.csv"
SOUTH = "raw/s/2026-02-01/p.csv"
WEST = "raw/w/2026-02-01/p.csv"
SHORT_FILE_PATH = "raw/n/2026-01-01/p.csv"
NORTH_ROW = (
    "n",
    "North",
    "2026-01-15",
    "3.0.0",
    "MRI, head",
    "Both",
    "0611",
    "rc",
    "70551",
    "cpt",
    1000.0,
    400.0,
)
NORTH_ROW += ("Acme", "Gold", 500.0, 60.0, "by formula", "fee schedule", 100.0, 900.0)
SOUTH_ROW = (
    "s",
    "South",
    None,
    "2.0",
    "MRI",
    "both",
    "70551",
    "CPT",
    "J1",
    "HCPCS",
    1200.0,
    800.0,
)
SOUTH_ROW += ("Best", "PPO", 3.0, 4.0, "five", "other", 1.0, 2.0)
ABC_SHA256 = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hospital_names = {"n": "North", "s": " South", "e": "East"}
    contents = {
        NORTH: TALL_CSV,
        SOUTH: NESTED_JSON,
        WEST: WIDE_CSV,
        SHORT_FILE_PATH: b"one\ntwo\n",
    }
    base_response = {
        "web_domain": "x.example",
        "host_rank": 0,
        "fetched_at": parse_utc_timestamp("2026-07-01"),
        "http_status": 200,
    }
    valid_line = charge_line(1, "n", "2025-01-01", " 001 ", "$1,204.50") | {
        "code_1_type": "cpt",
        "setting": "BOTH",
    }
    return write_input_tables(
        tmp_path_factory.mktemp("worked"),
        hospitals=[
            {
                "hospital_id": hospital_id,
                "hospital_name": hospital_names[hospital_id],
                "web_domain": "x.example",
            }
            for hospital_id in hospital_names
        ],
        pointer_responses=[
            base_response | {"response_id": 1, "body": POINTER_FILE_TEXT}
        ],
        downloads=[
            download(1, "n", "https://x.example/n.csv.gz", gzip.compress(b"abc")),
            download(2, "s", "https://x.example/n.csv.gz", b"abc"),
            download(3, "e", "https://x.example/n.csv.gz", b"abc", status=404),
        ],
        raw_files=[
            raw_file_row(*path.split("/")[1:], content)
            for path, content in contents.items()
        ],
        charge_lines=[
            valid_line,
            valid_line,
            charge_line(2, "n", "2025-01-01", "2", "999999999")
            | {"description": " N/A ", "gross_charge": "-$5"},
            charge_line(3, "n", "2025-02-01", "3", "10-20")
            | {"hospital_name": "Renamed"},
        ],
    )


# Query name -> (filter condition, selected columns, expected rows).
EXPECTED_RESULTS = {
    "registry_scope": (
        "true",
        "hospital_id, status, n_snapshots",
        [
            ("n", "ready", 2),
            ("s", "ready", 1),
            ("e", "no_file", 0),
            ("w", "unregistered", 1),
        ],
    ),
    "resolve_mrf_urls": (
        "hospital_id = 's'",
        "*",
        [("s", "https://x.example/n.csv.gz", "pointer")],
    ),
    "pointer_locations": (
        "true",
        "*",
        [
            ("x.example", 1, "north", "https://x.example/n.csv.gz", "n", False),
            ("x.example", 2, "SOUTH", "https://x.example/s.json", "s", True),
            ("x.example", 3, None, "https://x.example/w.csv", None, None),
        ],
    ),
    "unpack_snapshots": (
        "true",
        "outcome, file_name, size_bytes, sha256",
        [
            ("landed", "n.csv", 3, ABC_SHA256),
            ("unpack_error", None, None, None),
            ("http_error", None, None, None),
        ],
    ),
    "latest_snapshot": ("true", "file_path", [(NORTH,), (SOUTH,), (WEST,)]),
    "detect_format": (
        "true",
        "file_path, file_format",
        [(NORTH, "csv"), (SOUTH, "json"), (WEST, "csv"), (SHORT_FILE_PATH, "csv")],
    ),
    "csv_file_metadata": (
        "hospital_id = 'n'",
        "*",
        [
            (NORTH, "n", True, "North", "2026-01-15", "3.0.0"),
            (SHORT_FILE_PATH, "n", False, None, None, None),
        ],
    ),
    "normalize_headers": (
        f"file_path = '{WEST}' AND position IN (5, 6)",
        "header, is_effective",
        [
            ("standard_charge|acme|gold|methodology", True),
            ("standard_charge|best|n/a|negotiated_percentage", False),
        ],
    ),
    "ingest_tall_csv": ("hospital_id = 'n'", "*", [(NORTH, *NORTH_ROW)]),
    "ingest_json": ("true", "*", [(SOUTH, *SOUTH_ROW)]),
    "ingest_wide_csv": (
        "true",
        "description, payer_name, plan_name, negotiated_dollar, negotiated_percentage, methodology",
        [
            ("both", "ACME", "Gold", 10.0, None, "case rate"),
            ("both", "Best", None, None, 0.0, "usual"),
            ("neither", "Own", None, None, None, "usual"),
        ],
    ),
    "union_sources": ("true", "*", [(NORTH, *NORTH_ROW), (SOUTH, *SOUTH_ROW)]),
    "rank_codes": ("true", "*", [(SOUTH, 1, 3, "70551", "CPT", "J1", "HCPCS")]),
    "refresh_warehouse": (
        "true",
        "service_key, canonical_description, hospital_name, cash_price, median_negotiated",
        [
            ("70551-CPT", "MRI", "North", 400.0, 500.0),
            ("70551-CPT", "MRI", "South", 800.0, 3.0),
        ],
    ),
    "clean_prices": (
        "true",
        "line_id, gross_charge, discounted_cash",
        [(1, None, 1204.5), (1, None, 1204.5), (2, None, None), (3, None, None)],
    ),
    "clean_text": (
        "line_id < 3",
        "description, code_1",
        [("Service  001", "001")] * 2 + [(None, "2")],
    ),
    "canonicalize_charges": (
        "line_id = 1",
        "setting, code_1, code_1_type",
        [("both", "001", "CPT")],
    ),
    "usable_charges": (
        "true",
        "line_id, snapshot_date",
        [(1, day("2025-01-01")), (3, day("2025-02-01"))],
    ),
    "check_not_null": (
        "true",
        "line_id, column_name, raw_value",
        [(2, "description", " N/A ")],
    ),
    "check_unique": ("true", "*", [("dim_hospital", "n", 2)]),
    "check_accepted_range": (
        "true",
        "line_id, raw_value, gross_charge",
        [(2, "-$5", -5.0)],
    ),
    "check_suite": (
        "status != 'pass'",
        "column_name, check_name, failures, status",
        [
            ("description", "not_null", 1, "error"),
            ("hospital_id", "unique", 1, "error"),
            ("gross_charge", "accepted_range", 1, "warn"),
        ],
    ),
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


def test_files_with_too_few_records_are_reported_by_path(spark, folder, warehouse):
    files.ingest_tall_csv(spark, folder, warehouse)
    report_df = warehouse.report("unreadable_files").select("file_path", "problem")
    assert report_df.collect() == [(SHORT_FILE_PATH, "fewer than three CSV records")]


def test_dropped_line_count_is_logged(spark, folder, caplog):
    get_catalog()["usable_charges"](spark, folder)
    assert "1 lines lack a description or a code" in caplog.text
