"""Tests for selecting, parsing and auditing price files against a pure-Python reference implementation."""

import re

import pytest

from chargelens.operators import file_audits
from chargelens.plans.stage import ParsedFiles
from chargelens.queries import files as queries
from chargelens.settings import FILE_PART_BYTES
from tests.support import plain
from tests.support.build import csv_file, day, json_file, raw_file_row
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.file_format import CHARGE_HEADERS
from tests.support.plain import select_columns


def parse_price_files(data_dir, file_format=None):
    files = plain.filter_price_files(read_table_rows(data_dir, "raw_files"))
    parsed_files = [(file, plain.read(file["content"])) for file in files]
    return [
        (file, parsed)
        for file, parsed in parsed_files
        if file_format in (None, parsed.file_format)
    ]


def expected_records(data_dir, file_format):
    return [
        select_columns(file, "file_path", "hospital_id") | record
        for file, parsed in parse_price_files(data_dir, file_format)
        for record in parsed.records
    ]


def expected_item_codes(data_dir):
    return [
        {"file_path": file["file_path"], "item_index": index, **item}
        for file, parsed in parse_price_files(data_dir)
        for index, item in enumerate(parsed.items, start=1)
    ]


def test_wide_csv_records_from_split_files(spark, sample_dir, configure):
    configure({FILE_PART_BYTES.key: 4000})
    expected = [
        select_columns(file, "file_path", "hospital_id") | record
        for file, _ in parse_price_files(sample_dir, "csv")
        for record in plain.parse_wide_records(file["content"])
    ]
    assert expected
    assert_same_rows(queries.ingest_wide_csv(spark, sample_dir), expected)


def test_csv_records(spark, data_dir):
    assert_same_rows(
        queries.ingest_tall_csv(spark, data_dir), expected_records(data_dir, "csv")
    )


def test_json_records(spark, data_dir):
    assert_same_rows(
        queries.ingest_json(spark, data_dir), expected_records(data_dir, "json")
    )


def test_item_codes(spark, data_dir):
    assert_same_rows(queries.rank_codes(spark, data_dir), expected_item_codes(data_dir))


def test_splitting_files_does_not_change_results(spark, awkward_dir, as_if_large):
    assert_same_rows(
        queries.ingest_tall_csv(spark, awkward_dir),
        expected_records(awkward_dir, "csv"),
    )
    assert_same_rows(
        queries.ingest_json(spark, awkward_dir), expected_records(awkward_dir, "json")
    )
    assert_same_rows(
        queries.rank_codes(spark, awkward_dir), expected_item_codes(awkward_dir)
    )


def test_unions_current_csv_and_json_files(spark, data_dir):
    current_files = plain.select_current_files(
        read_table_rows(data_dir, "hospitals"), read_table_rows(data_dir, "raw_files")
    )
    paths = {file["file_path"] for file in current_files}
    expected = [
        record
        for record in expected_records(data_dir, None)
        if record["file_path"] in paths
    ]
    assert_same_rows(queries.union_sources(spark, data_dir), expected)


def test_equivalent_csv_and_json_files_produce_same_charges(table):
    prices = {"001": 10.5, "J1": 0}
    files = [
        raw_file_row("h", "2026-01-01", builder.__name__, builder("A, B", prices))
        for builder in (csv_file, json_file)
    ]
    charges_df = ParsedFiles(table("raw_files", files)).charges
    assert (charges_df.count(), charges_df.distinct().count()) == (4, 2)


def test_long_quoted_field_is_not_truncated(table):
    description = 'a "b",\n' * 200_000 + "end"
    content = b'a\nb\ndescription\n"' + description.replace('"', '""').encode() + b'"\n'
    records_df = ParsedFiles(
        table("raw_files", [raw_file_row("h", "2026-01-01", "a.csv", content)])
    ).records
    assert [row.description for row in records_df.collect()] == [description]


def test_format_detection(spark, data_dir):
    expected = []
    for file in read_table_rows(data_dir, "raw_files"):
        file_format = plain.read(file["content"]).file_format
        misnamed = (
            file["file_name"]
            .lower()
            .endswith({"csv": ".json", "json": ".csv"}[file_format])
        )
        expected.append(
            select_columns(file, "file_path", "hospital_id")
            | {"file_format": file_format, "misnamed": misnamed}
        )
    assert_same_rows(queries.detect_format(spark, data_dir), expected)


def test_csv_metadata(spark, data_dir):
    expected = [
        select_columns(file, "file_path", "hospital_id")
        | {"readable": parsed.readable}
        | parsed.metadata
        for file, parsed in parse_price_files(data_dir, "csv")
    ]
    assert_same_rows(queries.csv_file_metadata(spark, data_dir), expected)


def test_header_positions(spark, data_dir):
    expected = [
        {
            "file_path": file["file_path"],
            "position": position,
            "header": header,
            "is_effective": header not in parsed.headers[position:],
        }
        for file, parsed in parse_price_files(data_dir)
        for position, header in enumerate(parsed.headers, start=1)
    ]
    assert_same_rows(queries.normalize_headers(spark, data_dir), expected)


def test_missing_headers(spark, data_dir):
    expected = [
        select_columns(file, "file_path", "hospital_id", "snapshot_date")
        | {"header": header}
        for file, parsed in parse_price_files(data_dir, "csv")
        for header in CHARGE_HEADERS.values()
        if parsed.readable and header not in parsed.headers
    ]
    assert_same_rows(queries.missing_headers(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    readable_files = [
        file | {"headers": set(parsed.headers) - {""}}
        for file, parsed in parse_price_files(data_dir)
        if parsed.headers
    ]
    snapshots = plain.select_preferred_files(
        readable_files, "hospital_id", "snapshot_date"
    )
    snapshots.sort(key=lambda file: file["snapshot_date"])
    expected = [
        select_columns(current, "hospital_id", "snapshot_date")
        | {
            "header": header,
            "previous_date": previous["snapshot_date"],
            "change": "added" if header in current["headers"] else "removed",
        }
        for files in plain.group_by(snapshots, "hospital_id").values()
        for previous, current in zip(files, files[1:])
        for header in previous["headers"] ^ current["headers"]
    ]
    assert_same_rows(queries.header_drift(spark, data_dir), expected)


def test_latest_snapshots(spark, data_dir):
    latest = plain.select_preferred_files(
        read_table_rows(data_dir, "raw_files"), "hospital_id"
    )
    expected = [
        select_columns(
            file, "hospital_id", "snapshot_date", "file_path", "file_name", "size_bytes"
        )
        for file in latest
    ]
    assert_same_rows(queries.latest_snapshot(spark, data_dir), expected)


def test_registry_scope(spark, data_dir):
    hospital_names = {
        row["hospital_id"]: row["hospital_name"]
        for row in read_table_rows(data_dir, "hospitals")
    }
    files_by_hospital = plain.group_by(
        read_table_rows(data_dir, "raw_files"), "hospital_id"
    )
    expected = []
    for hospital_id in hospital_names.keys() | files_by_hospital.keys():
        files = plain.filter_price_files(files_by_hospital[hospital_id])
        expected.append(
            {
                "hospital_id": hospital_id,
                "hospital_name": hospital_names.get(hospital_id),
                "status": (
                    "unregistered"
                    if hospital_id not in hospital_names
                    else "ready" if files else "no_file"
                ),
                "n_price_files": len(files),
                "n_snapshots": len({file["snapshot_date"] for file in files}),
            }
        )
    assert_same_rows(queries.registry_scope(spark, data_dir), expected)


def test_detects_duplicate_files(spark, data_dir):
    files = sorted(
        read_table_rows(data_dir, "raw_files"),
        key=lambda file: (file["snapshot_date"], file["file_path"]),
    )
    expected = [
        select_columns(
            duplicate, "file_path", "hospital_id", "snapshot_date", "size_bytes"
        )
        | {
            "original_path": original["file_path"],
            "same_hospital": duplicate["hospital_id"] == original["hospital_id"],
        }
        for original, *duplicates in plain.group_by(files, "content").values()
        for duplicate in duplicates
    ]
    assert_same_rows(queries.repeated_files(spark, data_dir), expected)


def parse_year_first_date(text):
    match = re.fullmatch(r"(\d{4})[-/](\d\d?)[-/](\d\d?)([ T].*)?", text or "")
    try:
        return match and day(f"{match[1]}-{match[2]:0>2}-{match[3]:0>2}")
    except ValueError:
        return None


def test_file_freshness(spark, data_dir):
    current_files = {
        file["hospital_id"]: file for file in plain.read_current_files(data_dir)
    }

    def add_freshness(file):
        parsed = plain.read(file["content"])
        if not (
            stated_date := parse_year_first_date(parsed.metadata["last_updated_on"])
        ):
            return file | {"status": "undated" if parsed.readable else "unreadable"}
        age_days = (file["snapshot_date"] - stated_date).days
        status = "future" if age_days < 0 else "stale" if age_days > 365 else "current"
        return file | {
            "stated_date": stated_date,
            "age_days": age_days,
            "status": status,
        }

    rows = [
        (
            add_freshness(current_files[row["hospital_id"]])
            if row["hospital_id"] in current_files
            else row | {"status": "no_file"}
        )
        for row in read_table_rows(data_dir, "hospitals")
    ]
    expected = [
        select_columns(
            row, "hospital_id", "snapshot_date", "stated_date", "age_days", "status"
        )
        for row in rows
    ]
    assert_same_rows(queries.stale_price_files(spark, data_dir), expected)


@pytest.mark.parametrize("max_age_days, status", [(9, "stale"), (10, "current")])
def test_file_is_stale_only_when_max_age_is_exceeded(table, max_age_days, status):
    files_df = table(
        "raw_files", [raw_file_row("h", "2026-01-25", "a.json", json_file("H", {}))]
    )
    row = file_audits.file_freshness(
        table("hospitals", [{"hospital_id": "h"}]), files_df, max_age_days
    ).first()
    assert (row.age_days, row.status) == (10, status)
