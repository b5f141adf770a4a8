"""Tests for full, single-hospital, batched, upsert and backfill ingestion runs."""

from pathlib import Path

import pytest

from chargelens.distributed.storage import StoragePath
from chargelens.plans import history, stage
from chargelens.plans.stage import StagingError
from chargelens.queries import runs
from chargelens.sources.tables import read_tables
from tests.support import plain
from tests.support.build import (
    build_arrow_table,
    charge,
    csv_file,
    json_file,
    raw_file_row,
)
from tests.support.compare import assert_same_rows, run_sql_query, read_table_rows
from tests.support.plain import select_columns


@pytest.fixture
def registry(table):
    return table(
        "hospitals", [{"hospital_id": hospital_id} for hospital_id in "abcdef"]
    )


def collect_cash_prices(charges_df):
    return sorted(charges_df.select("hospital_id", "discounted_cash").collect())


def test_staged_table_and_scorecard_match_reference(spark, data_dir, warehouse):
    staged = stage.stage(
        *read_tables(spark, data_dir, "hospitals", "raw_files"), warehouse
    )
    expected = plain.staged(plain.read_current_files(data_dir))
    assert_same_rows(staged.charges, expected)
    expected_scorecard = run_sql_query(
        "quality_scorecard",
        data_dir,
        standard_charges=build_arrow_table("standard_charges", expected),
    )
    assert_same_rows(staged.scorecard, expected_scorecard)


def test_single_hospital_scorecard_matches_full_run(spark, awkward_dir):
    largest_file = min(
        plain.read_current_files(awkward_dir),
        key=lambda file: (-file["size_bytes"], file["hospital_id"]),
    )
    charges = build_arrow_table("standard_charges", plain.staged([largest_file]))
    expected = run_sql_query("quality_scorecard", awkward_dir, standard_charges=charges)
    assert_same_rows(runs.stage_one_hospital(spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "options, message",
    [
        ({"hospital_id": "A"}, "not in the registry"),
        ({"hospital_id": "c"}, "No registered hospital has a price file"),
        ({"strict": True}, "raw/b/2026-01-01/p.json"),
    ],
)
def test_staging_error_writes_no_output(table, registry, warehouse, options, message):
    files = [
        raw_file_row("a", "2026-01-01", "p.csv", csv_file("A", {"1": 1})),
        raw_file_row("b", "2026-01-01", "p.json", b"{"),
    ]
    with pytest.raises(StagingError, match=message):
        stage.stage(registry, table("raw_files", files), warehouse, **options)
    assert not list(Path(warehouse.root).iterdir())


def test_resumed_run_reports_every_hospital(spark, data_dir):
    current_files = {
        file["hospital_id"]: file for file in plain.read_current_files(data_dir)
    }

    def build_expected_row(hospital_id):
        file = current_files.get(hospital_id, {"content": b""})
        parsed = plain.read(file["content"])
        staged_row_count = len(plain.staged([file]))
        return {
            "hospital_id": hospital_id,
            "file_path": file.get("file_path"),
            "outcome": (
                "staged"
                if parsed.readable
                else "unreadable" if hospital_id in current_files else "no_file"
            ),
            "parsed_rows": len(parsed.records),
            "staged_rows": staged_row_count,
            "dropped_rows": len(parsed.records) - staged_row_count,
        }

    expected = [
        build_expected_row(row["hospital_id"])
        for row in read_table_rows(data_dir, "hospitals")
    ]
    assert_same_rows(runs.resume_staging(spark, data_dir), expected)


def test_crash_before_commit_causes_no_data_loss_or_duplicates(
    table, registry, warehouse, monkeypatch
):
    def build_raw_files(cash):
        content = csv_file("General", {"1": cash})
        return table(
            "raw_files",
            [
                raw_file_row(hospital_id, "2026-01-01", "p.csv", content)
                for hospital_id in "abcdef"
            ],
        )

    def raise_storage_error(*_):
        raise OSError("storage is gone")

    stage.stage_in_batches(
        registry, build_raw_files(cash=1), warehouse, steps=2, stop_after=1
    )
    committed_ids = {row.hospital_id for row in warehouse.staged.ledger().collect()}
    assert 0 < len(committed_ids) < 6

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "write", raise_storage_error)
        stage.stage_in_batches(registry, build_raw_files(cash=2), warehouse, steps=2)
    assert warehouse.staged.read().count() == len(committed_ids)

    # Change the file contents but not the listing to detect any file that is parsed again.
    stage.stage_in_batches(registry, build_raw_files(cash=3), warehouse, steps=2)
    assert collect_cash_prices(warehouse.staged.read()) == [
        (hospital_id, 1 if hospital_id in committed_ids else 3)
        for hospital_id in "abcdef"
    ]


def test_upsert_summary(spark, data_dir):
    existing = plain.group_by(
        read_table_rows(data_dir, "standard_charges"), "hospital_id"
    )
    incoming = plain.group_by(
        plain.staged(plain.read_current_files(data_dir)), "hospital_id"
    )
    expected = [
        {
            "hospital_id": hospital_id,
            "action": (
                "inserted"
                if hospital_id not in existing
                else "replaced" if hospital_id in incoming else "kept"
            ),
            "rows_before": len(existing.get(hospital_id, [])),
            "rows_after": len(rows),
            **plain.compute_cash_totals(rows),
        }
        for hospital_id, rows in (existing | incoming).items()
    ]
    assert_same_rows(runs.upsert_staged_hospitals(spark, data_dir), expected)


def test_upsert_is_idempotent_and_does_not_rewrite_existing_files(
    table, registry, warehouse
):
    warehouse.staged.overwrite(
        table(
            "standard_charges",
            [charge(hospital_id, cash=1.0) for hospital_id in "aabbcx"],
        )
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.staged.path).glob("*.parquet")
    }
    contents = {
        "a": csv_file("A", {"1": 5}),
        "b": b"{",
        "c": json_file("C", {}),
        "d": json_file("D", {"1": 7}),
    }
    raw_files_df = table(
        "raw_files",
        [
            raw_file_row(hospital_id, "2026-01-01", "p.csv", content)
            for hospital_id, content in contents.items()
        ],
    )
    for _ in range(2):
        stage.upsert(registry, raw_files_df, warehouse)
        assert collect_cash_prices(warehouse.staged.read()) == [
            ("a", 5),
            ("b", 1),
            ("b", 1),
            ("c", 1),
            ("d", 7),
            ("x", 1),
        ]
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }


def test_backfill_reports_row_counts_for_every_snapshot(spark, data_dir):
    registered_ids = {
        row["hospital_id"] for row in read_table_rows(data_dir, "hospitals")
    }
    expected = []
    for file in plain.select_preferred_files(
        read_table_rows(data_dir, "raw_files"), "hospital_id", "snapshot_date"
    ):
        parsed = plain.read(file["content"])
        staged_rows = plain.staged([file])
        counts = {"parsed_rows": len(parsed.records), "staged_rows": len(staged_rows)}
        counts |= select_columns(plain.compute_cash_totals(staged_rows), "cash_rows")
        if file["hospital_id"] in registered_ids:
            metadata = {"file_format": parsed.file_format, "readable": parsed.readable}
            expected.append(
                select_columns(file, "hospital_id", "snapshot_date", "file_path")
                | metadata
                | counts
            )
    assert_same_rows(runs.backfill_snapshots(spark, data_dir), expected)


def test_reloading_a_snapshot_replaces_only_its_rows(table, registry, warehouse):
    def run_backfill(contents_by_date):
        files = [
            raw_file_row("a", date, "p.csv", content)
            for date, content in contents_by_date.items()
        ]
        history.backfill(registry, table("raw_files", files), warehouse)

    run_backfill(
        {f"2026-0{month}-01": csv_file("A", {"1": month}) for month in (1, 2, 3)}
    )
    run_backfill({"2026-02-01": csv_file("A", {"1": 20}), "2026-03-01": b"gone"})
    assert collect_cash_prices(history.get_charge_history_table(warehouse).read()) == [
        ("a", 1),
        ("a", 20),
    ]
    quarantined = (
        warehouse.report("quarantined_files").select("file_path", "problem").collect()
    )
    assert quarantined == [("raw/a/2026-03-01/p.csv", "fewer than three CSV records")]
