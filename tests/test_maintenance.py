"""Tests for compacting the staged table and publishing validated loads."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargelens.plans import stage
from chargelens.plans.build import MARTS
from chargelens.plans.publish import publish_load
from chargelens.queries import runs
from chargelens.sources import load_table
from tests.support import plain
from tests.support.build import build_arrow_table, charge, csv_file, raw_file_row
from tests.support.compare import assert_same_rows, run_sql_query, read_table_rows


def collect_cash_prices(df):
    return sorted(df.select("hospital_id", "discounted_cash").collect())


def build_raw_files_table(table, hospital_id, cash_price):
    return table(
        "raw_files",
        [
            raw_file_row(
                hospital_id,
                "2026-01-01",
                "p.csv",
                csv_file("General", {"1": cash_price}),
            )
        ],
    )


def apply_load(existing_rows, incoming_rows):
    by_hospital = plain.group_by(existing_rows, "hospital_id") | plain.group_by(
        incoming_rows, "hospital_id"
    )
    return [row for hospital_rows in by_hospital.values() for row in hospital_rows]


def test_compaction_recovers_from_failure_and_keeps_only_current_rows(
    spark, table, warehouse, monkeypatch
):
    registry_df = table("hospitals", [{"hospital_id": name} for name in "abc"])
    staged = warehouse.staged
    staged.overwrite(
        table("standard_charges", [charge(name, cash=1.0) for name in "abccx"])
    )
    stage.upsert(registry_df, build_raw_files_table(table, "a", 2), warehouse)
    original_store = load_table.store

    def fail_during_rewrite(df, path):
        if path != staged.path:
            return original_store(df, path)
        original_store(df.limit(1), path)
        raise OSError("the job is lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the job is lost"
    ):
        patch.setattr(load_table, "store", fail_during_rewrite)
        stage.compact(registry_df, warehouse)
    assert warehouse.report("removed_hospitals").collect() == [("x", 1)]
    stage.upsert(registry_df, build_raw_files_table(table, "b", 3), warehouse)
    expected = [("a", 2), ("b", 3), ("c", 1), ("c", 1)]
    assert collect_cash_prices(staged.read()) == expected

    stage.compact(registry_df, warehouse)
    assert (
        collect_cash_prices(spark.read.parquet(staged.path))
        == collect_cash_prices(staged.read())
        == expected
    )
    parts = [pq.read_table(path) for path in Path(staged.path).rglob("*.parquet")]
    assert sum(
        len(part) for part in parts if "discounted_cash" in part.column_names
    ) == len(expected)
    assert {row.hospital_id for row in staged.ledger().collect()} == {"a", "b"}


def test_batched_staging_removes_same_hospitals_as_full_run(table, warehouse):
    warehouse.staged.overwrite(
        table(
            "standard_charges",
            [charge(name, cash=1.0) for name in ("a", "no_file", "gone")],
        )
    )
    registry_df = table(
        "hospitals", [{"hospital_id": name} for name in ("a", "no_file")]
    )
    stage.stage_in_batches(registry_df, build_raw_files_table(table, "a", 2), warehouse)
    assert collect_cash_prices(warehouse.staged.read()) == [("a", 2)]
    outcomes_df = stage.get_staging_outcomes(registry_df, warehouse).select(
        "hospital_id", "outcome"
    )
    assert dict(outcomes_df.collect()) == {"a": "staged", "no_file": "no_file"}


def test_compacted_table_has_current_rows_of_registered_hospitals(spark, awkward_dir):
    registered_ids = {
        row["hospital_id"] for row in read_table_rows(awkward_dir, "hospitals")
    }
    rows = apply_load(
        read_table_rows(awkward_dir, "standard_charges"),
        plain.staged(plain.read_current_files(awkward_dir)),
    )
    expected = [row for row in rows if row["hospital_id"] in registered_ids]
    assert_same_rows(runs.compact_staged_table(spark, awkward_dir), expected)


def test_rejected_load_leaves_published_data_unchanged(table, warehouse):
    def publish_rows(*rows):
        return publish_load(table("standard_charges", rows), warehouse)

    def get_published_mtimes():
        paths = [
            path
            for layer in ("staging", "marts", "exports")
            for path in Path(warehouse.root, layer).rglob("*")
        ]
        return {path: path.stat().st_mtime_ns for path in paths}

    assert publish_rows(charge("a", cash=10.0), charge("b", cash=20.0)).accepted
    mtimes_before = get_published_mtimes()
    decision = publish_rows(
        charge("a", cash=1.0, hospital_name="One"),
        charge("a", cash=1.0, hospital_name="Another"),
    )
    assert not decision.accepted and get_published_mtimes() == mtimes_before
    assert decision.report.filter("failures > 0").select(
        "model", "check_name"
    ).collect() == [("dim_hospital", "unique")]

    assert publish_rows(charge("b", cash=50.0)).accepted
    assert collect_cash_prices(warehouse.staged.read()) == [("a", 10), ("b", 50)]
    pages = Path(warehouse.path("exports", "variation")).glob("*.json")
    assert [
        row["spread_ratio"] for page in pages for row in json.loads(page.read_text())
    ] == [5.0]


def test_mart_row_counts_match_full_rebuild_after_each_load(spark, sample_dir):
    lines_by_hospital = plain.group_by(
        read_table_rows(sample_dir, "charge_lines"), "hospital_id"
    )
    latest_dates = {
        hospital_id: max(line["snapshot_date"] for line in lines)
        for hospital_id, lines in lines_by_hospital.items()
    }
    loads = [
        [
            row
            for row in run_sql_query("usable_charges", sample_dir)
            if row["snapshot_date"] == latest_dates[row["hospital_id"]]
        ],
        plain.staged(plain.read_current_files(sample_dir)),
    ]
    reports = plain.group_by(
        runs.publish_checked_loads(spark, sample_dir).collect(), "load_no"
    )

    def count_model_rows(model, rows):
        return len(
            run_sql_query(
                model,
                sample_dir,
                standard_charges=build_arrow_table("standard_charges", rows),
            )
        )

    published_rows = read_table_rows(sample_dir, "standard_charges")
    for load_no, load in enumerate(loads, start=1):
        accepted = all(row.status != "error" for row in reports[load_no])
        published_rows = (
            apply_load(published_rows, load) if accepted else published_rows
        )
        mart_counts = [count_model_rows(name, published_rows) for name in MARTS]
        assert [row[6:] for row in reports[load_no]] == [
            (accepted, len(published_rows), *mart_counts)
        ] * 8
