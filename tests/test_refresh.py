"""Tests for building, updating and exporting the marts, individually and as part of a full refresh."""

import json
from pathlib import Path

from chargelens.operators.models import Models
from chargelens.plans import build, refresh, stage
from chargelens.plans.warehouse import CASH_VS_NEGOTIATED, COMPARISON, VARIATION
from chargelens.queries import runs
from chargelens.sources.tables import read_tables
from tests.support import plain
from tests.support.build import (
    build_arrow_table,
    charge,
    csv_file,
    json_file,
    raw_file_row,
    write_input_tables,
)
from tests.support.compare import assert_same_rows, run_sql_query, read_table_rows
from tests.support.plain import select_columns

# Two services that produce the same service key, which fails the service dimension's uniqueness check.
KEY_COLLISION_CSV = (
    b"version\n1\ndescription,code|1,code|1|type\nStay,123-MS,DRG\nStay,123,MS-DRG\n"
)


def over(charges, query_name, data_dir):
    return run_sql_query(
        query_name,
        data_dir,
        standard_charges=build_arrow_table("standard_charges", charges),
    )


def expected_merged_charges(data_dir):
    incoming = plain.staged(plain.read_current_files(data_dir))
    refreshed_ids = {row["hospital_id"] for row in incoming}
    return incoming + [
        row
        for row in read_table_rows(data_dir, "standard_charges")
        if row["hospital_id"] not in refreshed_ids
    ]


def read_exported_rows(warehouse, export_name):
    pages = sorted(Path(warehouse.path("exports", export_name)).glob("*.json"))
    return [row for page in pages for row in json.loads(page.read_text())]


def test_refresh_exports_comparable_services(spark, data_dir):
    expected = over(
        plain.staged(plain.read_current_files(data_dir)),
        "comparable_services",
        data_dir,
    )
    assert expected
    assert_same_rows(runs.refresh_warehouse(spark, data_dir), expected)


def test_failed_check_leaves_marts_and_exports_unchanged(spark, table, warehouse):
    registry_df = table("hospitals", [{"hospital_id": name} for name in "ab"])
    files = [
        raw_file_row("a", "2026-01-01", "p.csv", csv_file("A", {"1": 10, "2": 10})),
        raw_file_row("b", "2026-01-01", "p.json", json_file("B", {"1": 20, "2": 50})),
    ]
    assert refresh.refresh(
        registry_df, table("raw_files", files), warehouse
    ).build.succeeded
    assert (
        spark.sql(
            "SELECT count(*) FROM fct_standard_charges JOIN dim_service USING (service_key)"
        ).first()[0]
        == 4
    )
    assert read_exported_rows(warehouse, "cash_vs_negotiated") == []
    assert (
        read_exported_rows(warehouse, "hospitals")[0]["mrf_last_updated"]
        == "2026-01-15"
    )

    files.append(raw_file_row("b", "2026-02-01", "p.csv", KEY_COLLISION_CSV))
    failed_run = refresh.refresh(registry_df, table("raw_files", files), warehouse)
    assert (
        failed_run.build.statuses["dim_service"],
        failed_run.build.statuses[VARIATION],
    ) == ("failed", "skipped")
    assert not failed_run.exports
    assert warehouse.mart(COMPARISON).count() == 4
    assert [
        row["spread_ratio"] for row in read_exported_rows(warehouse, "variation")
    ] == [5.0, 2.0]


def test_refresh_returns_no_rows_when_check_fails(spark, tmp_path):
    files = [raw_file_row("a", "2026-02-01", "p.csv", KEY_COLLISION_CSV)]
    result_df = runs.refresh_warehouse(
        spark,
        write_input_tables(tmp_path, hospitals=[{"hospital_id": "a"}], raw_files=files),
    )
    assert (result_df.count(), result_df.columns[0]) == (0, "service_key")


def test_warning_does_not_fail_build(table, warehouse):
    assert build.build(
        table("standard_charges", [charge("a", gross_charge=-1.0)]), warehouse
    ).succeeded
    violations = (
        warehouse.report("checks")
        .filter("failures > 0")
        .select("check_name", "status")
        .collect()
    )
    assert violations == [("accepted_range", "warn")]


def test_failed_staging_check_skips_downstream_models(table, warehouse):
    build_result = build.build(
        table("standard_charges", [charge("a", description=None)]), warehouse
    )
    summary = {
        row.model: (row.status, row.n_rows) for row in build_result.summary().collect()
    }
    assert summary.pop("stg_standard_charges") == ("failed", 1)
    assert list(summary.values()) == [("skipped", None)] * 6


def test_monthly_refresh_uses_new_files_and_falls_back_to_existing_files(
    spark, data_dir
):
    hospitals, *fetch_tables = [
        read_table_rows(data_dir, name)
        for name in ("hospitals", "pointer_responses", "downloads")
    ]
    landed_files = {
        row["file_path"]: row
        for row in plain.select_best_downloads(hospitals, *fetch_tables)
        if row["outcome"] == "landed"
    }
    files_by_path = {
        file["file_path"]: file for file in read_table_rows(data_dir, "raw_files")
    } | landed_files
    current_files = {
        file["hospital_id"]: file | {"is_new": file["file_path"] in landed_files}
        for file in plain.select_current_files(hospitals, files_by_path.values())
    }
    expected = [
        row
        | select_columns(
            current_files[row["hospital_id"]], "snapshot_date", "file_name", "is_new"
        )
        for row in over(
            plain.staged(current_files.values()), "hospital_quality", data_dir
        )
    ]
    assert {row["is_new"] for row in expected} == {True, False}
    assert_same_rows(runs.monthly_refresh(spark, data_dir), expected)


def test_update_marts_reports_variation_changes(spark, sample_dir):
    before = {row["service_key"]: row for row in run_sql_query(VARIATION, sample_dir)}
    after = {
        row["service_key"]: row
        for row in over(expected_merged_charges(sample_dir), VARIATION, sample_dir)
    }

    def get_change_type(key):
        if key in before and key in after:
            return "unchanged" if before[key] == after[key] else "updated"
        return "inserted" if key in after else "deleted"

    expected = [
        row | {"change": get_change_type(key)} for key, row in (before | after).items()
    ]
    assert_same_rows(runs.update_marts(spark, sample_dir), expected)


def test_incremental_update_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    charges_df, hospitals_df, files_df = read_tables(
        spark, awkward_dir, "standard_charges", "hospitals", "raw_files"
    )
    build.write_marts(
        Models(warehouse.staged.overwrite(charges_df)).comparison, warehouse
    )
    incoming = stage.upsert(hospitals_df, files_df, warehouse)
    build.update_marts(incoming, warehouse)
    assert {
        row.change for row in build.update_marts(incoming, warehouse).collect()
    } == {"unchanged"}
    for name in (COMPARISON, VARIATION, CASH_VS_NEGOTIATED):
        assert_same_rows(
            warehouse.mart(name),
            over(expected_merged_charges(awkward_dir), name, awkward_dir),
        )
