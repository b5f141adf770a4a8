"""Tests for resolving URLs, unpacking payloads and landing files in the raw store."""

import gzip
from pathlib import Path

import pytest

from chargelens.operators import file_audits
from chargelens.plans.acquire import acquire, unpack_downloads
from chargelens.plans.stage import stage
from chargelens.queries import files, runs, streams
from chargelens.sources.raw_store import upsert_files, read_raw_store
from chargelens.sources.tables import read_tables
from tests.support import plain
from tests.support.awkward import EDGE_CASE_FILES
from tests.support.build import (
    csv_file,
    day,
    download,
    json_file,
    raw_file_row,
    write_input_tables,
    zip_bytes,
)
from tests.support.compare import assert_same_rows, read_table_rows
from tests.support.plain import select_columns


def read_raw_files(warehouse):
    raw_dir = Path(warehouse.root, "raw")
    return {
        str(path.relative_to(raw_dir)): path.read_bytes()
        for path in raw_dir.rglob("*")
        if path.is_file()
    }


def test_resolve_mrf_urls_matches_reference(spark, data_dir):
    expected = plain.resolve_urls(
        read_table_rows(data_dir, "hospitals"),
        read_table_rows(data_dir, "pointer_responses"),
    )
    assert_same_rows(files.resolve_mrf_urls(spark, data_dir), expected)


def test_unpack_snapshots_matches_reference(spark, data_dir):
    columns = (
        "download_id",
        "hospital_id",
        "snapshot_date",
        "outcome",
        "file_name",
        "size_bytes",
        "sha256",
    )
    expected = [
        select_columns(plain.unpacked(row), *columns)
        for row in read_table_rows(data_dir, "downloads")
    ]
    assert_same_rows(files.unpack_snapshots(spark, data_dir), expected)


def test_acquire_snapshots_matches_reference(spark, data_dir):
    tables = [
        read_table_rows(data_dir, name)
        for name in ("hospitals", "pointer_responses", "downloads")
    ]
    columns = (
        "hospital_id",
        "mrf_url",
        "outcome",
        "download_id",
        "snapshot_date",
        "file_name",
        "size_bytes",
    )
    assert_same_rows(
        runs.acquire_snapshots(spark, data_dir),
        [select_columns(row, *columns) for row in plain.select_best_downloads(*tables)],
    )


def test_acquire_lands_only_best_download_and_preserves_other_snapshots(
    table, warehouse
):
    url = "https://a.example/p.csv.gz?v=2"
    registry = table("hospitals", [{"hospital_id": "a", "mrf_url": url}]), table(
        "pointer_responses", []
    )
    june = download(1, "a", url, gzip.compress(b"june")) | {
        "snapshot_date": day("2026-06-01")
    }
    july = [
        download(2, "a", url, gzip.compress(b"early"), at="08:00"),
        download(3, "a", url, gzip.compress(b"july"), at="09:00"),
        download(4, "a", url, b"busy", status=503, at="10:00"),
        download(5, "a", "https://a.example/outdated.csv", b"old"),
        download(6, "stray", url, gzip.compress(b"not ours")),
    ]
    for downloads in ([june], july, july):
        acquire(*registry, table("downloads", downloads), warehouse)
    assert read_raw_files(warehouse) == {
        "a/2026-06-01/p.csv": b"june",
        "a/2026-07-01/p.csv": b"july",
    }


def test_nested_gzip_is_decompressed_once_and_not_recompressed(table, warehouse):
    inner = gzip.compress(b"prices")
    unpack_downloads(
        table(
            "downloads",
            [download(1, "a", "https://a.example/p.gz.gz", gzip.compress(inner))],
        ),
        warehouse,
    )
    assert read_raw_files(warehouse) == {"a/2026-07-01/p.gz": inner}


def test_raw_store_prevents_path_traversal(spark, table, warehouse):
    # Synthetic IDs and file names that attempt path traversal.
    downloads = [
        download(1, "../outside", "https://a.example/p.csv", b"x"),
        download(2, "a", "https://a.example/..", b"x"),
        download(
            4, "a", "https://a.example/p.zip", zip_bytes({"../../up.csv": b"safe"})
        ),
    ]
    report = unpack_downloads(table("downloads", downloads), warehouse).orderBy(
        "download_id"
    )
    assert [row.outcome for row in report.collect()] == ["landed"] * 3
    stored_paths = sorted(read_raw_files(warehouse))
    assert stored_paths == [
        "%=..%2Foutside/2026-07-01/p.csv",
        "a/2026-07-01/%=..",
        "a/2026-07-01/up.csv",
    ]
    listed_files = (
        read_raw_store(spark, warehouse.root)
        .select("hospital_id", "file_name")
        .collect()
    )
    assert sorted(listed_files) == [
        ("../outside", "p.csv"),
        ("a", ".."),
        ("a", "up.csv"),
    ]


def test_names_exceeding_filesystem_limit_are_landed_and_staged(
    spark, warehouse, tmp_path
):
    hospital_id, name = "é" * 200, "n" * 300 + ".csv"
    url = f"https://a.example/p?signature=x/{name}"
    content = csv_file("A", {"1": 10})
    registry = [{"hospital_id": hospital_id, "mrf_url": url}]
    input_dir = write_input_tables(
        tmp_path, hospitals=registry, downloads=[download(1, hospital_id, url, content)]
    )
    tables = read_tables(
        spark, input_dir, "hospitals", "pointer_responses", "downloads"
    )
    for report in (
        acquire(*tables, warehouse),
        files.unpack_snapshots(spark, input_dir),
    ):
        assert report.select("outcome", "file_name", "size_bytes").collect() == [
            ("landed", name, len(content))
        ]
    assert streams.stream_download_health(spark, input_dir).select(
        "n_landed", "bytes_landed"
    ).first() == (1, len(content))

    raw_files = read_raw_store(spark, warehouse.root)
    assert raw_files.select("file_path").collect() == [
        (f"raw/{hospital_id}/2026-07-01/{name}",)
    ]
    assert stage(tables[0], raw_files, warehouse).charges.select(
        "hospital_id"
    ).collect() == [(hospital_id,)]


def test_acquire_does_not_read_unneeded_payloads(table, warehouse):
    url = "https://a.example/p.csv"
    rows = [
        download(1, "a", url, b"x", at="09:00"),
        download(2, "a", url, None, at="08:00"),
    ]
    rows += [
        download(3, "a", f"{url}?outdated", None, at="10:00"),
        download(4, "stray", url, None),
    ]
    missing_location = "if(content IS NULL, struct('file:///' AS store, 'no/such/payload' AS path), NULL) AS location"
    registry = table("hospitals", [{"hospital_id": "a", "mrf_url": url}]), table(
        "pointer_responses", []
    )
    report = acquire(
        *registry, table("downloads", rows).selectExpr("*", missing_location), warehouse
    )
    assert report.select("outcome", "download_id").collect() == [("landed", 1)]


@pytest.mark.parametrize(
    "audit",
    [
        file_audits.file_formats,
        file_audits.header_positions,
        file_audits.repeated_files,
    ],
)
def test_audit_results_match_for_on_disk_and_inline_content(
    spark, table, warehouse, audit
):
    wide_csv = b"a\nb\n" + b"column," * 2000 + b"last\n1\n"
    contents = [wide_csv, *EDGE_CASE_FILES] * 2
    rows = [
        raw_file_row("a", "2026-01-01", f"{index}.csv", content)
        for index, content in enumerate(contents)
    ]
    for row in rows[: len(rows) // 2]:
        path = Path(warehouse.root, row["file_path"])
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"])
    inline_files = table("raw_files", rows)
    assert_same_rows(
        audit(upsert_files(inline_files, read_raw_store(spark, warehouse.root))),
        audit(inline_files),
    )


@pytest.mark.usefixtures("as_if_large")
def test_on_disk_raw_store_is_listed_and_staged(spark, table, warehouse):
    contents = {
        "a/2026-01-01/old.csv": csv_file("A", {"9": 9}),
        "a/2026-02-01/_prices: new%20.csv": csv_file("A", {"1": 10, "2": 20}),
        "b/2026-02-01/prices.json": json_file("B", {"1": 30, "2": 40}),
        "c/2026-01-01/old.csv": csv_file("C", {"9": 9}),
        "c/2026-02-01/empty.csv": b"",
    }
    ignored_files = {"a/drafts/p.csv": b"x", "a/left.partial": b"x", "readme.txt": b"x"}
    for name, content in (contents | ignored_files).items():
        path = Path(warehouse.root, "raw", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    raw_files = read_raw_store(spark, warehouse.root)
    assert {row.file_path: row.size_bytes for row in raw_files.collect()} == {
        f"raw/{name}": len(content) for name, content in contents.items()
    }
    staged = stage(
        table("hospitals", [{"hospital_id": name} for name in "abc"]),
        raw_files,
        warehouse,
    )
    prices = sorted(staged.charges.select("hospital_id", "discounted_cash").collect())
    assert prices == [("a", 10), ("a", 20), ("b", 30), ("b", 40)]
    assert staged.report.filter("outcome = 'unreadable'").first().hospital_id == "c"
