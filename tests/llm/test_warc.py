"""Tests for WARC records in ZIP packages. The pages and deliberately corrupted packages are synthetic."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from chargelens.llm import queries, sql
from chargelens.llm.warc_reader import list_packages, read_indexes, read_records
from chargelens.llm.warc_writer import write_packages
from chargelens.llm.zip_directory import (
    CorruptArchiveError,
    read_directory,
    stream_member,
)
from tests.support.compare import assert_same_rows


def test_edge_case_pages_round_trip(spark, tmp_path):
    shared = "é" * 50
    small = "x" * 99
    record_like = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"
    payloads = [
        shared,
        shared,
        small,
        small,
        None,
        "",
        record_like,
        "long 🩸 " * 400_000,
    ]
    rows = [
        (key - 1, f"https://a.example/{key}", html) for key, html in enumerate(payloads)
    ]
    rows += [
        rows[1],
        (None, None, shared),
        (9, "https://a.example/ x\r\nWARC-Type: forged", "y"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS digest")
    packages_df = write_packages(
        pages_df, str(tmp_path / "my archive"), package_bytes=600
    )

    records = (
        read_records(read_indexes(packages_df.union(packages_df)))
        .orderBy("page_id")
        .collect()
    )
    expected = sorted(rows, key=lambda row: -9 if row[0] is None else row[0])
    assert [(row.page_id, row.payload.decode()) for row in records] == [
        (key, html or "") for key, _, html in expected
    ]
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type != "response"
    ]
    assert revisits == [(None, -1), (0, -1), (0, -1)]
    assert (records[0].url, records[-1].url) == (
        "about:blank",
        "https://a.example/%20x%0D%0AWARC-Type:%20forged",
    )

    assert read_indexes(list_packages(spark, str(tmp_path))).count() == len(rows)
    for path in tmp_path.rglob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_empty_input_returns_no_records(spark, tmp_path):
    packages_df = write_packages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path),
    )
    assert read_records(read_indexes(packages_df)).collect() == []


def test_reads_only_selected_byte_ranges_from_third_party_package(spark, tmp_path):
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:a\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    byte_ranges = {"urn:broken": (0, 7), "urn:a": (7, len(valid_record))}
    entries = [
        {"url": url, "filename": "a.warc", "offset": str(offset), "length": length}
        for url, (offset, length) in byte_ranges.items()
    ]
    index = b"".join(
        gzip.compress(f"key 2026 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as package:
        package.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc", b"garbage" + valid_record)

    entries = read_indexes(list_packages(spark, str(tmp_path)))
    selected_df = read_records(entries.filter("url = 'urn:a'")).select(
        "record_type", "url", "payload", "page_id"
    )
    assert selected_df.collect() == [("resource", "urn:a", b"hi", None)]
    with pytest.raises(PythonException, match="other.zip"):
        read_records(entries).collect()


def make_zip_archive(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"a false end record" * 2
        for index, (name, data) in enumerate(members.items()):
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if index % 2 else zipfile.ZIP_STORED
            )
    return buffer.getvalue()


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 1000, 4])
def test_members_are_located_with_and_without_zip64(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    members = {
        "a": b"stored" * 500,
        "é/b": b"deflated" * 500_000,
        "c": b"small",
        "empty": b"",
    }
    content = make_zip_archive(members)
    assert (b"PK\x06\x06" in content) == (zip64_limit <= 1000)
    file = pa.BufferReader(content)
    assert {
        member.name: b"".join(stream_member(file, member))
        for member in read_directory(file)
    } == members


@pytest.mark.parametrize(
    "damage",
    [
        lambda _: b"",
        lambda archive: archive[:-50],
        lambda archive: b"shifted" + archive,
    ],
)
def test_corrupt_central_directory_raises_error(damage):
    with pytest.raises(CorruptArchiveError):
        read_directory(pa.BufferReader(damage(make_zip_archive({"a": b"x"}))))


def test_archived_pages_match_sql_on_sample(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir), sample_sql(sql.ARCHIVED_PAGES)
    )
