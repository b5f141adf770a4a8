"""Tests for HTTP fetching, using stubbed responses and no network access."""

import gzip
import io
from pathlib import Path

from chargelens.plans.acquire import acquire, fetch
from chargelens.settings import MIB
from chargelens.sources.web import http_get
from tests.support.build import zip_bytes


def test_fetched_responses_are_stored_and_can_be_landed(table, warehouse):
    responses = {
        "https://shared.example/cms-hpt.txt": (404, None),
        "https://www.shared.example/cms-hpt.txt": (
            200,
            b"name: caf\xe9\nmrf-url: https://cdn.example/p.csv.gz\n",
        ),
        "https://cdn.example/p.csv.gz": (200, gzip.compress(b"prices")),
    }
    hospitals_df = table(
        "hospitals",
        [
            {"hospital_id": "a", "web_domain": "shared.example"},
            {"hospital_id": "b", "web_domain": "shared.example", "mrf_url": ""},
            {
                "hospital_id": "c",
                "web_domain": "own.example",
                "mrf_url": "https://down.example/p.csv",
            },
            {"hospital_id": "d"},
        ],
    )

    def fake_http_get(url):
        status, body = responses.get(url, (None, None))
        return status, body and io.BytesIO(body)

    pointers_df, downloads_df = fetch(hospitals_df, warehouse, fake_http_get)
    assert sorted(pointers_df.select("host_rank", "http_status").collect()) == [
        (0, 404),
        (1, 200),
    ]

    outcomes = dict(
        acquire(hospitals_df, pointers_df, downloads_df, warehouse)
        .select("hospital_id", "outcome")
        .collect()
    )
    assert outcomes == {"a": "landed", "b": "landed", "c": "http_error", "d": "no_url"}
    assert [
        path.read_bytes() for path in Path(warehouse.root).glob("raw/*/*/p.csv")
    ] == [b"prices"] * 2


def test_payloads_are_streamed_to_storage_and_failures_are_isolated(table, warehouse):
    payload_size = 20 * MIB + 1

    def fake_http_get(url):
        class FakeResponseBody(io.RawIOBase):
            length = payload_size

            def read(self, size=-1):
                if not 0 < size <= MIB:
                    raise MemoryError("too large to read at once")
                if self.length < payload_size and url.endswith("reset.csv"):
                    raise ConnectionResetError
                bytes_read = (
                    0
                    if self.length < payload_size and url.endswith("short.csv")
                    else min(size, self.length)
                )
                self.length -= bytes_read
                return b"x" * bytes_read

        return 200, io.BytesIO(archive) if url.endswith(".zip") else FakeResponseBody()

    archive = zip_bytes({"p.csv": b"prices"})
    file_names = ("large.csv", "reset.csv", "short.csv", "p.zip")
    hospitals_df = table(
        "hospitals",
        [
            {"hospital_id": name, "mrf_url": f"https://a.example/{name}"}
            for name in file_names
        ],
    )
    pointers_df, downloads_df = fetch(hospitals_df, warehouse, fake_http_get)
    assert downloads_df.filter("content IS NOT NULL").isEmpty()
    report_df = (
        acquire(hospitals_df, pointers_df, downloads_df, warehouse)
        .orderBy("hospital_id")
        .select("outcome", "size_bytes")
    )
    assert report_df.collect() == [
        ("landed", payload_size),
        ("landed", 6),
        ("http_error", None),
        ("http_error", None),
    ]
    assert not list(Path(warehouse.root).rglob("*.partial"))


def test_http_get_rejects_local_file_and_malformed_urls():
    assert http_get(Path(__file__).as_uri()) == (None, None)
    assert http_get("https://") == (None, None)
