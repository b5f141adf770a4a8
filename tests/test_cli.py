"""Tests for the CLI, using a YAML registry and an on-disk raw store."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargelens.cli import main
from chargelens.sources.registry import read_registry
from tests.support.build import csv_file, json_file

REGISTRY = """
hospitals:
  - {id: 010, name: North, system: null, domain: north.example, city: Ayr, state: NO, mrf_url: }
  - {id: south}
"""


@pytest.fixture
def registry(tmp_path):
    path = tmp_path / "hospitals.yaml"
    path.write_text(REGISTRY)
    return str(path)


def test_registry_values_are_read_as_strings(spark, registry):
    assert read_registry(spark, registry).collect() == [
        ("010", "North", None, "north.example", "Ayr", "NO", None),
        ("south", None, None, None, None, None, None),
    ]


def test_registry_rejects_duplicate_ids(spark, registry):
    Path(registry).write_text(REGISTRY + "  - {id: south}\n")
    with pytest.raises(ValueError, match="an id of its own"):
        read_registry(spark, registry)


def test_stage_build_update_and_export(warehouse, registry):
    def write_raw_file(name, content):
        path = Path(warehouse.path("raw", name))
        path.parent.mkdir(parents=True)
        path.write_bytes(content)

    def run(command, *options):
        return main([command, "--warehouse", warehouse.root, *options])

    write_raw_file("010/2026-01-01/p.csv", csv_file("North", {"1": 10}))
    write_raw_file("south/2026-01-01/p.json", json_file("South", {"1": 20}))
    assert (
        run("build"),
        run("export"),
        run("stage", "--registry", registry, "--hospital", "west"),
    ) == (1, 1, 1)
    assert (run("stage", "--registry", registry), run("build")) == (0, 0)

    write_raw_file("south/2026-02-01/p.json", json_file("South", {"1": 70}))
    assert (
        run("update", "--registry", registry, "--hospital", "south"),
        run("export"),
    ) == (0, 0)
    [page] = Path(warehouse.path("exports", "variation")).glob("*.json")
    assert [row["spread_ratio"] for row in json.loads(page.read_text())] == [7.0]

    assert (run("compact", "--registry", registry), run("cards")) == (0, 0)
    assert sorted(
        pq.read_table(warehouse.staged.path)["discounted_cash"].to_pylist()
    ) == [10, 70]


def test_list_and_query_commands(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "top_spread_services" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "top_spread_services",
                "--data",
                sample_dir,
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "top").num_rows == 6
