"""Tests for LoadTable, the scorecard CSV and the JSON exports."""

import csv
import json
from pathlib import Path

from chargelens.schemas import LONG, SCORECARD_SCHEMA, TEXT, build_schema
from chargelens.sources.json_export import (
    profile_json_arrays,
    read_json_arrays,
    write_json_arrays,
)
from chargelens.sources.load_table import LoadTable
from chargelens.sources.scorecard_csv import write_scorecard
from tests.support.build import day
from tests.support.compare import assert_same_rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash\\",
    "Clínica 🩸",
    "#1",
    "null",
]


def test_loads_are_written_incrementally_until_compaction(spark, tmp_path):
    schema = build_schema(key=TEXT, value=LONG)
    table = LoadTable(
        spark, str(tmp_path / "table"), schema, ["key"], build_schema(note=LONG)
    )
    assert table.read().isEmpty() and table.ledger().isEmpty()

    expected = {"a": [1, 1], "b": [2], "c": [3]}
    expected_ledger = {}

    def to_rows(values_by_key):
        return [
            (key, value) for key, values in values_by_key.items() for value in values
        ]

    table.overwrite(spark.createDataFrame(to_rows(expected), schema))
    for load_index, load in enumerate(
        [{"a": [4], "d": [5, 5]}, {"b": []}, {"a": [6]}, {"b": [7]}]
    ):
        ledger_df = spark.createDataFrame(
            [(key, load_index) for key in load], "key string, note long"
        )
        table.replace(spark.createDataFrame(to_rows(load), schema), ledger_df)
        expected = expected | load
        expected_ledger = expected_ledger | dict.fromkeys(load, load_index)
        assert sorted(table.read().collect()) == sorted(to_rows(expected))
    assert dict(table.ledger().collect()) == expected_ledger
    load_row_counts = [
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("table/_loads/*/rows"))
    ]
    assert load_row_counts == [3, 0, 1, 1]

    table.compact()
    assert (
        sorted(spark.read.parquet(table.path).collect())
        == sorted(table.read().collect())
        == sorted(to_rows(expected))
    )
    assert dict(table.ledger().collect()) == expected_ledger and not list(
        tmp_path.glob("table.compaction/*/*.parquet")
    )

    table.overwrite(spark.createDataFrame([("z", 0)], schema))
    assert table.read().collect() == [("z", 0)] and table.ledger().isEmpty()


def test_scorecard_csv_round_trips_and_is_sorted(spark, tmp_path):
    rows = [
        (f"h{9 - index}", text, "2.0", 1, 0.1, 100.0, 0.0, None, 2, 3)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    scorecard_df = spark.createDataFrame(rows, SCORECARD_SCHEMA)
    assert_same_rows(write_scorecard(scorecard_df, str(tmp_path / "csv")), scorecard_df)
    hospital_ids = []
    for path in sorted(tmp_path.glob("csv/*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            hospital_ids += [record["hospital_id"] for record in csv.DictReader(file)]
    assert hospital_ids == sorted(row[0] for row in rows)


def arrays_in(export_dir):
    return [
        json.loads(path.read_text(encoding="utf-8"))
        for path in sorted(Path(export_dir).glob("part-*"))
    ]


def test_json_arrays_preserve_order_nulls_and_types(spark, tmp_path):
    rows = [
        (index, text, day("2026-01-02"), index / 4, index == 0)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = spark.createDataFrame(
        rows, "n long, text string, date date, price double, flag boolean"
    )
    path = str(tmp_path / "export")
    write_json_arrays(df.orderBy(df.n.desc()), path, objects_per_file=4)

    assert [len(array) for array in arrays_in(path)] == [4, 4, 2]
    records = [record for array in arrays_in(path) for record in array]
    assert [record["text"] for record in records] == EDGE_CASE_STRINGS[::-1]
    assert records[-1] == {
        "n": 0,
        "text": None,
        "date": "2026-01-02",
        "price": 0.0,
        "flag": True,
    }
    assert_same_rows(read_json_arrays(spark, path, df.schema), df)


def test_empty_dataset_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "export")
    df = spark.range(5)
    write_json_arrays(df, path)
    write_json_arrays(df.limit(0), path)
    assert arrays_in(path) == [[]]
    assert read_json_arrays(spark, path, df.schema).isEmpty()
    assert profile_json_arrays(spark, path, df.schema).isEmpty()
