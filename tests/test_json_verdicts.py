"""Tests that JSON ingestion is all-or-nothing per file, regardless of size. The malformed inputs are synthetic."""

import json

import pytest

from chargelens.plans import history, stage
from chargelens.queries import files
from chargelens.settings import FILE_PART_BYTES
from chargelens.sources.tables import read_tables
from tests.support.build import charge, raw_file_row, write_input_tables

ITEM = '{"description":"x","code_information":[{"code":"1","type":"CPT"}],"standard_charges":[{"gross_charge":%s}]}'
N_ITEMS = 5

# Whether a file is readable, keyed by one item's gross charge or by the trailing text after the document.
PRICE_READABILITY = {
    '{"a":1,"a":2}': False,
    "1" * 1200: False,
    "1,": False,
    "+INF": True,
    '"\\"],{"': True,
}
SUFFIX_READABILITY = {
    '],"x":[1': False,
    '],"complete":true}': False,
    ",{}": False,
    "{}": False,
    "x": False,
    " \n": True,
}


def document(items, extra_fields=""):
    return f'{{"standard_charge_information":[{",".join(items)}],"last_updated_on":"2026-01-01"{extra_fields}}}'


def generate_cases():
    valid_items = [ITEM % 1] * N_ITEMS
    for price, readable in PRICE_READABILITY.items():
        for index in (0, 2, N_ITEMS - 1):
            yield document(
                [*valid_items[:index], ITEM % price, *valid_items[index + 1 :]]
            ), readable
    for suffix, readable in SUFFIX_READABILITY.items():
        yield document(valid_items) + suffix, readable
    yield document([*valid_items, ""]), False
    yield document(valid_items)[:-9], False
    yield document(
        valid_items, f',"modifiers":{json.dumps([{"code": "x" * 99}] * 4)}'
    ), True
    yield document(valid_items, ',"modifiers":[{"a":1},{"a":}]'), False
    yield document(
        valid_items[:3], f',"standard_charge_information":[{",".join(valid_items)}]'
    ), True


CASES = {f"h{number}": case for number, case in enumerate(generate_cases())}
READABLE_HOSPITAL_IDS = {name for name, (_, readable) in CASES.items() if readable}


@pytest.fixture(params=[100, 1_000_000], ids=["cut", "whole"])
def folder(request, configure, tmp_path):
    configure({FILE_PART_BYTES.key: request.param})
    return write_input_tables(
        tmp_path,
        hospitals=[{"hospital_id": name} for name in CASES],
        raw_files=[
            raw_file_row(name, "2026-01-02", "p.json", text.encode())
            for name, (text, _) in CASES.items()
        ],
        standard_charges=map(charge, CASES),
    )


def count_rows_per_hospital(df):
    return dict(df.groupBy("hospital_id").count().collect())


def test_readers_and_reports_agree_on_readability(spark, folder, warehouse):
    assert count_rows_per_hospital(
        files.ingest_json(spark, folder, warehouse)
    ) == dict.fromkeys(READABLE_HOSPITAL_IDS, N_ITEMS)
    assert sorted(
        warehouse.report("unreadable_files").select("file_path", "problem").collect()
    ) == sorted(
        (f"raw/{name}/2026-01-02/p.json", "invalid or wrongly nested JSON")
        for name in CASES.keys() - READABLE_HOSPITAL_IDS
    )
    ranked = files.rank_codes(spark, folder).selectExpr(
        "split(file_path, '/')[1]", "item_index"
    )
    assert sorted(ranked.collect()) == [
        (name, index + 1)
        for name in sorted(READABLE_HOSPITAL_IDS)
        for index in range(N_ITEMS)
    ]
    statuses = files.stale_price_files(spark, folder).select("hospital_id", "status")
    expected = [
        (name, "current" if name in READABLE_HOSPITAL_IDS else "unreadable")
        for name in CASES
    ]
    assert sorted(statuses.collect()) == sorted(expected)


def test_loads_are_all_or_nothing_per_file(spark, folder, warehouse):
    charges, *inputs = read_tables(
        spark, folder, "standard_charges", "hospitals", "raw_files"
    )
    counts = {name: N_ITEMS * (name in READABLE_HOSPITAL_IDS) for name in CASES}
    report = stage.stage(*inputs, warehouse).report.drop("file_path")
    expected = [
        (name, "staged" if n else "unreadable", n, n, 0) for name, n in counts.items()
    ]
    assert sorted(report.collect()) == sorted(expected)
    snapshots = history.backfill(*inputs, warehouse).select(
        "hospital_id", "readable", "parsed_rows", "staged_rows"
    )
    assert sorted(snapshots.collect()) == sorted(
        (name, n > 0, n, n) for name, n in counts.items()
    )

    warehouse.staged.overwrite(charges)
    stage.upsert(*inputs, warehouse)
    assert count_rows_per_hospital(warehouse.staged.read()) == {
        name: n or 1 for name, n in counts.items()
    }
