"""Tests for source mixing: per-source targets, whole-document sampling and training order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from chargelens.llm import queries
from chargelens.llm.curriculum import (
    mix_sources,
    with_training_index,
    plan_curriculum,
    assign_schedules_round_robin,
    build_training_order,
    word_count,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows
from tests.support.plain import group_by

SCHEDULES_SCHEMA = "source string, weights array<double>"
DOC_SIZES_SCHEMA = "doc_id long, source string, words long"


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # Of 1,500 words, a would get 937.5 and is capped at 20; then b would get 986.7 and is capped at 800.
    doc_counts = {"a": 1, "b": 40, None: 59}
    rows = [
        (doc_id, source, 10) for source, n in doc_counts.items() for doc_id in range(n)
    ]
    documents = spark.createDataFrame(rows, DOC_SIZES_SCHEMA)
    plan = collect_rows(
        plan_curriculum(
            documents,
            assign_schedules_round_robin(documents, [[5], [1, 3], [1]]),
            col("words"),
        )
    )
    by_source = group_by(plan, "source")
    assert {
        source: (rows[0]["source_size"], rows[0]["target"])
        for source, rows in by_source.items()
    } == {
        "a": (10, 20),
        "b": (400, 800),
        None: (590, 680),
    }
    copy_counts = {
        source: Counter(len(row["positions"]) for row in rows)
        for source, rows in by_source.items()
    }
    assert copy_counts == {"a": {2: 1}, "b": {2: 40}, None: {1: 50, 2: 9}}


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "flat": [1.0],
        "late": [None, -1.0, 4.0],
    }
    inverse_cdfs = {
        "rising": math.sqrt,
        "falling": lambda quantile: 1 - math.sqrt(1 - quantile),
        "flat": lambda quantile: quantile,
        "late": lambda quantile: (1 + math.sqrt(quantile)) / 2,
    }
    documents = spark.createDataFrame(
        [(n, source, 7) for source in schedules for n in range(50)], DOC_SIZES_SCHEMA
    )
    weights = spark.createDataFrame(schedules.items(), SCHEDULES_SCHEMA)
    plan = plan_curriculum(documents, weights, col("words"), budget_ratio=1)
    ordered = collect_rows(build_training_order(plan))
    assert [row["position"] for row in ordered] == sorted(
        row["position"] for row in ordered
    )
    for source, rows in group_by(ordered, "source").items():
        assert [row["position"] for row in rows] == pytest.approx(
            [inverse_cdfs[source]((n + 0.5) / 50) for n in range(50)]
        )


def test_mix_handles_edge_case_rows_and_preserves_conflicting_columns(spark):
    rows = [
        (1, "one\ttwo\x0bthree\xa0four", "a", "x", 1, 2),
        (1, "one\ttwo\x0bthree\xa0four", "a", "x", 1, 2),
        (None, "word " * 200_000, None, None, None, None),
        (3, None, "a", "y", 3, 4),
        (4, " \n", "a", "y", 3, 4),
        (5, "no schedule", "b", "z", 5, 6),
    ]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, source string, row string, size int, `a.b` int"
    )
    assert [size for size, in documents.select(word_count("text")).collect()] == [
        3,
        3,
        200_000,
        0,
        0,
        2,
    ]
    schedules = spark.createDataFrame(
        [("a", [1.0]), ("a", [1.0]), (None, [1.0])], SCHEDULES_SCHEMA
    )
    mixed = mix_sources(documents, schedules, budget_ratio=9)
    assert mixed.columns == documents.columns
    assert Counter(map(tuple, mixed.collect())) == {rows[0]: 4, rows[2]: 2}
    assert mix_sources(documents.limit(0), schedules).collect() == []


@pytest.mark.parametrize("is_large", [False, True])
def test_training_index_preserves_order_across_files(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    df = spark.range(0, 500, 1, 4).selectExpr(
        "id", "'x' AS file", "0 AS _metadata", "int(NULL) AS training_index"
    )
    df.write.option("maxRecordsPerFile", 30).parquet(str(tmp_path / "mix"))
    for old_prefix, new_prefix in (
        ("part-00002", "part-99999"),
        ("part-00003", "part-100000"),
    ):
        for path in list(tmp_path.glob(f"mix/{old_prefix}*")):
            path.rename(path.with_name(path.name.replace(old_prefix, new_prefix)))
    indexed = with_training_index(spark.read.parquet(str(tmp_path / "mix")))
    assert sorted(indexed.collect()) == [(index, "x", 0, index) for index in range(500)]


def test_training_index_preserves_order_of_in_memory_rows(spark):
    df = spark.createDataFrame([("b",), (None,), ("",), ("b",)], "text string")
    indexed = with_training_index(df).orderBy("training_index")
    assert indexed.collect() == [("b", 0), (None, 1), ("", 2), ("b", 3)]
    assert with_training_index(df.limit(0)).collect() == []


def test_sample_mix_meets_targets_regardless_of_partitioning(spark, sample_dir, capsys):
    mix = queries.source_mix(spark, sample_dir)
    rows = collect_rows(mix)
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_table_rows(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    source_groups = group_by(rows, "source").values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    for group in source_groups:
        assert (
            abs(sum(row["taken"] for row in group) - group[0]["target"])
            <= max(row["size"] for row in group) / 2
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    assert_same_rows(queries.source_mix(other_session, sample_dir), rows)
    mix.explain()
    assert "Python" not in capsys.readouterr().out
