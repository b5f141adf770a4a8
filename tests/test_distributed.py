"""Tests for the skew-handling utilities, verified against brute-force results."""

import random
from itertools import accumulate
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    sort_array,
    spark_partition_id,
    when,
)

from chargelens.distributed.graphs import (
    compute_component_labels,
    with_connected_component,
)
from chargelens.distributed.groups import with_running_total, aggregate_groups
from chargelens.distributed.joins import join_many_to_many
from chargelens.distributed.similarity import find_best_matches
from chargelens.distributed.workspace import is_small, materialize, scratch_path
from chargelens.settings import SMALL_INPUT_BYTES, TASK_GROUP_ROWS
from tests.support import plain
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(5)
    groups = {
        "spread": [rng.uniform(-5, 5) for _ in range(900)],
        "odd": [float(rng.randrange(40)) for _ in range(601)],
        "two values": [1.0] * 300 + [2.0] * 300,
        None: [7.0] * 500 + [None] * 50,
        "empty": [None] * 400,
        **{
            f"small {size}": [rng.random() for _ in range(size)] for size in range(1, 6)
        },
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    return [
        {"key": key, "value": value, "id": index}
        for index, (key, value) in enumerate(rows)
    ]


@pytest.mark.parametrize("task_rows", [300, 100_000])
def test_medians_are_exact_whether_or_not_groups_are_split(
    spark, configure, skewed_rows, task_rows
):
    configure({TASK_GROUP_ROWS.key: task_rows})
    df = spark.createDataFrame(skewed_rows, "key string, value double, id long")
    count = F.count("*").alias("n")
    summary = aggregate_groups(
        df, ["key"], count, medians={"mid": "value"}, distinct_counts={"d": "value"}
    )
    expected = []
    for key, group in plain.group_by(skewed_rows, "key").items():
        values = [row["value"] for row in group if row["value"] is not None]
        expected.append(
            {
                "key": key,
                "n": len(group),
                "mid": median(values) if values else None,
                "d": len(set(values)),
            }
        )
    assert_same_rows(summary, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(spark, configure, skewed_rows, keys):
    configure({TASK_GROUP_ROWS.key: 300})
    df = spark.createDataFrame(skewed_rows, "key string, value double, id long")
    groups = plain.group_by(reversed(skewed_rows), *keys).values()
    expected = [
        row | {"total": total}
        for group in groups
        for row, total in zip(group, accumulate(row["id"] for row in group))
    ]
    assert_same_rows(
        with_running_total(df, keys, [desc("id")], "id", "total"), expected
    )


@pytest.mark.parametrize("n_left, n_right", [(16_000, 20), (20, 16_000), (2000, 2000)])
def test_join_distributes_hot_key_across_partitions(spark, n_left, n_right):
    def build_join_input(name, n_hot):
        key = when(col("id") < n_hot, "hot").when(col("id") == n_hot, name)
        return materialize(
            spark.range(n_hot + 2).select(key.alias("key"), col("id").alias(name))
        )

    joined = join_many_to_many(
        build_join_input("one", n_left), build_join_input("other", n_right), "key"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == n_left * n_right
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("task_rows", [40, 100_000])
def test_connected_components_of_paths_stars_and_isolated_nodes(
    spark, configure, task_rows
):
    configure({TASK_GROUP_ROWS.key: task_rows})
    edges = [(f"c{index}", f"c{index + 1}") for index in range(400) if index != 250]
    edges += [("hub", f"s{index}") for index in range(100)] + [
        ("s1", "hub"),
        ("loop", "loop"),
    ]
    nodes = sorted({node for edge in edges for node in edge} | {"loner"})
    labelled = with_connected_component(
        spark.createDataFrame(nodes, "string"), "value", spark.createDataFrame(edges)
    )
    actual = [
        row[1]
        for row in labelled.groupBy("component")
        .agg(sort_array(collect_list("value")))
        .collect()
    ]
    assert sorted(actual) == sorted(
        map(sorted, plain.find_connected_components(nodes, edges))
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6])
def test_best_matches_agree_with_brute_force(spark, threshold):
    rng = random.Random(threshold)

    def sample_tokens():
        return sorted(
            {f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(12))}
        )

    queries = [(rng.randrange(2), sample_tokens()) for _ in range(300)]
    targets = [
        (rng.randrange(2), sample_tokens(), target_id) for target_id in range(300)
    ]
    expected = {}
    for blocking_key, query in queries:
        scored = [
            (-len({*query} & {*target}) / len({*query, *target}), target_id)
            for target_blocking_key, target, target_id in targets
            if target and target_blocking_key == blocking_key
        ]
        if -min(scored)[0] >= threshold:
            expected[blocking_key, *query] = min(scored)
    matches = find_best_matches(
        materialize(spark.createDataFrame(queries, "side int, words array<string>")),
        materialize(
            spark.createDataFrame(targets, "side int, words array<string>, choice int")
        ),
        threshold,
        within=["side"],
    )
    assert {
        (row.side, *row.words): (-row.similarity, row.choice)
        for row in matches.collect()
    } == expected


def test_is_small_requires_materialized_input_within_size_limit(spark, configure):
    materialized = materialize(spark.range(10))
    assert is_small(materialized) and not is_small(spark.range(10))
    configure({SMALL_INPUT_BYTES.key: 10})
    assert not is_small(materialized)


def test_scratch_path_uses_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_raises_on_cluster_without_shared_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="app"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_scratch_path_defaults_to_shared_sql_warehouse():
    context = SimpleNamespace(
        master="yarn",
        applicationId="app",
        getCheckpointDir=lambda: None,
        getLocalProperty=lambda _: None,
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs://store/sql/"}, sparkContext=context
    )
    assert scratch_path(session, "x").startswith(
        "hdfs://store/sql/scratch/chargelens-app/x-"
    )


@pytest.mark.usefixtures("as_if_large")
def test_contracted_components_are_labelled_by_their_smallest_node(spark):
    edges = spark.range(3, 40).selectExpr("id", "id + 2")
    assert dict(compute_component_labels(edges).collect()) == {
        node: 4 - node % 2 for node in range(3, 42)
    }
