"""Tests for query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chargelens.operators import cleaning, history, rates, snapshots
from chargelens.operators.models import Models
from chargelens.plans.build import build_checked_views
from chargelens.queries import quality, site
from chargelens.sources.price_files import read_part_records
from chargelens.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_frames(monkeypatch):
    """Capture every DataFrame written to Parquet."""
    dfs, original_write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or original_write(self, path),
    )
    return dfs


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_snapshot_selection_prunes_content_column(spark, sample_dir, plan_of):
    [columns] = get_scanned_columns(
        plan_of(
            snapshots.list_latest_snapshots(read_table(spark, sample_dir, "raw_files"))
        )
    )
    assert "content" not in columns


def test_fact_table_has_no_shuffle_and_price_summary_has_one(
    spark, sample_dir, plan_of
):
    models = Models.read(spark, sample_dir)
    assert "Exchange" not in plan_of(models.facts)
    assert plan_of(models.prices, "simple").count("Exchange") == 1
    [columns] = get_scanned_columns(plan_of(models.prices))
    assert "description" not in columns


@pytest.mark.parametrize(
    "model", ["comparable", "variation", "cash_vs_negotiated", "scorecard"]
)
def test_models_avoid_python_udfs_and_use_equi_joins(spark, sample_dir, plan_of, model):
    plan = plan_of(getattr(Models.read(spark, sample_dir), model))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_both_readers_share_file_split_exchange(
    spark, awkward_dir, as_if_large, plan_of
):
    records_df = read_part_records(read_table(spark, awkward_dir, "raw_files"))
    records_df.collect()
    final_plan = plan_of(records_df, "simple").split("== Initial Plan ==")[0]
    assert (final_plan.count("MapInArrow"), final_plan.count("ReusedExchange")) == (
        1,
        1,
    )


def test_filters_do_not_reevaluate_cleaning_expressions(spark, sample_dir, plan_of):
    lines_df = history.filter_billable_lines(
        read_table(spark, sample_dir, "charge_lines")
    )
    assert re.findall(r"Condition : (\w+)", plan_of(lines_df)) == ["_keep"]


def test_generated_methods_stay_below_jit_size_limit(
    spark, sample_dir, configure, plan_of
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df, files_df = (
        read_table(spark, sample_dir, name) for name in ("charge_lines", "raw_files")
    )
    for df in (
        cleaning.usable_lines(lines_df),
        history.aggregate_snapshot_cash_prices(lines_df),
        read_part_records(files_df),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < 8000
        )


def count_table_scans(table_name, dfs):
    leaves = [df._jdf.queryExecution().sparkPlan().collectLeaves() for df in dfs]
    scans = [nodes.apply(index) for nodes in leaves for index in range(nodes.size())]
    paths = [
        scan.relation().location().rootPaths().mkString()
        for scan in scans
        if "parquet" in scan.nodeName()
    ]
    return sum(path.endswith(f"{table_name}.parquet") for path in paths)


@pytest.mark.usefixtures("as_if_large")
def test_checks_add_one_scan_to_two_dimension_scans(spark, awkward_dir, written_frames):
    *_, report_df = build_checked_views(
        read_table(spark, awkward_dir, "standard_charges")
    )
    assert count_table_scans("standard_charges", [*written_frames, report_df]) == 3


@pytest.mark.usefixtures("as_if_large")
def test_payer_benchmark_and_usable_charges_scan_source_once(
    spark, awkward_dir, written_frames
):
    benchmark_df = rates.payer_rate_benchmark(Models.read(spark, awkward_dir).facts)
    results = [benchmark_df, quality.usable_charges(spark, awkward_dir)]
    assert [
        count_table_scans(table, written_frames + results)
        for table in ("standard_charges", "charge_lines")
    ] == [1, 1]


def test_search_results_are_limited_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(site.search_services(spark, awkward_dir), "simple")
    assert re.search(
        r"Exchange hashpartitioning\(needle.*\n.*WindowGroupLimit .* 12, Partial", plan
    )
