"""Tests that scratch tables are cleaned up when their scope exits, without affecting other tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chargelens.cli import main
from chargelens.distributed.workspace import (
    materialize,
    materialize_with_cleanup,
    run_concurrently,
    scratch_scope,
)
from chargelens.plans.stage import stage_in_batches
from chargelens.schemas import LONG, build_schema
from chargelens.sources.load_table import LoadTable
from chargelens.sources.tables import read_tables
from chargelens.streaming.replay import run_available_now
from chargelens.streaming.sinks import merge_into


@pytest.fixture
def new_tables(spark):
    """Return a function that counts the scratch tables created during the test that still exist."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_tables = set(checkpoint_dir.rglob("table-*"))
    return lambda: len(set(checkpoint_dir.rglob("table-*")) - existing_tables)


def test_scope_cleans_up_only_its_own_tables(spark, new_tables):
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark), ThreadPoolExecutor(1) as pool:
        outer_df = materialize(spark.range(2))
        with scratch_scope(spark):
            run_concurrently(
                spark, lambda: materialize(outer_df), lambda: materialize(unscoped_df)
            )
            other_thread_df = pool.submit(lambda: materialize(spark.range(3))).result()
            assert new_tables() == 5
        assert (new_tables(), outer_df.count()) == (3, 2)
    assert (new_tables(), unscoped_df.count(), other_thread_df.count()) == (2, 1, 3)


def test_scope_cleans_up_and_closes_on_exception(spark, new_tables):
    with pytest.raises(OSError, match="lost"), scratch_scope(spark):
        materialize(spark.range(1))
        raise OSError("lost")
    assert new_tables() == 0
    assert "scope-" not in materialize(spark.range(1)).inputFiles()[0]


def test_result_is_readable_after_intermediate_table_cleanup(spark, new_tables):
    result_df = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(5)).filter("id > 2")
    )
    assert new_tables() == 1 and sorted(result_df.collect()) == [(3,), (4,)]


def test_stream_cleans_up_scratch_tables_after_each_micro_batch(
    spark, tmp_path, new_tables
):
    schema, table_counts = build_schema(id=LONG), []
    table = LoadTable(spark, str(tmp_path / "table"), schema, ["id"])
    spark.range(0, 3, 1, 3).write.parquet(str(tmp_path / "inbox"))

    def merge_batch(batch_df):
        materialized_df = materialize(batch_df, spark)
        table.replace(materialized_df, materialized_df)
        table_counts.append(new_tables())

    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    run_available_now(merge_into(stream_df, table, merge_batch))
    assert (table_counts, new_tables(), table.read().count()) == ([1, 1, 1], 0, 3)


def test_batched_staging_retains_only_file_list(
    spark, awkward_dir, warehouse, new_tables
):
    stage_in_batches(
        *read_tables(spark, awkward_dir, "hospitals", "raw_files"),
        warehouse,
        steps=2,
        keep_others=True
    )
    assert new_tables() == 1 and not warehouse.staged.read().isEmpty()


def test_cli_command_cleans_up_scratch_tables_and_keeps_output(
    awkward_dir, tmp_path, new_tables
):
    assert (
        main(
            [
                "query",
                "ingest_json",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "records"),
            ]
        )
        == 0
    )
    assert new_tables() == 0 and pq.read_table(tmp_path / "records").num_rows > 0
