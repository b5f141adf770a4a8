"""Tests for streaming jobs with restarts, retried micro-batches and late-arriving data."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from chargelens.plans.stage import stage
from chargelens.queries import streams
from chargelens.session import ROCKSDB_STATE_STORE_CONFIG
from chargelens.sources.load_table import LoadTable
from chargelens.sources.tables import read_table
from chargelens.streaming import current, files, lines
from chargelens.streaming.replay import (
    run_available_now,
    read_parquet_stream,
    run_replayed,
)
from tests.support import plain
from tests.support.build import build_arrow_table, csv_file, charge_line, raw_file_row
from tests.support.compare import assert_same_rows, run_sql_query, read_table_rows
from tests.support.plain import select_columns


@pytest.fixture
def run_with_restarts(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams a table in two randomly ordered halves, restarting the job between them.

    Jobs that merge into a table also fail once right after a commit, forcing Spark to retry that micro-batch.
    """

    def run(table_name, job, merges=True):
        rows = read_table_rows(awkward_dir, table_name)
        random.Random(1).shuffle(rows)
        original_replace = LoadTable.replace

        def commit_then_fail(*args):
            original_replace(*args)
            raise OSError("the job is lost")

        for run_index in range(2):
            pq.write_table(
                build_arrow_table(table_name, rows[run_index::2]),
                tmp_path / f"{run_index}.parquet",
            )
            if merges and run_index:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="the job is lost"
                ):
                    patch.setattr(LoadTable, "replace", commit_then_fail)
                    run_available_now(
                        job(read_parquet_stream(spark, str(tmp_path), table_name))
                    )
            run_available_now(
                job(read_parquet_stream(spark, str(tmp_path), table_name))
            )

    return run


def expected_health(data_dir):
    attempts = [plain.unpacked(row) for row in read_table_rows(data_dir, "downloads")]
    for attempt in attempts:
        attempt["hour_start"] = attempt["fetched_at"].replace(
            minute=0, second=0, microsecond=0
        )
    return [
        {
            "hour_start": hour,
            "n_attempts": len(rows),
            "n_landed": sum(row["outcome"] == "landed" for row in rows),
            "n_http_errors": sum(row["outcome"] == "http_error" for row in rows),
            "n_unpack_errors": sum(row["outcome"] == "unpack_error" for row in rows),
            "n_hospitals": len({row["hospital_id"] for row in rows}),
            "bytes_landed": sum(row.get("size_bytes", 0) for row in rows),
        }
        for hour, rows in plain.group_by(attempts, "hour_start").items()
    ]


def test_replay_delivers_all_rows_across_multiple_batches(
    spark, awkward_dir, tmp_path, as_if_large
):
    batch_sizes = []
    original_shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")

    def build_writer(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        return writer.option("checkpointLocation", str(tmp_path))

    run_replayed(spark, awkward_dir, "charge_lines", build_writer)
    assert len(batch_sizes) == 3 and min(batch_sizes) > 0
    assert sum(batch_sizes) == len(read_table_rows(awkward_dir, "charge_lines"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_shuffle_partitions


def test_staged_files_summary(spark, sample_dir):
    expected = []
    for file in plain.read_current_files(sample_dir):
        rows = plain.staged([file])
        totals = {"staged_rows": len(rows), **plain.compute_cash_totals(rows)}
        expected.append(
            select_columns(file, "hospital_id", "file_path", "snapshot_date") | totals
        )
    assert_same_rows(streams.stream_stage_files(spark, sample_dir), expected)


def test_older_snapshot_does_not_overwrite_full_run_output(
    spark, table, warehouse, tmp_path
):
    hospitals_df = table("hospitals", [{"hospital_id": "a"}])
    older_file, newer_file = (
        raw_file_row("a", f"2026-0{month}-01", "p.csv", csv_file("A", {"1": month}))
        for month in (1, 2)
    )
    stage(hospitals_df, table("raw_files", [newer_file]), warehouse)
    pq.write_table(
        build_arrow_table("raw_files", [older_file]), tmp_path / "late.parquet"
    )
    run_available_now(
        files.stage_files(
            read_parquet_stream(spark, str(tmp_path), "raw_files"),
            hospitals_df,
            warehouse,
        )
    )
    assert [row.discounted_cash for row in warehouse.staged.read().collect()] == [2]


def test_download_health(spark, sample_dir):
    assert_same_rows(
        streams.stream_download_health(spark, sample_dir), expected_health(sample_dir)
    )


def test_staging_survives_restarts(spark, awkward_dir, warehouse, run_with_restarts):
    hospitals_df = read_table(spark, awkward_dir, "hospitals")
    run_with_restarts(
        "raw_files",
        lambda stream_df: files.stage_files(stream_df, hospitals_df, warehouse),
    )
    assert_same_rows(
        warehouse.staged.read(), plain.staged(plain.read_current_files(awkward_dir))
    )


def test_download_health_survives_restarts(awkward_dir, warehouse, run_with_restarts):
    run_with_restarts(
        "downloads", lambda stream_df: files.download_health(stream_df, warehouse)
    )
    assert_same_rows(
        files.get_hourly_health_table(warehouse).read(), expected_health(awkward_dir)
    )


def test_cleaned_lines_are_written_exactly_once_across_restarts(
    awkward_dir, warehouse, run_with_restarts
):
    run_with_restarts(
        "charge_lines",
        lambda stream_df: lines.clean_lines(stream_df, warehouse),
        merges=False,
    )
    usable_df = lines.read_cleaned_lines(warehouse, lines.USABLE).drop(
        "received_at", "reason"
    )
    assert_same_rows(usable_df, run_sql_query("usable_charges", awkward_dir))
    reasons = {
        row.reason
        for row in lines.read_cleaned_lines(warehouse, lines.QUARANTINE).collect()
    }
    assert reasons == {"no_description", "no_code"}
    assert Path(warehouse.path("streams", "lines", "output=quarantine")).is_dir()


def test_new_checkpoint_preserves_data_and_superseded_ids_are_dropped(
    spark, warehouse, tmp_path
):
    batches = [
        [
            charge_line(1, "a", "2025-01-01", cash="1"),
            charge_line(2, "b", "2025-01-01", cash="2"),
        ],
        [
            charge_line(3, "a", "2025-02-01", cash="3"),
            charge_line(4, "c", "2025-01-01", cash="4"),
        ],
    ]
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            build_arrow_table("charge_lines", rows),
            source_dir / f"{batch_index}.parquet",
        )
        writer = current.current_prices(
            read_parquet_stream(spark, str(source_dir), "charge_lines"), warehouse
        )
        run_available_now(
            writer.option(
                "checkpointLocation", str(tmp_path / f"checkpoint-{batch_index}")
            )
        )
    prices_df = (
        current.get_price_table(warehouse)
        .read()
        .select("hospital_id", "n_lines", "cash_price")
    )
    assert sorted(prices_df.collect()) == [("a", 1, 3), ("b", 1, 2), ("c", 1, 4)]
    assert sorted(
        row.line_id for row in current.priced_lines(warehouse).compact().collect()
    ) == [2, 3, 4]


def test_batch_pushes_down_hospital_bucket_filter(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    original_replace = LoadTable.replace

    def explain_and_replace(table, rows, ledger):
        rows.explain("formatted")
        original_replace(table, rows, ledger)

    monkeypatch.setattr(LoadTable, "replace", explain_and_replace)
    pq.write_table(
        build_arrow_table("charge_lines", [charge_line(1, "a", "2025-01-01")]),
        tmp_path / "lines.parquet",
    )
    run_available_now(
        current.maintain_current_scorecard(
            read_parquet_stream(spark, str(tmp_path), "charge_lines"), warehouse
        )
    )
    assert "EqualTo(bucket," in capsys.readouterr().out


def test_streaming_deduplication_uses_rocksdb_state_store(spark, warehouse, tmp_path):
    default_session = spark.newSession()
    for key in ROCKSDB_STATE_STORE_CONFIG:
        default_session.conf.unset(key)
    lines.clean_lines(
        read_parquet_stream(default_session, str(tmp_path), "charge_lines"), warehouse
    )
    assert "RocksDB" in default_session.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
