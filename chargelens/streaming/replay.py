"""Streaming sources for the input tables, read from a landing directory or replayed from a stored table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chargelens.distributed.workspace import is_small, scratch_path, task_count
from chargelens.schemas import INPUT_TABLE_SCHEMAS
from chargelens.sources.tables import read_table, get_table_path

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession, data_dir: str, table: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches. A table with too few files is first copied into smaller files."""
    df = read_table(spark, data_dir, table)
    path = get_table_path(data_dir, table)
    if len(df.inputFiles()) < n_batches:
        path = scratch_path(spark, "inbox")
        n_files = n_batches * (1 if is_small(df) else task_count(df))
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_files)).parquet(
            path
        )
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / n_batches)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the job's last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_replayed(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Run a job to completion over a ``replay_table`` stream.

    A stream writes one state file per shuffle partition per batch and never coalesces them, so the shuffle
    partition count is sized to the table at startup. The query keeps its own copy of that setting.
    """
    writer = job(replay_table(spark, data_dir, table)).trigger(availableNow=True)
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, task_count(read_table(spark, data_dir, table))
    )
    try:
        query = writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
    query.awaitTermination()
