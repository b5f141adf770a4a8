"""Helpers for materializing intermediate tables on shared storage and managing parallelism."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from chargelens.distributed.storage import StoragePath
from chargelens.settings import SMALL_INPUT_BYTES

# Inputs with more files than this are treated as large without checking individual file sizes.
_MAX_SMALL_INPUT_FILES = 256

# Thread-local Spark property holding the directory of the innermost active ``scratch_scope``.
_SCRATCH_SCOPE_KEY = "chargelens.scratchScope"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path that every executor can reach: under ``spark.checkpoint.dir``, or else in the SQL warehouse."""
    run_dir = f"{_scratch_root(spark)}/chargelens-{spark.sparkContext.applicationId}"
    return f"{spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY) or run_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the block and delete it on exit, even if the block fails.

    DataFrames backed by its scratch tables are invalid after exit, so write any results needed later to another
    location inside the block. Scopes can be nested. A scope applies to the calling thread and to actions submitted
    through ``run_concurrently``, but not to other jobs sharing the session.
    """
    sc = spark.sparkContext
    path = scratch_path(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCRATCH_SCOPE_KEY)
    scope_dir = StoragePath(spark, path)
    scope_dir.make_folder()
    sc.setLocalProperty(_SCRATCH_SCOPE_KEY, path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        scope_dir.remove()


def _scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"{warehouse_dir.rstrip('/')}/scratch"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and write the result to a scratch table that survives executor loss.

    The table is read back with the ``reader`` session, which defaults to the DataFrame's own.
    """
    spark = reader or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return store(compute(), path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, over: str | None = None
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and return the table and the values of ``aggregates``, observed in the same pass.

    A loop can pass one of its earlier ``scratch_path`` locations as ``over`` to overwrite that table instead of
    creating one per iteration.
    """
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    observed = rows.observe(
        observation, *[expr.alias(name) for expr, name in zip(aggregates, names)]
    )
    table = store(observed, over) if over else materialize(observed)
    metrics = observation.get
    return table, [metrics[name] for name in names]


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough for a single task to read them all."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    if not 0 < len(files) <= _MAX_SMALL_INPUT_FILES:
        return False
    max_bytes = SMALL_INPUT_BYTES.of(spark)
    return all(
        total <= max_bytes
        for total in accumulate(StoragePath(spark, unquote(f)).size() for f in files)
    )


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize a result that is reused or joined back to its source, unless the input is small.

    Besides avoiding recomputation, this improves join planning. Spark knows the actual size of a materialized
    table, so it broadcasts the table only if it is under the broadcast threshold. Otherwise it can split the other
    side's skewed partitions, which it will not do when joining to an aggregate in the same plan.
    """
    # Require a shared scratch directory regardless of input size, so small test runs catch the misconfiguration.
    _scratch_root(rows.sparkSession)
    return rows if is_small(rows) else materialize(rows)


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for work whose cost Spark cannot estimate from input bytes."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_small(rows)
        else max(2 * cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
