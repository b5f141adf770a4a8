"""A Parquet table updated through atomic incremental loads.

Partition overwrite would need a directory per hospital, cannot delete all of a hospital's rows, and loses
data if a job fails mid-commit. Instead, each load is written to its own directory with a ledger of the keys
it replaces, and becomes visible once its commit marker exists. Only ``compact`` rewrites existing rows::

    <table>/*.parquet                  the last full build, if any
    <table>/_loads/<load>/rows         the load's rows
    <table>/_loads/<load>/ledger       the keys whose earlier rows it replaces, with per-key metadata
    <table>/_loads/committed/<load>    the commit marker, written last
    <table>.compaction                 the staging copy used while the table is rewritten
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit
from pyspark.sql.types import StructType

from chargelens.distributed.groups import first_per_group
from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import run_concurrently, store
from chargelens.schemas import INT, build_schema

# Version of the full build, whose rows are stored in the table's root directory.
_BASE_VERSION = 0

# Marker name suffix indicating that the staging copy is no longer active.
_RETURNED = "returned"


class LoadTable:
    """A single-writer table whose rows are replaced by matching on non-null ``keys``.

    ``notes`` declares additional ledger columns, such as the source file of a hospital's rows. Columns that
    a load omits are null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        notes: StructType | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._ledger_schema = StructType(
            [schema[key] for key in keys] + list(notes or [])
        )
        self._copies = f"{path}.compaction"
        self._moves = StoragePath(spark, f"{self._copies}/moves")

    def overwrite(self, rows: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
        """Overwrite the whole table as plain Parquet and return the rows read back from storage."""
        stored = self._build(self.path, rows, ledger)
        if self._home() != self.path:
            (self._moves / _next_version_name(self._moves.names(), _RETURNED)).write(
                b""
            )
        return stored

    def replace(self, rows: DataFrame, ledger: DataFrame) -> None:
        """Append ``rows``, superseding all earlier rows for the keys in ``ledger``. No existing data is rewritten."""
        active_path = self._home()
        datasets = {
            "rows": rows.select(*self.schema.names),
            "ledger": ledger.to(self._ledger_schema),
        }
        self._commit(
            active_path,
            _next_version_name(self._loads(active_path), uuid.uuid4().hex),
            **datasets,
        )

    def compact(self, retained_keys: DataFrame | None = None) -> DataFrame:
        """Rewrite the current rows as plain Parquet, optionally filtered to ``retained_keys``, and return them.

        The rows are first written to a staging copy, which stays active until the rewrite completes. Reads,
        loads and later compactions therefore still work after an interruption at any point.
        """
        rows, ledger = self.read(), self.ledger()
        if retained_keys is not None:
            rows = rows.join(retained_keys, self.keys, "semi")
            ledger = ledger.join(retained_keys, self.keys, "semi")
        name = _next_version_name(self._moves.names(), uuid.uuid4().hex)
        staging_path = f"{self._copies}/{name}"
        self._build(staging_path, rows, ledger)
        (self._moves / name).write(b"")
        stored = self.overwrite(self.read(), self.ledger())
        StoragePath(self.spark, staging_path).remove()
        return stored

    def read(self) -> DataFrame:
        """Return the current rows, excluding those superseded by a later load."""
        active_path = self._home()
        loads = [
            load
            for load in self._loads(active_path)
            if _parse_version(load) != _BASE_VERSION
        ]
        paths = [f"{active_path}/_loads/{load}/rows" for load in loads]
        if StoragePath(self.spark, active_path).exists():
            paths.append(active_path)
        rows = self._scan(self.schema, paths).alias("row")
        if loads:
            key_conditions = [
                col(f"row.{key}") == col(f"entry.{key}") for key in self.keys
            ]
            is_superseded = col("entry.load_number") > coalesce(
                "row.load_number", lit(_BASE_VERSION)
            )
            rows = rows.join(
                self._entries(active_path, loads).alias("entry"),
                [*key_conditions, is_superseded],
                "anti",
            )
        return rows.select(*self.schema.names)

    def ledger(self) -> DataFrame:
        """Return the latest ledger entry for each key that a load has replaced."""
        active_path = self._home()
        entries = self._entries(active_path, self._loads(active_path))
        return first_per_group(entries, self.keys, [desc("load_number")]).drop(
            "load_number"
        )

    def _home(self) -> str:
        """Return the active path: the table directory, or the staging copy of an unfinished compaction."""
        latest_marker = max(self._moves.names(), default=_RETURNED)
        return (
            self.path
            if latest_marker.endswith(_RETURNED)
            else f"{self._copies}/{latest_marker}"
        )

    def _build(
        self, table_path: str, rows: DataFrame, ledger: DataFrame | None
    ) -> DataFrame:
        stored = store(rows.select(*self.schema.names), table_path)
        if ledger is not None:
            self._commit(
                table_path,
                f"{_BASE_VERSION:08d}.build",
                ledger=ledger.to(self._ledger_schema),
            )
        return stored

    def _commit(self, table_path: str, load: str, **datasets: DataFrame) -> None:
        def write_dataset(dataset: str) -> None:
            datasets[dataset].withColumn(
                "load_number", lit(_parse_version(load))
            ).write.parquet(f"{table_path}/_loads/{load}/{dataset}")

        run_concurrently(
            self.spark, *[partial(write_dataset, dataset) for dataset in datasets]
        )
        StoragePath(self.spark, f"{table_path}/_loads/committed/{load}").write(b"")

    def _loads(self, table_path: str) -> list[str]:
        return StoragePath(self.spark, f"{table_path}/_loads/committed").names()

    def _entries(self, table_path: str, loads: list[str]) -> DataFrame:
        return self._scan(
            self._ledger_schema,
            [f"{table_path}/_loads/{load}/ledger" for load in loads],
        )

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(build_schema(schema, load_number=INT)).parquet(
            *paths
        )


def _parse_version(name: str) -> int:
    return int(name.partition(".")[0])


def _next_version_name(existing_names: list[str], suffix: str) -> str:
    return f"{max(map(_parse_version, existing_names), default=_BASE_VERSION) + 1:08d}.{suffix}"
