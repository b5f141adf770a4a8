"""Command-line interface: ``python -m chargelens <command>``."""

import argparse
import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import scratch_scope
from chargelens.operators.marts import comparable
from chargelens.operators.star import build_hospital_dimension
from chargelens.plans import acquire, build, export, history, publish, refresh, stage
from chargelens.plans.build import BuildResult
from chargelens.plans.warehouse import COMPARISON, Warehouse
from chargelens.queries import get_catalog
from chargelens.session import build_session
from chargelens.sources.raw_store import upsert_files, read_raw_store
from chargelens.sources.registry import read_registry
from chargelens.sources.scorecard_csv import read_scorecard
from chargelens.sources.tables import read_table, read_tables, get_table_path

log = logging.getLogger(__name__)


class JobError(RuntimeError):
    """Raised when a job fails to produce its outputs for a reason the user can fix."""


class Jobs:
    """Batch jobs that run against the inputs and warehouse given on the command line."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark, self._options = spark, options
        self._warehouse = Warehouse(spark, options.warehouse)

    def acquire(self) -> None:
        """Land fetched price files in the warehouse's raw store."""
        acquire.acquire(self._hospitals, *self._fetched, self._warehouse)

    def stage(self) -> None:
        """Overwrite the staged table and its scorecard from each hospital's latest file."""
        stage.stage(
            self._hospitals, self._files, self._warehouse, strict=self._options.strict
        )

    def resume(self) -> None:
        """Stage the latest files that are not staged yet, in resumable batches."""
        is_partial = self._options.hospital is not None
        stage.stage_in_batches(
            self._hospitals, self._files, self._warehouse, keep_others=is_partial
        )
        stage.rebuild_scorecard(self._warehouse)

    def update(self) -> None:
        """Validate usable files against the warehouse and publish them to the staged table, marts and exports."""
        parsed = stage.ParsedFiles(
            stage.get_current_files(self._hospitals, self._files)
        )
        if not publish.publish_load(
            parsed.charges, self._warehouse, parsed.files
        ).accepted:
            raise JobError("A check failed, so the warehouse is as it was.")

    def compact(self) -> None:
        """Rewrite the staged table as plain Parquet, dropping superseded rows and unregistered hospitals."""
        if self._hospitals.isEmpty():
            raise JobError(
                "The registry is empty; compacting would remove every hospital."
            )
        stage.compact(self._hospitals, self._warehouse)
        stage.rebuild_scorecard(self._warehouse)

    def backfill(self) -> None:
        """Load every retained snapshot into the dated charge history."""
        history.backfill(self._hospitals, self._files, self._warehouse)

    def build(self) -> None:
        """Validate the staged table and overwrite the marts."""
        charges = self._warehouse.staged.read()
        if charges.isEmpty():
            raise JobError("Nothing is staged in this warehouse; run stage first.")
        self._require_success(build.build(charges, self._warehouse))

    def export(self) -> None:
        """Overwrite the JSON datasets from the stored marts."""
        marts = self._marts
        hospitals = build_hospital_dimension(self._warehouse.staged.read())
        export.export(
            marts,
            hospitals,
            read_scorecard(self._spark, self._warehouse.scorecard_path),
            self._warehouse,
        )

    def cards(self) -> None:
        """Overwrite the paginated service cards from the stored comparison mart."""
        export.export_cards(comparable(self._marts[COMPARISON]), self._warehouse)

    def refresh(self) -> None:
        """Stage, build and export."""
        result = refresh.refresh(
            self._hospitals, self._files, self._warehouse, self._options.strict
        )
        self._require_success(result.build)

    def monthly(self) -> None:
        """Acquire, then refresh."""
        inputs = (self._hospitals, *self._fetched, self._files)
        result, _ = refresh.run_monthly_refresh(
            *inputs, self._warehouse, self._options.strict
        )
        self._require_success(result.build)

    @cached_property
    def _hospitals(self) -> DataFrame:
        spark = self._spark
        registry = self._options.registry
        hospital_id = self._options.hospital
        hospitals = (
            read_registry(spark, registry)
            if registry
            else read_table(spark, self._data, "hospitals")
        )
        return (
            hospitals
            if hospital_id is None
            else stage.filter_to_hospital(hospitals, hospital_id)
        )

    @property
    def _fetched(self) -> list[DataFrame]:
        if self._options.download:
            return acquire.fetch(self._hospitals, self._warehouse)
        return read_tables(self._spark, self._data, "pointer_responses", "downloads")

    @property
    def _files(self) -> DataFrame:
        """The warehouse's raw store, merged with the ``raw_files`` input table if it exists."""
        stored_files = read_raw_store(self._spark, self._warehouse.root)
        if not StoragePath(
            self._spark, get_table_path(self._data, "raw_files")
        ).exists():
            return stored_files
        return upsert_files(
            read_table(self._spark, self._data, "raw_files"), stored_files
        )

    @property
    def _marts(self) -> dict[str, DataFrame]:
        if not self._warehouse.has_marts():
            raise JobError("This warehouse has no marts; run build first.")
        return {name: self._warehouse.mart(name) for name in build.MARTS}

    @property
    def _data(self) -> str:
        return self._options.data or self._warehouse.path("inputs")

    def _require_success(self, result: BuildResult) -> None:
        if not result.succeeded:
            raise JobError(
                f"A check failed, so no mart was written; see {self._warehouse.path('reports', 'checks')}"
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, clean up its scratch tables and return the exit code."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_catalog().items()):
            print(f"{name:28}{query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            if options.command == "query":
                _run_query(spark, options)
            else:
                getattr(Jobs(spark, options), options.command)()
    except (JobError, stage.StagingError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = get_catalog()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargelens", description="Compare the prices that hospitals publish."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    for name, job in vars(Jobs).items():
        if name.startswith("_"):
            continue
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds the raw store and all outputs",
        )
        if name not in ("build", "export", "cards"):
            command.add_argument(
                "--data",
                help="the folder of input tables (default: <warehouse>/inputs)",
            )
            command.add_argument(
                "--registry",
                help="a YAML registry, to use instead of the table of hospitals",
            )
            command.set_defaults(hospital=None)
        if name not in ("build", "export", "cards", "compact"):
            command.add_argument(
                "--hospital",
                help="only this id; a run that overwrites then keeps no other hospital",
            )
        if name in ("acquire", "monthly"):
            command.add_argument(
                "--download",
                action="store_true",
                help="fetch from the hospitals' sites first",
            )
        if name in ("stage", "refresh", "monthly"):
            command.add_argument(
                "--strict",
                action="store_true",
                help="stop, before staging, at an unreadable file",
            )

    subparsers.add_parser("list", help="List the queries.")
    query = subparsers.add_parser(
        "query", help="Run a query over a folder of input tables."
    )
    query.add_argument("name", choices=sorted(get_catalog()), metavar="name")
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output",
        help="a new folder for the whole result, as Parquet (default: show the first rows)",
    )
    return parser
