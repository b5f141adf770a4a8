"""Storage layout and accessors for job outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelens.distributed.storage import StoragePath
from chargelens.distributed.workspace import scratch_path, store
from chargelens.schemas import DATE, LONG, STAGED_CHARGES_SCHEMA, TEXT, build_schema
from chargelens.sources.load_table import LoadTable

COMPARISON = "mart_cash_price_comparison"
VARIATION = "mart_price_variation"
CASH_VS_NEGOTIATED = "mart_cash_vs_negotiated"

# Source file metadata recorded for each hospital in the staged table's ledger.
_STAGED_FILE_SCHEMA = build_schema(
    file_path=TEXT, snapshot_date=DATE, size_bytes=LONG, problem=TEXT, parsed_rows=LONG
)


@dataclass(frozen=True)
class Warehouse:
    """A directory on shared storage with this layout::

    fetched                         responses from the last fetch
    raw/<hospital>/<date>/<file>    landed price files
    raw_names                       ids and file names that are too long to use in a path
    staging/standard_charges        the staged table
    staging/quality_scorecard       its scorecard, as CSV
    marts/<name>                    the three marts
    exports/<name>                  JSON for the site
    history/<name>                  history tables
    reports/<name>                  skipped inputs, dropped rows and check results from the last run
    streams/<name>                  the streaming jobs' tables and checkpoints
    """

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        return "/".join((self.root.rstrip("/"), *parts))

    @property
    def fetched(self) -> str:
        return self.path("fetched")

    @property
    def staged(self) -> LoadTable:
        path = self.path("staging", "standard_charges")
        return LoadTable(
            self.spark,
            path,
            STAGED_CHARGES_SCHEMA,
            ["hospital_id"],
            _STAGED_FILE_SCHEMA,
        )

    @property
    def scorecard_path(self) -> str:
        return self.path("staging", "quality_scorecard")

    def store_mart(self, name: str, df: DataFrame) -> DataFrame:
        return store(df, self.path("marts", name))

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("marts", name))

    def has_marts(self) -> bool:
        return StoragePath(self.spark, self.path("marts", COMPARISON)).exists()

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        return store(df, self.path("reports", name))

    def report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path("reports", name))
