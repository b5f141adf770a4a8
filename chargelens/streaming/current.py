"""Streaming jobs that maintain the prices and scorecard of each hospital's latest snapshot.

The queries are stateless. A stored table holds the deduplicated lines of each hospital's latest snapshot, and its
ledger records the snapshot date. Each batch inserts new lines, evicts the lines and IDs of superseded snapshots,
and then recomputes the aggregates for the batch's hospitals from that table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, greatest, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.functions.codes import CODE_COLUMNS
from chargelens.operators import marts
from chargelens.operators.cleaning import conform, deduplicate_lines, is_usable
from chargelens.operators.history import (
    OFFER_PRICE_COLUMNS,
    SNAPSHOT_KEYS,
    add_service_keys,
)
from chargelens.operators.scorecard import SCORECARD_KEYS, quality_scorecard
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    SCORECARD_SCHEMA,
    STAGED_CHARGES_SCHEMA,
    TEXT,
    build_schema,
)
from chargelens.sources.load_table import LoadTable
from chargelens.streaming.sinks import merge_into

# Stored lines are sorted by a hash bucket of hospital_id, so a batch's scan can skip unaffected buckets.
_NUM_BUCKETS = 1024

_PRICES_SCHEMA = build_schema(
    hospital_id=TEXT,
    service_key=TEXT,
    snapshot_date=DATE,
    n_lines=LONG,
    gross_charge=DOUBLE,
    cash_price=DOUBLE,
    min_negotiated=DOUBLE,
    max_negotiated=DOUBLE,
)
_LINE_SCHEMA = build_schema(
    bucket=INT, line_id=LONG, hospital_id=TEXT, snapshot_date=DATE
)
_SCORECARD_INPUT_COLUMNS = (
    "hospital_name",
    "mrf_version",
    "description",
    "payer_name",
    *CODE_COLUMNS,
    *OFFER_PRICE_COLUMNS,
)


def get_price_table(warehouse: Warehouse) -> LoadTable:
    """Return the table maintained by ``current_prices``."""
    return LoadTable(
        warehouse.spark,
        warehouse.path("streams", "current_prices"),
        _PRICES_SCHEMA,
        ["hospital_id"],
    )


def priced_lines(warehouse: Warehouse) -> LoadTable:
    """Return the line-level table that the price table is aggregated from."""
    return _get_line_table(
        warehouse,
        "priced_lines",
        build_schema(service_key=TEXT, **dict.fromkeys(OFFER_PRICE_COLUMNS, DOUBLE)),
    )


def current_prices(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain per-service prices for each hospital's latest snapshot. Services missing from it are deleted."""

    def aggregate(current_lines: DataFrame) -> DataFrame:
        aggs = [
            count("*").alias("n_lines"),
            *marts.list_price_aggs(),
            *marts.negotiated_range_aggs(),
        ]
        return current_lines.groupBy(*SNAPSHOT_KEYS, "service_key").agg(*aggs)

    flagged_lines = add_service_keys(lines).withColumn(
        "counts", col("service_key").isNotNull()
    )
    return _track_latest_snapshot(
        flagged_lines, priced_lines(warehouse), get_price_table(warehouse), aggregate
    )


def get_scorecard_table(warehouse: Warehouse) -> LoadTable:
    """Return the table maintained by ``maintain_current_scorecard``."""
    path = warehouse.path("streams", "scorecard")
    return LoadTable(
        warehouse.spark,
        path,
        build_schema(SCORECARD_SCHEMA, snapshot_date=DATE),
        ["hospital_id"],
    )


def scored_lines(warehouse: Warehouse) -> LoadTable:
    """Return the line-level table that the scorecard table is aggregated from."""
    return _get_line_table(
        warehouse,
        "scored_lines",
        StructType([STAGED_CHARGES_SCHEMA[name] for name in _SCORECARD_INPUT_COLUMNS]),
    )


def maintain_current_scorecard(
    lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the scorecard for each hospital's latest snapshot."""

    def aggregate(current_lines: DataFrame) -> DataFrame:
        return quality_scorecard(current_lines, [*SCORECARD_KEYS, "snapshot_date"])

    flagged_lines = conform(
        lines.select("line_id", *SNAPSHOT_KEYS, *_SCORECARD_INPUT_COLUMNS)
    ).withColumn("counts", is_usable())
    return _track_latest_snapshot(
        flagged_lines,
        scored_lines(warehouse),
        get_scorecard_table(warehouse),
        aggregate,
    )


def _get_line_table(
    warehouse: Warehouse, name: str, value_schema: StructType
) -> LoadTable:
    path = warehouse.path("streams", name)
    metadata_schema = build_schema(snapshot_date=DATE)
    return LoadTable(
        warehouse.spark,
        path,
        build_schema(_LINE_SCHEMA, value_schema),
        ["hospital_id"],
        metadata_schema,
    )


def _track_latest_snapshot(
    lines: DataFrame,
    line_table: LoadTable,
    summary_table: LoadTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Store and aggregate the latest snapshot's lines where ``counts`` is true. Any line can advance its hospital's date."""

    def merge(batch: DataFrame) -> None:
        incoming = materialize(
            batch.withColumn("bucket", pmod(F.hash("hospital_id"), lit(_NUM_BUCKETS))),
            line_table.spark,
        )
        incoming_dates = incoming.groupBy("hospital_id", "bucket").agg(
            F.max("snapshot_date").alias("arrived_date")
        )
        joined_dates = incoming_dates.join(
            line_table.ledger().withColumnRenamed("snapshot_date", "kept_date"),
            "hospital_id",
            "left",
        )
        latest_snapshots, [buckets] = materialize_with_metrics(
            joined_dates.withColumn(
                "snapshot_date", greatest("arrived_date", "kept_date")
            ),
            collect_set("bucket"),
        )

        def read_stored_lines() -> DataFrame:
            return line_table.read().filter(col("bucket").isin(list(buckets)))

        new_lines = (
            incoming.filter("counts")
            .join(latest_snapshots, SNAPSHOT_KEYS, "semi")
            .join(read_stored_lines(), "line_id", "anti")
        )
        new_snapshots = latest_snapshots.filter(
            ~col("snapshot_date").eqNullSafe(col("kept_date"))
        )
        line_table.replace(
            deduplicate_lines(new_lines).sortWithinPartitions("bucket"), new_snapshots
        )
        summary_table.replace(
            aggregate(
                read_stored_lines().join(latest_snapshots, "hospital_id", "semi")
            ),
            latest_snapshots,
        )

    return merge_into(lines, summary_table, merge)
