"""Append-only streaming jobs for cleaned lines, quarantined lines and price alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from chargelens.distributed.workspace import is_small, materialize, materialize_if_large
from chargelens.functions.dates import days_after
from chargelens.operators.benchmarks import filter_positive_offers, median_cash_prices
from chargelens.operators.cleaning import (
    NO_CODE,
    NO_DESCRIPTION,
    conform,
    rejection_reason,
)
from chargelens.operators.history import SNAPSHOT_KEYS, add_service_keys
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STAGED_CHARGES_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from chargelens.streaming.sinks import deduplicate_stream

USABLE, QUARANTINE = "usable", "quarantine"

_CLEANED_LINES_SCHEMA = build_schema(
    build_schema(line_id=LONG, snapshot_date=DATE, received_at=TIMESTAMP),
    STAGED_CHARGES_SCHEMA,
    reason=TEXT,
    output=TEXT,
)
_ALERTS_SCHEMA = build_schema(
    line_id=LONG,
    hospital_id=TEXT,
    snapshot_date=DATE,
    service_key=TEXT,
    discounted_cash=DOUBLE,
    typical_price=DOUBLE,
    direction=TEXT,
)

# Salt buckets per service key, used when the median price table is too large to broadcast.
_NUM_SALT_BUCKETS = 32


def clean_lines(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate and clean lines, then append each to the usable output or to quarantine with a ``reason``.

    Both outputs are partitions of one sink, so a batch is committed to them atomically.
    """
    validated = conform(deduplicate_stream(lines, ["line_id"])).withColumn(
        "reason", rejection_reason()
    )
    routed = validated.withColumn(
        "output", when(col("reason").isNull(), USABLE).otherwise(QUARANTINE)
    )
    return _append_to_sink(
        routed, _CLEANED_LINES_SCHEMA, warehouse, "lines"
    ).partitionBy("output")


def read_cleaned_lines(warehouse: Warehouse, output: str) -> DataFrame:
    """Read the ``USABLE`` or ``QUARANTINE`` partition written by ``clean_lines``."""
    return (
        _read_sink(_CLEANED_LINES_SCHEMA, warehouse, "lines")
        .filter(col("output") == output)
        .drop("output")
    )


def count_lines_by_snapshot(
    warehouse: Warehouse, late_after_days: int = 7
) -> DataFrame:
    """Count usable, rejected (by reason) and late-arriving lines per snapshot."""
    reason = col("reason")
    lines = read_cleaned_lines(warehouse, USABLE).union(
        read_cleaned_lines(warehouse, QUARANTINE)
    )
    return lines.groupBy(*SNAPSHOT_KEYS).agg(
        count_if(reason.isNull()).alias("n_usable"),
        count_if(reason == NO_DESCRIPTION).alias("n_no_description"),
        count_if(reason == NO_CODE).alias("n_no_code"),
        count_if(days_after("snapshot_date", "received_at") >= late_after_days).alias(
            "n_late"
        ),
    )


def price_alerts(
    lines: DataFrame,
    offers: DataFrame,
    warehouse: Warehouse,
    factor: float = 5,
    min_hospitals: int = 3,
) -> DataStreamWriter:
    """Append an alert for each line whose cash price is over ``factor`` times above or below the median in ``offers``."""
    median_prices = materialize(
        median_cash_prices(
            materialize_if_large(filter_positive_offers(offers)), min_hospitals
        )
    )
    cash_price = col("discounted_cash")
    median_price = col("typical_price")
    direction = when(cash_price > factor * median_price, "high").when(
        cash_price * factor < median_price, "low"
    )
    flagged_lines = _salted_join_by_service(
        add_service_keys(lines, ["discounted_cash"]), median_prices
    ).withColumn("direction", direction)
    # Deduplicate after filtering so the state store holds only the IDs of alerts, not of all lines.
    alerts = deduplicate_stream(
        flagged_lines.filter(col("direction").isNotNull()).select(
            *_ALERTS_SCHEMA.names
        ),
        ["line_id"],
    )
    return _append_to_sink(alerts, _ALERTS_SCHEMA, warehouse, "price_alerts")


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alerts written by ``price_alerts``."""
    return _read_sink(_ALERTS_SCHEMA, warehouse, "price_alerts")


def _salted_join_by_service(lines: DataFrame, median_prices: DataFrame) -> DataFrame:
    """Broadcast the prices if small, otherwise salt the join key: stateful streams have no adaptive skew handling."""
    if is_small(median_prices):
        return lines.join(broadcast(median_prices), "service_key")
    replicated_prices = median_prices.withColumn(
        "salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    salted_lines = lines.withColumn(
        "salt", pmod(F.hash("line_id"), lit(_NUM_SALT_BUCKETS))
    )
    return salted_lines.join(replicated_prices, ["service_key", "salt"])


def _append_to_sink(
    df: DataFrame, schema: StructType, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    path = warehouse.path("streams", name)
    writer = df.select(*schema.names).writeStream.format("parquet")
    return writer.options(path=path, checkpointLocation=f"{path}/_checkpoint")


def _read_sink(schema: StructType, warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(warehouse.path("streams", name))
