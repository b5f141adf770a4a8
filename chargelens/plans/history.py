"""Jobs that maintain the history tables: charges per snapshot and cash price validity periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    sort_array,
)

from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)
from chargelens.operators.history import (
    SNAPSHOT_KEYS,
    expand_price_periods,
    build_price_periods,
    aggregate_snapshot_cash_prices,
)
from chargelens.operators.snapshots import (
    list_dated_snapshots,
    filter_files_by_listing,
    filter_registered,
)
from chargelens.plans.stage import ParsedFiles
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import (
    BOOLEAN,
    DATE,
    DATE_ARRAY,
    DOUBLE,
    LONG,
    STAGED_CHARGES_SCHEMA,
    TEXT,
    build_schema,
)
from chargelens.sources.load_table import LoadTable

CASH_PERIODS_SCHEMA = build_schema(
    hospital_id=TEXT,
    service_key=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    cash_price=DOUBLE,
    n_snapshots=LONG,
    is_current=BOOLEAN,
)


def get_charge_history_table(warehouse: Warehouse) -> LoadTable:
    """Return the table of staged charges for all loaded snapshots. Its ledger records each one's source file."""
    metadata_schema = build_schema(
        file_path=TEXT, file_format=TEXT, problem=TEXT, parsed_rows=LONG
    )
    schema = build_schema(STAGED_CHARGES_SCHEMA, snapshot_date=DATE)
    return LoadTable(
        warehouse.spark,
        warehouse.path("history", "charges"),
        schema,
        SNAPSHOT_KEYS,
        metadata_schema,
    )


def backfill(hospitals: DataFrame, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every dated snapshot of each registered hospital, replacing only those snapshots in the history.

    Unreadable files are listed in the ``quarantined_files`` report. Returns one row per snapshot in the history.
    """
    parsed = ParsedFiles(
        filter_files_by_listing(
            files, filter_registered(list_dated_snapshots(files), hospitals)
        )
    )
    history = get_charge_history_table(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: history.replace(parsed.charges, parsed.files),
        lambda: warehouse.store_report("quarantined_files", parsed.unreadable),
    )
    counts = (
        history.read()
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count("*").alias("staged_rows"), count("discounted_cash").alias("cash_rows")
        )
    )
    snapshots = (
        history.ledger()
        .join(counts, SNAPSHOT_KEYS, "left")
        .fillna(0, ["staged_rows", "cash_rows"])
    )
    is_readable = col("problem").isNull().alias("readable")
    return snapshots.select(
        *SNAPSHOT_KEYS,
        "file_path",
        "file_format",
        is_readable,
        "parsed_rows",
        "staged_rows",
        "cash_rows"
    )


def cash_periods(warehouse: Warehouse) -> LoadTable:
    """Return the SCD Type 2 table of cash prices per offer. Its ledger records each hospital's snapshot dates."""
    path = warehouse.path("history", "cash_periods")
    return LoadTable(
        warehouse.spark,
        path,
        CASH_PERIODS_SCHEMA,
        ["hospital_id"],
        build_schema(snapshot_dates=DATE_ARRAY),
    )


def merge_cash_periods(charge_lines: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of charge lines into the stored periods without rereading earlier batches.

    The affected hospitals' periods are expanded into snapshots, combined with the new prices and collapsed
    back into periods. This handles late-arriving rows, out-of-order snapshots and replayed batches.
    """
    table = cash_periods(warehouse)
    batch_dates = charge_lines.groupBy("hospital_id").agg(
        collect_set("snapshot_date").alias("loaded_dates")
    )
    dates = materialize(batch_dates.join(table.ledger(), "hospital_id", "left"))
    existing_prices = expand_price_periods(table.read(), dates)

    grouped_prices = existing_prices.unionByName(
        aggregate_snapshot_cash_prices(charge_lines)
    ).groupBy(*SNAPSHOT_KEYS, "service_key")
    all_dates = array_union(coalesce("snapshot_dates", "loaded_dates"), "loaded_dates")
    calendars = materialize_if_large(
        dates.select("hospital_id", sort_array(all_dates).alias("snapshot_dates"))
    )
    table.replace(
        build_price_periods(
            grouped_prices.agg(F.max("cash_price").alias("cash_price")), calendars
        ),
        calendars,
    )
