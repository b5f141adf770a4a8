"""Model build jobs: validate the star schema and write the marts, in full or incrementally by hospital."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, zeroifnull

from chargelens.distributed.workspace import (
    materialize,
    run_concurrently,
    materialize_if_large,
)
from chargelens.operators import checks, marts, star
from chargelens.operators.checks import FACTS, HOSPITALS, SERVICES, STAGING
from chargelens.plans.warehouse import (
    CASH_VS_NEGOTIATED,
    COMPARISON,
    VARIATION,
    Warehouse,
)

log = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

# Upstream dependencies of each model, in build order.
MODEL_INPUTS = {
    STAGING: (),
    HOSPITALS: (STAGING,),
    SERVICES: (STAGING,),
    FACTS: (STAGING, SERVICES),
    COMPARISON: (FACTS, HOSPITALS, SERVICES),
    VARIATION: (COMPARISON,),
    CASH_VS_NEGOTIATED: (COMPARISON,),
}
MARTS = (COMPARISON, VARIATION, CASH_VS_NEGOTIATED)


@dataclass(frozen=True)
class BuildResult:
    """The result of a build: the views and any written marts by name, and each model's status."""

    models: Mapping[str, DataFrame]
    statuses: Mapping[str, str]
    row_counts: DataFrame

    @property
    def succeeded(self) -> bool:
        return all(status == BUILT for status in self.statuses.values())

    def summary(self) -> DataFrame:
        """Return one row per model with its kind, status and row count (null if skipped)."""
        status_rows = [
            {
                "model": name,
                "kind": "table" if name in MARTS else "view",
                "status": status,
            }
            for name, status in self.statuses.items()
        ]
        weights = {name: df.select(lit(1)) for name, df in self.models.items()}
        weights |= {
            STAGING: self.row_counts.select("n_staged"),
            FACTS: self.row_counts.select("n_facts"),
        }
        all_weights = checks.labelled_union(weights, "model").toDF("model", "weight")
        counts = all_weights.groupBy("model").agg(F.sum("weight").alias("count"))
        statuses = self.models[STAGING].sparkSession.createDataFrame(
            pa.Table.from_pylist(status_rows)
        )
        n_rows = when(col("status") != SKIPPED, zeroifnull("count"))
        return statuses.join(counts, "model", "left").select(
            *statuses.columns, n_rows.alias("n_rows")
        )


def star_views(charges: DataFrame) -> dict[str, DataFrame]:
    """Return the four views by name. The dimensions are materialized because every check and mart reads them."""
    dimensions = (
        star.build_hospital_dimension(charges),
        star.build_service_dimension(charges),
    )
    hospitals, services = run_concurrently(
        charges.sparkSession, *[partial(materialize, df) for df in dimensions]
    )
    return {
        STAGING: star.build_staging_view(charges),
        HOSPITALS: hospitals,
        SERVICES: services,
        FACTS: star.build_fact_table(charges),
    }


def build_comparison(views: Mapping[str, DataFrame]) -> DataFrame:
    """Build the comparison mart from the output of ``star_views``."""
    return marts.build_cash_price_comparison(
        marts.hospital_service_prices(views[FACTS]), views[SERVICES], views[HOSPITALS]
    )


def build_checked_views(
    charges: DataFrame,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Return ``star_views``, their materialized ``row_counts`` and the report of the eight checks.

    Evaluating the report does not rescan ``charges``.
    """
    counts = checks.row_counts(star.build_staging_view(charges))
    views, counts = run_concurrently(
        charges.sparkSession, partial(star_views, charges), partial(materialize, counts)
    )
    return views, counts, checks.run_checks(counts, views[HOSPITALS], views[SERVICES])


def validate_star_schema(charges: DataFrame, warehouse: Warehouse) -> BuildResult:
    """Validate the star schema over staged ``charges`` and resolve each model's status. Only the report is written."""
    views, counts, report = build_checked_views(charges)
    violations = (
        warehouse.store_report("checks", report)
        .filter(col("status") != checks.PASS)
        .collect()
    )
    for row in violations:
        log.warning(
            "%s: %s.%s fails %s %d times",
            row.status,
            row.model,
            row.column_name,
            row.check_name,
            row.failures,
        )
    return BuildResult(
        views,
        _resolve_model_statuses(
            failed={row.model for row in violations if row.status == checks.ERROR}
        ),
        counts,
    )


def build(charges: DataFrame, warehouse: Warehouse) -> BuildResult:
    """Validate the staged ``charges`` and overwrite the marts unless an error-level check fails.

    Every available model is registered as a temporary view under its name, for use in Spark SQL.
    """
    result = validate_star_schema(charges, warehouse)
    if result.statuses[COMPARISON] == BUILT:
        result = replace(
            result,
            models={
                **result.models,
                **write_marts(build_comparison(result.models), warehouse),
            },
        )
    for name, model in result.models.items():
        model.createOrReplaceTempView(name)
    return result


def write_marts(comparison: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the comparison mart, then the two marts derived from it."""
    comparison = warehouse.store_mart(COMPARISON, comparison)
    # Duplicate dimension keys fan out the comparison rows, so deduplicate to count each offer once.
    offers = comparison.select(*marts.OFFER_KEYS, "cash_price").distinct()
    variation = marts.build_price_variation(
        offers, comparison.select(*star.SERVICE_COLUMNS).distinct()
    )
    derived_marts = {
        VARIATION: variation.orderBy(*marts.variation_sort_order()),
        CASH_VS_NEGOTIATED: marts.cash_vs_negotiated(comparison).orderBy(
            *marts.savings_sort_order()
        ),
    }
    written_marts = run_concurrently(
        warehouse.spark,
        *[partial(warehouse.store_mart, *mart) for mart in derived_marts.items()]
    )
    return {COMPARISON: comparison, **dict(zip(derived_marts, written_marts))}


def update_marts(
    incoming: DataFrame,
    warehouse: Warehouse,
    views: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Incrementally update the marts after an upsert of ``incoming`` and return the variation mart's diff.

    Prices and medians are recomputed only for the incoming hospitals; the others keep their stored metrics.
    Names depend on rows from all hospitals, so they come from ``views`` over the full table.
    """
    existing = warehouse.mart(COMPARISON)
    refreshed_ids = materialize_if_large(incoming.select("hospital_id").distinct())
    unchanged_prices = (
        existing.join(refreshed_ids, "hospital_id", "anti")
        .select(*marts.OFFER_KEYS, *marts.OFFER_METRICS)
        .distinct()
    )
    prices = unchanged_prices.unionByName(
        marts.hospital_service_prices(star.build_fact_table(incoming))
    )
    views = views or star_views(warehouse.staged.read())
    # Materialize both because they read from tables that are about to be overwritten.
    previous_variation, comparison = run_concurrently(
        warehouse.spark,
        partial(materialize, warehouse.mart(VARIATION)),
        partial(
            materialize,
            marts.build_cash_price_comparison(
                prices, views[SERVICES], views[HOSPITALS]
            ),
        ),
    )
    return _diff_rows(
        previous_variation, write_marts(comparison, warehouse)[VARIATION], "service_key"
    )


def _resolve_model_statuses(failed: set[str]) -> dict[str, str]:
    statuses = {}
    for model, inputs in MODEL_INPUTS.items():
        is_blocked = any(statuses[name] != BUILT for name in inputs)
        statuses[model] = (
            SKIPPED if is_blocked else FAILED if model in failed else BUILT
        )
    return statuses


def _diff_rows(before: DataFrame, after: DataFrame, join_key: str) -> DataFrame:
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
    )
    before = before.select(join_key, struct("*").alias("old"))
    after = after.select(join_key, struct("*").alias("new"))
    joined = before.join(after, join_key, "full").withColumn("row", coalesce(new, old))
    return joined.select("row.*", change_type.otherwise("unchanged").alias("change"))
