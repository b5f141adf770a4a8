"""Validate a load, then either publish it to the staged table, marts and exports or reject it entirely."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from chargelens.distributed.workspace import materialize, run_concurrently
from chargelens.operators.checks import HOSPITALS
from chargelens.plans import build
from chargelens.plans.export import export
from chargelens.plans.stage import rebuild_scorecard
from chargelens.plans.warehouse import Warehouse
from chargelens.schemas import STAGED_CHARGES_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Whether a load was published, and its stored validation report."""

    accepted: bool
    report: DataFrame


def publish_load(
    incoming: DataFrame, warehouse: Warehouse, files: DataFrame | None = None
) -> PublishResult:
    """Validate the staged table as it would be after upserting ``incoming`` by hospital, then apply the upsert.

    If an error-level check fails, only the ``checks`` report is written. Otherwise the staged table, scorecard,
    marts and exports are updated; if the run fails partway, publishing the same load again completes it.
    ``incoming`` is read several times, so materialize it first if it is expensive to compute. ``files``
    optionally gives each hospital's source file for the staged table's ledger.
    """
    incoming = incoming.select(*STAGED_CHARGES_SCHEMA.names)
    hospital_ids = materialize(incoming.select("hospital_id").distinct())
    candidate = (
        warehouse.staged.read()
        .join(hospital_ids, "hospital_id", "anti")
        .unionByName(incoming)
    )
    validation = build.validate_star_schema(candidate, warehouse)
    if not validation.succeeded:
        log.error("The load was rejected; see %s", warehouse.path("reports", "checks"))
        return PublishResult(False, warehouse.report("checks"))

    def create_or_update_marts() -> None:
        if warehouse.has_marts():
            warehouse.store_report(
                "variation_changes",
                build.update_marts(incoming, warehouse, validation.models),
            )
        else:
            build.write_marts(build.build_comparison(validation.models), warehouse)

    warehouse.staged.replace(
        incoming,
        (
            hospital_ids
            if files is None
            else hospital_ids.join(files, "hospital_id", "left")
        ),
    )
    scorecard, _ = run_concurrently(
        warehouse.spark, lambda: rebuild_scorecard(warehouse), create_or_update_marts
    )
    export(
        {name: warehouse.mart(name) for name in build.MARTS},
        validation.models[HOSPITALS],
        scorecard,
        warehouse,
    )
    return PublishResult(True, warehouse.report("checks"))
