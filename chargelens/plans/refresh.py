"""The full refresh, and the monthly job that lands new files before running it."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chargelens.operators.checks import HOSPITALS
from chargelens.operators.scorecard import hospital_quality
from chargelens.plans.acquire import acquire, read_landed_files
from chargelens.plans.build import BuildResult, build
from chargelens.plans.export import export
from chargelens.plans.stage import StagingResult, stage
from chargelens.plans.warehouse import Warehouse
from chargelens.sources.raw_store import upsert_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outputs of a full refresh. ``exports`` is empty if validation failed."""

    staged: StagingResult
    build: BuildResult
    exports: Mapping[str, DataFrame]


def refresh(
    hospitals: DataFrame, files: DataFrame, warehouse: Warehouse, strict: bool = False
) -> RefreshResult:
    """Stage, validate, build and export. If validation fails, the existing marts and exports are left unchanged."""
    staging_result = stage(hospitals, files, warehouse, strict=strict)
    build_result = build(staging_result.charges, warehouse)
    if not build_result.succeeded:
        log.error(
            "Marts and exports were not written; see %s",
            warehouse.path("reports", "checks"),
        )
        return RefreshResult(staging_result, build_result, {})
    return RefreshResult(
        staging_result,
        build_result,
        export(
            build_result.models,
            build_result.models[HOSPITALS],
            staging_result.scorecard,
            warehouse,
        ),
    )


def run_monthly_refresh(
    hospitals: DataFrame,
    pointer_responses: DataFrame,
    downloads: DataFrame,
    existing_files: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
) -> tuple[RefreshResult, DataFrame]:
    """Land the downloads, merge them with ``existing_files`` and run a full refresh.

    A hospital whose download failed falls back to its previous file. Also returns each staged hospital's
    quality scores, with the source file and whether this run landed it.
    """
    acquire(hospitals, pointer_responses, downloads, warehouse)
    landed_files = read_landed_files(warehouse)
    files = upsert_files(
        existing_files.withColumn("is_new", lit(False)),
        landed_files.withColumn("is_new", lit(True)),
    )
    result = refresh(hospitals, files, warehouse, strict)
    source_files = files.join(result.staged.report, "file_path", "semi")
    scores = hospital_quality(result.build.models[HOSPITALS], result.staged.scorecard)
    return result, scores.join(
        source_files.select("hospital_id", "snapshot_date", "file_name", "is_new"),
        "hospital_id",
    )
