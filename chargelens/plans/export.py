"""Export jobs for the site's four datasets and its service cards."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from chargelens.distributed.workspace import run_concurrently
from chargelens.operators import marts, site
from chargelens.operators.checks import labelled_union
from chargelens.operators.scorecard import hospital_quality
from chargelens.plans.warehouse import (
    CASH_VS_NEGOTIATED,
    COMPARISON,
    VARIATION,
    Warehouse,
)
from chargelens.sources.json_export import (
    profile_json_arrays,
    read_json_arrays,
    write_json_arrays,
)


def export(
    stored_marts: Mapping[str, DataFrame],
    hospitals: DataFrame,
    scorecard: DataFrame,
    warehouse: Warehouse,
) -> dict[str, DataFrame]:
    """Overwrite the exports from the marts, hospital dimension and scorecard, then read them back."""
    datasets = {
        "comparison": _sort_deterministically(
            marts.comparable(stored_marts[COMPARISON])
        ),
        "variation": stored_marts[VARIATION].orderBy(*marts.variation_sort_order()),
        "cash_vs_negotiated": stored_marts[CASH_VS_NEGOTIATED].orderBy(
            *marts.savings_sort_order()
        ),
        "hospitals": _sort_deterministically(hospital_quality(hospitals, scorecard)),
    }
    spark = warehouse.spark
    paths = {name: warehouse.path("exports", name) for name in datasets}
    run_concurrently(
        spark,
        *[partial(write_json_arrays, df, paths[name]) for name, df in datasets.items()]
    )
    return {
        name: read_json_arrays(spark, paths[name], df.schema)
        for name, df in datasets.items()
    }


def export_cards(
    comparable_offers: DataFrame,
    warehouse: Warehouse,
    page_size: int = site.OFFERS_PER_PAGE,
) -> DataFrame:
    """Overwrite the service cards as JSON Lines, one record per service and page, then read them back."""
    pages = site.paginate_service_cards(comparable_offers, page_size)
    path = warehouse.path("exports", "service_cards")
    pages.write.mode("overwrite").json(path, ignoreNullFields=False)
    return warehouse.spark.read.schema(pages.schema).json(path, mode="FAILFAST")


def profile_exports(
    exports: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Profile the exported files by dataset and key, for reconciliation with the marts before publishing."""
    profiles = {
        name: profile_json_arrays(
            warehouse.spark, warehouse.path("exports", name), df.schema
        )
        for name, df in exports.items()
    }
    return labelled_union(profiles, "dataset")


def _sort_deterministically(df: DataFrame) -> DataFrame:
    """Sort each partition by all columns so that task retries write identical files."""
    return df.sortWithinPartitions(*df.columns)
