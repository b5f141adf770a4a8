"""The star schema: a staging view, the hospital and service dimensions, and the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from chargelens.distributed.groups import first_per_group
from chargelens.functions.codes import billing_code, billing_code_type, code_key
from chargelens.functions.dates import stated_date

STAGING_COLUMNS = (
    "hospital_id",
    "hospital_name",
    "last_updated_on",
    "mrf_version",
    "description",
    "setting",
    "billing_code",
    "billing_code_type",
    "gross_charge",
    "discounted_cash",
    "payer_name",
    "plan_name",
    "negotiated_dollar",
    "min_charge",
    "max_charge",
    "methodology",
)

FACT_COLUMNS = (
    "hospital_id",
    "service_key",
    "setting",
    "payer_name",
    "plan_name",
    "gross_charge",
    "discounted_cash",
    "negotiated_dollar",
    "min_charge",
    "max_charge",
    "methodology",
)

SERVICE_COLUMNS = (
    "service_key",
    "billing_code",
    "billing_code_type",
    "canonical_description",
    "setting",
)


def with_service_key(charges: DataFrame) -> DataFrame:
    """Add each charge's billing code, its type and the ``service_key``, which is null without a code."""
    coded_charges = charges.withColumns(
        {"billing_code": billing_code(), "billing_code_type": billing_code_type()}
    )
    return coded_charges.withColumn(
        "service_key", code_key("billing_code", "billing_code_type")
    )


def build_staging_view(charges: DataFrame) -> DataFrame:
    """Return all staged charges with the two code columns resolved to one billing code and the update date parsed."""
    parsed_charges = with_service_key(charges).withColumn(
        "last_updated_on", stated_date("last_updated_on")
    )
    return parsed_charges.select(*STAGING_COLUMNS)


def build_fact_table(
    charges: DataFrame, columns: Sequence[str] = FACT_COLUMNS
) -> DataFrame:
    """Return the charges that have a billing code. The service key is derived from the row, so no join is needed."""
    return (
        with_service_key(charges)
        .filter(col("billing_code").isNotNull())
        .select(*columns)
    )


def build_hospital_dimension(charges: DataFrame) -> DataFrame:
    """Return one row per hospital id, name and file version, with the latest update date reported for that id."""
    hospital_keys = ["hospital_id", "hospital_name", "mrf_version"]
    update_dates = charges.select(*hospital_keys, "last_updated_on").distinct()
    latest_update = F.max(stated_date("last_updated_on")).over(
        Window.partitionBy("hospital_id")
    )
    return update_dates.select(
        *hospital_keys, latest_update.alias("mrf_last_updated")
    ).distinct()


def build_service_dimension(charges: DataFrame) -> DataFrame:
    """Return one row per billing code and type, with its most frequent description and setting combination."""
    code_keys = ["billing_code", "billing_code_type"]
    attributes = ["description", "setting"]
    counts = (
        build_fact_table(charges, code_keys + attributes)
        .groupBy(*code_keys, *attributes)
        .count()
    )
    most_common = first_per_group(
        counts, code_keys, [desc("count"), *map(asc_nulls_last, attributes)]
    )
    services = most_common.withColumns(
        {
            "service_key": code_key(*code_keys),
            "canonical_description": col("description"),
        }
    )
    return services.select(*SERVICE_COLUMNS)


def deduplicate_services(services: DataFrame) -> DataFrame:
    """Keep one dimension row per service key. Keys can collide, e.g. ``123-MS`` DRG and ``123`` MS-DRG."""
    return first_per_group(services, ["service_key"], ["billing_code"])
