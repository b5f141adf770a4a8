"""Resolve each hospital's price file URL and land the downloaded files in the raw store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    try_element_at,
    when,
)

from chargelens.distributed.groups import first_per_group
from chargelens.distributed.workspace import materialize_if_large
from chargelens.functions.cells import clean_text
from chargelens.functions.text import trim_whitespace
from chargelens.sources.payloads import (
    PAYLOAD_COLUMNS,
    land_payloads,
    get_payload_columns,
    inspect_payload,
)

LANDED = "landed"
HTTP_ERROR = "http_error"
UNPACK_ERROR = "unpack_error"

# Patterns for the location name and price file URL in a site's pointer file. The URL may be on a line after its label.
_NAME_LINE = r"\n(?i:location-name:)([^\n]*+)"
_URL_LABEL = r"\n(?i:mrf-url:)"
_URL_LINE = rf"(?U){_URL_LABEL}(?=\s*+(\S++))"

# Appended to the hospital id to name a payload whose URL has no file name.
_DEFAULT_NAME_SUFFIX = "_standardcharges"


def resolve_urls(hospitals_df: DataFrame, pointer_responses_df: DataFrame) -> DataFrame:
    """Resolve each hospital's file URL: the registry URL, else the first URL in its site's pointer file, else null.

    Among a site's responses, the bare domain takes precedence over ``www.``, then the latest fetch is preferred.
    """
    pointer_urls_df = _select_pointer_files(pointer_responses_df).select(
        "web_domain", "pointed_url"
    )
    registry_url = _registry_url()
    pointer_url = col("pointed_url")
    source = (
        when(registry_url.isNotNull(), "registry")
        .when(pointer_url.isNotNull(), "pointer")
        .otherwise("none")
    )
    return hospitals_df.join(
        materialize_if_large(pointer_urls_df), "web_domain", "left"
    ).select(
        "hospital_id",
        coalesce(registry_url, pointer_url).alias("mrf_url"),
        source.alias("url_source"),
    )


def pointer_locations(
    hospitals_df: DataFrame, pointer_responses_df: DataFrame
) -> DataFrame:
    """List every pointer file location with the registered hospital, if any, that uniquely matches its domain and name.

    A hospital is ``misdirected`` if its URL from ``resolve_urls`` differs from the one listed for it.
    """
    urls = regexp_extract_all("lines", lit(_URL_LINE), 1)
    sections = F.slice(split("lines", _URL_LABEL), 1, size(urls))
    entries = posexplode(
        arrays_zip(sections.alias("passage"), urls.alias("url"))
    ).alias("index", "entry")
    raw_location_name = try_element_at(
        regexp_extract_all("entry.passage", lit(_NAME_LINE), 1), lit(-1)
    )
    locations_df = (
        _select_pointer_files(pointer_responses_df)
        .select("web_domain", "pointed_url", entries)
        .withColumn("stated_name", raw_location_name)
        .withColumn("location_name", expr(clean_text("stated_name")))
        .withColumn("name", lower("location_name"))
    )
    name_lookup_df = hospitals_df.groupBy(
        "web_domain", lower(trim_whitespace("hospital_name")).alias("name")
    ).agg(
        count("*").alias("n"),
        F.min("hospital_id").alias("hospital_id"),
        F.min(_registry_url()).alias("entered_url"),
    )
    is_misdirected = coalesce("entered_url", "pointed_url") != col("entry.url")
    return locations_df.join(
        name_lookup_df.filter(col("n") == 1), ["web_domain", "name"], "left"
    ).select(
        "web_domain",
        (col("index") + 1).alias("location_no"),
        "location_name",
        col("entry.url").alias("listed_url"),
        "hospital_id",
        when(col("hospital_id").isNotNull(), is_misdirected).alias("misdirected"),
    )


def classify_downloads(downloads_df: DataFrame) -> DataFrame:
    """Add each download's ``outcome`` and the name and size of the file it contains, and drop the payload columns."""
    responses_df = _prepare_responses(downloads_df)
    inspected_df = responses_df.withColumn(
        "file", inspect_payload(responses_df)
    ).select("*", "file.file_name", "file.size_bytes")
    return _with_outcome(inspected_df.drop("file", *PAYLOAD_COLUMNS))


def land_all_downloads(downloads_df: DataFrame, store_uri: str) -> DataFrame:
    """Like ``classify_downloads``, plus each file's digest. Evaluating the result writes the files to the raw store."""
    landed_df = land_payloads(
        _prepare_responses(downloads_df),
        store_uri,
        _latest_first(),
        one_per_hospital=False,
        digest=True,
    )
    return _with_outcome(landed_df)


def land_latest_downloads(
    urls_df: DataFrame, downloads_df: DataFrame, store_uri: str
) -> DataFrame:
    """For each row of ``resolve_urls``, return the URL's latest download that lands, or else its latest attempt.

    Evaluating the result writes those files to the raw store. Downloads for other URLs or hospitals are never
    opened, nor are downloads older than one that landed.
    """
    matched_df = downloads_df.join(
        urls_df.withColumnRenamed("mrf_url", "url"), ["hospital_id", "url"], "semi"
    )
    attempts_df = land_payloads(
        _prepare_responses(matched_df),
        store_uri,
        _latest_first(),
        one_per_hospital=True,
        digest=False,
    )
    best_attempts_df = first_per_group(
        _with_outcome(attempts_df),
        ["hospital_id"],
        [col("outcome") != LANDED, *_latest_first()],
    )
    default_outcome = when(col("mrf_url").isNull(), "no_url").otherwise("not_fetched")
    return urls_df.join(best_attempts_df, "hospital_id", "left").select(
        "hospital_id",
        "mrf_url",
        coalesce("outcome", default_outcome).alias("outcome"),
        "download_id",
        "snapshot_date",
        "file_name",
        "size_bytes",
        "location",
    )


def _registry_url() -> Column:
    return nullif("mrf_url", lit(""))


def _select_pointer_files(pointer_responses_df: DataFrame) -> DataFrame:
    """Select each site's top-ranked response containing a URL, with its newline-prefixed ``lines`` and first URL."""
    successful_df = pointer_responses_df.filter(col("http_status") == 200).withColumn(
        "lines", concat(lit("\n"), "body")
    )
    parsed_df = successful_df.withColumn(
        "pointed_url", regexp_extract("lines", _URL_LINE, 1)
    )
    priority_order = ["host_rank", desc("fetched_at"), desc("response_id")]
    return first_per_group(
        parsed_df.filter(col("pointed_url") != ""), ["web_domain"], priority_order
    )


def _prepare_responses(downloads_df: DataFrame) -> DataFrame:
    """Add ``is_answered`` and ``payload_name`` (the last URL segment, minus the query), and null out error payloads."""
    payload_columns = get_payload_columns(downloads_df)
    has_payload = coalesce(
        *[when(col(column).isNotNull(), True) for column in payload_columns]
    )
    is_successful = (has_payload & ~col("http_status").between(400, 599)).eqNullSafe(
        True
    )
    url_file_name = substring_index(substring_index("url", "/", -1), "?", 1)
    payload_name = coalesce(
        nullif(url_file_name, lit("")), concat("hospital_id", lit(_DEFAULT_NAME_SUFFIX))
    )
    valid_payloads = {
        column: when(is_successful, col(column)) for column in payload_columns
    }
    return downloads_df.withColumns(
        {"is_answered": is_successful, "payload_name": payload_name, **valid_payloads}
    )


def _with_outcome(unpacked_df: DataFrame) -> DataFrame:
    outcome = when(col("file_name").isNotNull(), LANDED).when(
        col("is_answered"), UNPACK_ERROR
    )
    return unpacked_df.withColumn("outcome", outcome.otherwise(HTTP_ERROR)).drop(
        "is_answered", "payload_name"
    )


def _latest_first() -> list[Column]:
    """Return the latest-first sort order, so that a retry precedes the original attempt."""
    return [desc("fetched_at"), desc("download_id")]
