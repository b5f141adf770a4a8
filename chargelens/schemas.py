"""Schema definitions for the input tables and stored outputs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE_ARRAY = ArrayType(DATE)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# File-level metadata declared in a price file.
FILE_METADATA_SCHEMA = build_schema(
    hospital_name=TEXT, last_updated_on=TEXT, mrf_version=TEXT
)

# A charge record for one item, setting and payer plan.
CHARGE_SCHEMA = build_schema(
    description=TEXT,
    setting=TEXT,
    code_1=TEXT,
    code_1_type=TEXT,
    code_2=TEXT,
    code_2_type=TEXT,
    gross_charge=DOUBLE,
    discounted_cash=DOUBLE,
    payer_name=TEXT,
    plan_name=TEXT,
    negotiated_dollar=DOUBLE,
    negotiated_percentage=DOUBLE,
    negotiated_algorithm=TEXT,
    methodology=TEXT,
    min_charge=DOUBLE,
    max_charge=DOUBLE,
)

PRICE_COLUMNS = [field.name for field in CHARGE_SCHEMA if field.dataType == DOUBLE]
CHARGE_TEXT_COLUMNS = [field.name for field in CHARGE_SCHEMA if field.dataType == TEXT]
TEXT_COLUMNS = FILE_METADATA_SCHEMA.names + CHARGE_TEXT_COLUMNS

STAGED_CHARGES_SCHEMA = build_schema(
    build_schema(hospital_id=TEXT), FILE_METADATA_SCHEMA, CHARGE_SCHEMA
)

SCORECARD_SCHEMA = build_schema(
    hospital_id=TEXT,
    hospital_name=TEXT,
    mrf_version=TEXT,
    total_rows=LONG,
    pct_cash_price_present=DOUBLE,
    pct_gross_present=DOUBLE,
    pct_negotiated_dollar_present=DOUBLE,
    pct_rows_with_cpt=DOUBLE,
    distinct_services=LONG,
    distinct_payers=LONG,
)

# Columns that identify a file in the raw store, and the schema of a raw store listing.
FILE_IDENTITY_SCHEMA = build_schema(
    file_path=TEXT, hospital_id=TEXT, snapshot_date=DATE, size_bytes=LONG
)
FILE_LISTING_SCHEMA = build_schema(FILE_IDENTITY_SCHEMA, file_name=TEXT)

INPUT_TABLE_SCHEMAS = {
    "hospitals": build_schema(
        hospital_id=TEXT,
        hospital_name=TEXT,
        health_system=TEXT,
        web_domain=TEXT,
        city=TEXT,
        state_code=TEXT,
        mrf_url=TEXT,
    ),
    "short_names": build_schema(hospital_name=TEXT, short_name=TEXT),
    "pointer_responses": build_schema(
        response_id=LONG,
        web_domain=TEXT,
        host_rank=INT,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=TEXT,
    ),
    "downloads": build_schema(
        download_id=LONG,
        hospital_id=TEXT,
        snapshot_date=DATE,
        fetched_at=TIMESTAMP,
        url=TEXT,
        http_status=INT,
        content=BINARY,
    ),
    "raw_files": build_schema(FILE_LISTING_SCHEMA, landed_at=TIMESTAMP, content=BINARY),
    "standard_charges": STAGED_CHARGES_SCHEMA,
    "charge_lines": build_schema(
        line_id=LONG,
        hospital_id=TEXT,
        snapshot_date=DATE,
        received_at=TIMESTAMP,
        **dict.fromkeys(FILE_METADATA_SCHEMA.names + CHARGE_SCHEMA.names, TEXT),
    ),
    "search_requests": build_schema(request_id=LONG, searched_at=TIMESTAMP, term=TEXT),
    "shoppable_services": build_schema(
        billing_code=TEXT, billing_code_type=TEXT, service_name=TEXT
    ),
    "fee_schedules": build_schema(
        schedule_no=INT, billing_code=TEXT, billing_code_type=TEXT, amount=DOUBLE
    ),
    "purchase_costs": build_schema(
        purchase_id=LONG,
        hospital_id=TEXT,
        billing_code=TEXT,
        billing_code_type=TEXT,
        unit_cost=DOUBLE,
    ),
    "typical_stays": build_schema(
        billing_code=TEXT, billing_code_type=TEXT, nights=DOUBLE
    ),
}
