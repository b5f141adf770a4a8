"""Builders for small test inputs. All hospitals, prices and URLs in the tests are synthetic."""

import csv
import datetime
import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chargelens.schemas import INPUT_TABLE_SCHEMAS
from chargelens.sources.tables import get_table_path


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def build_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name])
    )


def write_input_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    for table_name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(table_name, rows.get(table_name, [])),
            get_table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def charge(
    hospital_id: str,
    code: str | None = "100",
    cash: float | None = None,
    **others: object,
) -> dict:
    defaults = {
        "description": f"Service {code}",
        "code_1": code,
        "code_1_type": "CPT",
        "discounted_cash": cash,
    }
    return {"hospital_id": hospital_id, **defaults, **others}


def charge_line(
    line_id: int,
    hospital_id: str,
    date: str,
    code: str | None = "100",
    cash: str | None = None,
) -> dict:
    metadata = {
        "line_id": line_id,
        "snapshot_date": day(date),
        "received_at": parse_utc_timestamp(date),
    }
    return charge(hospital_id, code, cash, **metadata)


def raw_file_row(hospital_id: str, date: str, name: str, content: bytes) -> dict:
    return {
        "file_path": f"raw/{hospital_id}/{date}/{name}",
        "hospital_id": hospital_id,
        "snapshot_date": day(date),
        "file_name": name,
        "size_bytes": len(content),
        "landed_at": parse_utc_timestamp(date),
        "content": content,
    }


def download(
    download_id: int,
    hospital_id: str,
    url: str,
    content: bytes | None,
    status: int | None = 200,
    at: str = "08:00",
) -> dict:
    return {
        "download_id": download_id,
        "hospital_id": hospital_id,
        "snapshot_date": day("2026-07-01"),
        "fetched_at": parse_utc_timestamp(f"2026-07-01T{at}"),
        "url": url,
        "http_status": status,
        "content": content,
    }


def csv_bytes(
    records: Iterable[Iterable[object]], line_terminator: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode()


def csv_file(name: str, cash_by_code: Mapping[str, float]) -> bytes:
    """Build a valid tall-format CSV with one CPT item per entry in ``cash_by_code``."""
    headers = [
        "description",
        "code|1",
        "code|1|type",
        "standard_charge|discounted_cash",
    ]
    items = [
        [f"Service {code}", code, "CPT", cash] for code, cash in cash_by_code.items()
    ]
    return csv_bytes(
        [
            ["hospital_name", "last_updated_on", "version"],
            [name, "2026-01-15", "3.0.0"],
            headers,
            *items,
        ]
    )


def json_file(name: str, cash_by_code: Mapping[str, float]) -> bytes:
    """Build the same price list as ``csv_file`` in JSON format."""
    items = [
        {
            "description": f"Service {code}",
            "code_information": [{"code": code, "type": "CPT"}],
            "standard_charges": [{"discounted_cash": cash}],
        }
        for code, cash in cash_by_code.items()
    ]
    metadata = {
        "hospital_name": name,
        "last_updated_on": "2026-01-15",
        "version": "3.0.0",
    }
    return json.dumps({"standard_charge_information": items, **metadata}).encode()


def zip_bytes(members: Mapping[str, bytes]) -> bytes:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as writer:
        for name, content in members.items():
            writer.writestr(name, content)
    return archive.getvalue()
