"""Helpers for comparing tables regardless of row order."""

import math
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from chargelens.queries import sql
from chargelens.schemas import INPUT_TABLE_SCHEMAS
from chargelens.sources.tables import get_table_path

# Compared with a tolerance: sums (rounding depends on row order) and logarithms. All other doubles must match exactly.
_INEXACT_COLUMNS = {
    "cash_total",
    "cost_ratio",
    "estimated_cash",
    "monthly_ratio",
    "price_index",
    "score",
    "total",
    "total_saving",
    "typical_total",
}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def run_sql_query(query_name: str, data_dir: str, **overrides: pa.Table) -> list[dict]:
    """Run a ``chargelens.queries.sql`` query in DuckDB against ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLE_SCHEMAS:
            source = (
                overrides[table_name]
                if table_name in overrides
                else pq.read_table(get_table_path(data_dir, table_name))
            )
            connection.register(table_name, source)
        return (
            connection.sql(sql.build_statement(query_name)).to_arrow_table().to_pylist()
        )


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicate counts, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(name, actual_row[name], expected_row[name])
            for name in actual_row
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def _values_match(column: str, actual: object, expected: object) -> bool:
    if column in _INEXACT_COLUMNS and None not in (actual, expected):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected


def _sort_key(row: Mapping) -> tuple:
    values = [value for _, value in sorted(row.items())]
    non_float_key = [
        "" if isinstance(value, float) else f"{value is None}{value}"
        for value in values
    ]
    return non_float_key, [value for value in values if isinstance(value, float)]
