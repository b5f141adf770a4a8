"""Tests that queries expressible in SQL match their reference SQL results."""

import pytest

from chargelens.operators import price_lists
from chargelens.queries import get_catalog, sql
from tests.support.compare import assert_same_rows, run_sql_query

QUERIES = {name: query for name, query in get_catalog().items() if name in sql.names()}

# Queries that compute medians or ranks and therefore have a separate code path for large groups.
SPLITTING = [
    "cash_wins_by_plan",
    "effective_rates",
    "hospital_price_index",
    "hospital_service_prices",
    "market_head_to_head",
    "market_price_variation",
    "offer_ranking",
    "payer_rate_benchmark",
    "price_outliers",
    "search_services",
    "similar_price_lists",
    "stream_price_alerts",
]


def test_finds_similar_price_lists_across_blocks(spark, data_dir, monkeypatch):
    monkeypatch.setattr(price_lists, "_BLOCK_LISTS", 2)
    monkeypatch.setattr(price_lists, "_CHUNK_ENTRIES", 7)
    assert_same_rows(
        QUERIES["similar_price_lists"](spark, data_dir),
        run_sql_query("similar_price_lists", data_dir),
    )
