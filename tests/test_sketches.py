"""Tests that approximate aggregations stay within their error bounds."""

from chargelens.operators.rates import PERCENTILES
from chargelens.queries import prices, quality
from tests.support import plain
from tests.support.compare import collect_rows, run_sql_query, read_table_rows


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    facts = [
        row
        for row in run_sql_query("fct_standard_charges", data_dir)
        if row["negotiated_dollar"] is not None
    ]
    facts_by_service = plain.group_by(facts, "service_key")
    rows = collect_rows(prices.approx_rate_percentiles(spark, data_dir))
    assert sorted(row["service_key"] for row in rows) == sorted(facts_by_service)
    for row in rows:
        rates = [
            fact["negotiated_dollar"] for fact in facts_by_service[row["service_key"]]
        ]
        assert row["n_rates"] == len(rates)
        for name, quantile in PERCENTILES.items():
            assert row[name] in rates
            assert sum(rate < row[name] for rate in rates) <= (quantile + 0.01) * len(
                rates
            )
            assert sum(rate <= row[name] for rate in rates) >= (quantile - 0.01) * len(
                rates
            )


def test_catalog_counts_are_within_five_percent(spark, data_dir):
    state_by_hospital = {
        row["hospital_id"]: row["state_code"]
        for row in read_table_rows(data_dir, "hospitals")
    }
    charges = run_sql_query("coded_charges", data_dir)
    charges_with_state = [
        row | {"level": "state", "state": state_by_hospital.get(row["hospital_id"])}
        for row in charges
    ]
    groups = plain.group_by(charges_with_state, "level", "state") | {
        ("all", None): charges
    }
    distinct_count_cols = {
        "n_descriptions": "description",
        "n_services": "service_key",
        "n_payers": "payer_name",
    }
    rows = collect_rows(quality.approx_catalog_counts(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row["level"], row["state_code"]]
        assert row["total_rows"] == len(group)
        for count_col, source_col in distinct_count_cols.items():
            exact_count = len({charge[source_col] for charge in group} - {None})
            assert abs(row[count_col] - exact_count) <= max(2, 0.05 * exact_count)
