"""Tests for negotiated rate estimation: estimated values and shuffle count."""

import math
import random
import re
from collections import defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import DataFrameWriter

from chargelens.learning import NUM_FOLDS, price_estimates
from chargelens.operators.star import build_fact_table
from chargelens.settings import SMALL_INPUT_BYTES
from tests.support import plain
from tests.support.build import charge
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plain import select_columns

RATE_KEY_COLUMNS = ("service_key", "hospital_id", "payer_name", "plan_name")

# Payers, plans and prices are synthetic test data.
NORMALIZED_PAYER_NAMES = {"Acme": "acme", "ACME, Inc.": "acme", "Birch": "birch"}


@pytest.fixture
def charges():
    rng = random.Random(3)
    return [
        charge(
            rng.choice(["large", "large", "large", "a", "b"]),
            str(rng.randrange(30)),
            gross_charge=rng.choice([None, None, None, 0.0, rng.uniform(100, 900)]),
            payer_name=rng.choice([*NORMALIZED_PAYER_NAMES, None]),
            plan_name=rng.choice(["PPO", "ppo", "HMO", None]),
            negotiated_dollar=rng.choice(
                [None, 0.0, 0.01, *[rng.uniform(50, 400)] * 7]
            ),
        )
        for _ in range(600)
    ]


@pytest.fixture
def shuffled_columns(monkeypatch, capsys):
    """Capture the input columns of each shuffle in the plans of DataFrames written to Parquet."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffles.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return shuffles


def expected_known_rates(facts):
    offers = plain.group_by(facts, *RATE_KEY_COLUMNS[:2])
    for key, plan_facts in plain.group_by(facts, *RATE_KEY_COLUMNS).items():
        gross = max(fact["gross_charge"] or 0 for fact in offers[key[:2]])
        rates = [
            fact["negotiated_dollar"]
            for fact in plan_facts
            if fact["negotiated_dollar"] is not None
        ]
        if gross and plan_facts[0]["payer_name"] is not None:
            yield select_columns(plan_facts[0], *RATE_KEY_COLUMNS) | {
                "gross_charge": gross,
                "known_rate": median(rates) if rates else None,
            }


def levels_of(row):
    hospital_id = row["hospital_id"]
    plan_key = (
        NORMALIZED_PAYER_NAMES[row["payer_name"]],
        (row["plan_name"] or "").lower(),
    )
    return (
        hospital_id,
        plan_key,
        (hospital_id, plan_key),
        (hospital_id, row["service_key"]),
    )


def compute_out_of_fold_log_ratios(fold, rows):
    training_rows = {
        index: row for index, row in enumerate(rows) if row["fold"] not in (None, fold)
    }
    targets = {
        index: math.log(row["known_rate"] / row["gross_charge"])
        for index, row in training_rows.items()
    }
    log_ratios = [fmean(targets.values())] * len(rows)
    for levels in zip(*map(levels_of, rows)):
        residuals = defaultdict(list)
        for index, target in targets.items():
            if abs(target - log_ratios[index]) <= 3:
                residuals[levels[index]].append(target - log_ratios[index])
        log_ratios = [
            log_ratio + sum(residuals[level]) / (len(residuals[level]) + 1.5)
            for log_ratio, level in zip(log_ratios, levels)
        ]
    return log_ratios


@pytest.mark.parametrize("large", [False, True])
def test_batched_estimates_match_row_by_row_fit(
    table, charges, monkeypatch, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    monkeypatch.setattr(price_estimates, "_BATCH_ROWS", 150)
    same_key_charges = [
        charge(
            "a", gross_charge=90.0, payer_name="Acme", negotiated_dollar=20.0 + offset
        )
        for offset in range(20)
    ]
    facts_df = build_fact_table(table("standard_charges", charges + same_key_charges))
    rows = collect_rows(price_estimates.estimate_negotiated_rates(facts_df).rows)
    assert_same_rows(
        [
            select_columns(row, *RATE_KEY_COLUMNS, "gross_charge", "known_rate")
            for row in rows
        ],
        expected_known_rates(collect_rows(facts_df)),
    )
    for row, *log_ratios in zip(
        rows, *[compute_out_of_fold_log_ratios(fold, rows) for fold in range(NUM_FOLDS)]
    ):
        log_ratio = (
            fmean(log_ratios) if row["fold"] is None else log_ratios[row["fold"]]
        )
        assert row["estimated_rate"] == pytest.approx(
            row["gross_charge"] * math.exp(log_ratio), rel=1e-11
        )


def test_rates_are_shuffled_twice_when_no_effect_is_broadcast(
    table, charges, configure, shuffled_columns
):
    # This threshold allows broadcasting an empty materialized table, but none of the effects tables.
    configure({SMALL_INPUT_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": 1000})
    price_estimates.estimate_negotiated_rates(
        build_fact_table(table("standard_charges", charges))
    )
    rate_columns = {"negotiated_dollar", "known_rate", "_target"}
    assert sum(bool(columns & rate_columns) for columns in shuffled_columns) == 2


def test_estimate_falls_back_to_gross_charge_without_known_rates(table):
    charge_rows = [
        charge("a", gross_charge=80.0),
        charge("a", payer_name="Acme"),
        charge("b", payer_name="Acme"),
    ]
    estimates = price_estimates.estimate_negotiated_rates(
        build_fact_table(table("standard_charges", charge_rows))
    )
    assert estimates.rows.collect() == [
        ("100-CPT", "a", "Acme", None, 80.0, None, None, 80.0)
    ]
    assert (estimates.error, estimates.baseline_error) == (None, None)
