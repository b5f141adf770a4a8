"""Tests for the fitted models: accuracy on held-out rows and absence of data leakage."""

import math
import random
from collections import Counter
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chargelens.learning import (
    NUM_FOLDS,
    code_prediction,
    peer_groups,
    price_estimates,
    price_levels,
)
from chargelens.learning.peer_groups import SHARE_COLUMNS
from chargelens.operators.models import Models
from chargelens.queries import matching
from tests.support import plain
from tests.support.build import charge
from tests.support.compare import assert_same_rows, collect_rows, run_sql_query
from tests.support.plain import select_columns


def compute_relative_error(rows, label_col, prediction_col):
    assert all(0 < row[prediction_col] < math.inf for row in rows)
    assert all((row["fold"] is not None) == ((row[label_col] or 0) > 0) for row in rows)
    labelled = [row for row in rows if row["fold"] is not None]
    fold_sizes = Counter(row["fold"] for row in labelled)
    assert sorted(fold_sizes) == list(range(NUM_FOLDS)) and max(
        fold_sizes.values()
    ) < 1.25 * min(fold_sizes.values())
    median_ratio = median(row[label_col] / row["gross_charge"] for row in labelled)
    baseline_error = median(
        abs(math.log(row["gross_charge"] * median_ratio / row[label_col]))
        for row in labelled
    )
    return (
        median(abs(math.log(row[prediction_col] / row[label_col])) for row in labelled)
        / baseline_error
    )


def test_cash_estimates_beat_flat_discount_baseline(spark, sample_dir):
    rows = collect_rows(matching.estimate_cash_prices(spark, sample_dir))
    input_cols = ("service_key", "hospital_id", "gross_charge", "cash_price")
    offers = [
        row
        for row in run_sql_query("hospital_service_prices", sample_dir)
        if row["gross_charge"]
    ]
    assert_same_rows(
        [select_columns(row, *input_cols) for row in rows],
        [select_columns(row, *input_cols) for row in offers],
    )
    assert compute_relative_error(rows, "cash_price", "estimated_cash") < 0.7


def test_rate_estimates_beat_flat_ratio_baseline(spark, sample_dir):
    estimates = price_estimates.estimate_negotiated_rates(
        Models.read(spark, sample_dir).facts
    )
    relative_error = compute_relative_error(
        collect_rows(estimates.rows), "known_rate", "estimated_rate"
    )
    assert relative_error < 0.5
    assert estimates.error / estimates.baseline_error == pytest.approx(
        relative_error, rel=0.02
    )


def test_estimates_cover_all_plans_of_offers_with_gross_charge(spark, awkward_dir):
    key_cols = ("service_key", "hospital_id", "payer_name", "plan_name")
    offers = plain.group_by(
        run_sql_query("hospital_service_prices", awkward_dir), *key_cols[:2]
    )
    expected = []
    for key, facts in plain.group_by(
        run_sql_query("fct_standard_charges", awkward_dir), *key_cols
    ).items():
        rates = [
            fact["negotiated_dollar"]
            for fact in facts
            if fact["negotiated_dollar"] is not None
        ]
        if (gross := offers[key[:2]][0]["gross_charge"]) and facts[0][
            "payer_name"
        ] is not None:
            known_rate = median(rates) if rates else None
            expected.append(
                select_columns(facts[0], *key_cols)
                | {"gross_charge": gross, "known_rate": known_rate}
            )
    estimates_df = matching.estimate_negotiated_rates(spark, awkward_dir)
    finite_df = estimates_df.filter(col("estimated_rate").between(1e-9, 1e18))
    assert_same_rows(finite_df.drop("fold", "estimated_rate"), expected)


def test_held_out_prices_do_not_leak_into_fold_estimates(spark, sample_dir):
    before_df = matching.estimate_cash_prices(spark, sample_dir)
    doubled_df = before_df.withColumn(
        "cash_price", col("cash_price") * when(col("fold") == 2, 2).otherwise(1)
    )
    after_df = price_estimates.estimate_cash_prices(doubled_df).rows
    assert_same_rows(
        *[df.filter("fold = 2").drop("cash_price") for df in (after_df, before_df)]
    )
    totals = [
        df.filter("fold = 1").agg(F.sum("estimated_cash")).first()[0]
        for df in (after_df, before_df)
    ]
    assert totals[0] > 1.05 * totals[1]


def most_frequent(keys):
    counts = Counter(key for key in keys if key)
    return min(counts, key=lambda key: (-counts[key], key), default=None)


def test_predicted_codes_come_from_other_folds(spark, data_dir):
    rows = collect_rows(matching.predict_billing_codes(spark, data_dir))
    items = plain.group_by(
        run_sql_query("coded_charges", data_dir), "hospital_id", "description"
    )
    labels = {
        item: most_frequent(row["service_key"] for row in charges)
        for item, charges in items.items()
    }
    assert len(rows) == len(labels)
    assert {
        (row["hospital_id"], row["description"]): row["known_service_key"]
        for row in rows
    } == labels

    hospital_folds = {(row["hospital_id"], row["fold"]) for row in rows}
    fold_sizes = Counter(fold for _, fold in hospital_folds)
    assert (
        len(hospital_folds) == len(dict(hospital_folds))
        and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    )
    for fold in range(NUM_FOLDS):
        training_labels = {
            row["known_service_key"] for row in rows if row["fold"] != fold
        } | {None}
        assert {
            row["predicted_service_key"] for row in rows if row["fold"] == fold
        } <= training_labels


def test_predicted_codes_beat_exact_match_baseline(spark, sample_dir):
    predictions_df, *accuracies = code_prediction.predict_billing_codes(
        Models.read(spark, sample_dir).charges
    )
    labelled = [row for row in collect_rows(predictions_df) if row["known_service_key"]]
    by_description = plain.group_by(labelled, "description")

    def predict_by_exact_match(row):
        matches = [
            other
            for other in by_description[row["description"]]
            if other["fold"] != row["fold"]
        ]
        return most_frequent(other["known_service_key"] for other in matches)

    model_errors = sum(
        row["predicted_service_key"] != row["known_service_key"] for row in labelled
    )
    baseline_errors = sum(
        predict_by_exact_match(row) != row["known_service_key"] for row in labelled
    )
    assert model_errors < 0.5 * baseline_errors
    assert accuracies == pytest.approx(
        (1 - model_errors / len(labelled), 1 - baseline_errors / len(labelled))
    )


def fit_least_squares_levels(offers):
    by_service = plain.group_by(
        (row for row in offers if row["cash_price"]), "service_key"
    )
    services = [rows for rows in by_service.values() if len(rows) >= 2]
    hospital_ids = sorted({row["hospital_id"] for rows in services for row in rows})
    design, target = [], []
    for rows in services:
        dummies = np.array(
            [
                [row["hospital_id"] == hospital_id for hospital_id in hospital_ids]
                for row in rows
            ],
            dtype=float,
        )
        log_prices = np.log([row["cash_price"] for row in rows])
        design.append(dummies - dummies.mean(axis=0))
        target.append(log_prices - log_prices.mean())
    # The minimum-norm solution has zero-mean effects within each connected component.
    return dict(
        zip(
            hospital_ids,
            np.exp(np.linalg.lstsq(np.vstack(design), np.concatenate(target))[0]),
        )
    )


def test_price_levels_match_least_squares_solution(spark, data_dir):
    levels = {
        row.hospital_id: row.price_level
        for row in matching.adjusted_price_levels(spark, data_dir).collect()
    }
    assert levels == pytest.approx(
        fit_least_squares_levels(run_sql_query("hospital_service_prices", data_dir)),
        rel=1e-4,
    )


def test_price_levels_handle_chain_and_disconnected_pair(table):
    rng = random.Random(3)
    chain = [
        charge(f"h{edge + offset}", f"s{edge}", rng.uniform(10, 900))
        for edge in range(9)
        for offset in (0, 1)
    ]
    disconnected = [
        charge("x", "own", 10.0),
        charge("y", "own", 40.0),
        charge("free", "own", 0.0),
        charge("z", "rare", 5.0),
    ]
    offers_df = Models(table("standard_charges", chain + disconnected)).offers
    levels = {
        row.hospital_id: row.price_level
        for row in price_levels.adjusted_price_levels(offers_df).collect()
    }
    assert levels == pytest.approx(
        fit_least_squares_levels(collect_rows(offers_df)), rel=1e-4
    )
    assert (levels["x"], levels["y"]) == pytest.approx((0.5, 2.0))


def test_peer_groups_are_compact_and_deterministic(spark, data_dir):
    rows = collect_rows(matching.hospital_peer_groups(spark, data_dir))
    points = np.array([[row[name] for name in SHARE_COLUMNS] for row in rows])
    groups = np.array([row["peer_group"] for row in rows])
    assert set(groups) == set(range(5))
    centroids = np.array([points[groups == group].mean(axis=0) for group in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assigned_distances = distances[np.arange(len(rows)), groups]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.004
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert_same_rows(
        peer_groups.hospital_peer_groups(
            Models.read(spark, data_dir).charges.repartition(5)
        ),
        rows,
    )


@pytest.mark.parametrize("n_points, n_groups", [(1, 1), (3, 3), (7, 5)])
def test_closely_spaced_points_produce_no_empty_groups(table, n_points, n_groups):
    charges = [
        charge(f"{prefix}{point}", cash=1.0 if row_index < point else None)
        for prefix in "ab"
        for point in range(n_points)
        for row_index in range(200)
    ]
    rows = peer_groups.hospital_peer_groups(
        table("standard_charges", charges)
    ).collect()
    assert {row.peer_group for row in rows} == set(range(n_groups))
    assert len({(row.cash_share, row.peer_group) for row in rows}) == n_points
