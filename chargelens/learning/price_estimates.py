"""Estimate missing prices as a ratio of the gross charge.

The log ratio is modelled as a sum of effects: one per hospital, one per plan, and so on.
Effects are fitted sequentially, each as the mean residual of the previous ones, shrunk
towards zero for small groups. This takes one aggregation per effect across all folds, and
the effects remain DataFrames, so they scale with the number of hospitals and plans.

The negotiated rates are too large to join to each effect in turn. They are shuffled twice, in per-hospital
batches of offers: once to compute the known rates, and once to attach the effects fitted in between.
"""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    get,
    inline,
    lit,
    lower,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
    task_count,
)
from chargelens.learning import NUM_FOLDS
from chargelens.operators import marts
from chargelens.operators.crosswalks import normalize_payer_name
from chargelens.operators.marts import OFFER_KEYS

log = logging.getLogger(__name__)

# Prices whose absolute residual (natural log scale) exceeds this are treated as placeholders and excluded from the fit.
_MAX_RESIDUAL = 3.0

# Shrinkage pseudo-count: each effect is averaged as if it had this many extra rows with zero residual.
_PRIOR_ROWS = 1.5

# Hospitals with more rows than this are split by service into batches of roughly this size.
_BATCH_ROWS = 4096

_BATCH_KEYS = ["hospital_id", "_batch"]
_PLAN_KEYS = ["payer_name", "plan_name"]

_PREDICTION_COLUMNS = [f"_without_fold_{fold}" for fold in range(NUM_FOLDS)]

# Adds ``_PREDICTION_COLUMNS`` to a DataFrame with a fold column, given the target and the initial predictions.
_FitFunction = Callable[[DataFrame, Column, dict[str, Column]], DataFrame]


class Estimates(NamedTuple):
    """Estimated rows and the out-of-fold median absolute log error on known prices.

    The baseline predicts a single global ratio of the gross charge. Both errors are null if no prices are known.
    """

    rows: DataFrame
    error: float | None
    baseline_error: float | None


def estimate_cash_prices(offers: DataFrame) -> Estimates:
    """Estimate the cash price of every offer with a gross charge. Most hospitals apply one flat discount."""
    rows = offers.filter(col("gross_charge") > 0).select(
        *OFFER_KEYS, "gross_charge", "cash_price"
    )
    return _fit_and_estimate(
        rows, OFFER_KEYS, "cash_price", "estimated_cash", _fit_cash_effects
    )


def estimate_negotiated_rates(facts: DataFrame) -> Estimates:
    """Estimate a dollar rate for each plan of every offer with a gross charge, alongside its ``known_rate``."""
    return _fit_and_estimate(
        _known_rates(facts),
        [*OFFER_KEYS, *_PLAN_KEYS],
        "known_rate",
        "estimated_rate",
        _fit_rate_effects,
    )


def _known_rates(facts: DataFrame) -> DataFrame:
    """Return the median rate per offer and plan, with the offer's gross charge and batch ID."""
    has_payer = col("payer_name").isNotNull()
    has_gross = col("gross_charge") > 0
    payer_rates = facts.filter(has_payer).select(
        *OFFER_KEYS, *_PLAN_KEYS, "negotiated_dollar"
    )
    gross_charges = materialize_if_large(
        marts.offers(facts)
        .filter(has_gross)
        .dropna(subset=OFFER_KEYS)
        .drop("cash_price")
    )
    # Union each offer's gross charge in as an extra row with a null payer. A join would shuffle the rates again.
    rates = aggregate_groups(
        _with_batch_id(
            payer_rates.unionByName(gross_charges, allowMissingColumns=True)
        ),
        [*_BATCH_KEYS, "service_key", *_PLAN_KEYS],
        F.max("gross_charge").alias("gross_charge"),
        medians={"known_rate": "negotiated_dollar"},
        partition_by=_BATCH_KEYS,
    )
    return _fill_within_batch(rates, ["service_key"], ["gross_charge"]).filter(
        has_payer & has_gross
    )


def _with_batch_id(rows: DataFrame) -> DataFrame:
    """Add a batch ID within each hospital. All rows of an offer go to the same batch."""
    batch_counts = rows.groupBy("hospital_id").agg(
        ceil(count("*") / _BATCH_ROWS).alias("_n_batches")
    )
    # Always materialize: unless Spark knows this side is small, it shuffles all rows by hospital for the join.
    large_hospitals = materialize(batch_counts.filter(col("_n_batches") > 1))
    batch_id = zeroifnull(pmod(xxhash64("service_key"), "_n_batches"))
    return (
        rows.join(large_hospitals, "hospital_id", "left")
        .withColumn("_batch", batch_id)
        .drop("_n_batches")
    )


def _fill_within_batch(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill ``columns`` from the single non-null row to all rows with the same batch and ``keys``."""
    window = Window.partitionBy(*_BATCH_KEYS, *keys)
    return rows.withColumns({name: F.max(name).over(window) for name in columns})


def _fit_and_estimate(
    rows: DataFrame,
    keys: Sequence[str],
    label_col: str,
    estimate_col: str,
    fit: _FitFunction,
) -> Estimates:
    is_labelled = col(label_col) > 0
    fold = col("fold")
    target = when(is_labelled, F.log(label_col) - F.log("gross_charge"))
    with_folds, (baseline, *means) = materialize_with_metrics(
        rows.withColumn(
            "fold", when(is_labelled, pmod(xxhash64(*keys), lit(NUM_FOLDS))).cast("int")
        ),
        _approx_median(target),
        *[avg(when(fold != fold_id, target)) for fold_id in range(NUM_FOLDS)],
    )
    fitted = fit(
        with_folds,
        target,
        {name: lit(mean or 0.0) for name, mean in zip(_PREDICTION_COLUMNS, means)},
    )

    columns = [*keys, "gross_charge", label_col, fold]
    log_ratio = coalesce(
        get(array(*_PREDICTION_COLUMNS), fold),
        sum(map(col, _PREDICTION_COLUMNS)) / NUM_FOLDS,
    )
    estimates, errors = materialize_with_metrics(
        fitted.select(*columns, log_ratio.alias("_log_share")),
        *[
            _approx_median(F.abs(target - prediction))
            for prediction in (col("_log_share"), lit(baseline))
        ],
    )
    log.info(
        "Median held-back error of %s: %s, against a baseline of %s",
        estimate_col,
        *errors,
    )
    estimated_price = col("gross_charge") * exp("_log_share")
    return Estimates(
        estimates.select(*columns, estimated_price.alias(estimate_col)), *errors
    )


def _approx_median(value: Column) -> Column:
    return percentile_approx(value, 0.5, accuracy=1000)


def _fit_cash_effects(
    offers: DataFrame, target: Column, start: dict[str, Column]
) -> DataFrame:
    """Fit one effect per hospital."""
    fitted = offers.withColumns(start | {"_hospital": xxhash64("hospital_id")})
    return _add_effect(
        fitted,
        "_hospital",
        fitted.withColumn("_target", target).filter(col("fold").isNotNull()),
    )


def _fit_rate_effects(
    rates: DataFrame, target: Column, start: dict[str, Column]
) -> DataFrame:
    """Fit hospital, plan, hospital-plan and offer effects, in that order.

    The first three are constant across a plan's rates in a batch, so they are fitted on one row per plan and batch,
    with an array of its known targets. An offer never spans batches, so its effect needs no lookup table.
    """
    plan_key = [normalize_payer_name("payer_name"), lower("plan_name")]
    effect_keys = {
        "_hospital": ["hospital_id"],
        "_plan": plan_key,
        "_hospital_plan": ["hospital_id", *plan_key],
    }
    levels = {name: xxhash64(*columns) for name, columns in effect_keys.items()}
    known_targets = collect_list(
        when(col("fold").isNotNull(), struct("fold", target.alias("_target")))
    )
    plans = materialize(
        rates.groupBy(*_BATCH_KEYS, *_PLAN_KEYS)
        .agg(known_targets.alias("_known"))
        .withColumns(levels)
    )
    plans = plans.withColumns(start)
    for level in levels:
        plans = _add_effect(
            plans, level, plans.select(level, *_PREDICTION_COLUMNS, inline("_known"))
        )

    # Union each plan's predictions into its batch as an extra row with a null service key.
    combined = rates.unionByName(
        plans.drop("_known", *levels), allowMissingColumns=True
    )
    filled = _fill_within_batch(
        combined.repartition(task_count(rates), *_BATCH_KEYS),
        _PLAN_KEYS,
        _PREDICTION_COLUMNS,
    )
    offer_window = Window.partitionBy(*_BATCH_KEYS, "service_key")
    offer_effects = [
        _out_of_fold_effect(target, fold, lambda agg: agg.over(offer_window))
        for fold in range(NUM_FOLDS)
    ]
    return _update_predictions(
        filled.filter(col("service_key").isNotNull()), offer_effects
    )


def _out_of_fold_effect(
    target: Column, fold: int, over: Callable[[Column], Column] = lambda agg: agg
) -> Column:
    """Return the shrunken mean residual excluding ``fold``, as an aggregate unless ``over`` applies a window."""
    residual = target - col(_PREDICTION_COLUMNS[fold])
    train_residual = when(
        (col("fold") != fold) & (F.abs(residual) <= _MAX_RESIDUAL), residual
    )
    return over(F.sum(train_residual)) / (over(count(train_residual)) + _PRIOR_ROWS)


def _add_effect(fitted: DataFrame, level: str, labelled: DataFrame) -> DataFrame:
    """Fit the effects of ``level`` on the ``labelled`` rows and add them to the predictions."""
    effect_cols = [f"_effect_{fold}" for fold in range(NUM_FOLDS)]
    means = [
        _out_of_fold_effect(col("_target"), fold).alias(name)
        for fold, name in enumerate(effect_cols)
    ]
    effects = materialize(labelled.groupBy(level).agg(*means))
    return _update_predictions(
        fitted.join(effects, level, "left"), [*map(col, effect_cols)]
    ).drop(*effect_cols)


def _update_predictions(fitted: DataFrame, effects: Sequence[Column]) -> DataFrame:
    return fitted.withColumns(
        {
            name: col(name) + zeroifnull(effect)
            for name, effect in zip(_PREDICTION_COLUMNS, effects)
        }
    )
