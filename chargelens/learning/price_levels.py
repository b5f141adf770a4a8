"""Estimate each hospital's price level, adjusted for its service mix.

The model is log price = hospital effect + service effect, fitted by least squares. Eliminating the service
effects leaves a sparse system in the hospital effects alone. It is solved with the Chronopoulos-Gear variant of
conjugate gradients, which needs one Spark job per iteration. Alternating between the two effects would be
simpler, but stalls when groups of hospitals have few services in common.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from chargelens.distributed.graphs import with_connected_component
from chargelens.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    scratch_path,
    materialize_if_large,
)
from chargelens.operators.benchmarks import filter_positive_offers
from chargelens.operators.marts import MIN_HOSPITALS

# An effect's error is bounded by the residual's L1 norm times the diameter of the hospital graph.
# The solver stops once the norm reaches this tolerance, or when rounding error prevents further progress.
_ABSOLUTE_TOLERANCE = 1e-5
_RELATIVE_TOLERANCE = 1e-11


def adjusted_price_levels(offers: DataFrame, max_steps: int = 2000) -> DataFrame:
    """Return each hospital's ``price_level``, where 1.2 means 20% more expensive than comparable hospitals."""
    priced = materialize_if_large(filter_positive_offers(offers)).withColumn(
        "log_price", log("cash_price")
    )
    services = priced.groupBy("service_key").agg(
        count("*").alias("n_offers"),
        avg("log_price").alias("mean"),
        F.min("hospital_id").alias("first_hospital"),
    )
    comparable = priced.join(
        materialize_if_large(services.filter(col("n_offers") >= MIN_HOSPITALS)),
        "service_key",
    )
    deviation = (col("log_price") - col("mean")).alias("excess")
    edges = materialize(
        comparable.select(
            "service_key", "hospital_id", "first_hospital", "n_offers", deviation
        )
    )
    hospitals = materialize(
        edges.groupBy("hospital_id").agg(
            count("*").alias("n_services"),
            F.sum(1 - 1 / col("n_offers")).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
    )
    hospital_edges = edges.select("hospital_id", "first_hospital")
    effects, components = run_concurrently(
        offers.sparkSession,
        lambda: _solve_hospital_effects(edges, hospitals, max_steps),
        lambda: with_connected_component(
            hospitals.select("hospital_id"), "hospital_id", hospital_edges
        ),
    )
    members = effects.join(components, "hospital_id")
    component_means = materialize_if_large(
        members.groupBy("component").agg(avg("effect").alias("centre"))
    )
    level = exp(col("effect") - col("centre"))
    return members.join(component_means, "component").select(
        "hospital_id", "n_services", level.alias("price_level")
    )


def _solve_hospital_effects(
    edges: DataFrame, hospitals: DataFrame, max_steps: int
) -> DataFrame:
    """Solve for the ``effect`` that reduces each hospital's ``residual`` to zero.

    The edges are repartitioned once by each join key and cached, so an iteration shuffles only per-hospital or
    per-service values. Lost cached partitions are recomputed from the materialized edges.
    """
    join_keys = ("hospital_id", "service_key")
    partitioned = [
        edges.select(*join_keys).repartition(key).sortWithinPartitions(key).cache()
        for key in join_keys
    ]
    try:
        return _conjugate_gradients(*partitioned, hospitals, max_steps)
    finally:
        for cached in partitioned:
            cached.unpersist()


def _conjugate_gradients(
    by_hospital: DataFrame, by_service: DataFrame, hospitals: DataFrame, max_steps: int
) -> DataFrame:
    checkpoint_paths = [
        scratch_path(hospitals.sparkSession, "levels") for _ in range(2)
    ]
    residual = col("residual")
    preconditioned = col("guess")
    matvec = col("guess_image")
    state = hospitals.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), lit(0.0))
    )
    tolerance, prev_rho, alpha = None, None, None
    for iteration in range(max_steps):
        state = _with_matvec_product(
            state.withColumn("guess", residual / col("diagonal")),
            by_hospital,
            by_service,
        )
        metrics = map(
            F.sum, (F.abs(residual), residual * preconditioned, preconditioned * matvec)
        )
        state, sums = materialize_with_metrics(
            state, *metrics, over=checkpoint_paths[iteration % 2]
        )
        residual_norm, rho, curvature = (value or 0.0 for value in sums)
        tolerance = tolerance or max(
            _ABSOLUTE_TOLERANCE, residual_norm * _RELATIVE_TOLERANCE
        )
        if residual_norm <= tolerance:
            return state.select("hospital_id", "n_services", "effect")

        beta = rho / prev_rho if prev_rho else 0.0
        alpha = rho / (curvature - (beta * rho / alpha if beta else 0.0))
        prev_rho = rho
        state = (
            state.withColumn("direction", preconditioned + beta * col("direction"))
            .withColumn("direction_image", matvec + beta * col("direction_image"))
            .withColumn("effect", col("effect") + alpha * col("direction"))
            .withColumn("residual", residual - alpha * col("direction_image"))
        )
    raise ArithmeticError(f"Price levels did not converge in {max_steps} steps.")


def _with_matvec_product(
    state: DataFrame, by_hospital: DataFrame, by_service: DataFrame
) -> DataFrame:
    """Multiply ``guess`` by the system matrix: for each hospital, sum its deviations from the per-service means."""
    service_means = (
        by_hospital.join(state.select("hospital_id", "guess"), "hospital_id")
        .groupBy("service_key")
        .agg(avg("guess").alias("mean_guess"))
    )
    hospital_sums = (
        by_service.join(service_means, "service_key")
        .groupBy("hospital_id")
        .agg(F.sum("mean_guess").alias("pull"))
    )
    matvec = col("n_services") * col("guess") - col("pull")
    return (
        state.join(hospital_sums, "hospital_id")
        .withColumn("guess_image", matvec)
        .drop("pull")
    )
