"""Cluster hospitals by the completeness of their files.

MLlib's k-means initializes from a sample that depends on partitioning, so a rerun may give different clusters. Here
the centres are initialized on a fixed-size grid aggregated by Spark, and Lloyd's algorithm then runs on all points.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    floor,
    get,
    lit,
    struct,
)

from chargelens.distributed.workspace import materialize
from chargelens.operators.compliance import completeness_counts

_COMPLETENESS_FIELDS = ("cash", "gross", "negotiated", "billable")
SHARE_COLUMNS = [f"{field}_share" for field in _COMPLETENESS_FIELDS]

# Shares are in [0, 1], so the grid has at most 13^4 cells.
_GRID_STEPS = 12
_NUM_RESTARTS = 20
_GRID_ITERATIONS = 30

# Stop when no centre moves more than this. No point is then closer to another centre by more than twice this value.
_CONVERGENCE_TOLERANCE = 0.002


def hospital_peer_groups(charges: DataFrame, n_groups: int = 5) -> DataFrame:
    """Return each hospital's four completeness ratios and its k-means ``peer_group`` (0 is the most complete)."""
    shares = [
        (col(f"{field}_rows") / col("total_rows")).alias(name)
        for field, name in zip(_COMPLETENESS_FIELDS, SHARE_COLUMNS)
    ]
    points = materialize(completeness_counts(charges).select("hospital_id", *shares))
    cells = _compute_cluster_means(
        points, array(*[floor(col(name) * _GRID_STEPS) for name in SHARE_COLUMNS])
    )
    if not len(cells):
        return points.withColumn("peer_group", lit(0))

    centres = _init_centres(cells[:, 1:], cells[:, 0], min(n_groups, len(cells)))
    while True:
        means = _compute_cluster_means(points, _nearest_centre(centres)["group"])[:, 1:]
        if (
            len(means) < n_groups
            and (farthest_point := _find_farthest_point(points, centres)) is not None
        ):
            # Hold the centres of non-empty clusters fixed until no cluster is empty, so each pass seeds one more point.
            centres = np.vstack(
                [centres[_non_empty_clusters(points, centres)], farthest_point]
            )
        elif (
            len(means) == len(centres)
            and np.linalg.norm(means - centres, axis=1).max() <= _CONVERGENCE_TOLERANCE
        ):
            break
        else:
            centres = means
    cluster_ranks = np.argsort(np.argsort(-centres.sum(axis=1), kind="stable")).tolist()
    return points.withColumn(
        "peer_group", get(lit(cluster_ranks), _nearest_centre(centres)["group"])
    )


def _compute_cluster_means(points: DataFrame, cluster_key: Column) -> np.ndarray:
    """Return each cluster's size and mean, sorted by key. Decimal sums make the result independent of row order."""
    means = [
        avg(col(name).cast("decimal(19, 18)")).cast("double") for name in SHARE_COLUMNS
    ]
    rows = sorted(points.groupBy(cluster_key).agg(count("*"), *means).collect())
    return np.array([row[1:] for row in rows])


def _nearest_centre(centres: np.ndarray) -> Column:
    def build_candidate(cluster_id: int, centre: np.ndarray) -> Column:
        squared_distance = sum(
            (col(name) - float(value)) ** 2
            for name, value in zip(SHARE_COLUMNS, centre)
        )
        return struct(
            squared_distance.alias("distance"), lit(cluster_id).alias("group")
        )

    return array_min(
        array(
            *[
                build_candidate(cluster_id, centre)
                for cluster_id, centre in enumerate(centres)
            ]
        )
    )


def _non_empty_clusters(points: DataFrame, centres: np.ndarray) -> list[int]:
    return sorted(points.agg(collect_set(_nearest_centre(centres)["group"])).first()[0])


def _find_farthest_point(points: DataFrame, centres: np.ndarray) -> np.ndarray | None:
    """Return the point farthest from its centre, among clusters with more than one distinct point."""
    assigned = (
        points.select(*SHARE_COLUMNS)
        .distinct()
        .withColumn("nearest", _nearest_centre(centres))
    )
    clusters = assigned.groupBy("nearest.group").agg(
        count("*").alias("n_points"),
        F.max(struct("nearest.distance", *SHARE_COLUMNS)).alias("farthest"),
    )
    farthest = clusters.filter(col("n_points") > 1).agg(F.max("farthest")).first()[0]
    return None if farthest is None else np.array(farthest[1:])


def _init_centres(cells: np.ndarray, weights: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the centres from the best of several seeded k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres[None]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = cells[[rng.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < n_groups:
            sampling_weights = weights * squared_distances(centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    cells[
                        rng.choice(
                            len(cells), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        for _ in range(_GRID_ITERATIONS):
            labels = squared_distances(centres).argmin(axis=1)
            for label in np.unique(labels):
                centres[label] = np.average(
                    cells[labels == label], axis=0, weights=weights[labels == label]
                )
        return centres

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )
