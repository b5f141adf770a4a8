"""Exact top-k inner product search using a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, VLDB 2012).

Pivots partition the data into Voronoi cells, and queries are grouped by clusters of neighbouring pivots. A cell's
summary holds its radius ``r`` around its pivot ``p`` and its maximum norm ``n``, giving a score upper bound of
``min(dot(q, p) + |q| r, |q| n)`` for a query ``q``. Sampled vectors give a lower bound on ``q``'s k-th best score.
A cell is replicated only to groups where its upper bound reaches some query's lower bound, and each group is
searched locally.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, ceil, count, explode, struct

from chargelens.distributed.workspace import materialize
from chargelens.llm import vectors
from chargelens.llm.arrays import lengths_to_offsets
from chargelens.llm.vectors import nearest_centre, to_matrix

_GROUP_QUERIES = 512
_QUERY_BATCH_SIZE = 256


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    max_pivots: int = 512,
    sample_size: int = 8192,
) -> DataFrame:
    """Return each query's exact top ``k`` matches in ``data`` by inner product as (query_id, rank, ``key``, score).

    Rows with the query's own key are excluded, ties go to the smaller key, and a query with fewer than ``k``
    candidates gets them all. Integer vectors give exact scores, which must fit in 64 bits. Pivots and lower bounds
    come from ``sample_size`` rows, which affects only the amount of replication, never the result.

    Rows with a null key or vector, or a null or non-finite component, are ignored. Rows are deduplicated by key,
    keeping the smallest vector. Shorter vectors are zero-padded. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    (queries, data), (n_queries, n_data) = vectors.materialize_vectors(
        [queries, data], key, vector, allow_zero=True
    )
    if not n_queries or not n_data:
        return vectors.empty_matches(data).withColumnRenamed("id", key)

    sample_ids, sample = vectors.sample_vectors(data, n_data, sample_size)
    pivots = vectors.k_means(sample, min(max_pivots, math.isqrt(n_data)))
    cells = materialize(
        data.withColumn("place", _assign_voronoi_cell(pivots)).select(
            "id", "vector", "place.*"
        )
    )
    aggregations = [
        count("*").alias("size"),
        F.max("distance").alias("radius"),
        F.max("norm").alias("norm"),
    ]
    cell_stats = cells.groupBy("cell").agg(*aggregations).toArrow()

    group_centres = vectors.k_means(pivots, math.ceil(n_queries / _GROUP_QUERIES))
    candidates = _candidate_cells(
        pivots, nearest_centre(pivots, group_centres), cell_stats, sample_ids, sample, k
    )
    grouped_queries = materialize(
        queries.withColumn("needs", candidates).select("id", "vector", "needs.*")
    )
    routes = materialize(
        _build_routing_table(
            grouped_queries, data.sparkSession.createDataFrame(cell_stats)
        )
    )
    return vectors.search_tiles(
        *_replicate_to_tiles(grouped_queries, cells, routes), k
    ).withColumnRenamed("id", key)


def _assign_voronoi_cell(pivots: np.ndarray) -> Column:
    @arrow_udf("struct<cell bigint, distance double, norm double>")
    def assign_cell_udf(batch: pa.Array) -> pa.Array:
        points = to_matrix(batch).astype(float)
        cells = nearest_centre(points, pivots)
        distances = np.linalg.norm(points - pivots[cells], axis=1)
        norms = np.linalg.norm(points, axis=1)
        return pa.record_batch(
            {"cell": cells, "distance": distances, "norm": norms}
        ).to_struct_array()

    return assign_cell_udf("vector")


def _candidate_cells(
    pivots: np.ndarray,
    groups: np.ndarray,
    cell_stats: pa.Table,
    sample_ids: np.ndarray,
    sample: np.ndarray,
    k: int,
) -> Column:
    """Return each query's group, score lower bound (``floor``) and the ``cells`` whose upper bound reaches it."""
    cells, radii, norms = [
        cell_stats[name].to_numpy() for name in ("cell", "radius", "norm")
    ]

    def prune_cells(ids: np.ndarray, points: np.ndarray) -> pa.Array:
        sample_scores = np.where(ids[:, None] == sample_ids, -np.inf, points @ sample.T)
        lower_bounds = (
            np.partition(sample_scores, -k)[:, -k]
            if k <= len(sample)
            else np.full(len(ids), -np.inf)
        )
        query_norms = np.linalg.norm(points, axis=1, keepdims=True)
        upper_bounds = np.minimum(
            points @ pivots[cells].T + query_norms * radii, query_norms * norms
        )
        is_candidate = (
            upper_bounds + 1e-9 * query_norms * norms.max() >= lower_bounds[:, None]
        )
        cell_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_candidate.sum(axis=1)),
            cells[np.nonzero(is_candidate)[1]],
        )
        group = groups[nearest_centre(points, pivots)]
        return pa.record_batch(
            {"group": group, "floor": lower_bounds, "cells": cell_lists}
        ).to_struct_array()

    @arrow_udf("struct<group bigint, floor double, cells array<bigint>>")
    def prune_cells_udf(id_batch: pa.Array, vector_batch: pa.Array) -> pa.Array:
        offsets = range(_QUERY_BATCH_SIZE, len(vector_batch), _QUERY_BATCH_SIZE)
        chunks = np.split(id_batch.to_numpy(), offsets), np.split(
            to_matrix(vector_batch).astype(float), offsets
        )
        return pa.concat_arrays(list(map(prune_cells, *chunks)))

    return prune_cells_udf("id", "vector")


def _build_routing_table(
    grouped_queries: DataFrame, cell_stats: DataFrame
) -> DataFrame:
    """Return one row per query group and candidate cell. The row count is at most the number of pivots squared.

    A group's queries are split into ``query_parts`` partitions and its data into ``data_parts`` partitions. Each
    (query partition, data partition) pair forms a tile.
    """
    query_parts = grouped_queries.groupBy("group").agg(
        ceil(count("*") / vectors.TILE_QUERIES).alias("query_parts")
    )
    group_cells = (
        grouped_queries.select("group", explode("cells").alias("cell"))
        .distinct()
        .join(broadcast(cell_stats), "cell")
    )
    data_parts = ceil(
        F.sum("size").over(Window.partitionBy("group")) / vectors.TILE_VECTORS
    )
    return group_cells.select("group", "cell", data_parts.alias("data_parts")).join(
        broadcast(query_parts), "group"
    )


def _replicate_to_tiles(
    grouped_queries: DataFrame, cells: DataFrame, routes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    tile = struct("group", "query_part", "data_part").alias("tile")
    queries = (
        grouped_queries.join(broadcast(routes.drop("cell").distinct()), "group")
        .withColumn("query_part", vectors.hash_partition_id("query_parts"))
        .withColumn("data_part", vectors.explode_partition_ids("data_parts"))
    )
    data = (
        cells.join(broadcast(routes), "cell")
        .withColumn("query_part", vectors.explode_partition_ids("query_parts"))
        .withColumn("data_part", vectors.hash_partition_id("data_parts"))
    )
    return queries.select(tile, "id", "vector", "cells", "floor"), data.select(
        tile, "id", "vector", "cell"
    )
