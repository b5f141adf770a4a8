"""Shared utilities for exact and approximate vector search: vector cleaning, k-means and tiled search.

Both searches assign every vector to a *cell* and give every query a list of cells to probe. They differ in how
cells are built and selected.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    try_subtract,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from chargelens.distributed.workspace import materialize_with_metrics, run_concurrently
from chargelens.llm.arrays import lengths_to_offsets, segment_positions
from chargelens.llm.frames import uniform

# Approximate maximum number of queries and data vectors that one task holds in memory.
TILE_QUERIES = 4096
TILE_VECTORS = 16384

_QUERY_BATCH_SIZE = 256
_ROW_BATCH_SIZE = 4096


def materialize_vectors(
    dfs: list[DataFrame], key: str, vector: str, *, allow_zero: bool
) -> tuple[list[DataFrame], list[int]]:
    """Materialize each DataFrame's valid rows as (id, vector), and return them with their row counts.

    Rows with a null key or vector, or a null or non-finite component, are dropped. Duplicate keys keep the
    smallest vector. Shorter vectors are zero-padded. Components stay integers only if all inputs are integral.
    """
    all_integral = all(
        isinstance(rows.select(vector).schema[0].dataType.elementType, IntegralType)
        for rows in dfs
    )
    element_type = "bigint" if all_integral else "double"

    def build_job(rows: DataFrame) -> Callable:
        typed_df = rows.select(
            col(key).cast("long").alias("id"),
            col(vector).cast(f"array<{element_type}>").alias("vector"),
        )
        is_finite = forall(
            "vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
        )
        passes_zero_check = lit(allow_zero) | exists("vector", lambda x: x != 0)
        valid_df = typed_df.filter(
            col("id").isNotNull() & is_finite & passes_zero_check
        )
        deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
        return lambda: materialize_with_metrics(
            deduplicated_df, F.count("*"), F.max(F.size("vector"))
        )

    results = run_concurrently(dfs[0].sparkSession, *map(build_job, dfs))
    dimensions = max(max_size or 1 for _, (_, max_size) in results)
    padded = concat(
        "vector", array_repeat(lit(0).cast(element_type), dimensions - F.size("vector"))
    )
    return [rows.withColumn("vector", padded) for rows, _ in results], [
        count for _, (count, _) in results
    ]


def sample_vectors(
    rows: DataFrame, n_rows: int, max_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``max_samples`` of the ``n_rows`` input rows by id hash, and return their ids and vectors."""
    sample = (
        rows.filter(uniform("id") < 2 * max_samples / n_rows)
        .orderBy(uniform("id"), "id")
        .limit(max_samples)
        .toArrow()
    )
    return sample["id"].to_numpy(), to_matrix(sample["vector"].combine_chunks()).astype(
        float
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid by Euclidean distance."""
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batch_starts = range(0, len(points), _ROW_BATCH_SIZE)
    return np.concatenate(
        [
            (points[i : i + _ROW_BATCH_SIZE] @ centroids.T - half_sq_norms).argmax(
                axis=1
            )
            for i in batch_starts
        ]
    )


def k_means(points: np.ndarray, k: int, iterations: int = 10) -> np.ndarray:
    """Fit up to ``k`` centroids with Lloyd's algorithm, seeded from the first points. Empty clusters are dropped."""
    centroids = points[
        np.sort(np.unique(points[: 8 * k], axis=0, return_index=True)[1])[:k]
    ]
    for _ in range(iterations):
        labels = nearest_centre(points, centroids)
        sizes = np.unique(labels, return_counts=True)[1]
        centroids = (
            np.add.reduceat(
                points[np.argsort(labels, kind="stable")],
                lengths_to_offsets(sizes)[:-1],
            )
            / sizes[:, None]
        )
    return centroids


def empty_matches(rows: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the search result schema for these vectors."""
    rank = lit(1).alias("rank")
    score = get("vector", 0).alias("score")
    return rows.select(col("id").alias("query_id"), rank, "id", score).limit(0)


def search_tiles(queries: DataFrame, data: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as (query_id, rank, id, score).

    ``queries`` has columns (tile, id, vector, cells, floor) and ``data`` has (tile, id, vector, cell). A query is
    scored against the vectors of its cells in each tile it is assigned to, excluding its own id. Ties are broken
    by the smaller id. ``floor`` is a known lower bound on the query's top ``k`` scores; tiles prune matches below it.
    """
    element_type = data.schema["vector"].dataType.elementType.simpleString()

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        fields = {
            "query_id": pa.int64(),
            "id": pa.int64(),
            "score": pa.int64() if element_type == "bigint" else pa.float64(),
        }
        results = [pa.schema(fields).empty_table()]
        if len(tile_data):
            sorted_data = tile_data.sort_by("cell").combine_chunks().to_batches()[0]
            results += [
                _top_k_matches(batch, sorted_data, k)
                for batch in tile_queries.to_batches(_QUERY_BATCH_SIZE)
                if len(batch)
            ]
        return pa.concat_tables(results)

    tiles = queries.groupBy("tile").cogroup(data.groupBy("tile"))
    matches_df = tiles.applyInArrow(
        search_tile, f"query_id bigint, id bigint, score {element_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def hash_partition_id(n_partitions: Column | str) -> Column:
    """Assign the row to one of ``n_partitions`` partitions by hashing its ``id``."""
    return pmod(xxhash64("id"), n_partitions)


def explode_partition_ids(n_partitions: Column | str) -> Column:
    """Replicate the row once for each partition id from 0 to ``n_partitions - 1``."""
    return explode(sequence(lit(0).cast("long"), try_subtract(n_partitions, lit(1))))


def _top_k_matches(queries: pa.RecordBatch, data: pa.RecordBatch, k: int) -> pa.Table:
    """Select candidates by matrix multiplication, whose rounding can vary, then rerank with deterministic scores."""
    query_ids = queries["id"].to_numpy()
    ids = data["id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    vectors = to_matrix(data["vector"])
    query_idx, data_idx = _select_candidates(queries, data, k)
    scores = np.zeros(len(query_idx), vectors.dtype)
    for query_component, component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_idx] * component[data_idx]
    order = np.lexsort((ids[data_idx], -scores, query_idx))
    top_k = order[segment_positions(np.bincount(query_idx)) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "id": ids[data_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _select_candidates(
    queries: pa.RecordBatch, data: pa.RecordBatch, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices whose score is within rounding error of the query's top ``k``."""
    query_ids = queries["id"].to_numpy()
    ids = data["id"].to_numpy()
    query_vectors, vectors = [
        to_matrix(batch["vector"]).astype(float, copy=False)
        for batch in (queries, data)
    ]
    tolerance = (
        1e-9
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    top_scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
    probe_query_idx = queries["cells"].value_parent_indices().to_numpy()
    probe_cells = queries["cells"].flatten().to_numpy()

    candidates = []
    for cell, start, size in zip(
        *np.unique(data["cell"], return_index=True, return_counts=True)
    ):
        rows = probe_query_idx[probe_cells == cell]
        scores = query_vectors[rows] @ vectors[start : start + size].T
        non_self_mask = query_ids[rows, None] != ids[start : start + size]
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], np.where(non_self_mask, scores, -np.inf)]), -k
        )[:, -k:]
        row, column = np.nonzero(
            non_self_mask & (scores >= (top_scores[rows, 0] - tolerance[rows])[:, None])
        )
        candidates.append((rows[row], start + column, scores[row, column]))
    query_idx, data_idx, scores = map(np.concatenate, zip(*candidates))
    is_candidate = scores >= (top_scores[:, 0] - tolerance)[query_idx]
    return query_idx[is_candidate], data_idx[is_candidate]
