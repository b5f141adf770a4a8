"""Approximate nearest neighbour search by inner product, using a priority search k-means tree (Muja and Lowe, 2014).

The tree is fitted on a sample, and every row is assigned to a leaf. A query visits leaves in best-bin-first order,
always expanding the most promising node in a priority queue. The number of leaves to visit is calibrated by
widening the search until a sample of queries reaches the target recall.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from chargelens.distributed.workspace import materialize, task_count
from chargelens.llm import vectors
from chargelens.llm.vectors import nearest_centre, to_matrix

# A node's priority is its members' mean score plus this many standard deviations.
_OPTIMISM = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree storing each node's centre, per-axis standard deviation and children. Node 0 is the root."""

    centres: np.ndarray
    deviations: np.ndarray
    children: list[range]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and (children := self.children[node]):
                leaves[indices] = children.start + nearest_centre(
                    points[indices], self.centres[children]
                )
                stack += [
                    (child, indices[leaves[indices] == child]) for child in children
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue of unexpanded nodes."""
        std_weight = _OPTIMISM * np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if children := self.children[node]:
                span = slice(children.start, children.stop)
                for entry in zip(
                    (
                        -self.centres[span] @ query - std_weight * self.deviations[span]
                    ).tolist(),
                    children,
                ):
                    heapq.heappush(queue, entry)
            else:
                yield node


def fit_tree(sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
    """Fit a tree by splitting each node with k-means until it has at most ``leaf_size`` points or cannot be split."""
    centres, members, children = [sample.mean(axis=0)], [np.arange(len(sample))], []
    while len(children) < len(members):
        indices = members[len(children)]
        n_clusters = min(branching, math.ceil(len(indices) / leaf_size))
        cluster_centres = (
            vectors.k_means(sample[indices], n_clusters)
            if n_clusters > 1
            else sample[indices[:1]]
        )
        assignments = nearest_centre(sample[indices], cluster_centres)
        child_clusters = np.unique(assignments) if len(set(assignments)) > 1 else []
        children.append(range(len(members), len(members) + len(child_clusters)))
        centres += [cluster_centres[cluster] for cluster in child_clusters]
        members += [indices[assignments == cluster] for cluster in child_clusters]
    deviations = [
        np.sqrt(((sample[indices] - centre) ** 2).mean())
        for indices, centre in zip(members, centres)
    ]
    return KMeansTree(np.array(centres), np.array(deviations), children)


def approximate_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.95,
    branching: int = 32,
    leaf_size: int = 32,
    sample_size: int = 16384,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` matches by inner product as (query_id, rank, ``key``, score).

    The tree is fitted on at most ``sample_size`` rows, and all rows are indexed. Ground truth is computed by brute
    force for at most ``calibration_queries`` queries. The search is widened until their mean recall, minus two
    standard errors, reaches ``recall``.

    Scores are exact. Rows with the query's own key are excluded, ties go to the smaller key, and a query gets
    ``k`` rows whenever there are enough candidates. Rows are ignored if the key is null, or the vector is null,
    zero or has a null or non-finite component. Rows are deduplicated by key, keeping the smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    (queries, data), (n_queries, n_data) = vectors.materialize_vectors(
        [queries, data], key, vector, allow_zero=False
    )
    if not n_queries or not n_data:
        return vectors.empty_matches(data).withColumnRenamed("id", key)

    tree = fit_tree(
        vectors.sample_vectors(data, n_data, sample_size)[1], branching, leaf_size
    )
    index = materialize(data.withColumn("cell", _assign_leaf(tree)))
    leaf_sizes = dict(sorted(index.groupBy("cell").count().collect()))
    query_sample = vectors.sample_vectors(queries, n_queries, calibration_queries)
    n_leaves = _calibrate_leaf_count(
        tree,
        *query_sample,
        _ground_truth_leaves(*query_sample, index, n_data, k),
        recall,
    )

    shards = _assign_shards(leaf_sizes)
    repartitioned = queries.repartition(task_count(queries), "id")
    routed_queries = repartitioned.select(
        "id",
        "vector",
        _select_leaves_by_shard(tree, leaf_sizes, shards, n_leaves, k).alias("visits"),
    )
    return vectors.search_tiles(
        *_partition_into_tiles(materialize(routed_queries), index, shards), k
    ).withColumnRenamed("id", key)


def _assign_leaf(tree: KMeansTree) -> Column:
    @arrow_udf("bigint")
    def assign_leaf_udf(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(batch)))

    return assign_leaf_udf("vector")


def _ground_truth_leaves(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    index: DataFrame,
    n_data: int,
    k: int,
) -> dict[int, list[int]]:
    """Map each query in a bounded sample to the leaves containing its ``k`` exact nearest neighbours."""
    n_tiles = lit(math.ceil(n_data / vectors.TILE_VECTORS))
    queries = index.sparkSession.createDataFrame(
        pa.table({"id": query_ids, "vector": list(query_vectors)})
    )
    replicated_queries = queries.select(
        vectors.explode_partition_ids(n_tiles).alias("tile"),
        "id",
        col("vector").cast(index.schema["vector"].dataType),
        array(lit(0)).alias("cells"),
        lit(-math.inf).alias("floor"),
    )
    flat_index = index.select(
        vectors.hash_partition_id(n_tiles).alias("tile"),
        "id",
        "vector",
        lit(0).alias("cell"),
    )
    neighbours = materialize(vectors.search_tiles(replicated_queries, flat_index, k))
    return dict(
        index.join(broadcast(neighbours), "id")
        .groupBy("query_id")
        .agg(collect_list("cell"))
        .collect()
    )


def _calibrate_leaf_count(
    tree: KMeansTree,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ground_truth: dict[int, list],
    recall: float,
) -> int:
    """Increase the leaf count in 10% steps until mean recall, minus two standard errors, reaches ``recall``."""
    ranks_by_query = []
    for query_id, query in zip(query_ids, query_vectors):
        if query_id in ground_truth:
            leaf_ranks = {
                leaf: rank for rank, leaf in enumerate(tree.best_bins_first(query))
            }
            ranks_by_query.append(
                np.array([leaf_ranks[leaf] for leaf in ground_truth[query_id]])
            )
    n_leaves = 1
    while ranks_by_query:
        recalls = np.array([(ranks < n_leaves).mean() for ranks in ranks_by_query])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            recall, 1
        ):
            break
        n_leaves = math.ceil(1.1 * n_leaves)
    return n_leaves


def _assign_shards(leaf_sizes: dict[int, int]) -> dict[int, range]:
    """Pack adjacent leaves into task-sized shards, splitting oversized leaves across several shards."""
    shards, n_shards, free_capacity = {}, 0, 0
    for leaf, size in leaf_sizes.items():
        if size <= free_capacity:
            shards[leaf], free_capacity = (
                range(n_shards - 1, n_shards),
                free_capacity - size,
            )
        else:
            shards[leaf] = range(
                n_shards, n_shards + math.ceil(size / vectors.TILE_VECTORS)
            )
            n_shards = shards[leaf].stop
            free_capacity = vectors.TILE_VECTORS - size
    return shards


def _select_leaves_by_shard(
    tree: KMeansTree,
    leaf_sizes: dict[int, int],
    shards: dict[int, range],
    n_leaves: int,
    k: int,
) -> Column:
    """Group each query's top ``n_leaves`` leaves by shard, adding leaves until they hold more than ``k`` rows."""

    def select_leaves(query: np.ndarray) -> list[tuple[int, list[int]]]:
        leaves_by_shard, n_rows = {}, 0
        for rank, leaf in enumerate(tree.best_bins_first(query)):
            if rank >= n_leaves and n_rows > k:
                break
            n_rows += leaf_sizes.get(leaf, 0)
            for shard in shards.get(leaf, ()):
                leaves_by_shard.setdefault(shard, []).append(leaf)
        return list(leaves_by_shard.items())

    @arrow_udf("array<struct<shard bigint, cells array<bigint>>>")
    def select_leaves_udf(batch: pa.Array) -> pa.Array:
        entry_type = pa.struct({"shard": pa.int64(), "cells": pa.list_(pa.int64())})
        return pa.array(
            list(map(select_leaves, to_matrix(batch))), pa.list_(entry_type)
        )

    return select_leaves_udf("vector")


def _partition_into_tiles(
    routed_queries: DataFrame, index: DataFrame, shards: dict[int, range]
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and data to (shard, partition) tiles, partitioning each shard according to its query count."""
    layout = [
        {"cell": leaf, "first": span.start, "n_shards": len(span)}
        for leaf, span in shards.items()
    ]
    shard_queries = routed_queries.select("id", "vector", inline("visits"))
    partition_counts = materialize(
        shard_queries.groupBy("shard").agg(
            ceil(count("*") / vectors.TILE_QUERIES).alias("n_parts")
        )
    )
    with_layout = index.join(
        broadcast(index.sparkSession.createDataFrame(pa.Table.from_pylist(layout))),
        "cell",
    )
    sharded_index = with_layout.withColumn(
        "shard", col("first") + vectors.hash_partition_id("n_shards")
    )

    tile = struct("shard", "part").alias("tile")
    queries = shard_queries.join(partition_counts, "shard").withColumn(
        "part", vectors.hash_partition_id("n_parts")
    )
    data = sharded_index.join(partition_counts, "shard").withColumn(
        "part", vectors.explode_partition_ids("n_parts")
    )
    lower_bound = lit(-math.inf).alias("floor")
    return queries.select(tile, "id", "vector", "cells", lower_bound), data.select(
        tile, "id", "vector", "cell"
    )
