"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.settings import TASK_GROUP_ROWS


def with_connected_component(
    nodes: DataFrame, node_column: str, links: DataFrame
) -> DataFrame:
    """Add a ``component`` column holding the smallest node ID in each node's connected component.

    ``links`` is a two-column edge list of ``node_column`` values. An isolated node gets its own ID.
    """
    return _relabel(
        nodes.withColumn("component", col(node_column)),
        "component",
        compute_component_labels(links),
    )


def compute_component_labels(links: DataFrame) -> DataFrame:
    """Return a materialized mapping of each non-isolated ``node`` to ``label``, its component's smallest node ID.

    Each iteration contracts nodes into their neighbours, so even a long chain shrinks by a constant factor and a
    high-degree node costs only a partial aggregate. Iteration stops once the remaining edge count is small enough
    for a single task.
    """
    return _contract_components(links.toDF("left", "right"), depth=0)


def _contract_components(links: DataFrame, depth: int) -> DataFrame:
    ordered = links.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    links, [n_links] = materialize_with_metrics(
        ordered.where(col("left") != col("right")).distinct(), count("*")
    )
    if n_links <= TASK_GROUP_ROWS.of(links.sparkSession):
        return materialize(
            links.groupBy().applyInPandas(
                label_in_memory, links.toDF("node", "label").schema
            )
        )

    representatives = materialize(_label_by_min_neighbour(links, seed=depth))
    contracted = _relabel(
        _relabel(links, "left", representatives), "right", representatives
    )
    labels = materialize(
        _relabel(representatives, "label", _contract_components(contracted, depth + 1))
    )
    if depth:
        return labels
    canonical_labels = materialize(
        labels.groupBy("label").agg(F.min("node")).toDF("node", "label")
    )
    return materialize(_relabel(labels, "label", canonical_labels))


def _label_by_min_neighbour(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(lit(seed), c).alias("draw"), col(c).alias("label"))
        for c in links.columns
    ]
    candidates = links.select(
        explode(array("left", "right")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["label"].alias("label"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    replacements = labels.select(
        col("node").alias(column), col("label").alias("_label")
    )
    joined = df.join(replacements, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def label_in_memory(links: pd.DataFrame) -> pd.DataFrame:
    """Compute component labels in memory for a (``left``, ``right``) edge list that fits in one task."""
    codes, nodes = pd.factorize(
        np.concatenate([links["left"], links["right"]]), sort=True
    )
    left, right = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "label": nodes[root]})
