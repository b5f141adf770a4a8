"""Near-duplicate document detection using locality-sensitive hashing (LSH) on banded min-max hash signatures.

Documents that share a band are candidates, and every match is verified on the full shingle sets. A bucket of
candidates may be huge, so its pairs are never enumerated. They are resolved in four exact steps instead:

1. Deduplicate identical shingle sets, linking each document to the one with the smallest key.
2. Compare each bucket's members with its most central member, which connects similar copies in linear time.
   Buckets that share a centre are merged, so that the same documents are not compared once per band.
3. In merged buckets that still span several connected components, prune members that share too few shingles with
   all other components combined. This eliminates buckets caused by boilerplate lines or passages.
4. Compare the remaining members of different components in bounded-size tiles, which emit only spanning edges.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from chargelens.distributed.graphs import compute_component_labels, label_in_memory
from chargelens.distributed.workspace import materialize, materialize_with_metrics
from chargelens.llm.frames import pack_columns, spread, unpack_columns
from chargelens.llm.shingles import min_max_sketch, shingle_set

# A tile holds two blocks. Each block holds roughly this many documents or shingles, whichever limit is hit first.
_BLOCK_DOCUMENTS = 512
_BLOCK_SHINGLES = 500_000
_COLUMN_BATCH_SIZE = 4096


def near_duplicate_groups(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 75,
    n_bands: int = 40,
    band_size: int = 5,
) -> DataFrame:
    """Group near-duplicates, returning ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets, over the full text, is
    at least ``percent``. ``component_id`` is the smallest key in the connected component, and ``kept`` flags that
    key. With the default bands, the false negative rate is 2 in 100,000 for pairs at 75% similarity, and 1 in
    8 million at 80%.

    Text that is null or has no words never matches. Rows with a null key never match either; they are kept and
    have a null ``component_id``. Rows that share a key count as one document, which can match through any of its
    texts. Other columns are ignored.
    """
    texts = documents.select(col(key).alias("node"), col(text).alias("text"))
    sketch = min_max_sketch(col("text"), width, n_bands, band_size)
    sketches = materialize(
        spread(texts).select("node", sketch.alias("sketch")).select("node", "sketch.*")
    )

    representatives, duplicate_edges = _deduplicate_shingle_sets(sketches)
    members = _shared_buckets(representatives)
    candidates = materialize(
        members.groupBy("node").agg(F.sum("bucket_size").alias("centrality"))
    )
    candidate_texts = texts.join(
        candidates.select("node"), "node", "left_semi"
    ).distinct()
    shingle_sets = materialize(
        candidate_texts.select(
            "node", shingle_set(col("text"), width).alias("shingles")
        )
    )
    merged_buckets = _assign_bucket_centres(members, candidates)
    labels = compute_component_labels(
        duplicate_edges.union(_links_to_centres(merged_buckets, shingle_sets, percent))
    )
    labels = _resolve_remaining_pairs(merged_buckets, shingle_sets, labels, percent)

    component = coalesce("label", "node")
    return sketches.join(labels, "node", "left").select(
        col("node").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep one unchanged row per group from ``near_duplicate_groups``, plus all rows with a null key.

    If several rows share the retained key, keep the one whose text sorts first.
    """
    groups = near_duplicate_groups(documents, key=key, text=text, **options)
    duplicate_keys = materialize(
        groups.where(~col("kept")).select(col(key).alias("node"))
    )
    rows = pack_columns(documents, node=col(key))
    retained_rows = rows.where(col("node").isNotNull()).join(
        duplicate_keys, "node", "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("node").orderBy(col("row")[text].asc_nulls_last())
    )
    deduplicated = retained_rows.withColumn("place", row_number).where(
        col("place") == 1
    )
    return unpack_columns(
        deduplicated.select("row").union(rows.where(col("node").isNull()).select("row"))
    )


def _meets_jaccard_threshold(
    common: Column | np.ndarray, total: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    """Check whether Jaccard similarity reaches ``percent``, given the intersection size and the sum of set sizes."""
    return 100 * common >= percent * (total - common)


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest node of each distinct shingle set with its bands, and edges from its duplicates to it."""
    valid_sketches = sketches.where(col("node").isNotNull() & (col("n_shingles") > 0))
    aggregations = [
        F.min("node").alias("node"),
        count("*").alias("copies"),
        first("bands").alias("bands"),
    ]
    representatives = materialize(
        valid_sketches.groupBy("fingerprint").agg(*aggregations)
    )
    duplicated_sets = representatives.where(col("copies") > 1).select(
        "fingerprint", col("node").alias("original")
    )
    return representatives, valid_sketches.join(duplicated_sets, "fingerprint").select(
        "node", "original"
    )


def _shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return (bucket, node, bucket_size) for LSH buckets containing more than one shingle set."""
    entries = representatives.select(explode("bands").alias("bucket"), "node")
    sizes = entries.groupBy("bucket").agg(count("*").alias("bucket_size"))
    return materialize(
        entries.join(materialize(sizes.where(col("bucket_size") > 1)), "bucket")
    )


def _assign_bucket_centres(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each node with its buckets' centres. A centre is the member with the largest sum of bucket sizes."""
    centre = F.max(struct("centrality", "node"))["node"].alias("centre")
    centres = materialize(
        members.join(candidates, "node").groupBy("bucket").agg(centre)
    )
    return materialize(
        members.join(centres, "bucket").select("node", "centre").distinct()
    )


def _links_to_centres(
    merged_buckets: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    pairs = merged_buckets.where(col("node") != col("centre"))
    set_pairs = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("centre", "centre_shingles"), "centre"
    )
    intersection_size = size(array_intersect("shingles", "centre_shingles")).cast(
        "long"
    )
    matches = set_pairs.where(
        _meets_jaccard_threshold(
            intersection_size,
            size("shingles").cast("long") + size("centre_shingles"),
            percent,
        )
    )
    return matches.select("node", "centre")


def _resolve_remaining_pairs(
    merged_buckets: DataFrame, shingle_sets: DataFrame, labels: DataFrame, percent: int
) -> DataFrame:
    """Return updated labels after comparing or pruning all candidate pairs that are still in different components."""
    labelled = merged_buckets.join(labels, "node", "left").select(
        "centre", "node", coalesce("label", "node").alias("label")
    )
    unresolved_centres, [n_unresolved] = materialize_with_metrics(
        _values_with_multiple_labels(labelled, "centre"), count("*")
    )
    if not n_unresolved:
        return labels
    unresolved = materialize(labelled.join(unresolved_centres, "centre", "left_semi"))
    candidate_sets, [n_candidates] = materialize_with_metrics(
        _prune_candidate_sets(unresolved, shingle_sets, percent), count("*")
    )
    if not n_candidates:
        return labels
    tiles = _replicate_to_tiles(unresolved, candidate_sets, percent).groupBy(
        "centre", "low_block", "high_block"
    )
    return compute_component_labels(
        labels.union(tiles.applyInArrow(_make_tile_linker(percent), labels.schema))
    )


def _values_with_multiple_labels(rows: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur with more than one ``label``."""
    return (
        rows.groupBy(column)
        .agg((F.min("label") != F.max("label")).alias("spans"))
        .where("spans")
        .select(column)
    )


def _prune_candidate_sets(
    unresolved: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that could still match, keeping only the shingles shared with other components."""
    unresolved_sets = shingle_sets.join(
        unresolved.select("node", "label").distinct(), "node"
    )
    key_columns = [
        "node",
        xxhash64("shingles").alias("variant"),
        size("shingles").alias("size"),
    ]
    entries = unresolved_sets.select(*key_columns, "label", "shingles").withColumn(
        "shingles", explode("shingles")
    )
    shared = entries.join(
        materialize(_values_with_multiple_labels(entries, "shingles")),
        "shingles",
        "left_semi",
    )
    pruned_sets = shared.groupBy("node", "variant", "size").agg(
        collect_list("shingles").alias("shared")
    )
    with_counts = pruned_sets.withColumn("n_shared", size("shared").cast("long"))
    return with_counts.where(
        100 * col("n_shared") >= percent * col("size").cast("long")
    )


def _replicate_to_tiles(
    unresolved: DataFrame, candidate_sets: DataFrame, percent: int
) -> DataFrame:
    """Replicate each set to its merged buckets' tiles, skipping block pairs within a bucket's largest component."""
    members = materialize(
        unresolved.join(
            candidate_sets.select("node", "variant", "size", "n_shared"), "node"
        )
    )
    load = F.sum(greatest(lit(1 / _BLOCK_DOCUMENTS), col("n_shared") / _BLOCK_SHINGLES))
    component_stats = members.groupBy("centre", "label").agg(
        load.alias("load"), F.min("size").alias("size")
    )
    layouts = component_stats.groupBy("centre").agg(
        F.max(struct("load", "label"))["label"].alias("major"),
        ceil(F.max("load")).alias("major_blocks"),
        ceil(F.sum("load") - F.max("load")).alias("minor_blocks"),
        F.min("size").cast("long").alias("least_size"),
    )
    with_layout = members.join(
        materialize(layouts.where(col("minor_blocks") > 0)), "centre"
    )
    with_layout = with_layout.where(
        _meets_jaccard_threshold(
            col("n_shared"), col("size") + col("least_size"), percent
        )
    )

    is_major = col("label") == col("major")
    n_minor = col("minor_blocks")
    n_major = col("major_blocks")
    block = when(is_major, n_minor + pmod(xxhash64("node"), n_major)).otherwise(
        pmod(xxhash64("node"), n_minor)
    )
    partner_blocks = sequence(
        lit(0), when(is_major, n_minor).otherwise(n_minor + n_major) - 1
    )
    replicated = with_layout.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile_keys = [
        least("block", "partner").alias("low_block"),
        greatest("block", "partner").alias("high_block"),
    ]
    return replicated.join(candidate_sets, ["node", "variant", "size"]).select(
        "centre", *tile_keys, "label", "size", "shared"
    )


def _make_tile_linker(percent: int) -> Callable[[pa.Table], pa.Table]:
    def merge_components(tile: pa.Table) -> pa.Table:
        """Compute pairwise intersection sizes from incidence matrix products, then merge matching components."""
        shingle_sets = tile["shared"].combine_chunks()
        sizes = tile["size"].to_numpy().astype(np.int64)
        rows, (
            columns,
            shingles,
        ) = shingle_sets.value_parent_indices().to_numpy(), pd.factorize(
            shingle_sets.flatten().to_numpy()
        )
        intersection_sizes = np.zeros((len(tile), len(tile)), np.int64)
        for batch_start in range(0, len(shingles), _COLUMN_BATCH_SIZE):
            in_batch = (columns >= batch_start) & (
                columns < batch_start + _COLUMN_BATCH_SIZE
            )
            incidence = np.zeros(
                (len(tile), min(_COLUMN_BATCH_SIZE, len(shingles) - batch_start)),
                np.float32,
            )
            incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        left, right = tile["label"].to_numpy()[
            np.argwhere(
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[:, None] + sizes, percent
                )
            ).T
        ]
        merged_labels = label_in_memory(
            pd.DataFrame({"left": left, "right": right})[left < right]
        )
        return pa.table(
            {
                name: pa.array(merged_labels[name], tile["label"].type)
                for name in merged_labels
            }
        )

    return merge_components
