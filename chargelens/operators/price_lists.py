"""Near-duplicate detection for hospital price lists. The similarity join is exact: no qualifying pair is missed."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from chargelens.distributed.groups import with_running_total
from chargelens.distributed.joins import join_many_to_many
from chargelens.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
    task_count,
)

# Price lists are shuffled as arrays of at most roughly this many entries.
_CHUNK_ENTRIES = 20_000

# Maximum lists and entries per block. A block's last list may push it over the entry limit.
_BLOCK_LISTS = 512
_ENTRIES_PER_BLOCK = 2_000_000

_ENTRIES_PER_CHUNK = 8192


def similar_price_lists(
    offers: DataFrame, threshold: float = 0.5, min_entries: int = 10
) -> DataFrame:
    """Find hospital pairs whose (service, gross charge) sets have a Jaccard similarity of at least ``threshold``.

    Identical lists are deduplicated before the search. Prefix filtering makes two lists candidates only if they
    share one of their rarer entries, so very common prices generate no candidates. Candidate pairs are never
    materialized: lists are partitioned into blocks, and each is replicated once per block containing a candidate.
    """
    priced_offers = offers.where(col("gross_charge") > 0)
    entries = materialize(
        priced_offers.select(
            "hospital_id", xxhash64("service_key", "gross_charge").alias("entry")
        )
    )
    fingerprint = struct(
        bit_xor("entry").alias("first"), bit_xor(xxhash64("entry")).alias("second")
    )
    lists = entries.groupBy("hospital_id").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    lists = materialize_if_large(lists.where(col("size") >= min_entries))
    canonical_ids = materialize_if_large(
        lists.groupBy("size", "fingerprint").agg(F.min("hospital_id").alias("list"))
    )
    members = materialize(
        lists.join(canonical_ids, ["size", "fingerprint"]).drop("fingerprint")
    )

    distinct_lists = members.where(col("hospital_id") == col("list"))
    self_pairs = distinct_lists.select(
        col("list").alias("list_a"),
        col("list").alias("list_b"),
        col("size").alias("n_shared"),
        lit(1.0).alias("similarity"),
    )
    similar_pairs = _find_similar_lists(
        entries.join(distinct_lists, "hospital_id").drop("hospital_id"), threshold
    )
    return _expand_to_hospital_pairs(
        materialize(similar_pairs.unionByName(self_pairs)), members
    )


def _find_similar_lists(entries: DataFrame, threshold: float) -> DataFrame:
    frequencies = (
        entries.groupBy("entry")
        .agg(count("*").alias("frequency"))
        .where(col("frequency") > 1)
    )
    shared_entries = materialize_if_large(
        entries.join(materialize_if_large(frequencies), "entry")
    )
    # The ``reach`` of the rarest entry two lists share is an upper bound on their overlap.
    ranked_entries = with_running_total(
        shared_entries, ["list"], [desc("frequency"), "entry"], lit(1), "reach"
    )
    ranked_entries, [max_entries] = materialize_with_metrics(
        ranked_entries, F.max("reach")
    )

    blocks = _assign_blocks(ranked_entries)
    chunk_id = pmod("entry", lit(math.ceil((max_entries or 1) / _CHUNK_ENTRIES)))
    chunks = ranked_entries.groupBy("list", "size", chunk_id.alias("chunk")).agg(
        collect_list("entry").alias("entries")
    )
    tile_keys = {
        "first_block": least("block", "facing"),
        "last_block": greatest("block", "facing"),
    }
    replicated_chunks = (
        _find_candidate_blocks(ranked_entries, blocks, threshold)
        .join(chunks, "list")
        .withColumns(tile_keys)
    )
    tiles = replicated_chunks.repartition(
        task_count(ranked_entries), *tile_keys
    ).groupBy(*tile_keys)
    pair_schema = "list_a string, list_b string, n_shared long, similarity double"
    return tiles.applyInPandas(_make_block_comparator(threshold), pair_schema)


def _assign_blocks(ranked_entries: DataFrame) -> DataFrame:
    """Assign lists to blocks in MinHash (smallest entry) order, so similar lists span few blocks."""
    weight = greatest(count("*"), lit(math.ceil(_ENTRIES_PER_BLOCK / _BLOCK_LISTS)))
    lists = materialize_if_large(
        ranked_entries.groupBy("list").agg(
            F.min("entry").alias("min_hash"), weight.alias("load")
        )
    )
    cumulative_weights = with_running_total(
        lists, [], ["min_hash", "list"], "load", "loaded"
    )
    block_id = floor((col("loaded") - col("load")) / _ENTRIES_PER_BLOCK)
    return materialize(cumulative_weights.select("list", block_id.alias("block")))


def _find_candidate_blocks(
    ranked_entries: DataFrame, blocks: DataFrame, threshold: float
) -> DataFrame:
    """Find each list's candidate blocks (``facing``): those with a potentially similar list sharing a rare entry."""
    prefix_entries = materialize_if_large(
        ranked_entries.where(col("reach") / col("size") >= threshold).join(
            blocks, "list"
        )
    )
    inverted_index = prefix_entries.groupBy("entry", col("block").alias("facing")).agg(
        F.max("reach").alias("best_reach"), F.min("size").alias("least_size")
    )
    max_overlap = least("reach", "best_reach")
    is_candidate = (
        max_overlap / (col("size") + col("least_size") - max_overlap) >= threshold
    )
    return (
        join_many_to_many(prefix_entries, materialize_if_large(inverted_index), "entry")
        .where(is_candidate)
        .select("list", "block", "facing")
        .distinct()
    )


def _make_block_comparator(
    threshold: float,
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare_block_pair(block_ids: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        """Find similar list pairs across two blocks, counting overlaps by multiplying incidence matrices."""
        lists = tile.drop_duplicates("list")
        list_ids = lists["list"].to_numpy()
        sizes = lists["size"].to_numpy()
        left_rows, right_rows = (
            np.flatnonzero(lists["block"] == block_id) for block_id in block_ids
        )
        rows = np.repeat(pd.factorize(tile["list"])[0], tile["entries"].map(len))
        columns, entries = pd.factorize(np.concatenate(tile["entries"].tolist()))
        overlap = np.zeros((len(left_rows), len(right_rows)), np.int64)
        for start in range(0, len(entries), _ENTRIES_PER_CHUNK):
            in_chunk = (columns >= start) & (columns < start + _ENTRIES_PER_CHUNK)
            incidence = np.zeros((len(lists), _ENTRIES_PER_CHUNK), np.float32)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int64)
        overlap = np.triu(overlap, 1) if block_ids[0] == block_ids[1] else overlap
        similarity = overlap / (sizes[left_rows, None] + sizes[right_rows] - overlap)
        idx_a, idx_b = np.nonzero((overlap > 0) & (similarity >= threshold))
        pairs = {
            "list_a": list_ids[left_rows[idx_a]],
            "list_b": list_ids[right_rows[idx_b]],
        }
        return pd.DataFrame(
            {
                **pairs,
                "n_shared": overlap[idx_a, idx_b],
                "similarity": similarity[idx_a, idx_b],
            }
        )

    return compare_block_pair


def _expand_to_hospital_pairs(list_pairs: DataFrame, members: DataFrame) -> DataFrame:
    members = members.select("list", col("hospital_id").alias("member"))
    left_expanded = list_pairs.join(_suffix_columns("a", members), "list_a")
    pairs = join_many_to_many(left_expanded, _suffix_columns("b", members), "list_b")
    return pairs.where(
        (col("list_a") != col("list_b")) | (col("member_a") < col("member_b"))
    ).select(
        least("member_a", "member_b").alias("hospital_a"),
        greatest("member_a", "member_b").alias("hospital_b"),
        "n_shared",
        "similarity",
    )


def _suffix_columns(suffix: str, rows: DataFrame) -> DataFrame:
    """Append ``suffix`` to every column name to identify one side of a pair."""
    return rows.withColumnsRenamed({name: f"{name}_{suffix}" for name in rows.columns})
