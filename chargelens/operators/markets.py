"""Cash price comparisons within a market: the hospitals in one city that a patient can choose between."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chargelens.distributed.groups import aggregate_groups
from chargelens.distributed.workspace import materialize_if_large, task_count
from chargelens.operators import marts
from chargelens.operators.benchmarks import filter_positive_offers
from chargelens.schemas import DOUBLE, LONG, TEXT, build_schema
from chargelens.settings import TASK_GROUP_ROWS

MARKET_KEYS = ["state_code", "city"]

# Average number of hospitals per block. Each block pair returns roughly this number squared in rows.
_HOSPITALS_PER_BLOCK = 256

_PAIR_COMPARISON_SCHEMA = build_schema(
    hospital_a=TEXT,
    hospital_b=TEXT,
    state_code=TEXT,
    city=TEXT,
    n_shared=LONG,
    n_a_cheaper=LONG,
    n_b_cheaper=LONG,
    median_ratio=DOUBLE,
)


def market_price_variation(offers: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return the price range and cheapest hospital for each service priced at two or more hospitals in a market."""
    priced_offers = materialize_if_large(
        _join_markets(
            offers.where(col("cash_price").isNotNull()).drop("gross_charge"), hospitals
        )
    )
    cheapest_hospital = F.min(struct("cash_price", "hospital_id"))["hospital_id"]
    price_ranges = aggregate_groups(
        priced_offers,
        [*MARKET_KEYS, "service_key"],
        *marts.cash_range_aggs(),
        cheapest_hospital.alias("cheapest_hospital_id"),
        medians={"median_cash_price": "cash_price"},
    )
    return price_ranges.where(col("n_hospitals") >= marts.MIN_HOSPITALS).select(
        *MARKET_KEYS,
        "service_key",
        "n_hospitals",
        "min_cash_price",
        "median_cash_price",
        "max_cash_price",
        marts.spread().alias("spread"),
        "cheapest_hospital_id",
    )


def compare_hospital_pairs(offers: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compare hospital pairs in a market on shared services: how often each is cheaper, and by how much.

    A self-join would shuffle one row per pair *and service*. Instead, each market's hospitals are hashed into
    blocks of bounded size. Each block pair (tile) is compared in one task that returns only aggregated pairs,
    so a large city is split across many tiles.
    """
    priced_offers = materialize_if_large(
        _join_markets(filter_positive_offers(offers), hospitals)
    )
    required_blocks = greatest(
        count_distinct("hospital_id") / _HOSPITALS_PER_BLOCK,
        count("*") / TASK_GROUP_ROWS.of(offers.sparkSession),
    )
    block_counts = materialize_if_large(
        priced_offers.groupBy(*MARKET_KEYS).agg(ceil(required_blocks).alias("n_blocks"))
    )
    replicated_offers = priced_offers.join(block_counts, MARKET_KEYS).select(
        *priced_offers.columns,
        pmod(xxhash64("hospital_id"), "n_blocks").alias("block"),
        explode(sequence(lit(0), col("n_blocks") - 1)).alias("facing"),
    )
    tile_keys = {
        "first_block": least("block", "facing"),
        "last_block": greatest("block", "facing"),
    }
    tiles = replicated_offers.withColumns(tile_keys).repartition(
        task_count(priced_offers), *MARKET_KEYS, *tile_keys
    )
    return tiles.groupBy(*MARKET_KEYS, *tile_keys).applyInPandas(
        _compare_block_pair, _PAIR_COMPARISON_SCHEMA
    )


def _join_markets(offers: DataFrame, hospitals: DataFrame) -> DataFrame:
    return offers.join(
        hospitals.select("hospital_id", *MARKET_KEYS).dropna(), "hospital_id"
    )


def _compare_block_pair(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
    """Compare each hospital in the tile's first block with all offers in its last block."""
    state_code, city, first_block, last_block = key
    hospital_idx, hospital_ids = pd.factorize(tile["hospital_id"], sort=True)
    service_idx, service_keys = pd.factorize(tile["service_key"])
    prices = tile["cash_price"].to_numpy()
    blocks = tile["block"].to_numpy()
    peer_idx, peer_service_idx, peer_prices = (
        column[blocks == last_block] for column in (hospital_idx, service_idx, prices)
    )

    results = []
    for base_idx, base_rows in (
        pd.Series(hospital_idx).groupby(hospital_idx).indices.items()
    ):
        if blocks[base_rows[0]] != first_block:
            continue
        base_prices = np.zeros(len(service_keys))
        base_prices[service_idx[base_rows]] = prices[base_rows]
        matches = np.flatnonzero(base_prices[peer_service_idx])
        if first_block == last_block:
            matches = matches[peer_idx[matches] > base_idx]
        results.append(
            _compute_pair_stats(
                base_idx,
                base_prices[peer_service_idx[matches]],
                peer_idx[matches],
                peer_prices[matches],
            )
        )
    if not results:
        return pd.DataFrame()

    idx_a, idx_b, *metrics = (np.concatenate(column) for column in zip(*results))
    return pd.DataFrame(
        dict(
            zip(
                _PAIR_COMPARISON_SCHEMA.names,
                (hospital_ids[idx_a], hospital_ids[idx_b], state_code, city, *metrics),
            )
        )
    )


def _compute_pair_stats(
    base_idx: int,
    base_prices: np.ndarray,
    peer_idx: np.ndarray,
    peer_prices: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Aggregate one hospital's shared services by peer into the ordered pair, three counts and median price ratio."""
    price_a, price_b = np.where(
        base_idx < peer_idx, [base_prices, peer_prices], [peer_prices, base_prices]
    )
    counts = np.bincount(peer_idx)
    unique_peers = np.flatnonzero(counts)
    n_shared = counts[unique_peers]
    n_a_cheaper = np.bincount(peer_idx[price_a < price_b], minlength=len(counts))[
        unique_peers
    ]
    n_b_cheaper = np.bincount(peer_idx[price_b < price_a], minlength=len(counts))[
        unique_peers
    ]

    ratios = price_a / price_b
    ratios = ratios[np.lexsort((ratios, peer_idx))]
    offsets = np.cumsum(n_shared) - n_shared
    median_ratio = (
        ratios[offsets + (n_shared - 1) // 2] / 2 + ratios[offsets + n_shared // 2] / 2
    )
    return (
        np.minimum(base_idx, unique_peers),
        np.maximum(base_idx, unique_peers),
        n_shared,
        n_a_cheaper,
        n_b_cheaper,
        median_ratio,
    )
