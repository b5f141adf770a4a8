"""Word shingle sets and their min-max hash signatures (Ji, Li, Yan, Tian and Zhang, ICDM 2013)."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from chargelens.llm.arrays import byte_slices, splitmix64_mix, sorted_distinct

_CHUNK_BYTES = 1 << 22
_SHINGLE_BATCH_SIZE = 2048


def shingle_set(text: Column, width: int) -> Column:
    """Return the text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
    words produces one shingle; null or blank text produces none.
    """

    @arrow_udf("array<bigint>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(list(_shingle_sets(texts, width)), pa.list_(pa.int64()))

    return hash_shingles(text)


def min_max_sketch(
    text: Column, width: int, n_bands: int, band_size: int, seed: int = 0
) -> Column:
    """Return a struct of the shingle set's size ``n_shingles``, 128-bit ``fingerprint`` and LSH band keys ``bands``.

    Each permutation contributes two signature values, the set's minimum and maximum hash, which halves the
    number of permutations to evaluate. The probability that two sets match on a given value is their Jaccard
    similarity. The two values of a permutation are assigned to different bands.
    """
    n_values = n_bands * band_size
    rng = np.random.default_rng(seed)
    factors, shifts = rng.integers(
        2**32, size=(2, (n_values + 1) // 2, 1), dtype=np.uint32
    )
    band_factors = rng.integers(2**64, size=(n_bands, band_size), dtype=np.uint64) | 1

    @arrow_udf("struct<n_shingles bigint, fingerprint binary, bands array<bigint>>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sizes = []
        fingerprints = []
        signatures = np.empty((len(texts), n_values), np.uint32)
        for signature, shingles in zip(signatures, _shingle_sets(texts, width)):
            sizes.append(len(shingles))
            fingerprints.append(hashlib.blake2b(shingles, digest_size=16).digest())
            signature[:] = min_max_signature(shingles, factors | 1, shifts)[:n_values]
        band_keys = (
            (signatures.reshape(-1, n_bands, band_size) * band_factors)
            .sum(axis=2)
            .view(np.int64)
        )
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * n_bands, band_keys.ravel()
        )
        return pa.record_batch(
            {"n_shingles": sizes, "fingerprint": fingerprints, "bands": bands}
        ).to_struct_array()

    return compute_sketches(text)


def min_max_signature(
    shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Return all minima followed by all maxima under the 32-bit permutations ``x * factor + shift``."""
    minima = np.full(len(factors), 2**32 - 1, np.uint32)
    maxima = np.zeros(len(factors), np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        hashes = factors * shingles[start : start + _SHINGLE_BATCH_SIZE].astype(
            np.uint32
        )
        hashes += shifts
        minima = np.minimum(minima, hashes.min(axis=1))
        maxima = np.maximum(maxima, hashes.max(axis=1))
    return np.concatenate([minima, maxima])


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    position_factors = (
        splitmix64_mix(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ).view(np.int64)
    for chunk in byte_slices(texts, _CHUNK_BYTES):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts[chunk]))
        tokens = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
        dictionary_hashes = pd.util.hash_array(
            encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        token_hashes = dictionary_hashes.view(np.int64)[encoded.indices.to_numpy()]
        for hashes in np.split(token_hashes, tokens.offsets.to_numpy()[1:-1]):
            yield (
                sorted_distinct(np.correlate(hashes, position_factors[: len(hashes)]))
                if len(hashes)
                else hashes
            )
