"""SentencePiece encoding by sampling from the lattice of all segmentations (Kudo, ACL 2018), and decoding.

The forward pass sums the weights of all segmentations of every prefix. The backward pass starts at the end and
samples each piece in proportion to that sum, which samples whole segmentations exactly. Random values depend only
on the row's key and the position in the text, so results are stable across repartitioning and task retries.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, lit, xxhash64

from chargelens.llm.arrays import (
    byte_slices,
    from_bytes,
    lengths_to_offsets,
    splitmix64_mix,
    to_bytes,
)
from chargelens.llm.frames import pack_columns, spread, unpack_columns

_SPACE_MARK = "▁"
_CHUNK_BYTES = 1 << 20
_STEP_RUNS = 1 << 18
# Log-weight penalty for byte fallback pieces, so they are sampled only where no other piece matches.
_BYTE_PENALTY = 100.0


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, indexed by id, and a byte-level trie of the normal pieces.

    Trie node ``n + 1`` is reached by the transition ``trie_steps[n]``, encoded as ``256 * parent + byte``.
    ``joins[a, b]`` is true if byte ``b`` follows byte ``a`` in any piece.
    """

    surfaces: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie_steps: pd.Index
    trie_pieces: np.ndarray
    joins: np.ndarray
    longest: int


def load_vocabulary(
    model_file: str = "piece_bpe_32k.model", folder: str | None = None
) -> Vocabulary:
    """Load a SentencePiece model with byte fallback from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    A unigram model's scores are log probabilities. A BPE model stores only its merge order, so piece
    probabilities are derived from merge rank using Zipf's law.
    """
    folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, model_file)
    )
    byte_pieces = np.array(
        [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    if not all(model.is_byte(byte_pieces.tolist())):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text without loss."
        )

    ids = list(range(model.get_piece_size()))
    normal_mask = ~np.any(
        [check(ids) for check in (model.is_byte, model.is_control, model.is_unknown)],
        axis=0,
    )
    surfaces = [
        piece.replace(_SPACE_MARK, " ").encode() for piece in model.id_to_piece(ids)
    ]
    surfaces = [
        surface if is_normal else b""
        for surface, is_normal in zip(surfaces, normal_mask)
    ]
    transitions, node_to_piece = {}, {}
    for piece_id, surface in enumerate(surfaces):
        node = 0
        for byte in surface:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        node_to_piece[node] = piece_id
    trie_pieces = np.array(
        [node_to_piece.get(node, -1) for node in range(len(transitions) + 1)], np.int32
    )
    parents, last_bytes = np.divmod(list(transitions), 256)
    joins = np.zeros((256, 256), bool)
    joins[last_bytes[parents[parents > 0] - 1], last_bytes[parents > 0]] = True

    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        ranks = np.maximum(np.cumsum(normal_mask), 1)
        scores = -np.log(ranks * (1 / ranks[normal_mask]).sum())
    for byte, piece_id in enumerate(byte_pieces):
        surfaces[piece_id] = bytes([byte])
    max_len = max(map(len, surfaces))
    return Vocabulary(
        pa.array(surfaces),
        scores,
        byte_pieces,
        pd.Index(list(transitions)),
        trie_pieces,
        joins,
        max_len,
    )


def encode_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = 0,
    output: str = "piece_ids",
) -> DataFrame:
    """Add an ``output`` column with the ids of one segmentation, sampled in proportion to ``probability ** alpha``.

    Texts are not normalised. As in SentencePiece, a space is prepended and anything outside the vocabulary falls
    back to byte pieces, so ``decode_pieces`` round-trips texts of any length exactly. Null text returns null and
    empty text an empty array. Rows with equal ``keys`` (null-safe) and text get the same ids; change ``seed``
    for each epoch. An existing ``output`` column is overwritten.
    """
    encoded = _make_encoder_udf(vocabulary, alpha, verify=False)(
        text, xxhash64(lit(seed), *keys)
    )
    return spread(documents).withColumn(output, encoded["piece_ids"])


def decode_pieces(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "piece_ids",
    output: str = "text",
) -> DataFrame:
    """Decode ``ids`` into the ``output`` column, overwriting it if it exists. A null array decodes to null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Byte pieces that form invalid UTF-8, which
    the encoder never produces, become U+FFFD.
    """

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(vocabulary, id_lists)

    return rows.withColumn(output, decode_batch(ids))


def encode_and_verify(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text: str = "text",
    keys: tuple[str, ...] = ("doc_id",),
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Replace the text column with ``piece_ids``, their count ``n_pieces`` and the round-trip check ``lossless``.

    The ids match those of ``encode_pieces``. Encoding and verification run on the same worker, in small chunks.
    """
    encoded = _make_encoder_udf(vocabulary, alpha, verify=True)(
        text, xxhash64(lit(seed), *keys)
    )
    results = pack_columns(spread(documents), encoded=encoded).select(
        "row", "encoded.*"
    )
    with_counts = results.withColumn("n_pieces", array_size("piece_ids").cast("long"))
    return unpack_columns(with_counts, "piece_ids", "n_pieces", "lossless").drop(text)


def _make_encoder_udf(
    vocabulary: Vocabulary, alpha: float, verify: bool
) -> Callable[[str, Column], Column]:
    weights = alpha * vocabulary.log_probabilities
    weights[vocabulary.byte_pieces] = weights.min() - _BYTE_PENALTY
    weights = np.append(weights, -np.inf)

    @arrow_udf("struct<piece_ids array<int>, lossless boolean>")
    def sample_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, seeds in batches:
            for chunk in byte_slices(batch, _CHUNK_BYTES):
                texts = batch[chunk]
                ids = _encode(
                    vocabulary, weights, texts, seeds[chunk].to_numpy().view(np.uint64)
                )
                lossless = pa.nulls(len(ids), pa.bool_())
                if verify:
                    lossless = pc.equal(_decode(vocabulary, ids), texts).fill_null(True)
                yield pa.record_batch(
                    {"piece_ids": ids, "lossless": lossless}
                ).to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF in every expression that uses its result.
    return sample_pieces.asNondeterministic()


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    surfaces = pa.concat_arrays([vocabulary.surfaces, pa.array([b""])])

    def decode_ids(ids: pa.Array) -> str:
        clipped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().astype(np.uint64), len(surfaces) - 1
        )
        return (
            to_bytes(surfaces.take(clipped_ids))[0]
            .tobytes()
            .removeprefix(b" ")
            .decode(errors="replace")
        )

    return pa.array(
        [decode_ids(row.values) if row.is_valid else None for row in id_lists],
        pa.string(),
    )


def _encode(
    vocabulary: Vocabulary, weights: np.ndarray, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    """Split texts into independent runs wherever no piece spans two adjacent bytes, and sample the runs in batches."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = to_bytes(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, empty)
        )
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    # A run's seed plus a byte's buffer index equals the row's seed plus the byte's position within its own text.
    run_seeds = np.repeat(
        seeds - offsets[:-1].astype(np.uint64),
        np.diff(np.searchsorted(bounds, offsets)),
    )

    piece_ids = np.full(len(data), -1, np.int32)
    for start in range(0, len(run_seeds), _STEP_RUNS):
        run_bounds = bounds[start : start + _STEP_RUNS + 1]
        runs = from_bytes(data, run_bounds).dictionary_encode()
        distinct_data, distinct_offsets = to_bytes(runs.dictionary)
        edges = _build_lattice(vocabulary, distinct_data, distinct_offsets)
        tail_probs = _filter_forward(edges, weights, distinct_offsets)
        last_nodes = distinct_offsets[1:][runs.indices.to_numpy()] - 1
        _sample_backward(
            edges,
            tail_probs,
            last_nodes,
            run_bounds,
            run_seeds[start : start + _STEP_RUNS],
            piece_ids,
        )

    piece_ends = np.flatnonzero(piece_ids >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_ends, offsets),
        piece_ids[piece_ends],
        mask=texts.is_null(),
    )


def _build_lattice(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a matrix where ``[n - 1, i]`` is the id of the ``n``-byte piece ending at ``data[i]``, or -1 if none."""
    edges = np.full((vocabulary.longest, len(data)), -1, np.int32)
    edges[0] = vocabulary.byte_pieces[data]
    has_next = np.ones(len(data), bool)
    has_next[offsets[1:] - 1] = False
    positions = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    for edge_row in edges:
        nodes = vocabulary.trie_steps.get_indexer(nodes * 256 + data[positions]) + 1
        positions = positions[nodes > 0]
        nodes = nodes[nodes > 0]
        piece_ids = vocabulary.trie_pieces[nodes]
        edge_row[positions[piece_ids >= 0]] = piece_ids[piece_ids >= 0]
        active = has_next[positions]
        positions = positions[active] + 1
        nodes = nodes[active]
    return edges


def _filter_forward(
    edges: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a matrix where ``[n - 1, i]`` is the probability that a piece ending at byte ``i`` exceeds ``n`` bytes."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    log_totals = np.zeros(edges.shape[1])
    tail_probs = np.zeros(edges.shape, np.float32)
    for position, n_runs in enumerate(
        len(lengths) - lengths_to_offsets(np.bincount(lengths))[1:-1]
    ):
        nodes = starts[:n_runs] + position
        width = min(position + 1, len(edges))
        path_scores = weights[edges[:width, nodes]]
        path_scores[:position] += log_totals[
            nodes - np.arange(1, min(position, width) + 1)[:, None]
        ]
        max_scores = path_scores.max(axis=0)
        cumulative_weights = np.cumsum(np.exp(path_scores - max_scores), axis=0)
        log_totals[nodes] = max_scores + np.log(cumulative_weights[-1])
        tail_probs[:width, nodes] = 1 - cumulative_weights / cumulative_weights[-1]
    return tail_probs


def _sample_backward(
    edges: np.ndarray,
    tail_probs: np.ndarray,
    nodes: np.ndarray,
    bounds: np.ndarray,
    seeds: np.ndarray,
    piece_ids: np.ndarray,
) -> None:
    """Sample each run backward from its last lattice node, writing each id to ``piece_ids`` at its end position."""
    starts, ends = bounds[:-1], bounds[1:] - 1
    while len(nodes):
        draws = (
            splitmix64_mix(
                (seeds + ends.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            )
            >> 11
        ) + 1
        draws = draws.view(np.int64) / 2.0**53
        extra_bytes = np.zeros(len(nodes), np.int64)
        candidates = np.arange(len(nodes))
        for tail_prob in tail_probs:
            candidates = candidates[draws[candidates] < tail_prob[nodes[candidates]]]
            if not len(candidates):
                break
            extra_bytes[candidates] += 1
        piece_ids[ends] = edges[extra_bytes, nodes]
        active = np.flatnonzero(ends - extra_bytes > starts)
        lengths = extra_bytes[active] + 1
        nodes = nodes[active] - lengths
        ends = ends[active] - lengths
        starts = starts[active]
        seeds = seeds[active]
