"""Tests for subword sampling: segmentation distribution, determinism and decoding."""

import math
import os
from collections import Counter

import sentencepiece
from pyspark.sql.functions import col, lit

from chargelens.llm import pieces, queries
from chargelens.llm.pieces import decode_pieces, encode_and_verify, encode_pieces

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "▁mark ▁▁",
    "<s></s><0x41>",
    "nul\x00\r\n\t",
    "ﬁ 梦𠀀 🩸 é",
    "a" * 30_000,
]
EDGE_CASE_TEXTS += ["Some ordinary words, again and again. " * 70_000]


def load_reference_model():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_edge_case_texts_round_trip_with_own_and_reference_decoders(spark, vocabulary):
    rows = [
        (None, text, "old", index)
        for index, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[:4])
    ]
    documents_df = spark.createDataFrame(
        rows, "doc_id long, text string, piece_ids string, number int"
    )
    encoded = (
        encode_and_verify(documents_df, vocabulary)
        .toArrow()
        .sort_by("number")
        .to_pydict()
    )
    assert all(encoded["lossless"])
    assert encoded["piece_ids"][:2] == [None, []] and encoded["n_pieces"][:2] == [
        None,
        0,
    ]
    assert encoded["piece_ids"][:4] == encoded["piece_ids"][-4:]
    assert (
        load_reference_model().decode(encoded["piece_ids"][2:-4]) == EDGE_CASE_TEXTS[2:]
    )
    assert encode_and_verify(documents_df.limit(0), vocabulary).collect() == []


def test_sampled_segmentations_match_exact_distribution(spark, vocabulary):
    ids = {
        surface: piece_id
        for piece_id, surface in enumerate(vocabulary.surfaces.to_pylist())
    }

    def list_segmentations(text):
        prefixes = [
            text[:length] for length in range(1, len(text) + 1) if text[:length] in ids
        ]
        return (
            [
                (ids[prefix], *tail)
                for prefix in prefixes
                for tail in list_segmentations(text[len(prefix) :])
            ]
            if text
            else [()]
        )

    alpha, n_samples = 0.15, 60_000
    paths = list_segmentations(b" there is")
    weights = {
        path: math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in paths
    }
    documents_df = spark.range(n_samples).select(
        col("id").alias("doc_id"), lit("there is").alias("text")
    )
    observed = Counter(
        map(
            tuple,
            encode_pieces(documents_df, vocabulary, alpha=alpha)
            .toArrow()["piece_ids"]
            .to_pylist(),
        )
    )
    assert len(observed) > 50 and set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 2


def test_segmentation_is_deterministic_for_key_and_seed(spark, vocabulary, monkeypatch):
    rows = [(n, f"Another interesting sentence {n}. " * 9) for n in range(40)]
    documents_df = spark.createDataFrame(rows, ["doc_id", "text"])

    def encode(df, **options):
        return dict(
            encode_pieces(df, vocabulary, alpha=0.2, **options)
            .select("doc_id", "piece_ids")
            .collect()
        )

    baseline = encode(documents_df.coalesce(1))
    assert all(
        ids != baseline[key] for key, ids in encode(documents_df, seed=1).items()
    )
    monkeypatch.setattr(pieces, "_STEP_RUNS", 7)
    assert encode(documents_df.repartition(5)) == baseline


def test_decoding_tolerates_invalid_and_special_ids(spark, vocabulary):
    word_id = load_reference_model().piece_to_id("▁word")
    lead_byte_id = int(vocabulary.byte_pieces[0xC3])
    df = spark.createDataFrame(
        [([1, word_id, None, -5, 10**6, lead_byte_id, 2],)], "piece_ids array<int>"
    )
    assert decode_pieces(df, vocabulary).first().text == "word\N{REPLACEMENT CHARACTER}"


def test_sample_is_encoded_losslessly_in_one_pass(spark, sample_dir, capsys):
    encoded_df = queries.sampled_pieces(spark, sample_dir)
    assert encoded_df.groupBy("lossless").count().collect() == [(True, 1000)]
    encoded_df.explain()
    assert capsys.readouterr().out.count("sample_pieces(") == 1
