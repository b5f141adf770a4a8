"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from chargelens.llm import near_duplicates, queries, sql
from chargelens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from chargelens.llm.shingles import min_max_signature
from tests.support.compare import assert_same_rows


def brute_force_duplicate_groups(texts):
    words = {key: text.encode().lower().split() for key, text in texts.items()}
    shingles = {
        key: {tuple(doc[i : i + 5]) for i in range(max(1, len(doc) - 4))}
        for key, doc in words.items()
    }
    groups = {key: key for key in texts}
    for a, b in combinations(texts, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            merged_ids = {groups[a], groups[b]}
            groups = {
                key: min(merged_ids) if group in merged_ids else group
                for key, group in groups.items()
            }
    return sorted(
        (key, len(shingles[key]), group, key == group) for key, group in groups.items()
    )


def test_groups_match_brute_force_for_variants_chains_and_shared_passages(
    spark, monkeypatch
):
    rng = random.Random(0)

    def make_words(n):
        return [f"w{rng.getrandbits(32)}" for _ in range(n)]

    def apply_edits(text, n_edits):
        positions = rng.sample(range(len(text)), n_edits)
        return [
            "edit" if position in positions else word
            for position, word in enumerate(text)
        ]

    base = make_words(100)
    absent_base = make_words(100)
    chain = make_words(400)
    passage = make_words(60)
    edge = make_words(24)
    texts = [base, *[apply_edits(base, rng.randint(0, 5)) for _ in range(70)]]
    texts += [apply_edits(absent_base, 2) for _ in range(50)]
    texts += [chain[start : start + 100] for start in range(0, 300, 12)]
    texts += [passage + make_words(rng.choice([3, 12, 40])) for _ in range(50)]
    texts += [edge, edge[:19], edge[6:]]
    rng.shuffle(texts)
    texts = {key: " ".join(text) for key, text in enumerate(texts)}

    monkeypatch.setattr(near_duplicates, "_BLOCK_DOCUMENTS", 16)
    groups_df = near_duplicate_groups(
        spark.createDataFrame(texts.items(), "doc_id long, text string")
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts)


@pytest.fixture
def odd_documents(spark):
    long_text = " ".join(map(str, range(150_000)))
    texts = [
        None,
        None,
        "",
        " \t",
        "Two  words",
        "two\x0bWORDS\n",
        "two\xa0words",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    rows = [
        *enumerate(texts),
        (4, "Two  words"),
        (None, "two words"),
        (None, "two words"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS node", "2 AS row", "3 AS kept"
    )


def test_groups_edge_case_documents(odd_documents):
    groups = near_duplicate_groups(odd_documents).orderBy("doc_id").collect()
    assert [group.component_id for group in groups] == [
        None,
        None,
        0,
        1,
        2,
        3,
        4,
        4,
        4,
        6,
        7,
        8,
        9,
        9,
    ]
    assert [group.n_shingles for group in groups] == [
        1,
        1,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        1,
        149_996,
        149_997,
    ]
    assert [group.doc_id for group in groups if not group.kept] == [5, 10]


def test_deduplication_keeps_one_unchanged_row_per_group(odd_documents):
    deduplicated_df = drop_near_duplicates(
        odd_documents.filter("doc_id IS NULL OR doc_id < 7")
    )
    assert deduplicated_df.columns == odd_documents.columns
    assert deduplicated_df.orderBy("doc_id").drop("text").collect() == [
        (key, 1, 2, 3) for key in (None, None, 0, 1, 2, 3, 4, 6)
    ]


def test_empty_input_returns_no_rows(odd_documents):
    assert drop_near_duplicates(odd_documents.limit(0)).collect() == []


def test_min_and_max_hashes_estimate_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**63, size=4000)
    multipliers, offsets = rng.integers(2**32, size=(2, 4000, 1), dtype=np.uint32)
    left, right = (
        min_max_signature(subset, multipliers | 1, offsets)
        for subset in (shingles[:3500], shingles[500:])
    )
    assert (left == right).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.75, 0.75], abs=0.03
    )


def test_near_duplicates_match_sql_on_sample(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), sample_sql(sql.NEAR_DUPLICATES)
    )
