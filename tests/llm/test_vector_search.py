"""Tests for exact and approximate nearest-neighbour search, checked against brute force."""

import numpy as np
import pytest

from chargelens.llm import knn_join, queries, sql, vectors
from chargelens.llm.kmeans_tree import approximate_top_k, fit_tree
from chargelens.llm.knn_join import exact_top_k
from tests.support.compare import assert_same_rows, read_table_rows

parametrize_search = pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])


def brute_force_top_k(points, query_ids, k):
    def rank_neighbours(query_id):
        scored = sorted(
            (-np.dot(points[query_id], point), vec_id)
            for vec_id, point in points.items()
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]

    return [row for query_id in sorted(query_ids) for row in rank_neighbours(query_id)]


def make_embeddings_df(spark, points, element_type="bigint"):
    return spark.createDataFrame(
        list(points.items()), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.fixture
def tile_inputs(monkeypatch):
    """Reduce tile sizes and capture the query and vector inputs of each ``search_tiles`` call."""
    monkeypatch.setattr(vectors, "TILE_QUERIES", 16)
    monkeypatch.setattr(vectors, "TILE_VECTORS", 64)
    monkeypatch.setattr(knn_join, "_GROUP_QUERIES", 8)
    calls, search_tiles = [], vectors.search_tiles
    monkeypatch.setattr(
        vectors,
        "search_tiles",
        lambda *args: calls.append(args[:2]) or search_tiles(*args),
    )
    return calls


def make_clustered_points():
    """Generate tightly clustered vectors, with one vector duplicated across a third of the rows."""
    rng = np.random.default_rng(0)
    points = 100 * np.eye(8, dtype=int)[rng.integers(8, size=600)] + rng.integers(
        -3, 4, (600, 8)
    )
    points[::3] = points[0]
    return dict(enumerate(points.tolist()))


def test_knn_join_is_exact_and_replicates_only_cells_within_bounds(spark, tile_inputs):
    points = make_clustered_points()
    df = make_embeddings_df(spark, points)
    result_df = exact_top_k(df.filter("vec_id % 10 = 0"), df, 5)
    assert sorted(result_df.collect()) == brute_force_top_k(
        points, range(0, 600, 10), 5
    )
    [(_, replicated_df)] = tile_inputs
    n_groups = replicated_df.select("tile.group").distinct().count()
    assert (
        n_groups > 3
        and replicated_df.select("tile.group", "id").distinct().count()
        < n_groups * len(points) / 2
    )
    assert (
        max(size for _, size in replicated_df.groupBy("tile").count().collect())
        < 2 * vectors.TILE_VECTORS
    )


def test_tree_search_probes_few_leaves_and_splits_skewed_leaf(spark, tile_inputs):
    points = make_clustered_points()
    df = make_embeddings_df(spark, points)
    result_df = approximate_top_k(
        df.filter("vec_id % 10 = 0"), df, 5, branching=8
    ).select("query_id", "vec_id", "score")
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            points, range(0, 600, 10), 5
        )
    }
    assert len(expected & set(map(tuple, result_df.collect()))) >= 0.95 * len(expected)
    queries_df, replicated_df = tile_inputs[-1]
    probes_df = queries_df.selectExpr("id", "explode(cells)").distinct()
    assert probes_df.count() < 60 * replicated_df.select("cell").distinct().count() / 2
    assert (
        max(size for _, size in replicated_df.groupBy("tile").count().collect())
        < 2 * vectors.TILE_VECTORS
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    points = {0: [2**30, 1], 1: [2**30, 2], 2: [2**30, 3], 3: [-(2**30), 0]}
    df = make_embeddings_df(spark, points)
    assert sorted(exact_top_k(df, df, 1).collect()) == brute_force_top_k(
        points, points, 1
    )


@parametrize_search
def test_handles_edge_case_embeddings(spark, search):
    valid_points = {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [-1.0, 0.5], 4: [3.0, 0.0]}
    edge_cases = [
        (None, [1.0, 1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf, 1.0]),
        (9, [0.0, 0.0]),
    ]
    rows = [
        *(valid_points | {4: [3.0]}).items(),
        (1, [1.0, 2.0]),
        (2, [9.0, 9.0]),
        *edge_cases,
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr(
        "*", "0 AS id", "'x' AS score"
    )
    valid_points |= {9: [0.0, 0.0]} if search is exact_top_k else {}
    assert sorted(search(df, df, 20).collect()) == brute_force_top_k(
        valid_points, valid_points, 20
    )


@parametrize_search
def test_no_candidates_returns_no_rows(spark, search):
    single_row_df = make_embeddings_df(spark, {1: [1.0]}, "double")
    assert search(single_row_df, single_row_df, 3).collect() == []
    result_df = search(single_row_df, single_row_df.limit(0), 3)
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_best_bin_first_visits_every_leaf_once():
    points = np.random.default_rng(0).standard_normal((2000, 4))
    tree = fit_tree(points, branching=4, leaf_size=16)
    visit_order = list(tree.best_bins_first(points[0]))
    assert (
        sorted(visit_order) == sorted(set(tree.leaves_of(points)))
        and len(visit_order) > 100
    )
    assert tree.leaves_of(points)[(points @ points[0]).argmax()] in visit_order[:10]


def test_exact_neighbours_match_sql_on_sample(spark, sample_dir, sample_sql):
    assert_same_rows(
        queries.exact_neighbours(spark, sample_dir), sample_sql(sql.EXACT_NEIGHBOURS)
    )


def test_approximate_neighbours_have_high_recall_and_correct_scores_on_sample(
    spark, sample_dir
):
    points = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_table_rows(sample_dir, "embeddings")
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(
            points, [n for n in points if n % 20 == 0], 20
        )
    }
    actual = queries.approximate_neighbours(spark, sample_dir).collect()
    assert len(actual) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.9 * len(expected)
    assert [row.score for row in actual] == pytest.approx(
        [points[row.query_id] @ points[row.vec_id] for row in actual]
    )
