"""Tests for top-k vector search, checked against brute-force pairwise scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from orderloom.llm import plain_sql, queries
from orderloom.llm.search import Euclidean, InnerProduct, KdTree, top_k
from orderloom.sources.inputs import create_local_df
from tests.llm.corpus import query_duckdb, with_clashing_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows, number="long"):
    return with_clashing_columns(
        create_local_df(spark, rows, f"vec_id long, embedding array<{number}>")
    )


@pytest.mark.parametrize(
    ("metric", "number"), [(InnerProduct, "long"), (Euclidean, "double")]
)
def test_ranking_is_exact_with_many_shards_and_ties(spark, metric, number):
    points = np.random.default_rng(1).integers(-3, 4, (600, 3))
    points[::3] = (3, 3, 2)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()), number)
    expected = []
    for query_id in range(0, 600, 25):
        scores = (
            points @ points[query_id]
            if metric is InnerProduct
            else -((points - points[query_id]) ** 2).sum(axis=1)
        )
        top_ids = sorted(
            set(range(600)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert_same_rows(
        top_k(
            vectors_df,
            vectors_df.filter("vec_id % 25 = 0"),
            7,
            metric,
            shard_values=150,
            leaf_size=4,
        ),
        expected,
    )


def test_bounding_boxes_and_kth_score_threshold_prune_most_points():
    class CountingEuclidean(Euclidean):
        n_scored = 0

        @classmethod
        def scores(cls, points, query):
            cls.n_scored += len(points)
            return Euclidean.scores(points, query)

    points = np.random.default_rng(2).random((20_000, 3))
    tree = KdTree(np.arange(len(points)), points, leaf_size=16)
    nearest_ids = ((points - points[0]) ** 2).sum(axis=1).argsort()[:5]
    assert [
        vec_id for vec_id, _ in tree.search(points[0], 5, CountingEuclidean)
    ] == nearest_ids.tolist()
    assert CountingEuclidean.n_scored < 400
    CountingEuclidean.n_scored = 0
    assert tree.search(np.full(3, 5.0), 5, CountingEuclidean, floor=-1.0) == []
    assert CountingEuclidean.n_scored == 2


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("-inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
        (3, [4.0]),
        (4, []),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows, "double")
    result = top_k(vectors_df, vectors_df.filter("vec_id IN (1, 5, 7)"), 5)
    assert_same_rows(result, [(1, 1, 2, 5.0), (1, 2, 3, 4.0), (1, 3, 4, 0.0)])


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**28 + 1, 1]), (2, [2**28 + 1, 1]), (3, [2**28 + 1, 2])]
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df.filter("vec_id = 1"), 1),
        [(1, 1, 3, (2**28 + 1) ** 2 + 2)],
    )


def test_large_magnitude_vectors_are_valid_queries_and_candidates(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [3, 1]), (2, [2**40, 1]), (3, [1, 1]), (4, [-(2**40), 0])]
    )
    expected = [
        (1, 1, 2, 3 * 2**40 + 1),
        (1, 2, 3, 4),
        (2, 1, 1, 3 * 2**40 + 1),
        (2, 2, 3, 2**40 + 1),
    ]
    assert_same_rows(
        top_k(
            vectors_df, vectors_df.filter("vec_id < 3"), 2, shard_values=2, leaf_size=1
        ),
        expected,
    )


def test_nearby_large_magnitude_vectors_have_exact_distances(spark):
    vectors_df = make_vectors_df(
        spark, [(1, [2**62, 0]), (2, [2**62 + 3, 4]), (3, [-(2**62), 0]), (4, [0, 0])]
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df.filter("vec_id = 1"), 1, Euclidean, leaf_size=3),
        [(1, 1, 2, -25)],
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_raises_when_top_score_overflows_long(spark, sign):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [sign * 2**40])])
    with pytest.raises(PySparkException, match="does not fit a long"):
        top_k(vectors_df, vectors_df, 1).collect()


def test_raises_when_vector_component_overflows_long(spark, tmp_path):
    make_vectors_df(spark, [(0, [1 / 256]), (1, [1e30])], "double").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    with pytest.raises(PySparkException, match="does not fit a long"):
        queries.nearest_embeddings(spark, str(tmp_path)).collect()


def test_empty_input(spark):
    assert (
        top_k(
            make_vectors_df(spark, []), make_vectors_df(spark, [(1, [1])]), 5
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    expected = query_duckdb(
        plain_sql.NEAREST_EMBEDDINGS,
        embeddings=queries.read_table(spark, sample, "embeddings"),
    )
    assert_same_rows(queries.nearest_embeddings(spark, sample), expected)
