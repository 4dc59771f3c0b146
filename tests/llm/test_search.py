"""Tests for the Voronoi join against a brute-force inner product search."""

from __future__ import annotations

import numpy as np
import pytest

from nearwake.llm import search
from tests.builders import values
from tests.llm.corpus import table, with_extra_columns

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_knn(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        neg_scores = [
            (-sum(x * y for x, y in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        top_k = enumerate(sorted(neg_scores)[:k], 1)
        results += [(query_id, rank, n, -neg_score) for rank, (neg_score, n) in top_k]
    return sorted(results)


def make_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = 1000 * np.eye(12, dtype=int)
    return centroids[rng.integers(12, size=n)] + rng.integers(30, size=(n, 12))


VECTOR_DATASETS = {
    "clusters": make_clustered_vectors(900),
    "circle": np.rint(
        900 * np.c_[np.cos(np.arange(900)), np.sin(np.arange(900))]
    ).astype(int),
    "ties and zeros": np.random.default_rng(2).integers(-1, 2, size=(500, 3)),
    "beyond doubles": 10**9 + np.random.default_rng(3).integers(3, size=(100, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_top_inner_products_match_brute_force(spark, shape):
    rows = list(enumerate(VECTOR_DATASETS[shape].tolist()))
    vectors = table(spark, rows, INTEGER_VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 4 = 0")
    result_df = search.top_inner_products(queries, vectors, 7, rows_per_block=40)
    assert values(result_df) == brute_force_knn(rows[::4], rows, 7)


def test_clustered_vectors_are_routed_only_to_nearby_groups(spark):
    vectors = search._filter_valid_vectors(
        table(
            spark,
            enumerate(make_clustered_vectors(1200).tolist()),
            INTEGER_VECTOR_SCHEMA,
        ),
        "bigint",
    )
    projection = search._SphereProjection(
        12, search._compute_vector_stats(vectors).norm
    )
    cells = search._VoronoiCells(
        projection, search._choose_pivots(vectors, projection, 1200, 24)
    )
    grouped_vectors, routed_queries = search._route_to_groups(
        vectors, vectors, cells, k=5, group_size=100
    )
    assert grouped_vectors.select("group").distinct().count() == 12
    assert routed_queries.count() / 1200 < 2.5


def test_groups_are_range_encoded_regardless_of_count():
    first = np.array([0, 0, 10**9, 10**9 + 1])
    last = np.array([0, 10**9, 10**9, 10**10])
    candidate_mask = np.array([[1, 1, 1, 0], [0, 0, 0, 0], [1, 0, 1, 1]], bool)
    ranges = search._to_group_ranges(candidate_mask, first, last).to_pylist()
    assert [[(bounds["low"], bounds["high"]) for bounds in row] for row in ranges] == [
        [(0, 10**9)],
        [],
        [(0, 0), (10**9, 10**10)],
    ]
    assert search._to_group_ranges(candidate_mask[1:2], first, last).to_pylist() == [[]]


def test_handles_edge_cases_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0, 8.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [np.nan]),
        (8, [np.inf]),
    ]
    vectors = table(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<double>"
    )
    vectors = with_extra_columns(vectors, "id", "vector", "score", "group")
    result_df = search.top_inner_products(vectors, vectors)
    assert values(result_df) == brute_force_knn(
        list(dict(valid_rows).items()), valid_rows, 20
    )
    assert search.top_inner_products(vectors.limit(0), vectors).collect() == []
    assert (
        search.top_inner_products(vectors, vectors.limit(0)).dtypes == result_df.dtypes
    )


def test_single_vector_matches_itself_only_if_allowed(spark):
    vector_df = table(spark, [(0, [3, 4])], INTEGER_VECTOR_SCHEMA)
    assert values(search.top_inner_products(vector_df, vector_df)) == []
    assert values(
        search.top_inner_products(vector_df, vector_df, exclude_own=False)
    ) == [(0, 1, 0, 25)]


def test_large_magnitude_vectors_are_scored_exactly(spark):
    rows = [
        (0, [64 * 10**8, 1]),
        (1, [30, 2]),
        (2, [-7, 2**55 + 1]),
        (3, [-(2**40), 0]),
    ]
    vectors = table(spark, rows, INTEGER_VECTOR_SCHEMA)
    assert values(search.top_inner_products(vectors, vectors, 2)) == brute_force_knn(
        rows, rows, 2
    )


def test_raises_when_result_score_overflows(spark):
    large_vectors = table(spark, [(0, [2**40]), (1, [2**40])], INTEGER_VECTOR_SCHEMA)
    with pytest.raises(Exception, match="does not fit a bigint"):
        search.top_inner_products(large_vectors, large_vectors).collect()
