"""Tests comparing the Voronoi kNN join with brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from starmart.llm.vectors import quantized, top_inner_products
from starmart.llm.vectors.search import build_search_tiles
from starmart.sources.literal import create_literal_df
from starmart.staging import workspace
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, vector array<long>"


def make_vectors_df(spark, rows):
    return with_conflicting_columns(create_literal_df(spark, rows, SCHEMA))


def brute_force_knn(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda pair: (-pair[0], pair[1]))[:k]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return expected


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 16))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(20, size=count)] + rng.normal(0, 1, (count, 16))
    ).astype(int)


VECTOR_DATASETS = {
    "clustered": make_clustered_vectors(1500),
    "full of ties": np.random.default_rng(1).integers(-1, 2, (900, 3)),
    "of unequal lengths": np.random.default_rng(2).integers(-9, 9, (900, 8)) ** 3,
    "a third equal": np.concatenate(
        [make_clustered_vectors(600), np.repeat(make_clustered_vectors(1), 300, axis=0)]
    ),
}


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_knn_matches_brute_force(spark, many_slices, shape):
    data = list(enumerate(VECTOR_DATASETS[shape].tolist()))
    queries = data[::9]
    result = top_inner_products(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, data),
        k=7,
        query_block=8,
        data_block=100,
    )
    assert_rows_equal(result, brute_force_knn(queries, data, 7))


def test_bounds_prune_distant_candidates(spark):
    vectors_df = create_literal_df(
        spark, enumerate(make_clustered_vectors(4000).tolist()), SCHEMA
    )
    with workspace(spark, "test") as staging:
        tiles_df, _ = build_search_tiles(
            staging,
            vectors_df.filter("vec_id % 10 = 0"),
            vectors_df,
            10,
            4096,
            30,
            1000,
        )
        n_candidates, n_groups = (
            tiles_df.filter("is_data")
            .agg(F.count("*"), count_distinct("group"))
            .first()
        )
    assert n_groups > 10
    assert n_candidates < 0.2 * n_groups * 4000


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, [3]),
        (3, []),
        (4, [1, -2, 5]),
        (5, [2**31 + 1, 2**30 + 1]),
    ]
    valid_rows += [(6, [2**31 + 3, 1])]
    rows = [*valid_rows, (None, [9, 9]), (7, None), (8, [1, None]), (2, [3]), (2, [4])]
    result = top_inner_products(
        make_vectors_df(spark, rows), make_vectors_df(spark, rows)
    )
    assert_rows_equal(result, brute_force_knn(valid_rows, valid_rows, 10))


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**62]), (2, [-(2**62)])])
    result = top_inner_products(make_vectors_df(spark, [(0, [8])]), vectors_df)
    assert_rows_equal(result, [(0, 1, 1, 2**63 - 1), (0, 2, 2, -(2**63))])


def test_returns_no_rows_without_candidates(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, vectors_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result = top_inner_products(queries_df, vectors_df)
        assert (result.columns, result.collect()) == (
            ["query_id", "rank", "vec_id", "score"],
            [],
        )


def test_quantization_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[-0.0001, 0.9999], [float("nan")], [float("-inf")], [None, 1.0], None]
    embeddings_df = create_literal_df(
        spark, [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    actual = [
        row[0]
        for row in embeddings_df.select(quantized(col("embedding"), 1024)).collect()
    ]
    assert actual == [[-1, 1023], None, None, None, None]
