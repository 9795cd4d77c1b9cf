"""Tests for cross-polytope LSH and for embedding deduplication against an all-pairs reference."""

import numpy as np
import pytest

from starmart.llm.components import find_local_roots
from starmart.llm.vectors import dedup, near_duplicate_vectors
from starmart.llm.vectors.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    generate_random_pairs,
    unit_rows,
)
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import find_component_min_ids, with_conflicting_columns
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    schema = "vec_id long, label int, embedding array<double>"
    return with_conflicting_columns(create_literal_df(spark, rows, schema))


def estimate_collision_rate(hash_family: CrossPolytopeHash, cosine: float) -> float:
    left_buckets, right_buckets = map(
        hash_family.buckets,
        generate_random_pairs(2000, hash_family.width, cosine, seed=7),
    )
    return np.mean(
        [np.intersect1d(a, b).size > 0 for a, b in zip(left_buckets, right_buckets)]
    )


def brute_force_dedup(
    ids: list[int], labels: np.ndarray, matrix: np.ndarray
) -> list[tuple]:
    normalized = unit_rows(matrix)
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_component_min_ids(ids, zip(*np.nonzero(adjacency)))
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (vec_id, n, root_id, vec_id == root_id)
        for vec_id, n, root_id in zip(ids, degrees, component_ids)
    ]


def test_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)).tolist() == signs


@pytest.mark.parametrize("rows", [100, 10**7])
def test_tuned_hash_meets_recall_target_across_row_counts(rows):
    hash_family = CrossPolytopeHash.tuned(50, rows, 0.93, 0.999, probes=4, seed=0)
    assert estimate_collision_rate(hash_family, 0.93) >= 0.995
    assert estimate_collision_rate(hash_family, 0.0) <= 5 / rows


def test_multi_probe_needs_fewer_hash_tables():
    single_probe, multi_probe = (
        CrossPolytopeHash.tuned(64, 10**4, 0.93, 0.99, n, 0) for n in (1, 4)
    )
    assert multi_probe.tables < single_probe.tables / 3


def test_local_roots_match_connected_components():
    src, dst = np.random.default_rng(0).integers(300, size=(2, 200))
    expected = find_component_min_ids(range(300), zip(src, dst))
    assert find_local_roots(300, src, dst).tolist() == expected


@pytest.mark.parametrize("block_size", [16, 512])
def test_counts_each_near_duplicate_pair_once(spark, many_slices, block_size):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 48))
    matrix = centres[np.minimum(rng.integers(60, size=600), 39)] + rng.normal(
        0, 0.26, (600, 48)
    )
    matrix = np.concatenate([matrix, matrix[:20], np.repeat(matrix[:1], 200, axis=0)])
    labels = rng.integers(2, size=len(matrix))
    ids = rng.permutation(len(matrix)).tolist()

    df = make_embeddings_df(spark, zip(ids, labels.tolist(), matrix.tolist()))
    result = near_duplicate_vectors(
        df, within="label", recall=1 - 1e-7, block_size=block_size
    )
    assert_rows_equal(result, brute_force_dedup(ids, labels, matrix))


def test_adjacent_cliques_and_border_points_match_brute_force(spark, many_slices):
    rng = np.random.default_rng(1)
    centres = np.concatenate(generate_random_pairs(1, 64, 0.94, seed=1))
    noise_scale = rng.choice([0.005, 0.015, 0.024, 0.04], size=(500, 1))
    matrix = centres[rng.integers(2, size=500)] + noise_scale * rng.normal(
        size=(500, 64)
    )
    matrix = np.concatenate([matrix, matrix[:50], matrix[:50] * 1e200, -matrix[:50]])
    labels = rng.integers(2, size=len(matrix))
    ids = rng.permutation(len(matrix)).tolist()

    df = make_embeddings_df(spark, zip(ids, labels.tolist(), matrix.tolist()))
    result = near_duplicate_vectors(df, within="label", recall=1 - 1e-7, block_size=32)
    assert_rows_equal(result, brute_force_dedup(ids, labels, matrix))


def test_dense_cluster_is_counted_without_tiles(spark, monkeypatch):
    tile_counts = []
    original_map_tiles = dedup.map_tiles

    def spy_map_tiles(tiles, *args):
        tile_counts.append(tiles.count())
        return original_map_tiles(tiles, *args)

    monkeypatch.setattr(dedup, "map_tiles", spy_map_tiles)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=64) + rng.normal(0, 0.1, (2000, 64))
    df = make_embeddings_df(
        spark, [(i, 1, vector) for i, vector in enumerate(matrix.tolist())]
    )
    assert_rows_equal(
        near_duplicate_vectors(df), [(i, 1999, 0, i == 0) for i in range(2000)]
    )
    assert tile_counts == [0]


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    rows = [(i, 1, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(20, None, [1.0, 0.0]), (21, None, [1.0, 0.0]), (22, 2, [1.0, 0.0])]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, 1, [1.0, 0.0]),
        (30, 1, [1.0, 0.0]),
        (None, 1, [1e-300]),
        (31, 1, [1e300, 1.0]),
    ]
    duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (None, 3, 30, False),
        (31, 3, 30, False),
    ]
    assert_rows_equal(
        near_duplicate_vectors(make_embeddings_df(spark, rows), within="label"),
        singletons + duplicates,
    )


def test_compares_all_rows_without_grouping_column(spark):
    df = make_embeddings_df(spark, [(1, 1, [1.0, 0.1]), (2, None, [1.0, 0.0])])
    assert_rows_equal(near_duplicate_vectors(df), [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input(spark):
    assert (
        near_duplicate_vectors(make_embeddings_df(spark, []), within="label").collect()
        == []
    )
