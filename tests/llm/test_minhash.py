"""Tests for Odd Sketches and near-duplicate grouping, checked against an all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.minhash import drop_near_duplicates, near_duplicate_groups
from starmart.llm.minhash.sketches import Sketcher
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    find_component_min_ids,
    split_words,
    make_words,
)
from tests.support import assert_rows_equal

LONG_TEXT = make_text(200_000, 9)
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " \t\n"), (4, "Hi"), (5, "hI "), (6, "É"), (7, "é")],
    *[(8, "two words"), (9, "TWO\nwords"), (10, "two words"), (11, "words two")],
    *[
        (12, make_text(30, 1)),
        (12, make_text(30, 1)),
        (12, make_text(30, 1) + " "),
        (12, make_text(30, 2)),
    ],
    *[(None, make_text(30, 3)), (13, make_text(30, 3)), (None, make_text(30, 4))],
    *[
        (15, LONG_TEXT),
        (14, f"{make_text(5000, 5)} {LONG_TEXT}"),
        (16, LONG_TEXT[:500_000]),
    ],
]


def make_shingles(text: str | None, size: int) -> set[tuple]:
    tokens = split_words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def brute_force_dedup(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    ids = [row[0] for row in rows]
    shingle_sets = [make_shingles(row[1], shingle_size) for row in rows]
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= Fraction(threshold) * (len(a) + len(b) - overlap)
    ]
    group_ids = find_component_min_ids(ids, edges)
    return [
        (doc_id, len(shingles), group_id, doc_id == group_id)
        for doc_id, shingles, group_id in zip(ids, shingle_sets, group_ids)
    ]


def apply_random_edits(tokens: list[str], n_edits: int, seed: int) -> list[str]:
    tokens, positions = list(tokens), random.Random(seed).sample(
        range(len(tokens)), n_edits
    )
    for position, word in zip(positions, make_words(n_edits, seed + 10_000)):
        tokens[position] = word
    return tokens


@pytest.mark.parametrize("similarity", [0.8, 0.85, 0.95])
def test_estimate_accuracy_and_recall_at_threshold(similarity):
    sketcher = Sketcher(3, similarity)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**63, (1000, 200), np.uint64)
    n_exclusive = round(100 * (1 - similarity))
    (a, a_bands), (b, b_bands) = (
        sketcher.sketch(list(shingle_sets))
        for shingle_sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    estimates = sketcher.estimate(np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1))
    assert abs(estimates.mean() - similarity) < 0.003
    assert estimates.std() < 0.025
    assert sketcher.may_be_similar(a, b).all()
    assert (a_bands == b_bands).any(axis=1).mean() >= 0.999
    assert not sketcher.may_be_similar(a, np.roll(b, 1, axis=0)).any()


def test_sketch_is_independent_of_batching():
    sketcher = Sketcher(5, 0.8)
    texts = [make_text(40_000, 1), None, "a b", make_text(50, 2)]
    batch_sketches, _ = sketcher.sketch(sketcher.shingle_sets(pa.array(texts)))
    for text, sketch in zip(texts, batch_sketches):
        single_sketch, _ = sketcher.sketch(
            sketcher.shingle_sets(pa.array([text], pa.string()))
        )
        assert (single_sketch[0] == sketch).all()


def test_similarity_threshold_is_inclusive(spark):
    words_a = make_words(22, 1)
    words_b = make_words(102, 2)
    word_lists = [words_a, words_a[:19], words_b, words_b[:86]]
    result = near_duplicate_groups(
        make_documents_df(spark, enumerate(map(" ".join, word_lists))), 3, 0.85
    )
    assert_rows_equal(
        result,
        [(0, 20, 0, True), (1, 17, 0, False), (2, 100, 2, True), (3, 84, 3, True)],
    )


@pytest.mark.parametrize("block_size", [8, 256])
def test_sparse_clusters_and_transitive_chains_match_brute_force(
    spark, many_slices, block_size
):
    original = make_words(200, 0)
    chain = [make_words(150, 1)]
    variants = [apply_random_edits(original, 2 + i % 5, i) for i in range(150)]
    variants += [
        apply_random_edits(variant, 2, 500 + i)
        for i, variant in enumerate(variants[:60])
    ]
    for i in range(40):
        chain.append(apply_random_edits(chain[-1], 3, 1000 + i))
    texts = [" ".join(tokens) for tokens in variants + chain + chain[:1] * 100]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_dedup(rows, 3, "0.85")
    assert 10 < sum(is_representative for *_, is_representative in expected) < 150
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, rows), 3, 0.85, block_size),
        expected,
    )


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS)),
        brute_force_dedup(EDGE_CASE_ROWS, 5, "0.8"),
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    result = drop_near_duplicates(docs_df)
    assert result.columns == docs_df.columns
    assert_conflicting_columns_preserved(result.collect())
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 10, 11, 12, 12, 13, None, 14, 16]
    assert_rows_equal(result.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
