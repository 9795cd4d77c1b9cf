"""Tests for per-source target sizes and the Pareto sampling used to meet them."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from starmart.llm import queries
from starmart.llm.mixing import allocate_copies, assign_cyclic_weights, mix_sources
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sample_dir


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, source string, text string")
    )


def make_weights_df(spark, weights_by_source: dict):
    return create_literal_df(
        spark, weights_by_source.items(), "source string, weight double"
    )


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_weights_are_assigned_cyclically_in_code_point_order(spark):
    sources = ["b", None, "B", "é", "a", "b", "\U0001f600", "￿"]
    docs_df = make_corpus_df(
        spark, [(doc_id, source, "") for doc_id, source in enumerate(sources)]
    )
    sorted_sources = ["B", "a", "b", "é", "￿", "\U0001f600", None]
    assert_rows_equal(
        assign_cyclic_weights(docs_df, (1, 2, 3)),
        zip(sorted_sources, [1.0, 2.0, 3.0] * 3),
    )


def test_excess_from_capped_sources_is_redistributed(spark):
    sizes = {"tiny": 10, "small": 90, "large": 800, None: 100}
    rows = [
        (doc_id, source, "w " * 10)
        for source, size in sizes.items()
        for doc_id in range(size // 10)
    ]
    result = allocate_copies(
        make_corpus_df(spark, rows), make_weights_df(spark, dict.fromkeys(sizes, 1.0))
    )
    totals_df = result.groupBy("source", "target").agg(
        F.sum(col("size") * col("copies"))
    )
    targets = {"tiny": 30, "small": 270, None: 300, "large": 400}
    assert_rows_equal(
        totals_df,
        [(source, float(target), target) for source, target in targets.items()],
    )


def test_sample_has_fixed_size_and_expected_inclusion_probabilities(spark, many_slices):
    docs_df = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("web").alias("source"), lit("word").alias("text")
    )
    preference_col = (col("doc_id") % 2).alias("liked")
    result = allocate_copies(
        docs_df, make_weights_df(spark, {"web": 1.0}), 1.4, preference=preference_col
    )
    assert_rows_equal(result.groupBy("copies").count(), [(1, 12_000), (2, 8_000)])
    mean_copies = dict(result.groupBy(preference_col).agg(avg("copies")).collect())
    assert mean_copies == pytest.approx({0: 1.28, 1: 1.52}, abs=0.015)


def test_sample_depends_on_seed_but_not_partitioning(spark, many_slices):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice("aab"), "w " * rng.randrange(1, 300))
        for doc_id in range(600)
    ]
    docs_df = make_corpus_df(spark, rows)
    weights_df = make_weights_df(spark, {"a": 1.0, "b": 2.0})
    baseline_df = mix_sources(docs_df, weights_df)
    assert baseline_df.columns == docs_df.columns
    assert_rows_equal(mix_sources(docs_df.repartition(5), weights_df), baseline_df)
    assert sorted(mix_sources(docs_df, weights_df, seed=1).collect()) != sorted(
        baseline_df.collect()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \t"),
        (None, "a", "w " * 500_000),
        (3, "blank", ""),
    ]
    rows += [(4, None, "x y"), (4, None, "x y"), (5, "unlisted", "no weight")]
    weights_df = make_weights_df(
        spark, {"a": 1.0, None: 1.0, "blank": 1.0, "absent": 9.0}
    )
    result = allocate_copies(
        make_corpus_df(spark, rows).withColumn("size", lit("old")), weights_df
    )
    assert_conflicting_columns_preserved(result.collect())
    assert_rows_equal(
        result.select("doc_id", "size", "source_size", "target", "copies"),
        [
            (1, 0, 500_000, 499_994.0, 0),
            (2, 0, 500_000, 499_994.0, 0),
            (None, 500_000, 500_000, 499_994.0, 1),
            (3, 0, 0, 0.0, 0),
            *[(4, 2, 4, 12.0, 3)] * 2,
            (5, 2, 2, 0.0, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        allocate_copies(docs_df, assign_cyclic_weights(docs_df, (1, 2))).collect() == []
    )


def test_sample_corpus_meets_source_targets(spark):
    rows = queries.source_mix(spark, sample_dir("sf0.01")).collect()
    sizes = {
        doc_id: len(split_words(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    source_groups = [docs for _, docs in sorted(group_by_source(rows).items())]
    assert sum(docs[0].target for docs in source_groups) == pytest.approx(
        sum(sizes.values())
    )
    target_per_weight = max(
        docs[0].target / (1 + i % 3) for i, docs in enumerate(source_groups)
    )
    for i, docs in enumerate(source_groups):
        target = docs[0].target
        source_size = sum(row.size for row in docs)
        assert target == pytest.approx(
            min(3 * source_size, target_per_weight * (1 + i % 3))
        )
        assert (
            abs(sum(row.taken for row in docs) - target)
            <= max(row.size for row in docs) / 2
        )
        assert {row.copies for row in docs} <= {
            target // source_size,
            min(target // source_size + 1, 3),
        }
