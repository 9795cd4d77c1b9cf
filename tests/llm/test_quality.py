"""Tests for the factorization machine and the quality classifier's accuracy on held-out labels."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from starmart.llm import queries
from starmart.llm.quality import QualityClassifier
from starmart.llm.quality.features import NUM_FEATURES, SparseRows, featurize
from starmart.llm.quality.machine import FactorizationMachine
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir

SPARSE_ROW = SparseRows(
    np.array([0, 4]), np.array([0, 2, 3, 5]), np.array([1.0, 0.5, -2.0, 0.25])
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 6))


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def sample_scores(spark) -> list:
    return queries.quality_scores(spark, sample_dir("sf0.01")).collect()


def test_linear_time_score_matches_pairwise_sum():
    entries = list(zip(SPARSE_ROW.features, SPARSE_ROW.values))
    logit = sum(PARAMETERS[0, i] * x for i, x in entries)
    for (i, x), (j, y) in itertools.combinations(entries, 2):
        logit += PARAMETERS[1:, i] @ PARAMETERS[1:, j] * x * y
    actual = FactorizationMachine(PARAMETERS).probabilities(SPARSE_ROW)
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_gradient_matches_finite_differences():
    active_features, gradients = FactorizationMachine(PARAMETERS).gradient(
        SPARSE_ROW, np.ones(1)
    )
    for (row, column), gradient in np.ndenumerate(gradients):
        delta = np.zeros_like(PARAMETERS)
        delta[row, active_features[column]] = 1e-6
        prob_minus = FactorizationMachine(PARAMETERS - delta).probabilities(SPARSE_ROW)
        prob_plus = FactorizationMachine(PARAMETERS + delta).probabilities(SPARSE_ROW)
        assert gradient == pytest.approx(
            np.log(prob_minus / prob_plus)[0] / 2e-6, abs=1e-6
        )


def test_feature_interactions_learn_xor():
    features = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    xor_labels = np.array([0, 1, 1, 0])
    model = FactorizationMachine.untrained(4, 4, 0).trained(
        features.to_arrow(), xor_labels, 300, 0
    )
    assert model.probabilities(features) == pytest.approx(xor_labels, abs=0.1)


def test_score_uses_full_text_and_is_independent_of_batching():
    model = FactorizationMachine.untrained(NUM_FEATURES, 8, 0)
    texts = [make_text(50_000, 1), "", make_text(50_000, 1) + " !!!", "last"]

    def score_batch(batch):
        features = featurize(pa.array(batch), pa.array([[7]] * len(batch)))
        return model.probabilities(features).tolist()

    assert score_batch(texts) == [score_batch([text])[0] for text in texts]
    assert len(set(score_batch(texts))) == 4


def test_handles_edge_case_rows_and_labels(spark):
    # The all-caps texts are synthetic spam created for this test.
    rows = [
        (doc_id, make_text(60, doc_id) if doc_id % 2 else "BUY!! NOW!! " * doc_id)
        for doc_id in range(2, 80)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (3, 1),
        (3, None),
        (None, 0),
        (999, 0),
        (5, 7),
    ]
    edge_case_rows = [
        (None, make_text(70, 100)),
        (100, None),
        (101, ""),
        (102, "BUY!! " * 400_000),
        rows[1],
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows).withColumn(
        "site", when(col("doc_id") < 40, "a")
    )
    classifier = QualityClassifier.fit(
        docs_df, make_labels_df(spark, labels), ["site"], max_rows=60
    )
    result = classifier.score(docs_df.withColumn("score", lit("old"))).collect()
    assert_conflicting_columns_preserved(result)
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows + edge_case_rows)
    assert all(0 <= row.score == scores[row.doc_id] <= 1 for row in result)
    assert all((scores[doc_id] > 0.5) == doc_id % 2 for doc_id, _ in rows)
    assert scores[100] == scores[101]
    assert scores[102] < 0.3 < scores[None]


def test_learns_from_metadata_features(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(40)]
    )
    docs_df = docs_df.withColumn("links", col("doc_id") % 2 * 1000)
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(30)])
    scored_df = QualityClassifier.fit(docs_df, labels_df, ["links"]).score(docs_df)
    assert all((row.score > 0.5) == row.doc_id % 2 for row in scored_df.collect())


def test_fit_and_score_handle_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "text")])
    empty_df = make_documents_df(spark, [])
    classifier = QualityClassifier.fit(empty_df, make_labels_df(spark, [(1, 1)]))
    assert_rows_equal(classifier.score(docs_df).select("score"), [(0.5,)])
    assert classifier.score(empty_df).collect() == []


def test_held_out_predictions_meet_minimum_recall(sample_scores):
    true_labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    assert all(row.held_out == is_held_out(row.doc_id) for row in sample_scores)
    assert all(row.predicted == (row.score >= 0.3) for row in sample_scores)
    held_out_rows = [
        row for row in sample_scores if row.held_out and row.doc_id in true_labels
    ]
    for label, min_recall in [(1, 0.97), (0, 0.7)]:
        correct = [
            row.predicted == label
            for row in held_out_rows
            if true_labels[row.doc_id] == label
        ]
        assert np.mean(correct) >= min_recall


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_scores, tmp_path
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    in_held_out_set = col("doc_id").isin(
        [row.doc_id for row in sample_scores if row.held_out]
    )
    flipped_label = when(in_held_out_set, 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    modified_df = docs_df.withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    ).repartition(3)
    modified_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), sample_scores)


@pytest.mark.parametrize("metadata", [(), ("count",)])
def test_save_and_load_preserve_scores(spark, tmp_path, metadata):
    docs_df = make_documents_df(
        spark, [(1, make_text(80, 1)), (2, "### $$$ " * 20), (3, None)]
    )
    trained = QualityClassifier.fit(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)]), metadata, passes=1
    )
    trained.save(spark, f"{tmp_path}/model")
    loaded = QualityClassifier.load(spark, f"{tmp_path}/model")
    assert loaded.metadata == metadata
    assert_rows_equal(loaded.score(docs_df), trained.score(docs_df))
