"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest

import corpus_pipeline
from starmart.llm import bpe, queries
from starmart.runtime import stage
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)
from tests.support import sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    """Collect the input and each stage's output for the sample corpus plus edge-case rows."""
    data_dir = sample_dir("sf0.01")
    staging_dir = tmp_path_factory.mktemp("stages")
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    high_quality_texts = [
        text
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
        if labels.get(doc_id)
    ]
    rng = random.Random(0)
    shuffled_texts = [
        " ".join(sorted(text.split(" "), key=lambda _: rng.random()))
        for text in high_quality_texts
    ]
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (None, shuffled_texts[0], None, None, None),
        *[(-3, shuffled_texts[1], "en", "src1", 5)] * 2,
        (-4, "\n".join(shuffled_texts[2:]), "en", "src2", None),
    ]
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    docs_df = with_conflicting_columns(
        docs_df.union(create_literal_df(spark, edge_case_rows, DOCUMENT_SCHEMA))
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, transform in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = stage(transform(spark, docs_df, data_dir), f"{staging_dir}/{name}")
        assert docs_df.dtypes == input_dtypes or name == "tokenize"
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(results):
    labels = dict(read_sample_rows("labels", "doc_id", "quality"))
    before, after = (
        Counter(labels.get(row.doc_id) for row in results[stage_name])
        for stage_name in ("input", "quality")
    )
    assert after[1] >= 0.98 * before[1]
    assert after[0] <= 0.25 * before[0]


def test_line_dedup_preserves_distinct_lines_and_updates_n_chars(results):
    before = {row.doc_id: row for row in results["quality"]}
    changed_rows = [row for row in results["line_dedup"] if row != before[row.doc_id]]
    assert changed_rows
    assert len(results["line_dedup"]) < len(results["quality"])
    for row in changed_rows:
        assert 0 < row.n_chars == len(row.text) < len(before[row.doc_id].text)
    distinct_lines = [
        {line for row in results[stage_name] for line in (row.text or "").split("\n")}
        for stage_name in ("quality", "line_dedup")
    ]
    assert distinct_lines[0] == distinct_lines[1]


def test_near_dedup_keeps_one_unmodified_document_per_group(results):
    assert set(results["near_dedup"]) < set(results["line_dedup"])
    text_counts = Counter(row.text for row in results["near_dedup"] if row.text)
    assert set(text_counts.values()) == {1}
    assert {None, -3, -4} <= {row.doc_id for row in results["near_dedup"]}


def test_mix_rebalances_word_counts_across_sources(results):
    before, after = Counter(), Counter()
    for word_counts, stage_name in [(before, "near_dedup"), (after, "mix")]:
        for row in results[stage_name]:
            word_counts[row.source] += len(split_words(row.text))
    assert after.total() == pytest.approx(before.total(), rel=0.15)
    low_weight, mid_weight, high_weight = (
        sorted(filter(None, before))[offset::3] for offset in range(3)
    )
    means = [
        mean(after[source] for source in sources)
        for sources in (low_weight, mid_weight, high_weight)
    ]
    assert means[1:] == pytest.approx([2 * means[0], 3 * means[0]], rel=0.2)
    assert set(results["mix"]) < set(results["near_dedup"])
    assert max(Counter(results["mix"]).values()) == 3
    assert_conflicting_columns_preserved(results["mix"])


def test_tokens_decode_to_mix_stage_output(results):
    rows = results["tokenize"]
    ids = pa.array([row.token_ids for row in rows], pa.list_(pa.int32()))
    decoded = bpe.Vocabulary.load(queries.VOCABULARY_FILE).decode(ids).to_pylist()
    assert Counter(decoded) == Counter(row.text.encode() for row in results["mix"])
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [
                (1, None, None, None, None),
                (2, "a b", None, None, 3),
                (3, "A B", "en", "s", 3),
            ],
            [2],
        ),
    ],
)
def test_runs_end_to_end_without_labels(spark, tmp_path, rows, expected):
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_literal_df(spark, [], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ] == expected
