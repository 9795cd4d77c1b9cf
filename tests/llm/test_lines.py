"""Tests for content-defined line chunking and chunk deduplication."""

import random

import pytest
from pyspark.sql.functions import col, lit

from starmart.llm import lines, queries
from starmart.llm.lines import line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_words,
)
from tests.support import assert_rows_equal, get_executed_plan, sample_dir


def collect_line_chunks(docs_df, min_lines=2, window=2) -> list:
    return docs_df.select(
        "doc_id", line_chunks(col("text"), min_lines, window)
    ).collect()


def brute_force_dedup(docs_df) -> list[tuple]:
    """Compute the expected ``(doc_id, text, n_chunks_removed)`` in one pass over the corpus."""
    seen, expected = set(), []
    for doc_id, chunks in sorted(collect_line_chunks(docs_df)):
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen or "\n" not in chunk or not chunk.strip():
                retained_chunks.append(chunk)
            seen.add(chunk)
        expected.append(
            (doc_id, "\n".join(retained_chunks), len(chunks) - len(retained_chunks))
        )
    return expected


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (3, 4)])
def test_chunking_is_lossless_and_shift_resistant(spark, min_lines, window):
    passage = make_words(200, 0)
    texts = ["\n".join(make_words(shift, shift) + passage) for shift in range(1, 6)]
    doc_chunks = [
        chunks
        for _, chunks in collect_line_chunks(
            make_documents_df(spark, enumerate(texts)), min_lines, window
        )
    ]
    assert ["\n".join(chunks) for chunks in doc_chunks] == texts
    assert all(
        chunk.count("\n") >= min_lines - 1 for chunks in doc_chunks for chunk in chunks
    )
    common_chunks = set.intersection(*map(set, doc_chunks))
    assert sum(chunk.count("\n") + 1 for chunk in common_chunks) >= 180


def test_keeps_only_first_occurrence_of_passage(spark, many_slices):
    passage, rng = make_words(30, 0), random.Random(0)
    texts = [
        "\n".join(
            make_words(rng.randrange(9), i)
            + passage * rng.randrange(3)
            + make_words(3, -i * 1000)
        )
        for i in range(1, 150)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    result = remove_repeated_chunks(docs_df)
    assert_rows_equal(
        result.select("doc_id", "text", "n_chunks_removed"), brute_force_dedup(docs_df)
    )
    assert sum(row.text.count(passage[15]) for row in result.collect()) == 1


@pytest.mark.parametrize(("min_lines", "window"), [(2, 1), (2, 2), (3, 4)])
def test_consecutive_duplicate_lines_collapse_to_one_chunk_plus_boundaries(
    spark, min_lines, window
):
    texts = [
        "\n".join(make_words(i, i) + [f"again {i}"] * 181 + make_words(i % 3, 9))
        for i in range(8)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    for row in remove_repeated_chunks(docs_df, min_lines, window).collect():
        assert min_lines <= row.text.count("again") <= 4 * min_lines + window


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (3, 1), (4, 2)])
def test_chunks_respect_min_lines_with_ties(spark, min_lines, window):
    rng = random.Random(0)
    texts = ["\n".join(rng.choices("ab", (i % 9 + 1, 1), k=60)) for i in range(200)]
    doc_chunks = sorted(
        collect_line_chunks(
            make_documents_df(spark, enumerate(texts)), min_lines, window
        )
    )
    assert ["\n".join(chunks) for _, chunks in doc_chunks] == texts
    assert all(
        chunk.count("\n") >= min_lines - 1
        for _, chunks in doc_chunks
        for chunk in chunks
    )


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_hashed_chunks = lines._hashed_chunks
    monkeypatch.setattr(
        lines,
        "_hashed_chunks",
        lambda *args: original_hashed_chunks(*args).withColumn("hash", lit(0)),
    )
    rows = [(1, "a\nb"), (2, "a\nB"), (3, "a\nb "), (4, "a\nB")]
    result = remove_repeated_chunks(make_documents_df(spark, rows))
    assert_rows_equal(result.select("doc_id", "text"), [*rows[:3], (4, "")])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_words(60_000, 1))
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, "one line"), ("one line", 1, 0)),
        ((4, "one line"), ("one line", 1, 0)),
        ((5, " \n\n"), (" \n\n", 3, 0)),
        ((6, " \n\n"), (" \n\n", 3, 0)),
        ((None, "x\ny"), ("", 2, 2)),
        ((7, "x\ny"), ("x\ny", 2, 0)),
        ((7, "x\ny"), ("x\ny", 2, 0)),
        ((7, "p\nq"), ("p\nq", 2, 0)),
        ((8, long_text), (long_text, 60_000, 0)),
        ((9, long_text), ("", 60_000, 60_000)),
    ]
    result = remove_repeated_chunks(make_documents_df(spark, [row for row, _ in cases]))
    assert_conflicting_columns_preserved(result.collect())
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_lines_removed"),
        [(row[0], *expected) for row, expected in cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_is_deduplicated_without_python_udfs(spark):
    data_dir = sample_dir("sf0.01")
    result = queries.deduplicated_lines(spark, data_dir)
    expected = brute_force_dedup(
        queries.read_corpus_table(spark, data_dir, "documents")
    )
    assert_rows_equal(result.select("doc_id", "text", "n_chunks_removed"), expected)
    assert any(n_removed for _, _, n_removed in expected)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas")
    )
