"""Tests for exact substring deduplication against a brute-force sliding window count."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.arrays import flatten_bytes
from starmart.llm.substrings import remove_repeated_strings
from starmart.llm.substrings.segments import split_into_segments
from starmart.llm.substrings.suffixes import find_repeated_starts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir

TEXTS = st.lists(st.text("ab\x00", max_size=60).map(str.encode), max_size=6)


def sliding_windows(text: bytes, length: int) -> list[bytes]:
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window) for text in encoded for window in sliding_windows(text, length)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for offset, window in enumerate(sliding_windows(text, length)):
            if counts[hash(window)] > 1:
                mask[offset : offset + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(text, mask) if not removed))
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, **options
) -> None:
    result = remove_repeated_strings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    assert_conflicting_columns_preserved(result)
    expected = brute_force_dedup([text for _, text in rows], length)
    actual = [
        ((row.doc_id, row.text), (list(map(tuple, row.removed)), row.kept))
        for row in result
    ]
    assert sorted(actual, key=repr) == sorted(zip(rows, expected), key=repr)


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_find_repeated_starts_matches_brute_force(texts, length):
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    copies = 1 + (np.arange(len(texts)) == 2)
    counts = Counter(
        window
        for text, n in zip(texts, copies)
        for window in sliding_windows(text, length) * n
    )
    assert find_repeated_starts(data, bounds, copies, length).tolist() == [
        start + offset
        for text, start in zip(texts, bounds)
        for offset, window in enumerate(sliding_windows(text, length))
        if counts[window] > 1
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 20), st.integers(0, 12))
def test_segments_cover_each_window_once_and_colocate_duplicates(
    texts, anchor_length, extra_length
):
    length = anchor_length + extra_length
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    assignments = [
        (window, shard)
        for segments in split_into_segments(data, bounds, length, anchor_length)
        for shard, start, size, _ in zip(*segments)
        for window in sliding_windows(data[start : start + size].tobytes(), length)
    ]
    assert [window for window, _ in assignments] == [
        w for text in texts for w in sliding_windows(text, length)
    ]
    assert len(set(assignments)) == len(dict(assignments))


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.integers(1, 4), st.integers(0, 4))
def test_flags_segments_with_internal_duplicates(texts, anchor_length, extra_length):
    data, bounds = flatten_bytes(pa.array(texts, pa.binary()))
    for segments in split_into_segments(
        data, bounds, anchor_length + extra_length, anchor_length
    ):
        for _, start, size, is_flagged in zip(*segments):
            windows = sliding_windows(
                data[start : start + size].tobytes(), anchor_length + extra_length
            )
            assert is_flagged or len(set(windows)) == len(windows)


@pytest.mark.parametrize(
    "text", [make_text(30_000, 0), "spam! " * 40_000], ids=["prose", "periodic"]
)
def test_segment_size_overhead_is_bounded(text):
    data, bounds = flatten_bytes(pa.array([text]))
    assert sum(
        segments.size.sum() for segments in split_into_segments(data, bounds, 400, 133)
    ) < 4.5 * len(data)


def test_length_threshold_is_byte_exact(spark):
    long_enough, too_short = (
        make_text(99, size).replace("é", "e")[:size] for size in (400, 399)
    )
    rows = [
        (1, f"<{long_enough}> <{too_short}>"),
        (2, f"[{too_short}] [{long_enough}]"),
    ]
    rows += [(3, long_enough[:200]), (4, long_enough[200:])]
    result = (
        remove_repeated_strings(make_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed)) for row in result] == [
        [(1, 401)],
        [(403, 803)],
        [],
        [],
    ]


def test_splitting_oversized_shards_preserves_results(spark, many_slices):
    rng, passage = random.Random(0), make_text(12, 0)
    affixes = ["".join(rng.choices("abé", k=25)) for _ in range(400)]
    rows = [(i, affixes[i] + passage[i % 7 :] + affixes[-i]) for i in range(200)]
    assert_matches_brute_force(spark, rows, 40, max_shard_segments=8)


def test_edge_case_documents(spark):
    duplicate = make_text(80, 1)
    long_text = make_text(200_000, 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (3, "short"),
        (4, duplicate),
        (4, duplicate),
    ]
    rows += [
        (None, make_text(90, 3)),
        (None, "a" * 401),
        (5, "b" * 400),
        (6, "ab" * 50_000),
    ]
    rows += [
        (7, long_text),
        (7, f"é{long_text[700_000:701_000]}ü"),
        (8, f"è{duplicate}ê{duplicate}é"),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_sample_corpus_matches_brute_force(spark):
    ids, texts = zip(*read_sample_rows("documents", "doc_id", "text"))
    expected = []
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, brute_force_dedup(texts, 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append((doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert_rows_equal(queries.repeated_strings(spark, sample_dir("sf0.01")), expected)
