"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe, queries
from starmart.llm.arrays import to_binary_array, flatten_bytes
from starmart.llm.bpe.pieces import find_piece_offsets
from starmart.sources.literal import create_literal_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
)
from tests.support import assert_rows_equal, get_executed_plan, sample_dir

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("'stremvldS 1²!\n\t 　\x1cé漢🙂", max_size=14), max_size=6
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(queries.VOCABULARY_FILE, os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=1500, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = to_binary_array(data, find_piece_offsets(data, offsets)).to_pylist()
    assert pieces == [
        piece.encode()
        for text in texts
        for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | st.text(), max_size=5) | EDGE_CASE_TEXTS)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    vocabulary, expected_ids, texts
):
    ids, _ = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


def test_unicode_character_classes_match_tiktoken(vocabulary, expected_ids):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x32000, 7),
    ]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert vocabulary.encode(pa.array([text]))[0].to_pylist() == [expected_ids(text)]


def test_invalid_utf8_round_trips(vocabulary):
    # Synthetic text, deliberately corrupted for this test.
    invalid_utf8 = [b"\x80\x80a", b"caf\xc3", b"\xff\xfe \xf0\x9f"]
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(invalid_utf8))[0]).to_pylist()
        == invalid_utf8
    )


def test_equal_ranks_merge_left_to_right():
    vocabulary = bpe.Vocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    )
    ids, _ = vocabulary.encode(pa.array(["a" * 5, "a" * 101]))
    assert ids.to_pylist() == [[256] * 2 + [97], [256] * 50 + [97]]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="byte 1"):
        bpe.Vocabulary({b"\x00": 0})


def test_edge_case_rows_round_trip_with_correct_offsets(
    spark, vocabulary, expected_ids
):
    rows = [
        (1, None),
        (2, ""),
        (None, "it's <|endoftext|>  é🙂"),
        (4, "same"),
        (4, "same"),
    ]
    rows += [(5, "a" * 30_000), (6, make_text(500, 1) * 400)]
    result = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert_conflicting_columns_preserved(result)
    assert [(row.doc_id, row.text) for row in result] == rows
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    for row in result:
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == (row.text or "").encode()
        id_offset_pairs = zip(row.token_ids, row.token_offsets, strict=True)
        assert all(
            row.decoded.startswith(tokens_by_id[token_id], offset)
            for token_id, offset in id_offset_pairs
        )


def test_decode_skips_unknown_ids(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    rows = [(None,), ([valid_id, None, -1, 10**9, valid_id],)]
    ids_df = create_literal_df(spark, rows, "token_ids array<int>")
    assert [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()] == [
        b"",
        b"aa",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.round_trip(make_documents_df(spark, []), vocabulary).collect() == []


def test_sample_corpus_matches_tiktoken_without_shuffle(spark, expected_ids):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        ids = expected_ids(text)
        hash_inputs = (",".join(map(str, ids)), text)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_digests(spark, sample_dir("sf0.01"))
    assert_rows_equal(result, expected)
    assert "Exchange" not in get_executed_plan(result)
