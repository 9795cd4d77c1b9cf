"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    list_lengths,
    to_list_array,
    offsets_to_parent_indices,
    find_run_offsets,
    mix64,
)
from starmart.llm.words import hash_words

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0x100)),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 5
# Each statistic is interpolated between its two nearest knots, so its effect can be nonlinear.
NUM_KNOTS = 9
WORD_HASH_BITS = 15
NUM_METADATA_BUCKETS = 1024

# Feature index layout: words, knots, metadata, then a constant bias feature.
_KNOT_OFFSET = 1 << WORD_HASH_BITS
_METADATA_OFFSET = _KNOT_OFFSET + NUM_STATISTICS * NUM_KNOTS
NUM_FEATURES = _METADATA_OFFSET + NUM_METADATA_BUCKETS + 1

# L2 norm of the word feature vector, kept small so words don't dominate the other features.
_WORD_NORM = 0.5
_PAIR_HASH_BITS = 40


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format, with no empty rows."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> Self:
        """Build sparse rows from the output of :meth:`to_arrow`."""
        features, values = rows.flatten()
        offsets = lengths_to_offsets(list_lengths(features))
        return cls(offsets, features.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert each row to a struct of ``features`` and ``values`` lists."""
        lists = [
            to_list_array(self.features, self.bounds),
            to_list_array(self.values, self.bounds),
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])


def featurize(texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Extract sparse features from each full text and its list of metadata hashes."""
    num_rows = len(texts)
    word_hashes, offsets = hash_words(texts)
    row_ids = offsets_to_parent_indices(offsets)
    word_counts = np.maximum(np.diff(offsets), 1)
    word_rows, word_buckets, term_counts = _count_hashes_per_row(
        row_ids, word_hashes, WORD_HASH_BITS
    )
    term_freqs = term_counts / word_counts[word_rows]

    is_same_row = row_ids[1:] == row_ids[:-1]
    bigram_hashes = (mix64(word_hashes[:-1]) + word_hashes[1:])[is_same_row]
    bigram_rows, _, _ = _count_hashes_per_row(
        row_ids[1:][is_same_row], bigram_hashes, _PAIR_HASH_BITS
    )
    byte_class_ratios, byte_counts = _compute_byte_class_ratios(texts)
    statistics = np.column_stack(
        [
            np.sqrt(byte_class_ratios),
            np.log(word_counts) / 12,
            np.log1p(byte_counts / word_counts) / 4,
            np.bincount(word_rows, minlength=num_rows) / word_counts,
            np.bincount(bigram_rows, minlength=num_rows)
            / np.maximum(word_counts - 1, 1),
            np.sqrt(np.bincount(word_rows, np.square(term_freqs), num_rows)),
        ]
    )
    scaled_stats = np.clip(statistics, 0, 1).ravel() * (NUM_KNOTS - 1)
    lower_knots = np.minimum(scaled_stats.astype(np.int64), NUM_KNOTS - 2)
    knot_features = (
        _KNOT_OFFSET
        + np.tile(np.arange(NUM_STATISTICS) * NUM_KNOTS, num_rows)
        + lower_knots
    )
    knot_rows = np.repeat(np.arange(num_rows), NUM_STATISTICS)
    metadata_features = (
        _METADATA_OFFSET + metadata_hashes.flatten().to_numpy() % NUM_METADATA_BUCKETS
    )

    return _build_sparse_rows(
        (word_rows, word_buckets, _WORD_NORM * np.sqrt(term_freqs)),
        (knot_rows, knot_features, 1 - (scaled_stats - lower_knots)),
        (knot_rows, knot_features + 1, scaled_stats - lower_knots),
        (
            offsets_to_parent_indices(
                lengths_to_offsets(list_lengths(metadata_hashes))
            ),
            metadata_features,
            np.ones(len(metadata_features)),
        ),
        (np.arange(num_rows), np.full(num_rows, NUM_FEATURES - 1), np.ones(num_rows)),
    )


def _count_hashes_per_row(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct (row, hash) pairs and their counts, truncating hashes to ``bits``."""
    keys = np.sort(row_ids << bits | (hashes >> 64 - bits).view(np.int64))
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]]
    return distinct_keys >> bits, distinct_keys & (1 << bits) - 1, np.diff(run_offsets)


def _compute_byte_class_ratios(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of bytes per byte class, and its size in bytes."""
    data, offsets = flatten_bytes(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = np.column_stack(
        [counts[:, list(byte_class)].sum(axis=1) for byte_class in BYTE_CLASSES]
    )
    sizes = np.diff(offsets)
    return class_counts / np.maximum(sizes, 1)[:, None], sizes


def _build_sparse_rows(
    *entries: tuple[np.ndarray, np.ndarray, np.ndarray]
) -> SparseRows:
    row_ids, features, values = map(np.concatenate, zip(*entries))
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        find_run_offsets(row_ids[order]),
        features[order].astype(np.int32),
        values[order].astype(np.float32),
    )
