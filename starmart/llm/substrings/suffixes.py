"""Fixed-depth suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are initially bucketed by their first q bytes, and each position points to its bucket. A
bucket whose suffixes share an h-byte prefix is sorted by the pointers h positions ahead. The
refined pointers are written back and become the sort keys of the next round, doubling the compared
prefix length. Bytes are read only for the initial q-grams.
"""

import numpy as np

NGRAM_BYTES = 8


def encode_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Encode the ``width`` bytes at each position as one integer, zero-padding past the end."""
    padded = np.append(data, np.zeros(NGRAM_BYTES, np.uint8))
    ngrams = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
    return ngrams >> 8 * (NGRAM_BYTES - width)


def find_repeated_starts(
    data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of ``length``-byte substrings that occur more than once.

    ``data`` holds concatenated texts delimited by ``offsets``, and matches never cross texts.
    ``copy_counts`` gives the number of occurrences of each text. Once a suffix is unique in its
    bucket, it is fully sorted and is dropped from later rounds.
    """
    sizes = np.diff(offsets)
    suffix_lengths = (np.repeat(offsets[1:], sizes) - np.arange(len(data))).astype(
        np.int32
    )
    is_duplicated = np.repeat(copy_counts > 1, sizes)

    depth = min(NGRAM_BYTES, length)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    suffixes, buckets = _refine_buckets(
        suffixes, encode_byte_ngrams(data, depth)[suffixes], is_duplicated, "quicksort"
    )
    while depth < length:
        pointers = np.zeros(len(data) + depth, np.int32)
        pointers[suffixes] = buckets
        step = min(depth, length - depth)
        depth += step
        next_buckets = pointers[step:][suffixes]
        # A suffix cannot match another if it is too short or its continuation is already unique.
        is_candidate = (next_buckets > 0) & (suffix_lengths[suffixes] >= depth)
        keys = buckets[is_candidate].astype(np.int64) << 32 | next_buckets[is_candidate]
        # The keys are already sorted except within buckets that split, which merge sort exploits.
        suffixes, buckets = _refine_buckets(
            suffixes[is_candidate], keys, is_duplicated, "stable"
        )
    return np.sort(suffixes)


def _refine_buckets(
    suffixes: np.ndarray, keys: np.ndarray, is_duplicated: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes with non-unique keys, sorted by key, and their 1-based bucket IDs."""
    order = np.argsort(keys, kind=sort_kind)
    suffixes, keys = suffixes[order], keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    is_repeated = ~(is_boundary[:-1] & is_boundary[1:]) | is_duplicated[suffixes]
    return suffixes[is_repeated], np.cumsum(
        is_boundary[:-1][is_repeated], dtype=np.int32
    )
