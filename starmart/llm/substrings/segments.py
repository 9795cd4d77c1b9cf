"""Partition the suffixes of a corpus into shards that can be sorted independently.

A window is the first ``length`` bytes of a suffix. Its shard key is its minimizer: the smallest
hash among its anchors, which are substrings of a shorter fixed length. Equal windows therefore
share a shard. So do most adjacent windows, so a run of them is shuffled as one text segment instead
of one row per window.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import find_run_offsets, mix64
from starmart.llm.substrings.suffixes import NGRAM_BYTES, encode_byte_ngrams

# Maximum windows per segment. Needed for periodic text, where all windows map to the same shard.
MAX_WINDOWS = 512
_BLOCK_BYTES = 1 << 16


class Segments(NamedTuple):
    """Segments as parallel arrays. One can repeat internally only if its minimizer ``recurs``."""

    shard: np.ndarray
    start: np.ndarray
    size: np.ndarray
    recurs: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_len: int
) -> Iterator[Segments]:
    """Yield segments that cover every window of every text exactly once."""
    for block_start in range(0, len(data) - length + 1, _BLOCK_BYTES):
        anchor_hashes = _compute_anchor_hashes(
            data[block_start : block_start + _BLOCK_BYTES + length - 1], anchor_len
        )
        shards = _widen_windows(anchor_hashes, 1, length - anchor_len + 1, np.minimum)
        block_end = block_start + len(shards)
        boundaries = np.concatenate([offsets, offsets - length + 1])
        splits = np.union1d(
            find_run_offsets(shards) + block_start,
            boundaries[(boundaries > block_start) & (boundaries < block_end)],
        )
        starts, stops = splits[:-1], splits[1:]
        inside_text = (
            starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        starts, stops = _split_long_ranges(starts[inside_text], stops[inside_text])
        ending_in_minimizer = (
            np.flatnonzero(anchor_hashes[length - anchor_len :] == shards) + block_start
        )
        yield Segments(
            shards[starts - block_start].view(np.int64),
            starts,
            stops - starts + length - 1,
            ending_in_minimizer.searchsorted(stops)
            > ending_in_minimizer.searchsorted(starts + 1),
        )


def _compute_anchor_hashes(data: np.ndarray, anchor_len: int) -> np.ndarray:
    width = min(NGRAM_BYTES, anchor_len)
    hashes = mix64(encode_byte_ngrams(data, width)[: len(data) - width + 1])
    return _widen_windows(
        hashes, width, anchor_len, lambda left, right: mix64(left) + right
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _split_long_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each range into chunks of at most ``MAX_WINDOWS``."""
    num_chunks = -((starts - stops) // MAX_WINDOWS)
    chunk_indices = np.arange(num_chunks.sum()) - np.repeat(
        np.cumsum(num_chunks) - num_chunks, num_chunks
    )
    starts = np.repeat(starts, num_chunks) + chunk_indices * MAX_WINDOWS
    return starts, np.minimum(starts + MAX_WINDOWS, np.repeat(stops, num_chunks))
