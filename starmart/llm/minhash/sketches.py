"""Shingling, MinHash signatures, LSH banding and odd sketches.

An odd sketch flips one bit of a bitmap for each MinHash sample. Samples shared by two sets cancel
in the XOR of their sketches, so its popcount depends only on the few that differ. That makes it
far more precise for high similarities than a signature of the same size (Mitzenmacher, Pagh and
Pham, "Efficient Estimation for High Similarities using Odd Sketches", 2014).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import lengths_to_offsets, mix64
from starmart.llm.words import hash_words

_SAMPLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Sketcher:
    """Builds text sketches and tests pairs against the near-duplicate similarity threshold."""

    shingle_words: int
    similarity: float
    samples: int = 512
    sketch_words: int = 16
    bands: int = 32
    # False negative rate: the probability that a pair exactly at the threshold shares no band.
    miss_rate: float = 1e-4
    # Sketch noise allowed for a pair at the threshold, in standard deviations.
    tolerance: float = 5.0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity above 0 and up to 1"
            )

    @cached_property
    def band_samples(self) -> int:
        """The largest number of samples per band that satisfies ``miss_rate``, or 1 if none does."""
        widths = range(1, self.samples // self.bands + 1)
        valid_widths = [
            n
            for n in widths
            if (1 - self.similarity**n) ** self.bands <= self.miss_rate
        ]
        return max(valid_widths, default=1)

    @cached_property
    def max_differing_bits(self) -> float:
        """The sketch Hamming distance above which the exact comparison is skipped."""
        num_bits = 64 * self.sketch_words
        expected_flips = 2 * self.samples * (1 - self.similarity)
        slope = math.exp(-2 * expected_flips / num_bits)
        sampling_variance = slope**2 * 2 * expected_flips * self.similarity
        collision_variance = num_bits / 4 * (1 - slope**2) - expected_flips * slope**2
        return num_bits / 2 * (1 - slope) + self.tolerance * math.sqrt(
            sampling_variance + collision_variance
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        word_hashes, offsets = hash_words(texts)
        ngram_hashes = [word_hashes[:0], word_hashes]
        for prefix_length in range(1, self.shingle_words):
            ngram_hashes.append(
                mix64(ngram_hashes[-1][:-1]) + word_hashes[prefix_length:]
            )
        shingle_sets = []
        for start, stop in pairwise(offsets.tolist()):
            length = min(self.shingle_words, stop - start)
            shingles = np.sort(ngram_hashes[length][start : stop - length + 1])
            is_first_occurrence = np.ones(len(shingles), bool)
            is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
            shingle_sets.append(shingles[is_first_occurrence])
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the odd sketch and LSH bucket matrices, with one row per shingle set."""
        signatures = self._samples(shingle_sets)
        num_bits = 64 * self.sketch_words
        bit_indices = (signatures % num_bits).astype(np.int64) + num_bits * np.arange(
            len(shingle_sets)
        )[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=num_bits * len(shingle_sets)) & 1
        )
        sketches = (
            np.packbits(parity.astype(bool))
            .view(np.int64)
            .reshape(len(shingle_sets), -1)
        )
        banded = signatures[:, : self.bands * self.band_samples].reshape(
            len(shingle_sets), self.bands, -1
        )
        return sketches, banded.sum(axis=2).view(np.int64)

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        num_bits = 64 * self.sketch_words
        parity_bias = np.maximum(1 - 2 * hamming_distance / num_bits, 1 / num_bits)
        return np.maximum(1 + num_bits / (4 * self.samples) * np.log(parity_bias), 0)

    def may_be_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the estimated similarity meets the threshold, allowing for sketch noise."""
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(
            axis=-1, dtype=np.int32
        )
        return self.estimate(hamming_distance) >= self.estimate(self.max_differing_bits)

    def is_similar(
        self, intersection_sizes: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the exact Jaccard threshold, given each pair's intersection and summed set sizes."""
        return intersection_sizes * 1_000_000 >= round(self.similarity * 1_000_000) * (
            total_sizes - intersection_sizes
        )

    def _samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, hashing each minimum together with its permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        multipliers = mix64(permutation_ids).astype(np.uint32) | 1
        hashes = mix64(np.concatenate(shingle_sets)).astype(np.uint32) | 1
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        min_hashes = np.full(
            (self.samples, len(shingle_sets)), np.iinfo(np.uint32).max, np.uint32
        )
        for batch_start in range(0, len(hashes), _SAMPLE_BATCH_SIZE):
            batch = hashes[batch_start : batch_start + _SAMPLE_BATCH_SIZE]
            batch_offsets = np.clip(offsets - batch_start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            starts = batch_offsets[set_indices]
            batch_minima = [
                np.minimum.reduceat(batch * multiplier, starts)
                for multiplier in multipliers
            ]
            min_hashes[:, set_indices] = np.minimum(
                min_hashes[:, set_indices], batch_minima
            )
        return mix64(np.ascontiguousarray(min_hashes.T) | permutation_ids << 32)
