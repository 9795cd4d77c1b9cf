"""Multiprobe cross-polytope locality-sensitive hashing (LSH) for unit vectors.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and Optimal LSH for Angular
Distance" (2015). Each vector is rotated by three rounds of random sign flips and fast Hadamard
transforms, then hashed to the nearest signed axis. A bucket id combines several such hashes.
Probing the next-closest buckets as well greatly reduces the number of hash tables needed.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from starmart.llm.arrays import mix64

# In fewer dimensions Hadamard rotations aren't random enough, so shorter vectors are padded.
MIN_WIDTH = 32
# Target upper bound on the fraction of a vector's buckets shared with unrelated vectors.
_RANDOM_COLLISION_BUDGET = 1 / 16
_CALIBRATION_PAIRS = 2048
_ROTATION_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeHash:
    """An LSH family with ``tables`` tables of ``hashes`` hashes, for vectors padded to ``width``."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_rows: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> Self:
        """Tune the hash count for ``num_rows`` vectors and the table count for ``recall``.

        The per-table collision probability is estimated from random pairs at exactly ``cosine``.
        """
        width = max(MIN_WIDTH, 1 << (dimension - 1).bit_length())
        num_hashes = math.ceil(
            math.log(num_rows * probes / _RANDOM_COLLISION_BUDGET, 2 * width)
        )
        single_table = cls(width, num_hashes, 1, probes, seed)
        first, second = map(
            single_table.buckets,
            generate_random_pairs(_CALIBRATION_PAIRS, width, cosine, seed),
        )
        collisions = (first[:, :, None] == second[:, None, :]).any(axis=(1, 2)).sum()
        collision_prob = max(collisions - math.sqrt(collisions), 1) / _CALIBRATION_PAIRS
        return replace(
            single_table,
            tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob)),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's unsigned bucket ids, grouped by table, primary bucket first."""
        rng = np.random.default_rng(self.seed)
        shape = (3, self.width, self.tables * self.hashes, 1)
        signs = rng.choice(np.array([-1, 1], np.float32), shape)
        salts = rng.integers(0, 2**63, (self.tables, self.hashes, 1), np.uint64)
        batch_size = max(1, _ROTATION_BATCH_SIZE // signs[0].size)
        batches = [
            unit_vectors[i : i + batch_size]
            for i in range(0, len(unit_vectors), batch_size)
        ]
        return np.concatenate(
            [self._probe(_rotate(batch, signs), salts) for batch in batches]
        )

    def _probe(self, rotated: np.ndarray, salts: np.ndarray) -> np.ndarray:
        rotated = rotated.reshape(len(rotated), self.tables, self.hashes, self.width)
        axes, values = _top_k_by_magnitude(rotated, self.probes)
        codes = mix64((2 * axes + (values < 0)).astype(np.uint64) + salts)
        primary = codes[..., 0].sum(axis=2, keepdims=True)
        # Each extra probe replaces one hash with an alternative, in order of increasing margin.
        table_shape = (len(rotated), self.tables, -1)
        margins = (np.abs(values[..., :1]) - np.abs(values[..., 1:])).reshape(
            table_shape
        )
        code_deltas = (codes[..., 1:] - codes[..., :1]).reshape(table_shape)
        probe_order = np.argsort(margins, kind="stable")[..., : self.probes - 1]
        probed = primary + np.take_along_axis(code_deltas, probe_order, axis=2)
        return np.concatenate([primary, probed], axis=2).reshape(len(rotated), -1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis, in place."""
    size = 1
    while size < len(values):
        halves = values.reshape(len(values) // (2 * size), 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
        size *= 2
    return values


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def generate_random_pairs(
    count: int, width: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate random pairs of unit vectors with exactly the given cosine similarity."""
    first, other = map(
        unit_rows, np.random.default_rng([seed, 1]).normal(size=(2, count, width))
    )
    orthogonal = unit_rows(other - first * (first * other).sum(axis=1, keepdims=True))
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def _rotate(unit_vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every rotation to every vector, returning shape ``(vectors, rotations, width)``."""
    rotated = unit_vectors.T[:, None, :].astype(np.float32)
    for flips in signs:
        rotated = hadamard_transform(np.ascontiguousarray(rotated * flips))
    return rotated.T


def _top_k_by_magnitude(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top ``k`` components, by descending magnitude."""
    magnitudes = np.abs(values, order="C")
    indices = []
    for _ in range(k):
        indices.append(magnitudes.argmax(axis=-1, keepdims=True))
        np.put_along_axis(magnitudes, indices[-1], -1, axis=-1)
    axes = np.concatenate(indices, axis=-1)
    return axes, np.take_along_axis(values, axes, axis=-1)
