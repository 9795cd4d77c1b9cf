"""Executor-side candidate verification: filter by odd sketch, then by exact Jaccard similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    slice_by_size,
    to_matrix,
)
from starmart.llm.minhash.sketches import Sketcher
from starmart.llm.tiles import iter_tile_blocks

EDGE_SCHEMA = "first long, second long"


def confirm_followers(
    sketcher: Sketcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield edges for the (node, representative) pairs that meet the similarity threshold."""
    for batch in batches:
        node_sketches, representative_sketches = (
            to_matrix(batch[name], sketcher.sketch_words)
            for name in ("sketch", "leader_sketch")
        )
        pairs = batch.filter(
            sketcher.may_be_similar(node_sketches, representative_sketches)
        )
        set_pairs = list(
            zip(
                _build_shingle_sets(sketcher, pairs["text"]),
                _build_shingle_sets(sketcher, pairs["leader_text"]),
            )
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
        )
        total_sizes = np.array([len(a) + len(b) for a, b in set_pairs])
        edges = pairs.filter(sketcher.is_similar(intersection_sizes, total_sizes))
        yield {"first": edges["node"], "second": edges["leader"]}


def screen_tiles(
    sketcher: Sketcher, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    """Yield the tile members that pass the sketch filter and need their full texts compared."""
    needs_verification = np.zeros(tiles.num_rows, bool)
    for left, right, candidate_mask in _iter_candidate_pairs(sketcher, tiles, bounds):
        needs_verification[left] |= candidate_mask.any(axis=1)
        needs_verification[right] |= candidate_mask.any(axis=0)
    members = tiles.filter(needs_verification)
    yield dict(zip(members.column_names, members.columns))


def confirm_tiles(
    sketcher: Sketcher, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[dict]:
    """Yield verified edges between components, skipping pairs that are already connected."""
    shingle_sets = _build_shingle_sets(sketcher, tiles["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    def find_similar_rows(row: int, candidates: np.ndarray) -> np.ndarray:
        shingle_mask[shingle_sets[row]] = True
        hits = shingle_mask.take(
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        )
        shingle_mask[shingle_sets[row]] = False
        intersection_sizes = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            sketcher.is_similar(intersection_sizes, sizes[row] + sizes[candidates])
        ]

    initial_components = tiles["component"].to_numpy()
    components = initial_components.copy()
    for left, right, candidate_mask in _iter_candidate_pairs(sketcher, tiles, bounds):
        tile_components = components[left.start : right.stop]
        for row, row_mask in enumerate(candidate_mask, start=left.start):
            unconnected_rows = (
                np.flatnonzero(row_mask & (components[right] != components[row]))
                + right.start
            )
            if len(unconnected_rows) and len(
                matches := find_similar_rows(row, unconnected_rows)
            ):
                tile_components[np.isin(tile_components, components[matches])] = (
                    components[row]
                )
    is_relabeled = components != initial_components
    yield {
        "first": initial_components[is_relabeled],
        "second": components[is_relabeled],
    }


def _iter_candidate_pairs(
    sketcher: Sketcher, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each tile's left and right slices with a mask of the pairs that may add an edge.

    A pair that collides in several bands is only considered in the first of them.
    """
    sketches = to_matrix(tiles["sketch"], sketcher.sketch_words)
    buckets = to_matrix(tiles["buckets"], sketcher.bands)
    bands = tiles["band"].to_numpy()
    components = tiles["component"].to_numpy()
    for left, right in iter_tile_blocks(tiles, bounds):
        earlier_bands = slice(bands[left.start])
        candidate_mask = components[left, None] != components[right]
        candidate_mask &= (
            buckets[left, None, earlier_bands] != buckets[right, earlier_bands]
        ).all(axis=2)
        left_indices, right_indices = np.nonzero(
            np.triu(candidate_mask) if left == right else candidate_mask
        )
        candidate_mask[:] = False
        candidate_mask[left_indices, right_indices] = sketcher.may_be_similar(
            sketches[left][left_indices], sketches[right][right_indices]
        )
        yield left, right, candidate_mask


def _build_shingle_sets(sketcher: Sketcher, texts: pa.Array) -> list[np.ndarray]:
    chunks = slice_by_size(byte_lengths(texts))
    return [
        shingles for chunk in chunks for shingles in sketcher.shingle_sets(texts[chunk])
    ]
