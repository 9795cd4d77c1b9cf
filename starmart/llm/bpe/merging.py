"""BPE merging: repeatedly merge a piece's lowest-ranked adjacent pair, leftmost first on ties."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    to_list_array,
)

# Only pieces up to this size are batch-merged and cached, which limits the cache to about 10 MB.
SHORT_BYTES = 32
PIECE_CACHE_SIZE = 1 << 16

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_NO_RANK = 2**31 - 1


class BpeMerger:
    """Converts pieces to token ids, with an LRU cache of recent pieces."""

    def __init__(self, ranks: Mapping[bytes, int], tokens: pa.Array):
        self._ranks, self._tokens = ranks, tokens
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = (
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        merge_table = np.vstack(
            [np.fromiter(merges, (np.int64, 2)), [2**63 - 1, _NO_RANK]]
        )
        self._pairs, self._pair_ranks = merge_table[
            merge_table[:, 0].argsort()
        ].T.copy()
        self._cached_pieces = tokens[:0]
        self._cached_ids = pa.array([], _TOKEN_IDS_TYPE)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Return token ids for distinct ``pieces``. Pieces that are already tokens skip merging."""
        cache_idx = pc.index_in(pieces, self._cached_pieces)
        vocab_idx = pc.index_in(pieces, self._tokens)
        is_short = byte_lengths(pieces) <= SHORT_BYTES
        branch = np.argmax(
            [cache_idx.is_valid(), vocab_idx.is_valid(), is_short, ~is_short], axis=0
        )
        single_token_ids = vocab_idx.filter(branch == 1)
        results = [
            self._cached_ids.take(cache_idx.drop_null()),
            to_list_array(single_token_ids, np.arange(len(single_token_ids) + 1)),
            self._merge_together(*flatten_bytes(pieces.filter(branch == 2))),
            pa.array(
                map(self._merge_long, pieces.filter(branch == 3).to_pylist()),
                _TOKEN_IDS_TYPE,
            ),
        ]
        ids = pa.concat_arrays(results).take(
            branch.argsort(kind="stable").argsort(kind="stable")
        )

        unused = np.delete(
            np.arange(len(self._cached_ids)), cache_idx.drop_null().to_numpy()
        )
        keep_idx = np.concatenate([np.flatnonzero(is_short), len(pieces) + unused])[
            :PIECE_CACHE_SIZE
        ]
        self._cached_pieces = pa.concat_arrays([pieces, self._cached_pieces]).take(
            keep_idx
        )
        self._cached_ids = pa.concat_arrays([ids, self._cached_ids]).take(keep_idx)
        return ids

    def _merge_together(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Merge pieces in a vectorized loop, one pair per piece per iteration.

        Tokens form a doubly linked list indexed by their starting byte.
        """
        sentinel = len(data)
        ids = np.append(self._byte_ids[data], _NO_RANK)
        changed = np.arange(sentinel + 1)
        prev_idx = changed - 1
        next_idx = np.minimum(changed + 1, sentinel)
        prev_idx[offsets[:-1]] = next_idx[offsets[1:] - 1] = sentinel
        candidates = np.empty_like(ids)
        while len(changed):
            pairs = ids[changed] << 32 | ids[next_idx[changed]]
            pair_idx = self._pairs.searchsorted(pairs)
            ranks = np.where(
                self._pairs[pair_idx] == pairs, self._pair_ranks[pair_idx], _NO_RANK
            )
            candidates[changed] = ranks << 32 | changed

            best = np.minimum.reduceat(candidates, offsets[:-1])
            merged_ids, left = np.divmod(best[best >> 32 != _NO_RANK], 1 << 32)
            right = next_idx[left]
            ids[left], ids[right], candidates[right] = (
                merged_ids,
                _NO_RANK,
                _NO_RANK << 32,
            )
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            changed = np.concatenate([left, prev_idx[left]])
        is_token = ids != _NO_RANK
        return to_list_array(
            ids[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece using a heap of candidate pairs to avoid quadratic time on large inputs."""
        ranks, size = self._ranks, len(piece)
        # Indexed by starting byte: the token's end offset (0 once it is merged into the previous
        # token), and the previous token's start offset.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates = []

        def push_candidate(start: int, middle: int) -> None:
            if (rank := ranks.get(piece[start : ends[middle]])) is not None:
                heapq.heappush(candidates, (rank, start, middle, ends[middle]))

        for start in range(size - 1):
            push_candidate(start, start + 1)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                if start > 0:
                    push_candidate(prev_starts[start], start)
                if end < size:
                    push_candidate(start, end)
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
