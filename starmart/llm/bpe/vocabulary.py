"""A ranked byte-level vocabulary for encoding and decoding Arrow columns."""

import base64
import os
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    to_binary_array,
    flatten_bytes,
    list_lengths,
    to_list_array,
)
from starmart.llm.bpe.merging import BpeMerger
from starmart.llm.bpe.pieces import find_piece_offsets


class Vocabulary:
    """Maps each token's bytes to a rank, which is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for byte {missing[0]}"
            )
        self.ranks = dict(ranks)
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        self._widths = byte_lengths(self._tokens)

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks,)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load one base64 token and its rank per line. ``folder`` defaults to ``TOKENIZER_DIR``."""
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each text's token ids and each token's starting byte offset within its text."""
        data, text_offsets = flatten_bytes(texts)
        pieces = to_binary_array(
            data, find_piece_offsets(data, text_offsets)
        ).dictionary_encode()
        ids = self._merger.merge(pieces.dictionary).take(pieces.indices).flatten()

        starts = lengths_to_offsets(self._widths[ids.to_numpy()])
        list_offsets = np.searchsorted(starts, text_offsets)
        offsets = starts[:-1] - np.repeat(text_offsets[:-1], np.diff(list_offsets))
        return to_list_array(ids, list_offsets), to_list_array(
            offsets.astype(np.int32), list_offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null and unknown ids."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        data, starts = flatten_bytes(self._tokens.take(valid_ids))
        return to_binary_array(
            data, starts[lengths_to_offsets(list_lengths(token_ids))]
        ).cast(pa.binary())

    @cached_property
    def _merger(self) -> BpeMerger:
        return BpeMerger(self.ranks, self._tokens)
