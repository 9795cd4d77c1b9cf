"""Byte-level BPE encoding and decoding with a given vocabulary."""

from starmart.llm.bpe.tokens import decode, encode, round_trip
from starmart.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode", "encode", "round_trip"]
