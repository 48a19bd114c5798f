"""Byte-level BPE encoding and decoding using an index of pair occurrences."""

from permitloom.llm.bpe.codec import decode, encode, round_trip
from permitloom.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "decode", "encode", "round_trip"]
