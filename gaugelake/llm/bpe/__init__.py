"""Byte-level BPE with a memory-mapped lexicon of the corpus's frequent words."""

from gaugelake.llm.bpe.coding import compile_lexicon, decode, encode, round_trip
from gaugelake.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "compile_lexicon", "decode", "encode", "round_trip"]
