"""Vocabulary and merge rules of a byte-level BPE tokenizer, with exact word encoding."""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugelake.llm.common.arrays import RaggedArray, concat_ranges
from gaugelake.llm.common.words import to_utf8_bytes

# Words up to this many bytes use the vectorized merge, which iterates until every word is done.
SHORT_WORD_BYTES = 64

# Bytes that a byte-level vocabulary maps to their own code points. The rest map to U+0100 onward.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. ``pairs`` holds mergeable ID pairs by rank, ``merged`` their output IDs."""

    tokens: RaggedArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, rejecting anything but plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}

        vocab = spec["model"]["vocab"]
        special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: content for content, token_id in special.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        return cls(
            tokens=to_utf8_bytes(
                pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)])
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            pairs=pd.Index(
                [_pack_pair(vocab[left], vocab[right]) for left, right in merges],
                dtype="int64",
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int64),
            special=special,
        )

    def spell(self, ids: RaggedArray) -> RaggedArray:
        """Decode each row of token IDs to bytes, skipping out-of-vocabulary IDs."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        token_bytes = self.tokens.take(ids.values.astype(np.int64))
        return RaggedArray(token_bytes.values, token_bytes.offsets[ids.offsets])

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Encode each word as token IDs by repeatedly merging its leftmost lowest-rank pair."""
        ids = words.holding(self.byte_ids[words.values])
        is_long = words.counts > SHORT_WORD_BYTES
        long_rows = [
            self._merge_long(ids.row(i).tolist()) for i in np.flatnonzero(is_long)
        ]
        long_counts = np.zeros(len(words), np.int64)
        long_counts[is_long] = [len(row) for row in long_rows]
        long_ids = np.array(
            [token_id for row in long_rows for token_id in row], np.int64
        )
        short_rows = self._merge_short(ids.heads(np.where(is_long, 0, words.counts)))
        return short_rows.followed_by(RaggedArray.of_counts(long_ids, long_counts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(_pack_pair(left, right))
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _merge_short(self, words: RaggedArray) -> RaggedArray:
        """Apply one merge per unfinished word in each iteration, using array-based linked lists."""
        size = len(words.values)
        ids = np.append(words.values, -1)
        next_pos = np.arange(1, size + 2)
        prev_pos = np.arange(-1, size)
        starts = words.offsets[:-1][words.counts > 0]
        counts = words.counts[words.counts > 0]
        prev_pos[starts], next_pos[starts + counts - 1], next_pos[size] = (
            size,
            size,
            size,
        )
        ranks = self._ranks(ids, ids[next_pos])
        while len(starts):
            indices = concat_ranges(starts, counts)
            best = np.minimum.reduceat(
                ranks[indices] << 32 | indices, np.cumsum(counts) - counts
            )
            has_merge = best >> 32 != _NO_MERGE
            starts = starts[has_merge]
            counts = counts[has_merge]
            left = best[has_merge] & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = (
                self.merged[ranks[left]],
                -1,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            changed = np.concatenate((left, prev_pos[left]))
            ranks[changed] = self._ranks(ids[changed], ids[next_pos[changed]])
        return words.holding(ids[:size]).where(ids[:size] >= 0)

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single word of any length in O(n log n) using a heap."""
        size, heap = len(ids), []
        ids = [*ids, -1]
        next_pos = [*range(1, size + 1), size]
        prev_pos = [size, *range(size)]

        def push_candidate(left: int) -> None:
            pair = _pack_pair(ids[left], ids[next_pos[left]])
            if pair in self.pairs:
                heapq.heappush(heap, (self.pairs.get_loc(pair), left, pair))

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if pair == _pack_pair(ids[left], ids[right]):
                ids[left], ids[right] = int(self.merged[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                push_candidate(prev_pos[left])
        return [token_id for token_id in ids if token_id >= 0]


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two token IDs into one integer, which is negative if either ID is negative."""
    return left << 32 | right


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
