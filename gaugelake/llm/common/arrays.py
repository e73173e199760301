"""Rows of unequal length as flat numpy arrays, so that a task handles a batch without a loop."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(keys: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of each 64-bit key. Every salt gives another function."""
    bits = (
        keys.view(np.uint64) + np.atleast_1d(salt).astype(np.uint64) * GOLDEN_RATIO_64
    )
    bits = (bits ^ (bits >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    bits = (bits ^ (bits >> np.uint64(27))) * _HASH_MULTIPLIERS[1]
    return (bits ^ (bits >> np.uint64(31))).view(np.int64)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, one after another."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit`` plus their last item."""
    before = np.cumsum(weights) - weights
    cuts = np.flatnonzero(np.diff(before // limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*cuts.tolist(), len(weights)])
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_sum_exp(logits: np.ndarray) -> np.ndarray:
    """The logarithm of each row's sum of exponentials, without overflow."""
    top = logits.max(axis=1)
    return top + np.log(np.exp(logits - top[:, None]).sum(axis=1))


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_counts(cls, values: np.ndarray, counts: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate(([0], np.cumsum(counts, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """A null list becomes an empty row."""
        counts = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_counts(np.asarray(pc.list_flatten(lists)), counts)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The place of each value in its row."""
        return concat_ranges(0, self.counts)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Rows of the same lengths with other values."""
        return RaggedArray(values, self.offsets)

    def reduce(self, operation: np.ufunc, numbers: np.ndarray) -> np.ndarray:
        """Fold one number per value into one per row. An empty row gives zero."""
        filled = self.counts > 0
        kind = np.float64 if numbers.dtype.kind == "f" else np.int64
        results = np.zeros((len(self), *numbers.shape[1:]), kind)
        results[filled] = operation.reduceat(
            numbers, self.offsets[:-1][filled], dtype=kind
        )
        return results

    def total(self, numbers: np.ndarray) -> np.ndarray:
        return self.reduce(np.add, numbers)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many values of each row are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))

    def where(self, marked: np.ndarray) -> RaggedArray:
        places = np.flatnonzero(marked)
        return RaggedArray(self.values[places], np.searchsorted(places, self.offsets))

    def take(self, rows: np.ndarray) -> RaggedArray:
        counts = self.counts[rows]
        return RaggedArray.of_counts(
            self.values[concat_ranges(self.offsets[:-1][rows], counts)], counts
        )

    def heads(self, counts: np.ndarray) -> RaggedArray:
        """The first ``counts[i]`` values of each row, or as many as it has."""
        counts = np.clip(counts, 0, self.counts)
        return RaggedArray.of_counts(
            self.values[concat_ranges(self.offsets[:-1], counts)], counts
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Each row with the same row of ``other`` appended."""
        offsets = self.offsets + other.offsets
        values = np.empty(offsets[-1], self.values.dtype)
        values[concat_ranges(offsets[:-1], self.counts)] = self.values
        values[concat_ranges(offsets[:-1] + self.counts, other.counts)] = other.values
        return RaggedArray(values, offsets)

    def ascending(self) -> RaggedArray:
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return self.holding(values)

    def repeats(self) -> np.ndarray:
        """Which values equal the one before them in their row."""
        same = np.zeros(len(self.values) + 1, bool)
        same[1:-1] = self.values[1:] == self.values[:-1]
        same[self.offsets] = False
        return same[:-1]

    def distinct(self) -> RaggedArray:
        """Each row as a set in ascending order."""
        ordered = self.ascending()
        return ordered.where(~ordered.repeats())

    def grams(self, length: int) -> RaggedArray:
        """For rows of hashes, a hash of every ``length`` consecutive values within a row."""
        values = self.values.view(np.uint64)
        hashes = values.copy()
        for step in range(1, length):
            hashes *= GOLDEN_RATIO_64
            hashes[:-step] += values[step:]
        return self.holding(hashes.view(np.int64)).heads(self.counts - length + 1)
