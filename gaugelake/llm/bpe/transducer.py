"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the common prefix of the remaining ids of all words using it.
States with identical arcs are merged, so words share both prefixes and suffixes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from gaugelake.llm.common.arrays import RaggedArray

_END_OF_WORD = 256
_NUM_LABELS = 257
_FINAL_STATE = 0

_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "output": pa.list_(pa.int32())}
)


def compile_transducer(entries: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Compile ``entries`` into an Arrow IPC file of transducer arcs, sorted by state and label."""
    state_ids: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(
        paths: list[tuple[int, ...]], depth: int
    ) -> tuple[int, tuple[int, ...]]:
        """Return the state ``paths`` reach after ``depth`` labels and their common output prefix."""
        if depth == len(paths[0]):
            return _FINAL_STATE, entries[bytes(paths[0][:-1])]
        branches = groupby(paths, key=lambda path: path[depth])
        arcs = [
            (label, *build_state(list(branch), depth + 1)) for label, branch in branches
        ]
        prefix = commonprefix([output for _, _, output in arcs])
        state = tuple(
            (label, target, output[len(prefix) :]) for label, target, output in arcs
        )
        return state_ids.setdefault(state, len(state_ids)), prefix

    # Include the empty word so that no output prefix has to be emitted before the start state.
    entries = {**entries, b"": ()}
    build_state(sorted((*word, _END_OF_WORD) for word in entries), 0)
    arcs = [
        (state_id * _NUM_LABELS + label, target, output)
        for state, state_id in state_ids.items()
        for label, target, output in state
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.record_batch(list(zip(*arcs, strict=True)), schema=_ARC_SCHEMA)
        )
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class Transducer:
    """A transducer backed by views of a memory-mapped file, shared by all workers on a host."""

    keys: np.ndarray
    targets: np.ndarray
    outputs: RaggedArray

    @classmethod
    def map(cls, path: str) -> Transducer:
        keys, targets, outputs = (
            pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
        )
        arc_outputs = RaggedArray(outputs.values.to_numpy(), outputs.offsets.to_numpy())
        return cls(keys.to_numpy(), targets.to_numpy(), arc_outputs)

    @property
    def n_states(self) -> int:
        return int(self.keys[-1] // _NUM_LABELS) + 1

    def look_up(self, words: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each word's token ids (empty if not accepted) and a mask of accepted words.

        Traversal is vectorized across words. It starts at the highest-numbered state and consumes
        one byte per step.
        """
        arc_paths = RaggedArray.of_counts(
            np.zeros(len(words.values) + len(words), int), words.counts + 1
        )
        labels = np.insert(
            words.values.astype(np.int16), words.offsets[1:], _END_OF_WORD
        )
        accepted = np.zeros(len(words), bool)
        active_words = np.arange(len(words))
        positions = arc_paths.offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        while len(active_words):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            arc_paths.values[positions], states = arcs, self.targets[arcs]
            has_arc = self.keys[arcs] == lookup_keys
            is_final = states == _FINAL_STATE
            accepted[active_words[has_arc & is_final]] = True
            is_active = has_arc & ~is_final
            active_words = active_words[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]
        arc_paths = arc_paths.heads(np.where(accepted, arc_paths.counts, 0))
        arc_outputs = self.outputs.take(arc_paths.values)
        return (
            RaggedArray(arc_outputs.values, arc_outputs.offsets[arc_paths.offsets]),
            accepted,
        )
