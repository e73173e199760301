"""Benchmark contamination detection using SimHash over item-sized sliding windows.

A 64-bit SimHash (Charikar, 2002) is computed for each window size at every word of a document.
Multi-index hashing (Norouzi et al., 2012) retrieves all item fingerprints within a Hamming radius,
and each candidate is verified by weighted shingle overlap. The search needs no shuffle.

Matching ignores case and punctuation. Each word is weighted by its byte length, capped at eight,
so function words contribute little and weights are independent of other items and documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import union_all
from gaugelake.llm.common.arrays import RaggedArray, concat_ranges
from gaugelake.llm.common.joins import join_decisions
from gaugelake.llm.common.tasks import (
    Columns,
    with_arrow_columns,
    sanitize_text,
    temp_column_name,
)
from gaugelake.llm.common.words import extract_terms
from gaugelake.storage.scratch import materialize

# Item lengths are rounded down to one of these to limit the window sizes hashed per document.
# The item is then covered by windows of that size, from its first word to its last.
WINDOW_SIZES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64])

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_MAX_WORD_WEIGHT = 8
_WINDOW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    An item-length span of a document is a leak if it and the item have windows whose fingerprints
    differ by at most ``radius`` bits, and it contains at least ``min_similarity`` of the item's
    shingles by weight. Each shingle has ``shingle_words`` words. Items shorter than
    ``min_item_words`` words can match by chance and are skipped. About ``index_bytes`` of benchmark
    text is broadcast at a time; a larger benchmark is searched in one pass per shard, and the
    matches are joined back to the documents.
    """

    radius: int = 11
    shingle_words: int = 5
    min_similarity: float = 0.8
    min_item_words: int = 8
    index_bytes: int = 4_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_item_words:
            raise ValueError(
                "the shortest item must hold a shingle of at least one word"
            )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Add ``leaks``, the benchmark items found anywhere in each text, and a ``contaminated`` flag.

    Each leak is ``(item_id, first_word, n_words, similarity)`` for an item's best-matching span,
    with ties resolved to the earliest span and word offsets starting at 0. Null or empty texts and
    items never match. Items with identical text are all reported, a null ``item_id`` is preserved,
    and duplicate benchmark rows are reported once. An empty benchmark flags no documents.
    """
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    n_shards = (
        items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // config.index_bytes + 1
    id_type = items.schema["item_id"].dataType.simpleString()
    leak_type = f"struct<item_id: {id_type}, first_word: long, n_words: long, similarity: double>"

    def search_shard(df: DataFrame, shard: int) -> DataFrame:
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = df.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(shard_items.toArrow(), config)
        )

        def search_texts(texts: pa.Array) -> Columns:
            return {"leaks": index.value.leaks(texts)}

        return with_arrow_columns(
            df, sanitize_text(), search_texts, f"leaks array<{leak_type}>"
        )

    key_col = temp_column_name()
    extra_leaks_col = temp_column_name()
    keyed = documents.withColumn(key_col, F.xxhash64("doc_id", "text"))

    def materialize_matches(shard: int) -> DataFrame:
        shard_result = search_shard(keyed.select(key_col, "text"), shard)
        return materialize(
            shard_result.select(key_col, F.explode("leaks").alias("leak"))
        )

    annotated, leaks = keyed, F.col("leaks")
    if n_shards > 1:
        matches = union_all(map(materialize_matches, range(1, n_shards)))
        leaks_by_key = materialize(
            matches.groupBy(key_col).agg(F.collect_set("leak").alias(extra_leaks_col))
        )
        annotated = join_decisions(
            keyed, leaks_by_key, key_col, "left", weight=matches.count()
        )
        leaks = F.concat(leaks, F.coalesce(extra_leaks_col, F.array()))
    result = search_shard(annotated, 0).withColumn(
        "leaks", F.sort_array(F.array_distinct(leaks))
    )
    return result.drop(key_col, extra_leaks_col).withColumn(
        "contaminated", F.size("leaks") > 0
    )


class HammingIndex:
    """An index for finding all fingerprints within Hamming distance ``radius`` of a query.

    Matching fingerprints differ by at most ``radius // 4`` bits in at least one of their four
    blocks. Each block is therefore indexed under every value within that distance, so a query
    needs only one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        )
        keys = (self._keys(fingerprints)[:, None] ^ flip_masks).ravel()
        postings = (
            np.argsort(keys, kind="stable") // (_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self.lists = RaggedArray.of_counts(
            postings, np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES)
        )
        self.filled = self.lists.counts > 0

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        return (blocks + np.arange(_BLOCKS) * _BLOCK_VALUES).ravel()

    def neighbours(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of matches. A pair may appear once per block."""
        keys = self._keys(queries)
        hits = np.flatnonzero(self.filled[keys])
        postings = self.lists.take(keys[hits])
        query_idx = np.repeat(hits // _BLOCKS, postings.counts)
        candidate_idx = postings.values
        in_radius = (
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[candidate_idx])
            <= self.radius
        )
        return query_idx[in_radius], candidate_idx[in_radius]


def compute_simhashes(
    hashes: np.ndarray, weights: np.ndarray, sizes: list[int]
) -> list[np.ndarray]:
    """Compute the SimHash of every sliding window of words, for each window size in ``sizes``.

    A window's bit votes are summed from two shorter windows, which are reused across all sizes.
    """
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.int8).reshape(-1, 64)
    votes = {1: ((2 * bits - 1) * weights[:, None]).astype(np.int16)}
    for size in _build_order(tuple(sizes)):
        prefix_size = _power_of_two_below(size)
        suffix_votes = votes[size - prefix_size][prefix_size:]
        votes[size] = votes[prefix_size][: len(suffix_votes)] + suffix_votes
    return [np.packbits(votes[size] > 0).view(np.uint64) for size in sizes]


def _power_of_two_below(size: int) -> int:
    """Return the largest power of two strictly less than ``size``."""
    return 1 << (size - 1).bit_length() - 1


@cache
def _build_order(sizes: tuple[int, ...]) -> list[int]:
    """Return ``sizes`` and the intermediate sizes they depend on, ascending and excluding 1."""
    targets = [size for size in sizes if size > 1]
    dependencies = (
        _build_order((_power_of_two_below(size), size - _power_of_two_below(size)))
        for size in targets
    )
    return sorted(set(targets).union(*dependencies))


class _WeightedText:
    """Word hashes and weights for a batch of texts, used to build weighted shingles."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        spans = extract_terms(texts)
        self.words = spans.hashes()
        self.shingle_words = shingle_words
        self.weights = np.minimum(spans.lengths, _MAX_WORD_WEIGHT).astype(np.int8)

    def shingles(self, start: int, end: int) -> dict[tuple, int]:
        """Map each distinct shingle in the batch's word range ``[start, end)`` to its weight."""
        words = self.words.values[start:end].tolist()
        weights = self.weights[start:end].tolist()
        size = self.shingle_words
        starts = range(len(words) - size + 1)
        return {tuple(words[i : i + size]): sum(weights[i : i + size]) for i in starts}


class BenchmarkIndex:
    """An index of benchmark items. Fingerprint tables are built lazily, once per worker."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        self.ids = items["item_id"].to_pylist()
        self.search = config
        self.items = _WeightedText(items["text"].combine_chunks(), config.shingle_words)

    @cached_property
    def tables(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """The Hamming index per window size, with each fingerprint's item and offset within it."""
        words, tables = self.items.words, {}
        eligible = np.flatnonzero(words.counts >= self.search.min_item_words)
        sizes = WINDOW_SIZES[
            np.searchsorted(WINDOW_SIZES, words.counts[eligible], "right") - 1
        ]
        for size in np.unique(sizes).tolist():
            n_windows = -(-words.counts[eligible[sizes == size]] // size)
            item_idx = np.repeat(eligible[sizes == size], n_windows)
            offsets = np.minimum(
                size * concat_ranges(0, n_windows), words.counts[item_idx] - size
            )
            windows = (
                slice(start, start + size)
                for start in words.offsets[item_idx] + offsets
            )
            hashes, weights = words.values, self.items.weights
            fingerprints = [
                compute_simhashes(hashes[window], weights[window], [size])[0]
                for window in windows
            ]
            tables[size] = (
                HammingIndex(np.concatenate(fingerprints), self.search.radius),
                item_idx,
                offsets,
            )
        return tables

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        text = _WeightedText(texts, self.search.shingle_words)
        offsets = text.words.offsets.tolist()
        item_offsets = self.items.words.offsets
        get_item_shingles = cache(
            lambda item: self.items.shingles(*item_offsets[item : item + 2])
        )
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, item, start in sorted(set(self._candidates(text))):
            end = min(start + int(self.items.words.counts[item]), offsets[row + 1])
            start, weights = max(start, offsets[row]), get_item_shingles(item)
            overlap = weights.keys() & text.shingles(start, end).keys()
            similarity = sum(weights[shingle] for shingle in overlap) / sum(
                weights.values()
            )
            if similarity >= self.search.min_similarity and (
                item not in best_matches[row]
                or similarity > best_matches[row][item][-1]
            ):
                best_matches[row][item] = (
                    self.ids[item],
                    start - offsets[row],
                    end - start,
                    similarity,
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(self, text: _WeightedText) -> Iterator[tuple[int, int, int]]:
        """Yield each candidate's text index, item index and starting word offset in the batch."""
        words, sizes = text.words, list(self.tables)
        for chunk_start in range(
            0, len(words.values) if sizes else 0, _WINDOW_BATCH_SIZE
        ):
            chunk = slice(chunk_start, chunk_start + _WINDOW_BATCH_SIZE + sizes[-1] - 1)
            fingerprints = compute_simhashes(
                words.values[chunk], text.weights[chunk], sizes
            )
            for size, queries in zip(sizes, fingerprints, strict=True):
                index, item_idx, offsets = self.tables[size]
                window_idx, match_idx = index.neighbours(queries[:_WINDOW_BATCH_SIZE])
                if len(window_idx):
                    starts = chunk_start + window_idx
                    rows = np.searchsorted(words.offsets, starts, "right") - 1
                    candidates = np.stack(
                        (rows, item_idx[match_idx], starts - offsets[match_idx]), axis=1
                    )
                    yield from map(
                        tuple,
                        candidates[starts + size <= words.offsets[rows + 1]].tolist(),
                    )
