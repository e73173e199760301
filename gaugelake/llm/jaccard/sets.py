"""The shingle set of a text, and the small profile by which the join first handles it."""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import GOLDEN_RATIO_64, RaggedArray, mix64
from gaugelake.llm.common.counting import count_keys, top_keys_by_count
from gaugelake.llm.common.joins import join_decisions
from gaugelake.llm.common.tasks import Columns, with_arrow_columns, sanitize_text
from gaugelake.llm.common.words import split_lowercase_words
from gaugelake.storage.scratch import materialize

# Shingles are ordered as tokens. Rare ones keep their hash, halved; common ones are numbered from
# here on by rising count. Any order gives the same links, but this one gives few candidates.
FIRST_COMMON_TOKEN = 1 << 62

_NUM_BANDS = 4
_SHINGLES_PER_SPARE = 32

_PROFILE_SCHEMA = """size long, digest struct<low: long, high: long>, n_rare long, bands array<long>,
    prefix array<long>, spare long"""


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles link when their Jaccard similarity reaches ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word and a percentage from 1 to 100"
            )

    def links(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """The test in whole numbers, for columns and numpy arrays alike."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_close(self, overlap: Any, size: Any, pivot_size: Any) -> Any:
        """Whether a set is so near a pivot that it links to every other set which is.

        Sets with the overlaps a and b share at least ``a + b - pivot_size`` shingles. With that
        overlap, ``links`` is the sum of this test for the one set and for the other.
        """
        return (100 + self.percent) * (
            2 * overlap - pivot_size
        ) >= 2 * self.percent * size

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Each text's shingle hashes as a set. A text with too few words is one shingle."""
        words = split_lowercase_words(texts).hashes()
        short = words.heads(np.where(words.counts < self.words, words.counts, 0))
        whole = short.total(mix64(short.values, short.positions))[short.counts > 0]
        single = RaggedArray.of_counts(whole, short.counts > 0)
        return words.grams(self.words).followed_by(single).distinct()


def order_shingles(
    documents: DataFrame, similarity: Similarity, max_common: int, long_list: int
) -> tuple[pd.Index, DataFrame]:
    """At most ``max_common`` common shingles by rising count, and a table of those beyond them.

    The table has the ``token`` of each further shingle that occurs over ``long_list`` times.
    """
    counts = count_keys(
        documents, lambda texts: similarity.shingles(texts).values, True
    )
    head = top_keys_by_count(counts, max_common)
    beyond = (
        counts.where(F.col("count") < head["count"][-1].as_py())
        if len(head)
        else counts
    )
    crowded = beyond.where(F.col("count") > long_list).select(
        F.shiftright("key", 1).alias("token")
    )
    return pd.Index(head["key"].to_numpy()[::-1].copy()), crowded


def profile_sets(
    documents: DataFrame, similarity: Similarity, order: pd.Index
) -> DataFrame:
    """A stored table with a row per document, about a fifth as large as the shingles themselves.

    ``digest`` identifies the set in 128 bits, and ``bands`` are MinHash keys that highly similar
    sets tend to share. ``prefix`` holds the set's first tokens: enough that every linked set has
    one of them in its own prefix, and ``spare`` more. Two linked sets therefore share more prefix
    tokens than the smaller of their spares, which a chance match does not. Only rare tokens serve
    as spares, so they never lengthen a long list.
    """
    common = documents.sparkSession.sparkContext.broadcast(order)

    def profile(texts: pa.Array) -> Columns:
        sets = similarity.shingles(texts)
        ranks = common.value.get_indexer(sets.values)
        tokens = sets.holding(
            np.where(ranks < 0, sets.values >> 1, FIRST_COMMON_TOKEN + ranks)
        )
        size, n_rare = sets.counts, sets.count(ranks < 0)
        needed = size * (100 - similarity.percent) // 100 + 1
        spare = np.clip(n_rare - needed, 0, size // _SHINGLES_PER_SPARE)
        halves = [sets.total(mix64(sets.values, salt)) for salt in (1, 2)]
        return {
            "size": size,
            "digest": pa.StructArray.from_arrays(halves, ["low", "high"]),
            "n_rare": n_rare,
            "bands": _compute_minhash_bands(sets).to_arrow(),
            "prefix": tokens.distinct().heads(needed + spare).to_arrow(),
            "spare": spare,
        }

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return materialize(
        with_arrow_columns(texts, sanitize_text(), profile, _PROFILE_SCHEMA).drop(
            "text"
        )
    )


def load_shingle_sets(
    documents: DataFrame, ids: DataFrame, similarity: Similarity
) -> DataFrame:
    """A stored table ``(set_id, shingles)`` for just the documents in the one column of ``ids``."""
    wanted = materialize(ids.toDF("set_id").distinct())
    texts = documents.select(F.col("doc_id").cast("long").alias("set_id"), "text")

    def shingle(portion: pa.Array) -> Columns:
        return {"shingles": similarity.shingles(portion).to_arrow()}

    chosen = join_decisions(texts, wanted, "set_id", "semi")
    sets = with_arrow_columns(chosen, sanitize_text(), shingle, "shingles array<long>")
    return materialize(sets.drop("text"))


def _compute_minhash_bands(sets: RaggedArray) -> RaggedArray:
    """Each band combines the minima under two permutations of the hashes."""
    permuted = sets.values.view(np.uint64).copy()
    minima = []
    for number in range(2 * _NUM_BANDS):
        permuted *= GOLDEN_RATIO_64
        minima.append(mix64(sets.reduce(np.minimum, permuted.view(np.int64)), number))
    keys = np.stack(minima[::2], axis=1) ^ np.stack(minima[1::2], axis=1)
    return RaggedArray.of_counts(keys.ravel(), np.full(len(sets), _NUM_BANDS))
