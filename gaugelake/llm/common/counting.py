"""Corpus-wide key counts, with top-k selection and sampling to bound model size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.tasks import Columns, summarize_texts
from gaugelake.storage.scratch import materialize

_SAMPLE_BUCKETS = 1 << 40


def count_keys(
    documents: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    repeated_only: bool = False,
) -> DataFrame:
    """Return a materialized ``(key, count)`` table of the 64-bit keys extracted from all texts.

    Each batch is pre-aggregated before the shuffle, so a frequent key produces one row per batch.
    With ``repeated_only``, keys that occur only once in a batch are dropped from that batch. The
    counts are then lower bounds, which is enough to distinguish frequent keys from rare ones.
    """

    def count_batch(chunks: Iterator[pa.Array]) -> Columns:
        batch_keys = np.concatenate([extract_keys(texts) for texts in chunks])
        keys, counts = np.unique(batch_keys, return_counts=True)
        keep_mask = counts > int(repeated_only)
        return {"key": keys[keep_mask], "count": counts[keep_mask]}

    return sum_counts_by_key(
        summarize_texts(documents, count_batch, "key long, count long")
    )


def sum_counts_by_key(counts: DataFrame) -> DataFrame:
    """Sum ``count`` by ``key`` and materialize the result."""
    return materialize(counts.groupBy("key").agg(F.sum("count").alias("count")))


def top_keys_by_count(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent keys, ordered by descending count, then key.

    Tied keys are all included or all excluded. The cutoff comes from a histogram of the counts,
    which has fewer than sqrt(2 * total) rows, so the full table is never sorted.
    """
    histogram = counts.groupBy(F.col("count").alias("times")).count().toArrow()
    frequencies, n_keys = map(
        np.asarray, histogram.sort_by([("times", "descending")]).columns
    )
    cutoff = int(frequencies[np.cumsum(n_keys) > limit].max(initial=0))
    top_keys = counts.where(F.col("count") > cutoff).toArrow()
    return top_keys.sort_by(
        [("count", "descending"), ("key", "ascending")]
    ).combine_chunks()


def is_sampled(key: Column, sample_size: int, n_keys: int) -> Column:
    """Flag about ``sample_size`` of ``n_keys`` distinct keys, independent of partitioning."""
    return F.pmod(
        F.xxhash64(key), F.lit(_SAMPLE_BUCKETS)
    ) < _SAMPLE_BUCKETS * sample_size / max(n_keys, 1)
