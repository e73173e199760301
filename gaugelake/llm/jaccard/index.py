"""Index-level skipping: generate candidate family pairs from an inverted index of prefix tokens.

Each entry stores its set's size and its ``reach``: the maximum size of a matching set if this is the
first token the two share. A later token position leaves less possible overlap and so a smaller
reach. Each posting list is split into blocks of equal set size, ordered by position. A probe scans
only the blocks whose set size is within its reach, and skips the rest of a block at the first entry
whose reach is below the probe's size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import broadcast_if_small
from gaugelake.llm.common.arrays import slice_by_weight, concat_ranges
from gaugelake.llm.common.joins import look_up
from gaugelake.llm.common.tasks import Columns, map_batches
from gaugelake.llm.jaccard.sets import FIRST_COMMON_TOKEN, Similarity
from gaugelake.storage.scratch import materialize

_PROBES, _LISTED, _BOTH = 1, 2, 3
_MAX_SIZE_BOUND = 2**31 - 1
_PAIR_BATCH_SIZE = 1 << 20


def find_candidate_family_pairs(
    sets: DataFrame, hot_tokens: DataFrame, similarity: Similarity, bucket_size: int
) -> DataFrame:
    """Return all family pairs ``(one, other)`` that may have linked members, smaller id first.

    ``sets`` holds profiles with ``set_id`` and ``family``, which is null for a standalone set. Posting
    lists of common tokens and ``hot_tokens`` are split into buckets of about ``bucket_size`` entries.
    """
    with_common = sets.where(F.size("prefix") > F.col("n_rare"))
    long_lists = _build_index_entries(with_common, similarity).where(
        F.col("token") >= FIRST_COMMON_TOKEN
    )
    short_lists = _build_index_entries(sets, similarity).where(
        F.col("token") < FIRST_COMMON_TOKEN
    )
    if not hot_tokens.isEmpty():
        hot_tokens = broadcast_if_small(hot_tokens)
        long_lists = long_lists.union(short_lists.join(hot_tokens, "token", "semi"))
        short_lists = short_lists.join(hot_tokens, "token", "anti")
    postings = _split_posting_lists(materialize(long_lists), bucket_size).union(
        short_lists.withColumn("role", F.lit(_BOTH))
    )
    matches = map_batches(
        postings.repartition("token").sortWithinPartitions("token"),
        _probe_partition,
        "one long, other long, spare int",
    )
    has_enough_matches = F.count(F.lit(1)) > F.min("spare")
    pairs = matches.groupBy("one", "other").agg(has_enough_matches.alias("enough"))
    return pairs.where("enough").drop("enough")


def _build_index_entries(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one entry per token and family, with bounds that pass any filter a member would pass."""
    size, percent = F.col("size"), similarity.percent
    max_overlap = size - F.greatest(F.col("position") - F.col("spare"), F.lit(0))
    reach = F.least(
        F.floor(max_overlap * (100 + percent) / percent) - size, F.lit(_MAX_SIZE_BOUND)
    )

    def explode_prefixes(df: DataFrame, family_col: str) -> DataFrame:
        tokens = F.posexplode("prefix").alias("position", "token")
        return df.select(
            F.col(family_col).alias("family"), "size", "spare", tokens
        ).select(
            "token",
            "family",
            size.cast("int"),
            reach.cast("int").alias("reach"),
            F.col("spare").cast("int"),
        )

    loosest_bounds = F.min("size"), F.max("reach"), F.min("spare")
    grouped = explode_prefixes(sets.where("family IS NOT NULL"), "family").groupBy(
        "token", "family"
    )
    return explode_prefixes(sets.where("family IS NULL"), "set_id").union(
        grouped.agg(*loosest_bounds)
    )


def _split_posting_lists(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Split each posting list into a grid of short lists, with each probe-entry pair in one cell.

    Only an entry with ``reach >= size`` can be the smaller side of a pair, and therefore a probe.
    Lists without probes, such as those from boilerplate around otherwise different texts, are dropped.
    """
    is_probe = F.col("reach") >= F.col("size")
    grids = entries.groupBy("token").agg(
        F.ceil(F.count_if(is_probe) / bucket_size).alias("rows"),
        F.ceil((F.count(F.lit(1)) - 1) / bucket_size).alias("columns"),
    )
    grids = materialize(grids.where("rows > 0 AND columns > 0"))
    with_grid = look_up(entries, grids, "token")

    def assign_cells(
        df: DataFrame, row: Column, column: Column, role: int
    ) -> DataFrame:
        replicated = df.select(
            *entries.columns, row.alias("row"), column.alias("column")
        )
        cell_cols = {"token": F.xxhash64("token", "row", "column"), "role": F.lit(role)}
        return replicated.withColumns(cell_cols).drop("row", "column")

    row_bucket = hash_bucket("family", "rows")
    probes = assign_cells(
        with_grid.where(is_probe), row_bucket, explode_buckets("columns"), _PROBES
    )
    return probes.union(
        assign_cells(
            with_grid,
            explode_buckets("rows"),
            hash_bucket("family", "columns"),
            _LISTED,
        )
    )


def hash_bucket(key: str, n_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(n_buckets_col))


def explode_buckets(n_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_buckets_col) - 1))


def _probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Probe token-sorted batches, buffering each batch's last posting list as it may be incomplete."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        entries = pa.concat_batches([*pending, batch])
        tokens = entries["token"].to_numpy()
        last_list_start = int(np.searchsorted(tokens, tokens[-1]))
        yield from probe_posting_lists(entries[:last_list_start])
        pending = [entries[last_list_start:]]
    for entries in pending:
        yield from probe_posting_lists(entries)


def probe_posting_lists(entries: pa.RecordBatch) -> Iterator[Columns]:
    """Yield pairs of entries that share a token and whose sizes are within each other's ``reach``."""
    sort_keys = [("token", "ascending"), ("size", "ascending"), ("reach", "descending")]
    entries = entries.sort_by(sort_keys)
    token, family, size, reach, spare, role = (
        entries[name].to_numpy()
        for name in ("token", "family", "size", "reach", "spare", "role")
    )
    _, list_ids, lengths = np.unique(token, return_inverse=True, return_counts=True)
    list_length = lengths[list_ids]
    list_key = list_ids << 32
    indexed = np.flatnonzero((role != _PROBES) & (list_length > 1))
    block_keys, block_starts, block_ids = np.unique(
        (list_key | size)[indexed], return_index=True, return_inverse=True
    )
    entry_keys = block_ids << 32 | _MAX_SIZE_BOUND - reach[indexed]

    probes = np.flatnonzero((role != _LISTED) & (list_length > 1) & (reach >= size))
    for batch_slice in slice_by_weight(list_length[probes], _PAIR_BATCH_SIZE):
        probe = probes[batch_slice]
        first_block = np.searchsorted(block_keys, list_key[probe] | size[probe])
        n_blocks = (
            np.searchsorted(block_keys, list_key[probe] | reach[probe], "right")
            - first_block
        )
        probe = np.repeat(probe, n_blocks)
        block = concat_ranges(first_block, n_blocks)
        max_entry_key = block << 32 | _MAX_SIZE_BOUND - size[probe]
        scan_end = np.searchsorted(entry_keys, max_entry_key, "right")
        n_matches = scan_end - block_starts[block]
        probe = np.repeat(probe, n_matches)
        entry = indexed[concat_ranges(block_starts[block], n_matches)]
        dedup_mask = (size[probe] < size[entry]) | (family[probe] < family[entry])
        probe = probe[dedup_mask]
        entry = entry[dedup_mask]
        yield {
            "one": np.minimum(family[probe], family[entry]),
            "other": np.maximum(family[probe], family[entry]),
            "spare": np.minimum(spare[probe], spare[entry]),
        }
