"""Answer-level skipping: group highly similar sets into families and reuse one set's overlaps.

If a member R' differs from the set R by the added shingles A and the removed shingles D, then

    |R' & S| = |R & S| + |A & S| - |D & S|

for every set S. Only R needs a full comparison with S; other members are computed from their deltas.
Members that are *close* to the family's pivot are guaranteed to link to each other, so those pairs
need no comparison at all.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gaugelake.frames import broadcast_if_small
from gaugelake.llm.common.arrays import RaggedArray
from gaugelake.llm.common.joins import find_hot_keys, look_up, salted_join
from gaugelake.llm.jaccard.index import explode_buckets, hash_bucket
from gaugelake.llm.jaccard.sets import Similarity, load_shingle_sets
from gaugelake.storage.scratch import materialize

# Minimum weight of a set, in shingles. This also bounds the number of sets in a tile.
_MIN_SET_WEIGHT = 512
_SHINGLE_BATCH_SIZE = 2048


def link_to_pivots(
    sets: DataFrame, documents: DataFrame, similarity: Similarity, tile_shingles: int
) -> DataFrame:
    """Return verified links ``(set_id, pivot, rank, close)`` from distinct sets to their band pivots.

    The pivot of a MinHash band is the set with the fewest rare shingles, with ties going to the
    largest set. This selects the original when the others are edits of it. Each set is compared with
    one pivot per band, so the cost is linear in the size of a near-duplicate group. Links not checked
    here are found through the index. Pivots with more sets than fit in a tile use a salted join.
    """
    rank = F.struct(
        "n_rare", (-F.col("size")).alias("shortness"), F.col("set_id").alias("pivot")
    )
    set_bands = sets.select(
        "set_id", rank.alias("own_rank"), F.explode("bands").alias("band")
    )
    band_stats = set_bands.groupBy("band").agg(
        F.min("own_rank").alias("rank"), F.count("*").alias("sets")
    )
    pivots = materialize(band_stats.where("sets > 1").drop("sets"))
    pairs = look_up(set_bands, pivots, "band").select("set_id", "rank.pivot", "rank")
    pairs = materialize(pairs.where(F.col("set_id") != F.col("pivot")).distinct())

    shingles = load_shingle_sets(
        documents, pairs.select(F.explode(F.array("set_id", "pivot"))), similarity
    )
    pivot_ids = broadcast_if_small(pivots.select("rank.pivot"))
    pivot_shingles = shingles.toDF("pivot", "of_pivot").join(pivot_ids, "pivot", "semi")
    hot_keys = find_hot_keys(
        pairs, "pivot", part_rows=tile_shingles // _MIN_SET_WEIGHT + 1
    )
    joined = salted_join(
        shingles.join(broadcast_if_small(pairs), "set_id"), pivot_shingles, hot_keys
    )
    arrays = (
        F.array_intersect("shingles", "of_pivot"),
        F.col("shingles"),
        F.col("of_pivot"),
    )
    sizes = [F.size(array).cast("long") for array in arrays]
    flag_cols = similarity.links(*sizes).alias("linked"), similarity.is_close(
        *sizes
    ).alias("close")
    verified = materialize(joined.select("set_id", "pivot", "rank", *flag_cols))
    return verified.where("linked").drop("linked")


def compare_families(
    candidates: DataFrame,
    members: DataFrame,
    documents: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
    every_link: bool,
) -> DataFrame:
    """Return links ``(member, probe, overlap, combined)`` between the sets of candidate families.

    If ``every_link`` is false, each tile emits at most one link per probe. This is sufficient because
    each family is already connected.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity, every_link)

    members = members.withColumn("close", F.lit(False))
    tiles = _build_tiles(candidates, members, documents, similarity, tile_shingles)
    return tiles.applyInArrow(
        compare_tile, "member long, probe long, overlap long, combined long"
    )


def tally_families(
    candidates: DataFrame,
    members: DataFrame,
    documents: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> DataFrame:
    """Return partial link counts ``(set_id, n_links, partner)``, weighted by the linked sets' copies.

    Links are aggregated within each tile, so the only pairs emitted are one ``partner`` per probe.
    Links between two close members of the same family are excluded.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, similarity)

    tiles = _build_tiles(candidates, members, documents, similarity, tile_shingles)
    return tiles.applyInArrow(count_links, "set_id long, n_links long, partner long")


def _assign_sets_to_hosts(
    candidates: DataFrame, members: DataFrame, tile_shingles: int
) -> DataFrame:
    """Materialize each host's members and probes, along with the dimensions of its tile grid.

    In each pair, the family with the larger weight is the host and the other family's sets are its
    probes. A family paired with itself is probed by its non-close members. Probes are joined on
    ``(family, part)`` so that neither a large family nor one with many hosts becomes a hot key.
    """
    family_ids = materialize(
        candidates.select(F.explode(F.array("one", "other"))).distinct()
    )
    members = look_up(members, family_ids.toDF("family"), "family", how="semi")
    members = members.withColumn("weight", F.greatest("size", F.lit(_MIN_SET_WEIGHT)))
    weights = materialize(members.groupBy("family").agg(F.sum("weight").alias("total")))
    bucket_counts = weights.select(
        "family", F.ceil(F.col("total") / tile_shingles).alias("parts")
    )
    members = look_up(members, bucket_counts, "family").withColumn(
        "part", hash_bucket("set_id", "parts")
    )
    members = materialize(members.drop("size", "parts"))

    for side in ("one", "other"):
        candidates = look_up(candidates, weights.toDF(side, f"{side}_weight"), side)
    first_is_host = F.col("one_weight") >= F.col("other_weight")
    salted_pairs = candidates.select(
        F.when(first_is_host, F.col("one")).otherwise(F.col("other")).alias("host"),
        F.when(first_is_host, F.col("other")).otherwise(F.col("one")).alias("family"),
        F.greatest("one_weight", "other_weight").alias("host_weight"),
        F.ceil(F.least("one_weight", "other_weight") / tile_shingles).alias("parts"),
    ).withColumn("part", explode_buckets("parts"))
    probes = look_up(salted_pairs, members, "family", "part")
    probes = materialize(probes.where("host != family OR NOT close"))
    grids = probes.groupBy("host").agg(
        F.ceil(F.max("host_weight") / tile_shingles).alias("rows"),
        F.ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )
    set_cols = "set_id", "family", "copies", "close"
    member_rows = members.select(
        F.col("family").alias("host"), F.lit(False).alias("probes"), *set_cols
    )
    probe_rows = probes.select("host", F.lit(True), *set_cols)
    return materialize(
        look_up(member_rows.union(probe_rows), materialize(grids), "host")
    )


def _build_tiles(
    candidates: DataFrame,
    members: DataFrame,
    documents: DataFrame,
    similarity: Similarity,
    tile_shingles: int,
) -> GroupedData:
    """Group candidate families' sets so that each member-probe pair of a host is in exactly one tile.

    ``members`` has ``(set_id, size, copies, family, close)`` for every set. A host's members and probes
    are each hashed into buckets of about ``tile_shingles``, and a tile pairs one bucket of each.
    """
    assignments = _assign_sets_to_hosts(candidates, members, tile_shingles)
    shingles = load_shingle_sets(documents, assignments.select("set_id"), similarity)
    assigned_sets = shingles.join(broadcast_if_small(assignments), "set_id")
    is_probe = F.col("probes")
    with_bucket_counts = assigned_sets.withColumns(
        {
            "own_parts": F.when(is_probe, F.col("columns")).otherwise(F.col("rows")),
            "other_parts": F.when(is_probe, F.col("rows")).otherwise(F.col("columns")),
        }
    )
    own = hash_bucket("set_id", "own_parts")
    other = F.col("other_part")
    row = F.when(is_probe, other).otherwise(own)
    column = F.when(is_probe, own).otherwise(other)
    tile_id = row * F.col("columns") + column
    tiles = with_bucket_counts.select(
        "*", explode_buckets("other_parts").alias("other_part")
    ).select(
        "host",
        tile_id.alias("tile"),
        "probes",
        "set_id",
        "family",
        "copies",
        "close",
        "shingles",
    )
    return tiles.groupBy("host", "tile")


def _split_members_and_probes(tile: pa.Table) -> Iterator[pa.Table]:
    """Yield members, then probes, sorted and deduplicated by ``set_id`` as document rows may repeat."""
    for side in (tile.filter(pc.invert(tile["probes"])), tile.filter(tile["probes"])):
        yield side.take(np.unique(side["set_id"].to_numpy(), return_index=True)[1])


def _count_tile_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    members, probes = _split_members_and_probes(tile)
    member_ids = members["set_id"].to_numpy()
    probe_ids = probes["set_id"].to_numpy()
    member_sets, probe_sets = (
        RaggedArray.from_arrow(side["shingles"]) for side in (members, probes)
    )
    overlaps = derive_overlaps(member_sets, probe_sets)
    is_linked = similarity.links(
        overlaps, member_sets.counts[:, None], probe_sets.counts
    )
    is_linked &= member_ids[:, None] != probe_ids

    # Non-close members also probe their own family, so count those links on the probe side only.
    is_cross_family = probes["family"].to_numpy() != probes["host"].to_numpy()
    member_links = is_linked & (members["close"].to_numpy()[:, None] | is_cross_family)
    n_links = (
        member_links @ probes["copies"].to_numpy(),
        members["copies"].to_numpy() @ is_linked,
    )
    partner_ids = member_ids[is_linked.argmax(axis=0)] if len(members) else probe_ids
    link_counts = {
        "set_id": np.concatenate((member_ids, probe_ids)),
        "n_links": np.concatenate(n_links),
        "partner": pa.concat_arrays(
            [pa.nulls(len(members), pa.int64()), pa.array(partner_ids)]
        ),
    }
    return pa.table(link_counts).filter(pa.array(link_counts["n_links"] > 0))


def _compare_tile(tile: pa.Table, similarity: Similarity, every_link: bool) -> pa.Table:
    members, probes = _split_members_and_probes(tile)
    member_sets, probe_sets = (
        RaggedArray.from_arrow(side["shingles"]) for side in (members, probes)
    )
    overlaps = derive_overlaps(member_sets, probe_sets)
    is_linked = similarity.links(
        overlaps, member_sets.counts[:, None], probe_sets.counts
    )
    if not every_link:
        is_linked &= is_linked.cumsum(axis=0) == 1
    member_idx, probe_idx = np.nonzero(is_linked)
    overlap = overlaps[member_idx, probe_idx]
    return pa.table(
        {
            "member": members["set_id"].take(member_idx),
            "probe": probes["set_id"].take(probe_idx),
            "overlap": overlap,
            "combined": member_sets.counts[member_idx]
            + probe_sets.counts[probe_idx]
            - overlap,
        }
    )


def derive_overlaps(members: RaggedArray, probes: RaggedArray) -> np.ndarray:
    """Compute the member-by-probe overlap matrix incrementally from the first member's overlaps."""
    if not len(members):
        return np.zeros((0, len(probes)), np.int64)
    shingles = pd.Index(pd.unique(members.values))
    base_size = members.counts[0]
    member_codes = shingles.get_indexer(members.values)
    probe_codes = shingles.get_indexer(probes.values)
    overlaps = np.tile(
        probes.count((probe_codes >= 0) & (probe_codes < base_size)), (len(members), 1)
    )

    # A shingle affects the deltas only if some member lacks it and some probe contains it.
    is_varying = np.bincount(member_codes) < len(members)
    in_any_probe = np.bincount(probe_codes + 1, minlength=len(shingles) + 1)[1:] > 0
    delta_codes = np.flatnonzero(is_varying & in_any_probe)
    for start in range(0, len(delta_codes), _SHINGLE_BATCH_SIZE):
        batch = delta_codes[start : start + _SHINGLE_BATCH_SIZE]
        code_to_col = np.full(len(shingles) + 1, -1)
        code_to_col[batch] = np.arange(len(batch))
        incidence = _build_incidence_matrix(
            members, code_to_col[member_codes], len(batch)
        )
        deltas = (incidence - incidence[0]) @ _build_incidence_matrix(
            probes, code_to_col[probe_codes], len(batch)
        ).T
        overlaps += deltas.astype(np.int64)
    return overlaps


def _build_incidence_matrix(
    sets: RaggedArray, col_idx: np.ndarray, n_cols: int
) -> np.ndarray:
    matrix = np.zeros((len(sets), n_cols), np.float32)
    matrix[sets.owners[col_idx >= 0], col_idx[col_idx >= 0]] = 1
    return matrix
