"""End-to-end Jaccard similarity join.

1. Deduplicate identical shingle sets, identifying each by its smallest ``doc_id``.
2. Group sets that link to the same pivot into a family (``families``).
3. Build an inverted index of prefix tokens over families rather than individual sets (``index``).
4. Compare the sets of candidate families, reusing overlaps within each family.

The cost is therefore linear in the number of exact and near duplicates. Comparing sets that fall
just below the threshold is still quadratic, and is distributed over tiles of bounded size.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import broadcast_if_small
from gaugelake.llm.common.components import connected_components
from gaugelake.llm.common.joins import look_up
from gaugelake.llm.jaccard.families import (
    compare_families,
    link_to_pivots,
    tally_families,
)
from gaugelake.llm.jaccard.index import find_candidate_family_pairs
from gaugelake.llm.jaccard.sets import Similarity, order_shingles, profile_sets
from gaugelake.storage.scratch import materialize


@dataclass(frozen=True)
class JoinSizeLimits:
    """Size limits for a broadcast, posting list bucket and tile. They do not affect results."""

    common_shingles: int = 1_000_000
    list_part: int = 512
    tile_shingles: int = 500_000


def similarity_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: JoinSizeLimits = JoinSizeLimits(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``set_id`` the smallest
    with identical shingles. Texts are split on ASCII whitespace, with A to Z lowercased, and compared
    in full regardless of length. The similarity threshold is inclusive.

    A text with fewer words than the shingle size produces one shingle. A null or blank text produces
    none and never links, even to other blank texts. Empty input returns no rows, and duplicate rows
    are preserved. A row with a null id takes the component of an exact duplicate if there is one, and
    otherwise has a null ``component_id``.
    """
    tables = _JoinTables(documents, similarity, sizes)
    connected_pairs = tables.to_pivots.join(tables.families, "set_id").select(
        F.least("family", "pivot").alias("one"),
        F.greatest("family", "pivot").alias("other"),
    )
    candidates = materialize(
        tables.candidates().join(connected_pairs.distinct(), ["one", "other"], "anti")
    )
    return tables.classes(
        tables.compare(candidates, every_link=False).select("member", "probe")
    )


def counted_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: JoinSizeLimits = JoinSizeLimits(),
) -> DataFrame:
    """Return ``similarity_classes`` plus ``n_links``, the exact number of other rows each links to.

    Links are aggregated without listing the pairs. Exact duplicates, and near duplicates close to
    their pivot, are counted with one sum per family; only the remaining members are compared with the
    family. Duplicate rows link to each other. Rows with no words or no component have no links.
    """
    tables = _JoinTables(documents, similarity, sizes)
    self_pairs = tables.families.where("NOT close").select(
        "family", F.col("family").alias("same")
    )
    tile_counts = materialize(
        tables.tally(materialize(tables.candidates().union(self_pairs.distinct())))
    )

    clique_sizes = (
        tables.members.where("close")
        .groupBy("family")
        .agg(F.sum("copies").alias("clique"))
    )
    members = look_up(
        tables.members,
        materialize(clique_sizes.where("clique > 1")),
        "family",
        how="left",
    )
    n_implied_links = F.coalesce(F.when(F.col("close"), F.col("clique")), "copies") - 1
    partial_counts = tile_counts.select("set_id", "n_links").union(
        members.select("set_id", n_implied_links)
    )
    link_counts = (
        partial_counts.where("n_links > 0")
        .groupBy("set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )

    classes = tables.classes(
        tile_counts.where("partner IS NOT NULL").select("partner", "set_id")
    )
    with_counts = look_up(classes, materialize(link_counts), "set_id", how="left")
    return with_counts.select(
        *classes.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    sizes: JoinSizeLimits = JoinSizeLimits(),
) -> tuple[DataFrame, DataFrame]:
    """Return all links ``(left_id, right_id, jaccard)`` between distinct sets, and a membership table.

    Both ids are set ids, smaller first. The membership table maps each ``doc_id`` to its
    ``n_shingles`` and ``set_id``. Edge cases are handled as in ``similarity_classes``. Prefer that
    function when near-duplicate groups are large, because such groups produce many links.
    """
    tables = _JoinTables(documents, similarity, sizes)
    self_pairs = tables.families.select(
        "family", F.col("family").alias("same")
    ).distinct()
    links = tables.compare(
        materialize(tables.candidates().union(self_pairs)), every_link=True
    )
    pairs = links.where(F.col("member") != F.col("probe")).select(
        F.least("member", "probe").alias("left_id"),
        F.greatest("member", "probe").alias("right_id"),
        (F.col("overlap") / F.col("combined")).alias("jaccard"),
    )
    return pairs.distinct(), tables.membership


class _JoinTables:
    """Materialized intermediate tables shared by all variants of the join."""

    def __init__(
        self, documents: DataFrame, similarity: Similarity, sizes: JoinSizeLimits
    ):
        self.documents = documents
        self.similarity = similarity
        self.sizes = sizes
        common_shingles, self.crowded = order_shingles(
            documents, similarity, sizes.common_shingles, sizes.list_part
        )
        profiles = profile_sets(documents, similarity, common_shingles)
        non_empty = profiles.where("size > 0")
        dedup_aggs = F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        profile_aggs = [
            F.first(name).alias(name) for name in ("size", "n_rare", "bands")
        ]
        sets = materialize(non_empty.groupBy("digest").agg(*dedup_aggs, *profile_aggs))

        duplicated_sets = sets.where("copies > 1").select("digest", "set_id")

        def assign_set_ids(df: DataFrame) -> DataFrame:
            df = look_up(df, duplicated_sets, "digest", how="left")
            return df.withColumn("set_id", F.coalesce("set_id", "doc_id"))

        membership = assign_set_ids(profiles.select("doc_id", "size", "digest"))
        self.membership = membership.selectExpr(
            "doc_id", "size AS n_shingles", "set_id"
        )
        self.distinct = assign_set_ids(non_empty).where("doc_id = set_id")

        self.to_pivots = link_to_pivots(
            sets, documents, similarity, sizes.tile_shingles
        )
        families = self.to_pivots.groupBy("set_id").agg(
            F.min("rank")["pivot"].alias("family"),
            F.min_by("close", "rank").alias("close"),
        )
        pivots = self.to_pivots.selectExpr(
            "pivot AS set_id", "pivot", "true"
        ).distinct()
        self.families = materialize(
            families.union(pivots.join(families, "set_id", "anti"))
        )
        self.members = sets.join(
            broadcast_if_small(self.families), "set_id", "left"
        ).select(
            "set_id",
            "size",
            "copies",
            F.coalesce("family", "set_id").alias("family"),
            F.coalesce("close", F.lit(True)).alias("close"),
        )

    def candidates(self) -> DataFrame:
        with_family = self.distinct.join(
            broadcast_if_small(self.families), "set_id", "left"
        )
        return find_candidate_family_pairs(
            with_family, self.crowded, self.similarity, self.sizes.list_part
        )

    def compare(self, candidates: DataFrame, every_link: bool) -> DataFrame:
        tile_shingles = self.sizes.tile_shingles
        return compare_families(
            candidates,
            self.members,
            self.documents,
            self.similarity,
            tile_shingles,
            every_link,
        )

    def tally(self, candidates: DataFrame) -> DataFrame:
        return tally_families(
            candidates,
            self.members,
            self.documents,
            self.similarity,
            self.sizes.tile_shingles,
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Return each document's connected component, using ``links`` and the pivot links as edges."""
        components = connected_components(
            links.union(self.to_pivots.select("set_id", "pivot"))
        )
        return look_up(
            self.membership, components.toDF("set_id", "root"), "set_id", how="left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "set_id").alias("component_id"),
            "set_id",
        )
