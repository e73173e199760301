"""Connected components of a graph represented as an edge DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.joins import look_up
from gaugelake.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, with a component's smallest node as its root.

    ``edges`` has two columns of numeric node IDs. In each iteration, a node selects its smallest
    neighbour as its parent and shortcuts to its grandparent, and all other edges are rewired to
    the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, a path of n
    nodes converges in about log n iterations, and the neighbours of a high-degree node are only
    combined through a partial min aggregation.
    """
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "other"
    )
    edges = materialize(edges.select(*endpoints).where("node != other"))
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        edges_with_parent = look_up(edges, parents, "node")
        is_parent_edge = F.col("other") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("above", "other")
        edges = materialize(
            look_up(
                edges_with_parent, parents.toDF("other", "above"), "other", how="left"
            )
            .select(
                F.greatest(src, dst).alias("node"),
                F.least(src, dst).alias("other"),
                (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
            )
            .where("node != other")
            .groupBy("node", "other")
            .agg(F.max("moved").alias("moved"))
        )
        if edges.where("moved").isEmpty():
            return edges.select("node", F.col("other").alias("root"))
