"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from kerbside.llm.common import materialise


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given undirected edges (`node`, `other`), map each non-root `node` to its component's smallest node, `root`.

    In each iteration, a node with smaller neighbours takes the smallest as its parent. Edges to a parent
    are redirected to the grandparent (pointer jumping), which halves every path, and all other edges move
    to their endpoints' parents. No adjacency lists are built, so high-degree nodes only go through
    map-side min aggregation and joins that can be split on skew.
    """
    edges = materialise(
        _canonicalise_edges(
            input_edges.select("node", "other", lit(True).alias("moved"))
        ),
        "links",
    )
    while not edges.filter("moved").isEmpty():
        parents = materialise(
            edges.groupBy("node").agg(F.min("other").alias("parent")), "parents"
        )
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("above", "other").alias("other"),
            (~is_parent_edge | col("above").isNotNull()).alias("moved"),
        )
        edges = materialise(_canonicalise_edges(updated_edges), "links")
    return edges.select("node", col("other").alias("root"))


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger to its smaller node, and deduplicate."""
    return (
        edges.filter(col("node") != col("other"))
        .groupBy(
            greatest("node", "other").alias("node"),
            least("node", "other").alias("other"),
        )
        .agg(F.max("moved").alias("moved"))
    )
