"""Distributed connected components over a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from holdfast.operators.joins import join_lookup
from holdfast.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    ``edges`` has two ID columns. In each iteration, every node takes its smallest neighbour as its
    parent. Edges to parents are redirected to grandparents (pointer jumping), which halves long
    paths, and all other edges are rewired to connect their endpoints' parents. Iteration stops
    when the graph is a star forest. Joins are salted to handle skew from high-degree nodes.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = join_lookup(edges, parents, ["node"])
        joined = join_lookup(joined, parents.toDF("root", "next"), ["root"])
        is_parent_edge = col("root") == col("parent")
        source = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _canonicalize_edges(joined.select(source, coalesce("next", "root")))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger ID to the smaller, dropping self-loops and duplicates.

    The result is materialized to truncate the lineage.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    return materialize(
        edges.toDF("a", "b").filter("a != b").select(*endpoints).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, goes_down)")
    degrees = endpoints.groupBy("id").agg(
        (bool_or("goes_down") & (count("*") > 1)).alias("inner")
    )
    return degrees.filter(col("inner")).isEmpty()
