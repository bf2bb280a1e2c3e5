"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from plumbline.llm.staging import stored
from plumbline.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest id in its component.

    Root nodes are omitted. In each iteration, every node picks its smallest neighbour as its parent.
    Its parent edge is redirected to the grandparent, and each of its other edges is replaced by one
    between the parents of both endpoints. This preserves the components and never adds edges (Liu and
    Tarjan, "Simple Concurrent Connected Components Algorithms", 2022). Each iteration halves path lengths.
    """
    edges = stored(_orient_edges(edges), "links")
    while True:
        parents = stored(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        with_parents = lookup(
            lookup(edges, parents, ["node"]),
            parents.toDF("root", "above"),
            ["root"],
            like=edges,
        )
        is_parent_edge = col("root") == col("parent")
        if with_parents.where(~is_parent_edge | col("above").isNotNull()).isEmpty():
            return edges
        endpoints = when(is_parent_edge, col("node")).otherwise(
            col("parent")
        ), coalesce("above", "root")
        edges = stored(_orient_edges(with_parents.select(*endpoints)), "links")


def _orient_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("one", "other").where("one != other")
    return pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    ).distinct()
