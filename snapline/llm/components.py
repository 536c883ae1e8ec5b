"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is one node of its component.

    Every node joins its smallest neighbour, then edges are redrawn between the merged
    nodes until none is left.  Where node ids are hashes, each round leaves at most about
    half of the nodes, and a star of any size takes one round.  Nothing is gathered: a
    node's neighbours only meet in a minimum that tasks compute in part.
    """
    edges = stored(edges.select("a", "b").filter("a != b"), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                      .select("node", F.least("node", "near").alias("root")), "merged")
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(roots.join(later, "root", "left")
                           .select("node", F.coalesce("next", "root").alias("root")), "roots")
        edges = stored(edges.join(step.withColumnsRenamed({"node": "a", "root": "x"}), "a")
                       .join(step.withColumnsRenamed({"node": "b", "root": "y"}), "b")
                       .filter("x != y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
