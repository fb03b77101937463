"""Connected components of a graph that never leaves the cluster.

Every round points each vertex at its smallest neighbour in a hashed order
and contracts the graph along these pointers, which removes a constant share
of the vertices; rounds go on until no edge is left.  A vertex with very many
neighbours costs no more than its edges: its smallest neighbour is an
aggregate with partial results, and its edges are joined to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import work_dir
from curbside.sources.export import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns a, b); nodes share a root exactly if they are connected."""
    folder = work_dir(edges.sparkSession, "components")
    pointers = []
    edges = materialize(edges.where("a <> b").distinct(), f"{folder}/edges-0")
    while not edges.isEmpty():
        step = len(pointers)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("b", F.lit(step)).alias("h"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(step)).alias("h"), F.col("a").alias("node"))
        nearest = both.groupBy("a").agg(F.min(order).alias("best"))
        to = nearest.select(F.col("a").alias("node"), F.least("best", own)["node"].alias("root"))
        to = materialize(to, f"{folder}/pointers-{step}")
        pointers.append(to)
        moved = edges.join(to.select(F.col("node").alias("a"), F.col("root").alias("x")), "a")
        moved = moved.join(to.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        moved = moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        edges = materialize(moved, f"{folder}/edges-{step + 1}")
    if not pointers:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = pointers.pop()
    while pointers:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("end"))
        found = pointers.pop().join(later, "root", "left").select("node", F.coalesce("end", "root").alias("root"))
    return found
