"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.texts import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, part): nodes of edges(a, b) with the same part are connected.

    Each round, every node joins its neighbour (or itself) with the lowest hash
    in that round, and the graph shrinks to what remains between the joined
    groups. Random hashes shrink long chains as fast as stars, so the number of
    rounds grows with the logarithm of the size. An empty graph has no nodes.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    parts = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("part", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionAll(edges.select("b", "a"))
        lowest = F.min_by(F.col("x"), F.struct(F.xxhash64(F.lit(turn), "x"), "x"))
        near = both.select(F.col("a").alias("of"), F.explode(F.array("a", "b")).alias("x"))
        to = stored(near.groupBy("of").agg(lowest.alias("to")), "component-steps")
        parts = parts.join(to, F.col("part") == F.col("of"), "left").select("node", F.coalesce("to", "part").alias("part"))
        left, right = to.toDF("a", "x"), to.toDF("b", "y")
        edges = stored(edges.join(left, "a").join(right, "b").where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        turn += 1
    return stored(parts, "components")
