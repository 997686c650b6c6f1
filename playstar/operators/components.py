"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(edges: DataFrame) -> DataFrame:
    """(node, part): nodes of edges(a, b) that any path connects share a part, the smallest node of them.

    Each round points every node to the smallest node within two steps of it
    until nothing changes. Long chains halve each round, and a node with very
    many neighbours is only ever aggregated, never listed.
    """
    links = edges.select("a", "b").where("a is not null and b is not null")
    both = links.unionAll(links.select("b", "a")).distinct().checkpoint()
    parts = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("part")).checkpoint()
    while True:
        near = both.join(parts, both["b"] == parts["node"]).groupBy(F.col("a").alias("node")).agg(F.min("part").alias("near"))
        # What a node's part learns, all its nodes learn.
        told = parts.join(near, "node").groupBy("part").agg(F.min(F.least("near", "part")).alias("told"))
        step = parts.join(told, "part").select("node", F.col("told").alias("part"), (F.col("told") != F.col("part")).alias("moved"))
        jump = step.select(F.col("node").alias("part"), F.col("part").alias("further"))
        step = step.join(jump, "part", "left").select("node", F.least("part", F.coalesce("further", "part")).alias("part"), "moved").checkpoint()
        parts = step.select("node", "part")
        if step.where("moved").isEmpty():
            return parts
