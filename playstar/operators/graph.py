"""Song graphs: which song follows which, and PageRank over that graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.config import stored
from playstar.operators.activity import session_transitions
from playstar.operators.keys import with_dense_id

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000
EDGES_PER_PART = 500_000


def next_song_transitions(events: DataFrame) -> DataFrame:
    """How often one (artist, song) directly follows another within a logged session."""
    return (
        session_transitions(events)
        .groupBy("from_artist", "from_song", "to_artist", "to_song")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def pagerank(transitions: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE,
             max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Weighted PageRank of the (artist, song) transition graph.

    Each node passes rank to its successors in proportion to edge weight;
    nodes without successors spread theirs evenly over all nodes; teleport is
    uniform. Iterates until the summed absolute change is below `tolerance`.

    Edges are partitioned by their source once and kept, so an iteration
    shuffles only ranks and what reaches each node. Its shuffle files are deleted
    when its ranks are written. Only sums come back to the driver.

    Rank caught in closed loops of songs approaches its limit slowest, by the
    factor `damping` a step. Every 12th step therefore adds all that such loops
    of 1, 2 or 4 songs would still gain, judged by the last 4 steps. On any graph
    the 8 steps between gain more than this can lose.
    """
    spark = transitions.sparkSession
    transitions = stored(transitions, "rank-transitions")  # read three times
    ends = (
        transitions.select(F.col("from_artist").alias("artist"), F.col("from_song").alias("song"))
        .unionByName(transitions.select(F.col("to_artist").alias("artist"), F.col("to_song").alias("song")))
        .distinct()
    )
    nodes = stored(with_dense_id(ends, "node", ["artist", "song"]), "rank-nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "artist string, song string, rank double")
    src = nodes.select(F.col("node").alias("src"), F.col("artist").alias("from_artist"), F.col("song").alias("from_song"))
    dst = nodes.select(F.col("node").alias("dst"), F.col("artist").alias("to_artist"), F.col("song").alias("to_song"))
    weighted = stored(transitions.join(src, ["from_artist", "from_song"]).join(dst, ["to_artist", "to_song"]).groupBy(
        "src", "dst"
    ).agg(F.sum("transitions").cast("double").alias("w")), "rank-edges")
    out_w = weighted.groupBy("src").agg(F.sum("w").alias("__out"))
    # A row without a share leads each node's own rank to it.
    own = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(None).cast("double").alias("p"))
    edges = weighted.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("__out")).alias("p")).unionByName(own)
    edges = edges.repartition(max(8, (weighted.count() + n) // EDGES_PER_PART), "src").persist()

    is_own = F.col("p").isNull()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("earlier"))
    for step in range(1, max_iterations + 1):
        flow = stored(edges.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.coalesce(F.sum(F.col("rank") * F.col("p")), F.lit(0.0)).alias("__in"),
            F.sum(F.when(is_own, F.col("rank"))).alias("__old"),
            F.sum(F.when(is_own, F.col("earlier"))).alias("earlier"),
        ), "ranks")
        # What nodes without successors hold is the rank that reached no node.
        dangling = flow.agg(F.sum("__old") - F.sum("__in")).first()[0]
        rank = F.lit((1.0 - damping) / n + damping * dangling / n) + F.lit(damping) * F.col("__in")
        change = flow.agg(F.sum(F.abs(rank - F.col("__old")))).first()[0]
        earlier = F.col("__old") if step % 12 == 9 else F.col("earlier")
        if step % 12 == 0 and change >= tolerance and step < max_iterations:
            rank += (rank - earlier) * F.lit(damping**4 / (1 - damping**4))
            earlier = F.lit(None).cast("double")
        ranks = flow.select("node", rank.alias("rank"), earlier.alias("earlier"))
        if change < tolerance:
            break
    edges.unpersist()
    return ranks.join(nodes, "node").select("artist", "song", "rank")
