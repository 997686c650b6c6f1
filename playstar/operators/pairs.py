"""Pairs of items that share a group, counted without a hot group in one task.

Co-occurrence needs every pair of distinct items inside a group (songs of a
session, artists of a listener), and the exact answer has that many pairs.
What must not happen is one group's pairs landing in a single task. Items of a
group are therefore dealt into blocks of at most ``block_size``; each pair of
blocks of a group becomes its own join key, so a group with n items spreads
its n²/2 pairs over (n / block_size)² / 2 tasks' worth of keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.keys import with_position

BLOCK_SIZE = 256
# Artists and their listeners are compared in blocks of about this many (artist, listener) entries, which one task holds twice.
BLOCK_ENTRIES = 4_000_000
CHUNK_ENTRIES = 50_000
MIN_BLOCKS = 8


def pair_counts(df: DataFrame, group: list[str], item: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """(item_a, item_b, groups): distinct groups holding both items, item_a < item_b."""
    members = df.select(*group, item).where(F.col(item).isNotNull()).distinct()
    sizes = members.groupBy(*group).agg(F.count(F.lit(1)).alias("__size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("__size") / F.lit(block_size)).cast("int"))
    dealt = members.join(sizes.where(F.col("__size") >= 2), group).select(
        *group, item, blocks.alias("__blocks"),
        F.pmod(F.xxhash64(F.col(item)), blocks).cast("int").alias("__block"),
    )
    left = dealt.select(
        *group, F.col(item).alias("item_a"), F.col("__block").alias("__i"),
        F.explode(F.sequence(F.col("__block"), F.col("__blocks") - 1)).alias("__j"),
    )
    right = dealt.select(
        *group, F.col(item).alias("item_b"), F.col("__block").alias("__j"),
        F.explode(F.sequence(F.lit(0), F.col("__block"))).alias("__i"),
    )
    pairs = left.join(right, [*group, "__i", "__j"]).where(
        (F.col("__i") < F.col("__j")) | (F.col("item_a") < F.col("item_b"))
    )
    ordered = pairs.select(
        F.least("item_a", "item_b").alias("item_a"), F.greatest("item_a", "item_b").alias("item_b")
    )
    return ordered.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))


def song_cooccurrence(songplays: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Pairs of song ids played in at least `min_sessions` common (user_id, session_id) sessions."""
    plays = songplays.where(
        F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("song_id").isNotNull()
    )
    counts = pair_counts(plays, ["user_id", "session_id"], "song_id")
    return counts.where(F.col("groups") >= min_sessions).select(
        F.col("item_a").alias("song_a"), F.col("item_b").alias("song_b"), F.col("groups").alias("sessions")
    )


def artist_similarity(songplays: DataFrame, k: int = 5, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Each artist's k artists with the largest Jaccard overlap of listener sets; ties to the smaller id.

    Artists are dealt into blocks. One task compares all artists of a block with
    all of another (see ``closest_in_block``), so pairs of artists are counted in
    memory and only each artist's k best of a block are shuffled.
    """
    plays = songplays.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
    listeners = plays.select("artist_id", "user_id").distinct().checkpoint()
    # Numbered in the order of their ids, as ties go to the smaller one.
    ids = with_position(listeners.select("artist_id").distinct(), "artist", [F.col("artist_id")]).checkpoint()
    blocks = max(MIN_BLOCKS, -(-listeners.count() // block_entries))
    packed = F.shiftleft(F.col("user_id").cast("long"), 32).bitwiseOR(F.col("artist"))
    chunk = F.pmod(F.xxhash64("user_id"), F.lit(max(1, block_entries // CHUNK_ENTRIES)))
    entries = listeners.join(ids, "artist_id").groupBy((F.col("artist") % blocks).alias("block"), chunk.alias("chunk"))
    chunks = entries.agg(F.collect_list(packed).alias("entries")).checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = chunks.select(F.col("block").alias("i"), every.alias("j"), F.lit(True).alias("is_left"), "entries")
    right = chunks.select(every.alias("i"), F.col("block").alias("j"), F.lit(False).alias("is_left"), "entries")

    def closest(cell: pa.Table) -> pa.Table:
        def side(is_left: bool) -> np.ndarray:
            rows = cell.filter(pc.equal(cell["is_left"], is_left))
            return pc.list_flatten(rows["entries"]).to_numpy()

        return pa.table(dict(zip(("artist", "similar", "jaccard"), closest_in_block(side(True), side(False), k))))

    near = left.unionByName(right).groupBy("i", "j").applyInArrow(closest, "artist long, similar long, jaccard double")
    best = Window.partitionBy("artist").orderBy(F.col("jaccard").desc(), "similar")  # k rows of each block
    top = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    similar = ids.select(F.col("artist").alias("similar"), F.col("artist_id").alias("similar_artist_id"))
    return top.join(ids, "artist").join(similar, "similar").select("artist_id", "rank", "similar_artist_id", "jaccard")


def closest_in_block(left: np.ndarray, right: np.ndarray, k: int, cells: int = 1 << 22) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(artist, similar artist, Jaccard overlap): for each artist in `left`, the k closest in `right` that share a listener.

    Both hold one number for each artist and listener, listener * 2**32 + artist,
    and all listeners of their artists. About `cells` pairs are held at a time.
    """
    low = (1 << 32) - 1
    left, right = left[np.argsort(left & low, kind="stable")], np.sort(right)
    artists, starts, sizes = np.unique(left & low, return_index=True, return_counts=True)
    others, column, other_sizes = np.unique(right & low, return_inverse=True, return_counts=True)
    # The entries of a listener stand together in `right`.
    first = np.searchsorted(right, left & ~low)
    shared = np.searchsorted(right, left | low, side="right") - first
    before = np.concatenate([[0], np.cumsum(shared)])
    row = np.repeat(np.arange(len(artists)), sizes)
    found = []
    height = max(1, cells // max(1, len(others)))
    for top in range(0, len(artists), height):
        rows = min(height, len(artists) - top)
        common = np.zeros(rows * len(others), np.int64)
        at, end = starts[top], starts[top] + sizes[top:top + rows].sum()
        while at < end:
            to = min(end, max(at + 1, np.searchsorted(before, before[at] + cells, side="right") - 1))
            n = shared[at:to]
            place = np.arange(n.sum()) + np.repeat(first[at:to] - (before[at:to] - before[at]), n)
            common += np.bincount(np.repeat(row[at:to] - top, n) * len(others) + column[place], minlength=len(common))
            at = to
        common = common.reshape(rows, len(others))
        score = common / (sizes[top:top + rows, None] + other_sizes - common)
        score[artists[top:top + rows, None] == others] = 0
        for _ in range(min(k, len(others))):
            best = score.argmax(axis=1)  # the first of equal ones, so the smaller id
            value = score[np.arange(rows), best]
            some = value > 0
            found.append((artists[top:top + rows][some], others[best[some]], value[some]))
            score[np.arange(rows), best] = 0
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (artists[:0], artists[:0], np.zeros(0))
