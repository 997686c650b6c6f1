"""Work that must not grow faster than the tables: hits, month labels, key checks and file batches.

All rows are made up for these tests.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from playstar.operators import approx, graph, pairs, quality, star
from playstar.plans import releases


def test_plays_of_a_hit_are_joined_in_parts(spark):
    events = spark.range(1000).select(F.col("id").alias("start_time"), F.when(F.col("id") < 900, "hit").otherwise("rare").alias("song"), F.lit("a").alias("artist"))
    songs = spark.createDataFrame([("hit", "a", "S1"), ("hit", "a", "S2"), ("rare", "a", "S3")], "song string, artist string, song_id string")
    e, s = star.in_parts(events, songs, 100)
    parts = Counter((r.song, r.part) for r in e.collect())
    assert len(parts) == 10 and max(parts.values()) < 200
    plain = events.join(songs, ["song", "artist"])
    got = e.join(s, ["song", "artist", "part"]).select(plain.columns)
    assert got.count() == plain.count() == 1900 and got.exceptAll(plain).isEmpty()


def test_more_plays_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(star, "PLAYS_PER_TASK", 50)
    time = F.timestamp_seconds(F.col("id") % 900).cast("timestamp_ntz").alias("ts")
    events = spark.range(1000).select(time, F.lit(1).alias("userId"), F.lit("free").alias("level"), F.lit(1).alias("sessionId"), F.lit("x").alias("location"), F.lit("y").alias("userAgent"), F.concat(F.lit("s"), F.col("id") % 100).alias("song"), F.lit("a").alias("artist"))
    songs = spark.range(200).select(F.concat(F.lit("s"), F.col("id") % 100).alias("title"), F.lit("a").alias("artist_name"), F.lit("S").alias("song_id"), F.lit("A").alias("artist_id"))
    rows = star.songplay_rows(events, songs)
    assert rows.rdd.getNumPartitions() == 20 and rows.count() == 900
    fact = star.fact_songplays(events, songs, 5)
    assert sorted(r.songplay_id for r in fact.collect()) == list(range(5, 905))


def test_plays_of_new_songs_are_found_in_place(spark):
    events = spark.range(1000).select("id", F.concat(F.lit("s"), F.col("id") % 100).alias("song"), F.lit("a").alias("artist"))
    songs = spark.createDataFrame([("s7", "a"), ("s7", "a"), ("s8", "b"), (None, "a")], "title string, artist_name string")
    heard = releases.plays_of(events, songs)
    assert "BroadcastHashJoin" in heard._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in heard.collect()) == list(range(7, 1000, 100))


def test_key_checks_read_the_fact_once(spark):
    time = F.lit("2024-01-01").cast("timestamp_ntz")
    n = F.col("id")
    plays = spark.range(1234).select((n % 3).cast("int").alias("user_id"), F.when(n > 0, "S").alias("song_id"), F.lit("A").alias("artist_id"), time.alias("start_time"))
    users, songs = spark.createDataFrame([(0,), (None,)], "user_id int"), spark.createDataFrame([("T",)], "song_id string")
    artists, times = spark.createDataFrame([("A",)], "artist_id string"), spark.range(1).select(time.alias("start_time"))
    orphans = quality.orphan_fact_keys(plays, users, songs, artists, times)
    assert orphans._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1234") == 1
    assert {r.dimension: r.orphans for r in orphans.collect()} == {"users": 822, "songs": 1233, "artists": 0, "times": 0}


def test_artists_are_compared_in_blocks(spark):
    plays = {(a, u) for u in range(60) for a in range(24) if (u * 7 + a * a) % 5 < 2 or a == u % 24}
    listeners = {f"A{a}": {u for b, u in plays if a == b} for a in range(24)}
    rows = spark.createDataFrame([(f"A{a}", u) for a, u in plays] * 2, "artist_id string, user_id int")
    got = sorted(tuple(r) for r in pairs.artist_similarity(rows, 3, block_entries=40).collect())
    want = []
    for a, mine in listeners.items():
        scored = sorted((-len(mine & other) / len(mine | other), b) for b, other in listeners.items() if b != a and mine & other)
        want += [(a, rank, b, -score) for rank, (score, b) in enumerate(scored[:3], 1)]
    assert got == sorted(want)


def test_block_holds_few_pairs_at_a_time():
    left = np.array([u << 32 | a for a in range(5) for u in range(a, 40)])
    right = np.array([u << 32 | a for a in range(5, 9) for u in range(a, 40)])
    few, many = (sorted(zip(*pairs.closest_in_block(left, right, 2, cells))) for cells in (3, 1 << 20))
    assert few == many and few[0] == (0, 5, 35 / 40) and len(few) == 10


def test_rank_of_closed_loops_settles_in_few_steps(spark):
    edges = [("a", "a"), ("b", "c"), ("c", "b"), ("d", "a"), ("d", "b"), ("e", "d")]
    transitions = spark.createDataFrame([(x, x, y, y, 1) for x, y in edges], "from_artist string, from_song string, to_artist string, to_song string, transitions bigint")
    got = {r.song: r.rank for r in graph.pagerank(transitions, max_iterations=30).collect()}
    e = 0.03
    d = e + 0.85 * e
    a = (0.03 + 0.425 * d) / 0.15
    b = (0.03 + 0.425 * d + 0.85 * 0.03) / (1 - 0.85**2)
    want = {"a": a, "b": b, "c": 0.03 + 0.85 * b, "d": d, "e": e}
    assert all(abs(got[s] - want[s]) < 1e-9 for s in want)


def test_listener_sketches_of_small_songs_stay_small(spark):
    plays = spark.range(30_000).select(F.when(F.col("id") < 20_000, "hit").otherwise(F.concat(F.lit("s"), F.col("id") % 1000)).alias("song_id"), F.col("id").cast("int").alias("user_id"))
    listeners = approx.approx_listeners_per_song(plays)
    # Aggregates with fixed registers hold them all for every song.
    assert "ObjectHashAggregate" in listeners._jdf.queryExecution().executedPlan().toString()
    got = {r.song_id: r.listeners for r in listeners.collect()}
    assert abs(got.pop("hit") - 20_000) < 1000 and set(got.values()) == {10} and len(got) == 1000
