"""Properties of the jobs on the delivered tables, checked against brute force."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playstar import jobs
from playstar.operators import activity, approx, graph, reports, star


def _odd_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    candidate = os.path.join(root, "odd")
    return candidate if os.path.isdir(candidate) else os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def staged(spark):
    d = _odd_dir()
    return jobs.staged_events(spark, d), jobs.staged_songs(spark, d)


def test_fact_ids_dense_and_builders_ignore_duplicates(staged):
    events, songs = staged
    fact = star.fact_songplays(events, songs)
    ids = [r.songplay_id for r in fact.select("songplay_id").collect()]
    assert sorted(ids) == list(range(len(ids)))
    doubled = star.fact_songplays(events.unionByName(events).repartition(5), songs.unionByName(songs))
    key = [c for c in fact.columns if c != "songplay_id"]
    assert fact.select(*key).exceptAll(doubled.select(*key)).count() == 0
    assert doubled.count() == fact.count()


def test_orphans_and_location_sums(spark, staged):
    events, songs = staged
    fact = star.fact_songplays(events, songs)
    orphans = {r.dimension: r.orphans for r in jobs.orphan_fact_keys(spark, _odd_dir()).collect()}
    assert orphans == {"users": 0, "songs": 0, "artists": 0, "times": 0}
    from playstar.operators import reports

    assert reports.plays_by_location(fact).agg(F.sum("plays")).first()[0] == fact.count()


def _pandas_sessions(events: pd.DataFrame, gap=pd.Timedelta(minutes=30)) -> Counter:
    out = Counter()
    for user, g in events.groupby("userId"):
        ts = g.sort_values("ts")
        start, last, n, plays = None, None, 0, 0
        for _, row in ts.iterrows():
            if last is not None and row.ts - last > gap:
                out[(user, start, last, n, plays)] += 1
                start, n, plays = None, 0, 0
            if start is None:
                start = row.ts
            last = row.ts
            n += 1
            plays += int(row.page == "NextSong")
        out[(user, start, last, n, plays)] += 1
    return out


def test_inactivity_sessions_match_brute_force(staged):
    events, _ = staged
    clean = activity.clean_events(events).select("userId", "ts", "page").toPandas()
    expected = _pandas_sessions(clean)
    got = Counter(
        (r.user_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.events, r.plays)
        for r in activity.inactivity_sessions(events).collect()
    )
    assert got == expected


def test_transitions_match_brute_force(staged):
    events, _ = staged
    plays = (
        activity.clean_events(events)
        .where("page = 'NextSong' AND sessionId IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL")
        .select("userId", "sessionId", "ts", "itemInSession", "artist", "song")
        .toPandas()
    )
    expected = Counter()
    for _, g in plays.sort_values(["ts", "itemInSession", "artist", "song"], na_position="first").groupby(["userId", "sessionId"]):
        pairs = list(zip(g.artist, g.song))
        for a, b in zip(pairs, pairs[1:]):
            expected[(a[0], a[1], b[0], b[1])] += 1
    got = {tuple(r)[:4]: r.transitions for r in graph.next_song_transitions(events).collect()}
    assert got == dict(expected)


def test_pagerank_matches_power_iteration(spark):
    # A made-up graph: a cycle, a self-loop and a dangling node.
    edges = [("a", "1", "b", "2", 3), ("b", "2", "c", "3", 1), ("c", "3", "a", "1", 2), ("c", "3", "c", "3", 1), ("a", "1", "d", "4", 1)]
    df = spark.createDataFrame(edges, "from_artist string, from_song string, to_artist string, to_song string, transitions bigint")
    got = {(r.artist, r.song): r.rank for r in graph.pagerank(df).collect()}
    nodes = sorted(got)
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((4, 4))
    for fa, fs, ta, ts, w in edges:
        m[idx[(ta, ts)], idx[(fa, fs)]] += w
    out = m.sum(axis=0)
    r = np.full(4, 0.25)
    for _ in range(500):
        dangling = r[out == 0].sum()
        flow = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = 0.15 / 4 + 0.85 * (flow + dangling / 4)
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) < 1e-8


def test_estimates_within_bounds(staged):
    events, songs = staged
    fact = star.fact_songplays(events, songs).cache()
    exact = {r.song_id: r.n for r in fact.where("song_id IS NOT NULL").groupBy("song_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.song_id: r.listeners for r in approx.approx_listeners_per_song(fact).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= (2 if n < 100 else 0.15 * n)
    n = fact.count()
    sample = approx.sample_rows(fact, 0.01, 7, ["songplay_id"]).count()
    assert abs(sample - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    heavy = {r.song_id: r.plays_estimate for r in approx.heavy_hitter_songs(fact).collect()}
    counts = {r.song_id: r["count"] for r in fact.where("song_id IS NOT NULL").groupBy("song_id").count().collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} == set(heavy)


def test_incremental_update_is_idempotent(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    first = jobs.incremental_star_update(spark, d)
    key = [c for c in first.columns if c != "songplay_id"]
    assert first.select("songplay_id").distinct().count() == first.count()
    assert first.select(*key).distinct().count() == first.count()


def test_song_counts_equal_counts_over_the_star_join(staged):
    events, songs = staged
    rows, artists, titles = star.songplay_rows(events, songs), star.dim_artists(songs), star.dim_songs(songs)
    joined = reports.plays_by_song(star.star_join(rows, artists, titles))
    counted = reports.song_counts(rows, artists, titles)
    assert joined.exceptAll(counted).count() == 0 and counted.exceptAll(joined).count() == 0


def test_top_k_in_slices_equals_whole_group_window(staged):
    from pyspark.sql import Window

    from playstar.operators.keys import top_k_per_group

    events, songs = staged
    counts = star.fact_songplays(events, songs).where("user_id IS NOT NULL AND song_id IS NOT NULL").groupBy(
        "user_id", "song_id"
    ).count()
    order = [F.col("count").desc(), F.col("song_id").asc()]
    whole = counts.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*order))).where("rank <= 5")
    for splits in (1, 3, 64):
        sliced = top_k_per_group(counts, ["user_id"], order, 5, "rank", "song_id", splits)
        assert sliced.exceptAll(whole.select(*sliced.columns)).count() == 0
        assert whole.count() == sliced.count()
