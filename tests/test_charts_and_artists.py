"""Charts, busiest moments, artists and column profiles against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from playstar.operators import activity, artists, charts, quality
from playstar.operators.components import connected
from playstar.schemas import SONG_NAMES, STAGING_EVENTS, STAGING_SONGS

MONDAY = dt.datetime(2024, 12, 30)


def test_weekly_chart_with_gaps(spark):
    def play(week, song, n, hour=0):
        return [(MONDAY + dt.timedelta(days=7 * week, hours=hour), song)] * n

    rows = play(0, "b", 3) + play(0, "a", 3, 167) + play(0, "c", 1) + play(1, "c", 5) + play(1, "a", 1) + play(3, "a", 2) + play(3, "d", 1) + play(3, "b", 2)
    rows += [(None, "a"), (MONDAY, None)]
    got = charts.weekly_song_chart(spark.createDataFrame(rows, "start_time timestamp_ntz, song_id string"), length=2)
    day = [(MONDAY + dt.timedelta(days=7 * k)).date() for k in range(4)]
    assert sorted(map(tuple, got.collect())) == [
        (day[0], 1, "a", 3, None, 1, 1), (day[0], 2, "b", 3, None, 2, 1),
        (day[1], 1, "c", 5, None, 1, 1), (day[1], 2, "a", 1, 1, 1, 2),
        (day[3], 1, "a", 2, None, 1, 3), (day[3], 2, "b", 2, None, 2, 2),
    ]


def events(spark, rows):
    """Staged events from dicts; columns not named are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in STAGING_EVENTS.fieldNames()) for r in rows], STAGING_EVENTS)


def test_peak_streams_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [{"page": "NextSong", "ts": MONDAY + dt.timedelta(milliseconds=rng.randrange(0, 3 * 86_400_000, 250_000)), "length": Decimal(rng.choice(["250", "250.00001", "9999.99999", "500"])), "userId": k % 9 or None} for k in range(150)]
    rows += [{"page": "NextSong", "ts": MONDAY + dt.timedelta(days=8, hours=22), "length": Decimal("9000"), "userId": 1}]  # runs past midnight alone
    rows += [{"page": "NextSong", "ts": MONDAY + dt.timedelta(days=12, hours=23), "length": Decimal("3600"), "userId": 1}]  # ends at midnight
    odd = [dict(rows[0], itemInSession=5), rows[1], dict(rows[0], page="Home"), dict(rows[0], length=None), dict(rows[0], ts=None), dict(rows[0], length=Decimal(0))]
    spans = {(r["ts"], r["ts"] + dt.timedelta(microseconds=int(r["length"] * 1_000_000)), r["userId"]) for r in rows}
    want = {}
    moments = {s[0] for s in spans} | {dt.datetime.combine(s[1].date(), dt.time()) for s in spans}
    for at in sorted(moments):
        n = sum(s[0] <= at < s[1] for s in spans)
        if n > want.get(at.date(), (0, None))[0]:
            want[at.date()] = (n, at)
    got = {r["day"]: (r["peak_streams"], r["peak_at"]) for r in charts.peak_concurrent_streams(events(spark, rows + odd)).collect()}
    assert got == want
    assert charts.peak_concurrent_streams(events(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)] + [("s", f"s{i}") for i in range(50)] + [("x", "x"), (None, "x")]
    random.Random(1).shuffle(edges)
    parts = defaultdict(set)
    for r in connected(spark.createDataFrame(edges, "a string, b string")).collect():
        parts[r["part"]].add(r["node"])
    assert {p: len(n) for p, n in parts.items()} == {"c000": 61, "s": 51, "x": 1}


def test_artists_join_over_shared_names(spark):
    named = [("A1", "Beyoncé"), ("A2", " BEYONCÉ "), ("A2", "Bee"), ("A3", "bee"), ("A4", " "), ("A5", None), ("A6", ""), (None, "Bee"), ("A1", "Beyoncé")]
    songs = spark.createDataFrame([tuple({"artist_id": i, "artist_name": n}.get(c) for c in SONG_NAMES) for i, n in named], STAGING_SONGS)
    key = "start_time timestamp_ntz, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string"
    plays = [(MONDAY, 1, "free", s, a, 1, None, "x") for s, a in (("S1", "A1"), ("S2", "A3"), ("S3", "A4"))] + [(MONDAY, None, "free", "S1", "A2", 1, None, "x")]
    got = {r["artist"]: tuple(r)[1:] for r in artists.resolve_artists(songs, spark.createDataFrame(plays, key)).collect()}
    assert got == {
        "A1": (["A1", "A2", "A3"], sorted({"Beyoncé", " BEYONCÉ ", "Bee", "bee"}), 2, 1),
        "A4": (["A4"], [" "], 1, 1), "A5": (["A5"], [], 0, 0), "A6": (["A6"], [""], 0, 0),
    }


def test_profile_counts_every_column(spark):
    rows = [{"artist": a, "userId": k % 700, "length": Decimal(k % 3), "ts": MONDAY + dt.timedelta(seconds=k)} for k, a in enumerate([None, "", " \t\n", "a", "A", " "] * 500)]
    got = {r["column_name"]: r for r in quality.profile_columns(events(spark, rows), "staging_events").collect()}
    assert len(got) == 18 and all(r["rows"] == 3000 for r in got.values())
    assert tuple(got["artist"])[3:] == (500, 1000, 0, 5)
    assert tuple(got["length"])[3:] == (0, 0, 1000, 3) and tuple(got["page"])[3:] == (3000, 0, 0, 0)
    assert abs(got["userId"]["distinct_values"] - 700) <= 35 and abs(got["ts"]["distinct_values"] - 3000) <= 150
    empty = quality.profile_columns(spark.createDataFrame([], STAGING_SONGS), "staging_songs").collect()
    assert len(empty) == 10 and all(tuple(r)[2:] == (0, 0, 0, 0, 0) for r in empty)


def test_cancellations_count_though_staging_rejects_them(spark, sf001):
    log = spark.read.parquet(f"{sf001}/play_log.parquet").limit(1)
    base = {"userId": F.lit("12"), "level": F.lit("free"), "location": F.lit("x" * 80)}

    def row(page, ts, **changed):
        return log.withColumns(base | {"page": F.lit(page), "ts": F.lit(ts).cast("bigint")} | {k: F.lit(v) for k, v in changed.items()})

    end = "Cancellation Confirmation"
    rows = [row("NextSong", 1000), row("NextSong", 1000, log_file="again"), row("NextSong", 3000), row(end, 2000), row(end, 2000, level="paid"), row(end, 9000)]
    rows += [row(end, 2000, userId="12\n"), row(end, 2000, userId="99999999999"), row(end, None, userId="13"), row("Home", 5, userId="14")]
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    assert [tuple(r) for r in activity.churned_users(table).collect()] == [(12, dt.datetime(1970, 1, 1, 0, 0, 2), "paid", 1)]
