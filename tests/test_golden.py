"""A small hand-made log and catalogue through loading, the star and the reports.

The records below are made up for this test; each line exercises one rule.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from playstar.operators import loaders, reports, star
from playstar.plans import warehouse as wh_plan
from playstar.schemas import EVENT_NAMES

# Song line 2 repeats line 1; line 3 is the same title and artist under a new
# id; line 4 gives AR1 a second name; line 5 has a blank location; line 6 has
# NULL join keys.
SONG_LINES = [
    '{"num_songs":1,"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Ada","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":200.123455,"year":2001}',
    '{"num_songs":1,"song_id":"SO1","title":"Dawn","artist_id":"AR1","artist_name":"Ada","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":200.123455,"year":2001}',
    '{"num_songs":1,"song_id":"SO2","title":"Dawn","artist_id":"AR1","artist_name":"Ada","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":201.5,"year":0}',
    '{"num_songs":1,"song_id":"SO3","title":"Duet","artist_id":"AR1","artist_name":"Ada feat. Bo","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75,"duration":180,"year":2005}',
    '{"num_songs":1,"song_id":"SO4","title":"Noon","artist_id":"AR2","artist_name":"Cé","artist_location":"","artist_latitude":null,"duration":99.9,"year":1999,"extra":"ignored"}',
    '{"num_songs":1,"song_id":"SO5","title":null,"artist_id":"AR3","artist_name":null}',
]

# Event line 2 differs from line 1 only in a column the fact drops; in line 3
# listener 1 changes level; line 4 is logged out; line 5 misses the catalogue
# by letter case; line 6 names a song but has no listener, time or location.
EVENT_LINES = [
    '{"ts":1541289600123,"userId":"1","firstName":"Kim","lastName":"Lund","gender":"F","level":"free","artist":"Ada","song":"Dawn","length":200.12346,"page":"NextSong","sessionId":10,"itemInSession":0,"location":"Oslo","userAgent":"ua1","auth":"Logged In","method":"PUT","status":200,"registration":1540919166796.0}',
    '{"ts":1541289600123,"userId":"1","firstName":"Kim","lastName":"Lund","gender":"F","level":"free","artist":"Ada","song":"Dawn","page":"NextSong","sessionId":10,"itemInSession":1,"location":"Oslo","userAgent":"ua1","registration":1.540919166796E12}',
    '{"ts":1546218000000,"userId":"1","firstName":"Kim","lastName":"Lund","gender":"F","level":"paid","artist":"Cé","song":"Noon","page":"NextSong","sessionId":11,"location":"Oslo","userAgent":"ua1"}',
    '{"ts":1609462800000,"userId":"","level":"free","artist":null,"song":null,"page":"Home","sessionId":12,"auth":"Logged Out"}',
    '{"ts":1520735400000,"userId":2,"firstName":"Sam","lastName":"Paz","gender":"M","level":"free","artist":"ada","song":"dawn","page":"NextSong","sessionId":13,"location":"Lima","userAgent":"ua2"}',
    '{"ts":null,"userId":"","level":"free","artist":"Cé","song":"Noon","page":"Home","sessionId":14}',
]

PATHS = [f"$['{n}']" for n in EVENT_NAMES]


def _lines(spark, lines):
    return spark.createDataFrame([("f.json", i + 1, s) for i, s in enumerate(lines)], "file_path string, line_no bigint, line string")


def _files(spark, texts):
    return spark.createDataFrame([(f"s{i}.json", t) for i, t in enumerate(texts)], "file_path string, content string")


@pytest.fixture(scope="module")
def golden(spark):
    events, bad_lines = loaders.load_events(_lines(spark, EVENT_LINES), PATHS)
    songs, bad_files = loaders.load_songs(_files(spark, SONG_LINES))
    assert bad_lines.count() == 0 and bad_files.count() == 0
    return events.cache(), songs.cache()


def test_staging(golden):
    events, songs = golden
    assert events.count() == 6 and songs.count() == 6
    rows = events.collect()
    assert sorted(r.userId for r in rows if r.userId is not None) == [1, 1, 1, 2]
    assert [r.registration for r in rows if r.registration is not None] == [Decimal("1540919166796")] * 2


def test_match_and_fact(golden):
    events, songs = golden
    assert star.match_events_to_songs(events, songs).count() == 8
    fact = star.fact_songplays(events, songs).collect()
    assert sorted(r.songplay_id for r in fact) == [0, 1, 2, 3]
    got = sorted(((r.user_id or -1), r.song_id) for r in fact)
    assert got == [(-1, "SO4"), (1, "SO1"), (1, "SO2"), (1, "SO4")]


def test_dimensions(golden):
    events, songs = golden
    users = sorted((r.user_id, r.level) for r in star.dim_users(events).collect())
    assert users == [(1, "free"), (1, "paid"), (2, "free")]
    dim_songs = {r.song_id: r for r in star.dim_songs(songs).collect()}
    assert len(dim_songs) == 5 and dim_songs["SO1"].duration == Decimal("200.12346") and dim_songs["SO2"].year == 0
    artists = star.dim_artists(songs).collect()
    assert len(artists) == 4
    assert sum(1 for a in artists if a.artist_id == "AR1") == 2
    assert [a.location for a in artists if a.artist_id == "AR2"] == [""]
    assert [a.name for a in artists if a.artist_id == "AR3"] == [None]


def test_times(golden):
    events, _ = golden
    got = {r.start_time: tuple(r)[1:] for r in star.dim_times(events).collect()}
    assert got == {
        dt.datetime(2018, 3, 11, 2, 30): (2, 11, 10, 3, 2018, 0),
        dt.datetime(2018, 11, 4, 0, 0, 0, 123000): (0, 4, 44, 11, 2018, 0),
        dt.datetime(2018, 12, 31, 1, 0): (1, 31, 1, 12, 2018, 1),
        dt.datetime(2021, 1, 1, 1, 0): (1, 1, 53, 1, 2021, 5),
        None: (None,) * 6,
    }


def test_reports(golden):
    events, songs = golden
    fact = star.fact_songplays(events, songs)
    joined = star.star_join(fact, star.dim_artists(songs), star.dim_songs(songs))
    assert joined.count() == 6
    counts = reports.plays_by_song(joined)
    assert sorted(tuple(r) for r in counts.collect()) == [("Ada", "Dawn", 2), ("Ada feat. Bo", "Dawn", 2), ("Cé", "Noon", 2)]
    assert [tuple(r) for r in reports.top_song(counts).collect()] == [("Ada", "Dawn", 2)]
    locations = sorted(reports.plays_by_location(fact).collect(), key=lambda r: (r.location is None, r.location))
    assert [tuple(r) for r in locations] == [("Oslo", 3), (None, 1)]
    assert [tuple(r) for r in reports.top_location(reports.plays_by_location(fact)).collect()] == [("Oslo", 3)]
    ranked = reports.ranked_songs(counts).orderBy("position").collect()
    assert [r.position for r in ranked] == [1, 2, 3] and ranked[0].name == "Ada"


def test_append_rerun_continues_ids(spark, golden, tmp_path):
    events, songs = golden
    wh = wh_plan.Warehouse(spark, "golden_append", str(tmp_path / "wh"))
    wh_plan.load_staging(wh, events, songs, "overwrite")
    wh.create_tables(list(wh_plan.STAR_TABLES))
    first = wh_plan.build_star(wh, "append")
    second = wh_plan.build_star(wh, "append")
    assert {t: 2 * n for t, n in first.items()} == second
    ids = sorted(r.songplay_id for r in wh.read("songplays").collect())
    assert ids == list(range(8))
    star_rows = star.star_join(wh.read("songplays"), wh.read("artists"), wh.read("songs"))
    counts = {(r.name, r.title): r.plays for r in reports.plays_by_song(star_rows).collect()}
    assert set(counts.values()) == {16}


def test_replace_is_whole(spark, golden, tmp_path):
    events, songs = golden
    wh = wh_plan.Warehouse(spark, "golden_replace", str(tmp_path / "wh"))
    wh_plan.load_staging(wh, events, songs, "overwrite")
    wh_plan.build_star(wh, "overwrite")
    before = wh.row_count("songplays")
    # A failing write leaves the stored table as it was.
    broken = wh.read("songplays").selectExpr("songplay_id", "assert_true(songplay_id < 0) AS start_time")
    with pytest.raises(Exception):
        wh.replace("songplays", broken)
    assert wh.row_count("songplays") == before
