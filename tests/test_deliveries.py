"""Changes to a stored warehouse equal a full build over the same input, and applying them again changes nothing."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playstar.operators import loaders, staging, star
from playstar.plans import  warehouse
from playstar.schemas import  SONGPLAY_KEY
from playstar.sources.tables import read_table


def multiset(df):
    return Counter(map(tuple, df.collect()))


def same(a, b):
    return multiset(a) == multiset(b.select(a.columns))


def ids(wh):
    rows = {tuple(r)[1:]: r["songplay_id"] for r in wh.read("songplays").collect()}
    assert len(set(rows.values())) == len(rows) == wh.row_count("songplays")
    return rows


@pytest.fixture
def stored(spark, sf001, tmp_path):
    """A star over the parsed log and catalogue, with its database name."""
    wh = warehouse.Warehouse(spark, f"t_{tmp_path.name.replace('-', '_')}", str(tmp_path / "wh"))
    wh.replace("staging_events", staging.stage_events(read_table(spark, sf001, "play_log"), keep=["log_file"])[0])
    wh.replace("staging_songs", staging.staged_songs(read_table(spark, sf001, "song_catalog")))
    warehouse.build_star(wh)
    return wh


def jsonpaths(spark, folder):
    return loaders.jsonpaths(read_table(spark, folder, "log_paths"))


def test_keyed_star_never_repeats_a_play(spark, stored):
    warehouse.build_keyed_star(stored)
    plays = stored.read("songplays")
    events, songs = stored.read("staging_events"), stored.read("staging_songs").collect()
    best = {}
    for s in songs:
        if s.title is not None and s.artist_name is not None:
            rank = (s.song_id is None, s.song_id, s.artist_id is None, s.artist_id or "")
            best[s.title, s.artist_name] = min(rank, best.get((s.title, s.artist_name), rank))
    want = {(e.ts, e.userId, e.level, m[1], m[3] or None, e.sessionId, e.location, e.userAgent) for e in events.collect() if (m := best.get((e.song, e.artist)))}
    assert Counter(want) == multiset(plays.select(SONGPLAY_KEY))
    for table, key in {"users": "user_id", "songs": "song_id", "artists": "artist_id", "times": "start_time"}.items():
        assert plays.join(stored.read(table).select(key), key).count() == plays.where(F.col(key).isNotNull()).count()


def write(path, texts):
    for name, text in texts.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_text(text)
