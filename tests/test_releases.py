"""Nightly releases equal a full build over the same input, whatever stops or repeats them."""

from __future__ import annotations

import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playstar.operators import loaders, staging, star
from playstar.plans import releases
from playstar.schemas import EVENT_NAMES, SONG_NAMES, SONGPLAY_KEY
from playstar.sources.tables import read_table


def multiset(df):
    return Counter(map(tuple, df.collect()))


def ids(tables):
    rows = {tuple(r[c] for c in SONGPLAY_KEY): r["songplay_id"] for r in tables["songplays"].collect()}
    assert len(set(rows.values())) == len(rows) == tables["songplays"].count()
    return rows


def start(spark, folder, root):
    store = releases.Releases(spark, str(root))
    releases.first_release(store, staging.stage_events(read_table(spark, folder, "play_log"), keep=["log_file"])[0], staging.staged_songs(read_table(spark, folder, "song_catalog")))
    return store


def test_releases_equal_a_full_build(spark, sf001, tmp_path, monkeypatch):
    paths = loaders.jsonpaths(read_table(spark, sf001, "log_paths"))
    lines = read_table(spark, sf001, "log_lines").unionByName(read_table(spark, sf001, "resent_log_lines"))
    files = read_table(spark, sf001, "song_files").unionByName(read_table(spark, sf001, "late_song_files"))
    files = files.unionAll(spark.createDataFrame([("cut off.json", '{"song_id": ')], files.schema))
    store = start(spark, sf001, tmp_path / "a")
    old = store.tables()
    before, old_users = ids(old), old["users"].count()

    # The run stops while it writes the users: readers still see the old star as a whole.
    def stop(events):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(star, "dim_users", stop)
        with pytest.raises(KeyboardInterrupt):
            releases.apply_deliveries(store, "night", lines, paths, files)
    assert store.newest()[0] == 1 and ids(store.tables()) == before

    # Started again, it keeps what was finished and doesn't parse the files again.
    with monkeypatch.context() as m:
        m.setattr(loaders, "load_events", stop)
        m.setattr(loaders, "load_songs", stop)
        releases.apply_deliveries(store, "night", lines, paths, files)
    new = store.tables()
    after = ids(new)
    resent = lines.select(F.col("file_path").alias("log_file")).distinct()
    staged = old["staging_events"].join(resent, "log_file", "left_anti").select(EVENT_NAMES).unionByName(loaders.load_events(lines, paths)[0]).checkpoint()
    songs = old["staging_songs"].select(SONG_NAMES).unionByName(loaders.load_songs(files)[0]).checkpoint()
    want = {
        "staging_events": staged, "staging_songs": songs, "users": star.dim_users(staged), "times": star.dim_times(staged),
        "songs": star.dim_songs(songs), "artists": star.dim_artists(songs),
    }
    for table, rows in want.items():
        assert multiset(new[table].select(rows.columns)) == multiset(rows), table
    assert set(after) == set(multiset(star.songplay_rows(staged, songs)))
    assert all(before[k] == n if k in before else n > max(before.values()) for k, n in after.items())
    assert set(after) - set(before)
    assert new["log_quarantine"].count() == loaders.load_events(lines, paths)[1].count()
    assert new["song_quarantine"].where("file_path = 'cut off.json' and reason = 'not_json'").count() == 1
    assert old["users"].count() == old_users  # readers of the old release aren't disturbed

    # The same deliveries again, now in two nights and the other way round.
    counts = {t: new[t].count() for t in releases.TABLES}
    releases.apply_deliveries(store, "songs again", lines.limit(0), paths, files)
    releases.apply_deliveries(store, "logs again", lines, paths, files.limit(0))
    assert ids(store.tables()) == after and {t: x.count() for t, x in store.tables().items()} == counts

    store.remove_replaced()
    left = {f.rpartition("/")[0] for f in glob.glob(f"{tmp_path}/a/runs/**/*.parquet", recursive=True)}
    assert left == {f.removeprefix("file:") for f in store.newest()[1].values()}


def test_order_of_deliveries_changes_only_ids(spark, sf001, tmp_path):
    paths = loaders.jsonpaths(read_table(spark, sf001, "log_paths"))
    lines, files = read_table(spark, sf001, "resent_log_lines"), read_table(spark, sf001, "late_song_files")
    results = []
    for order in ("logs first", "songs first"):
        store = start(spark, sf001, tmp_path / order.replace(" ", "-"))
        steps = [(lines, files.limit(0)), (lines.limit(0), files)]
        for night, (some_lines, some_files) in enumerate(steps if order == "logs first" else steps[::-1]):
            releases.apply_deliveries(store, str(night), some_lines, paths, some_files)
        results.append(ids(store.tables()).keys())
    assert results[0] == results[1]
