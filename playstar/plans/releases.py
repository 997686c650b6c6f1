"""A stored warehouse that changes as a whole: readers see all tables of one release or all of the next.

A release is a short list of the folder that holds each table. It is written
last and in one step, so a run that stops before that changes nothing for
readers, and the next run goes on with the tables that are finished.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.operators import loaders, star
from playstar.operators.keys import with_dense_id
from playstar.plans.commits import BatchFolders
from playstar.schemas import SONGPLAY_KEY

#: The tables of a release; the last two hold bad records with their reason.
TABLES = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "times", "log_quarantine", "song_quarantine"]


class Releases:
    """The releases of one warehouse under a shared folder. One run at a time may write, any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.lists = BatchFolders(spark, f"{self.root}/releases")
        self._made: list[str] = []

    def newest(self) -> tuple[int, dict[str, str]]:
        """Number and table folders of the newest release; (0, {}) before the first."""
        done = self.lists.committed()
        if not done:
            return 0, {}
        rows = self.spark.read.parquet(done[max(done)]).collect()  # one row per table
        return max(done), {r["table_name"]: r["folder"] for r in rows}

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the newest release. They stay as they are when a newer one appears."""
        return {table: self.spark.read.parquet(folder) for table, folder in self.newest()[1].items()}

    def finished(self, run: str, table: str, rows: Callable[[], DataFrame]) -> str:
        """The folder of a table that a run writes for the next release; rows() is only called if it isn't there yet."""
        store = BatchFolders(self.spark, f"{self.root}/runs/{self.newest()[0] + 1:06d}-{run}/{table}")
        if not store.committed():
            store.write_once(rows(), 0)
            self._made.append(store.committed()[0])
        return store.committed()[0]

    def publish(self, folders: dict[str, str]) -> None:
        """Make these table folders the newest release."""
        rows = self.spark.createDataFrame([(t, folders[t]) for t in TABLES], "table_name string, folder string")
        self.lists.write_once(rows.coalesce(1), self.newest()[0] + 1)

    def remove_replaced(self) -> None:
        """Delete table folders that this object wrote and the newest release doesn't use.

        Call it when no reader of an earlier release is left. Folders of other
        processes stay; the storage's retention policy removes them.
        """
        used = set(self.newest()[1].values())
        for folder in [f for f in self._made if f not in used]:
            self.lists.delete(folder)
            self._made.remove(folder)


def first_release(releases: Releases, events: DataFrame, songs: DataFrame) -> None:
    """Build the star over staged events (with their log_file) and songs, and publish it with them."""
    read = releases.spark.read.parquet
    done = {"staging_events": releases.finished("first", "staging_events", lambda: events)}
    done["staging_songs"] = releases.finished("first", "staging_songs", lambda: songs.withColumn("file_path", F.lit(None).cast("string")))
    events, songs = read(done["staging_events"]), read(done["staging_songs"])
    builders = {
        "songplays": lambda: star.fact_songplays(events, songs), "users": lambda: star.dim_users(events), "times": lambda: star.dim_times(events),
        "songs": lambda: star.dim_songs(songs), "artists": lambda: star.dim_artists(songs),
        "log_quarantine": lambda: releases.spark.createDataFrame([], "file_path string, line_no bigint, line string, reason string, column_name string"),
        "song_quarantine": lambda: releases.spark.createDataFrame([], "file_path string, content string, reason string, column_name string"),
    }
    releases.publish(done | {t: releases.finished("first", t, rows) for t, rows in builders.items()})


def _alike(a: DataFrame, b: DataFrame, columns: list[str]) -> list[Column]:
    return [a[c].eqNullSafe(b[c]) for c in columns]


def _without(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of a that no row of b equals in some columns, NULLs equal."""
    return a.join(b, _alike(a, b, columns), "left_anti")


def plays_of(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The events that can match some of a few songs, found without shuffling the events."""
    names = songs.select(F.xxhash64("title", "artist_name").alias("name")).distinct()
    return events.join(F.broadcast(names), F.xxhash64("song", "artist") == F.col("name"), "left_semi")


def apply_deliveries(releases: Releases, run: str, log_lines: DataFrame, paths: list[str], song_files: DataFrame) -> None:
    """Bring waiting log and catalogue files into the warehouse and publish the result as one release.

    A log file takes the place of an earlier version of it, catalogue files add
    their songs. Songplays that stay keep their ids, new ones get ids above
    the largest so far. `run` names these deliveries: a run that was stopped and is
    started again under its name goes on with what it had finished. Deliveries
    that are applied again change nothing.
    """
    read, old = releases.spark.read.parquet, releases.tables()
    done: dict[str, str] = {}

    def table(name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        done[name] = releases.finished(run, name, rows)
        return read(done[name])

    logs = cache(lambda: loaders.load_events(log_lines, paths, keep_file=True, reuse=True))
    catalogue = cache(lambda: loaders.load_songs(song_files, keep_file=True, reuse=True))
    files = log_lines.select("file_path").distinct()
    log_files = files.withColumnRenamed("file_path", "log_file")

    table("log_quarantine", lambda: old["log_quarantine"].join(files, "file_path", "left_anti").unionByName(logs()[1]))
    known_bad = old["song_quarantine"]
    table("song_quarantine", lambda: known_bad.unionByName(_without(catalogue()[1].distinct(), known_bad, known_bad.columns)))

    new_events = table("delivered_events", lambda: logs()[0].withColumnRenamed("file_path", "log_file"))
    events = table("staging_events", lambda: old["staging_events"].join(log_files, "log_file", "left_anti").unionByName(new_events))
    known = old["staging_songs"]
    new_songs = table("delivered_songs", lambda: _without(catalogue()[0].distinct(), known, known.columns))
    songs = table("staging_songs", lambda: known.unionByName(new_songs))

    def songplays() -> DataFrame:
        withdrawn = old["staging_events"].join(log_files, "log_file", "left_semi")
        # Only events of the same time, listener and session can support a withdrawn play.
        moments = withdrawn.select("ts", "userId", "sessionId").distinct()
        support = star.songplay_rows(events.join(moments, _alike(events, moments, moments.columns), "left_semi").checkpoint(), songs)
        gone = _without(star.songplay_rows(withdrawn, known), support, SONGPLAY_KEY).checkpoint()
        stored = old["songplays"]
        fresh = star.songplay_rows(new_events, songs).unionByName(star.songplay_rows(plays_of(events, new_songs), new_songs)).distinct()
        fresh = _without(fresh, stored, SONGPLAY_KEY).checkpoint()
        top = stored.agg(F.max("songplay_id")).first()[0]
        numbered = with_dense_id(fresh, "songplay_id", SONGPLAY_KEY, 0 if top is None else top + 1)
        return _without(stored, gone, SONGPLAY_KEY).unionByName(numbered)

    table("songplays", songplays)
    table("users", lambda: star.dim_users(events))
    table("times", lambda: star.dim_times(events))
    table("songs", lambda: star.dim_songs(songs))
    table("artists", lambda: star.dim_artists(songs))
    releases.publish(done)
