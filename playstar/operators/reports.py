"""Reports over the staging tables and the star.

Grouped counts use Spark's partial (map-side) aggregation, so a hot key such
as one very popular track is reduced to one row per task before the shuffle.
Top-k reports rank with a global ordering plus ``limit``; Spark plans that as
TakeOrderedAndProject, which keeps only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions import timeparts as tp
from playstar.operators.keys import top_k_per_group, with_position


def _plays() -> Column:
    return F.count(F.lit(1)).alias("plays")


def row_count(df: DataFrame) -> DataFrame:
    """One row, n = number of rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def plays_by_song(star: DataFrame) -> DataFrame:
    """Plays per (artist name, title) over the star join; NULL is a group of its own."""
    return star.groupBy("name", "title").agg(_plays())


def song_counts(songplays: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """plays_by_song of the star join, counted before the dimensions are joined.

    A fact row counts once for each version of its artist and song. Only one row
    per (artist, song) pair is joined, however often it was played.
    """
    keyed = songplays.where("artist_id is not null and song_id is not null").groupBy("artist_id", "song_id").agg(_plays())
    joined = keyed.join(artists.select("artist_id", "name"), "artist_id").join(songs.select("song_id", "title"), "song_id")
    return joined.groupBy("name", "title").agg(F.sum("plays").alias("plays"))


def plays_by_location(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("location").agg(_plays())


def _rank_order(keys: list[str]) -> list[Column]:
    return [F.col("plays").desc()] + [F.col(k).asc_nulls_last() for k in keys]


def top_groups(counts: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k groups with most plays, ties broken by the keys ascending, NULLs last."""
    return counts.orderBy(*_rank_order(keys)).limit(k)


def ranked_songs(song_counts: DataFrame) -> DataFrame:
    """Every (name, title) group with a unique dense position: plays descending, then keys ascending."""
    keys = ["name", "title"]
    return with_position(song_counts, "position", _rank_order(keys)).select("position", *keys, "plays")


def rank_by_plays(counts: DataFrame, keys: list[str], position: str, dtype: T.DataType) -> DataFrame:
    """Positions 1..n over a frame already cut to a few rows (a top-k); one small window."""
    w = Window.orderBy(*_rank_order(keys))
    return counts.select(F.row_number().over(w).cast(dtype).alias(position), *keys, "plays")


def top_song(song_counts: DataFrame) -> DataFrame:
    return top_groups(song_counts, ["name", "title"], 1).select("name", "title", "plays")


def top_k_songs(song_counts: DataFrame, k: int = 10) -> DataFrame:
    top = top_groups(song_counts, ["name", "title"], k)
    return rank_by_plays(top, ["name", "title"], "position", T.LongType())


def top_location(location_counts: DataFrame) -> DataFrame:
    return top_groups(location_counts, ["location"], 1).select("location", "plays")


def warehouse_report(events_staged: DataFrame, songs_staged: DataFrame, top_song_df: DataFrame, top_location_df: DataFrame) -> DataFrame:
    """One row of the four figures; the top fields are NULL when there are no plays."""
    ev = row_count(events_staged).select(F.col("n").alias("events_staged"))
    so = row_count(songs_staged).select(F.col("n").alias("songs_staged"))
    ts = top_song_df.select(
        F.col("name").alias("top_song_artist"), F.col("title").alias("top_song_title"),
        F.col("plays").alias("top_song_plays"),
    )
    tl = top_location_df.select("location", "plays").select(
        F.col("location").alias("top_location"), F.col("plays").alias("top_location_plays")
    )
    # All four inputs have at most one row; a constant key lines them up.
    key = "__one"
    one = ev.withColumn(key, F.lit(1)).join(so.withColumn(key, F.lit(1)), key)
    return (
        one.join(ts.withColumn(key, F.lit(1)), key, "left")
        .join(tl.withColumn(key, F.lit(1)), key, "left")
        .select(
            "events_staged", "songs_staged", "top_song_artist", "top_song_title",
            "top_song_plays", "top_location", "top_location_plays",
        )
    )


def plays_by_year_week(songplays: DataFrame) -> DataFrame:
    st = F.col("start_time")
    return songplays.groupBy(tp.year(st).alias("year"), tp.iso_week(st).alias("week")).agg(_plays())


def plays_by_hour(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(tp.hour(F.col("start_time")).alias("hour")).agg(_plays())


def plays_by_weekday(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(tp.weekday(F.col("start_time")).alias("weekday")).agg(_plays())


def plays_by_artist(songplays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per artist id (fact rows only, so one artist counts once)."""
    return songplays.groupBy("artist_id").agg(_plays(), F.count_distinct("user_id").alias("listeners"))


def top_artists(artist_counts: DataFrame, k: int = 10) -> DataFrame:
    top = top_groups(artist_counts, ["artist_id"], k)
    w = Window.orderBy(*_rank_order(["artist_id"]))
    return top.select(F.row_number().over(w).alias("rank"), "artist_id", "plays", "listeners")


def plays_by_level(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("level").agg(_plays(), F.count_distinct("user_id").alias("listeners"))


def plays_by_location_and_level(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy("location", "level").agg(_plays())


def user_top_songs(songplays: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most played song ids; ties go to the smaller song id.

    A listener with very many songs is ranked in slices (see
    ``keys.top_k_per_group``), never sorted whole in one task.
    """
    counts = (
        songplays.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
        .groupBy("user_id", "song_id")
        .agg(_plays())
    )
    order = [F.col("plays").desc(), F.col("song_id").asc()]
    top = top_k_per_group(counts, ["user_id"], order, k, "rank", "song_id")
    return top.select("user_id", "rank", "song_id", "plays")


# Client platform of a user agent: the first substring that occurs decides.
PLATFORM_RULES = [
    ("iPhone", "iPhone"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
]


def platform(user_agent: Column) -> Column:
    expr = F.lit("Other")
    for needle, name in reversed(PLATFORM_RULES):
        expr = F.when(user_agent.contains(needle), F.lit(name)).otherwise(expr)
    return F.when(user_agent.isNotNull(), expr)


def plays_by_platform(songplays: DataFrame) -> DataFrame:
    return songplays.groupBy(platform(F.col("user_agent")).alias("platform")).agg(_plays())


def location_state(location: Column) -> Column:
    """Text after the last ', ' of a location; NULL when the location has none."""
    return F.when(location.contains(", "), F.element_at(F.split(location, ", ", -1), -1))


def plays_by_location_rollup(songplays: DataFrame) -> DataFrame:
    """Plays per (state, location), per state, and in total; grouping tells subtotals from data NULLs."""
    with_state = songplays.select(location_state(F.col("location")).alias("state"), "location")
    return (
        with_state.rollup("state", "location")
        .agg(F.grouping_id().cast("int").alias("grouping"), _plays())
        .select("state", "location", "grouping", "plays")
    )
