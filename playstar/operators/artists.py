"""Artists under all their catalogue ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.operators.components import connected
from playstar.operators.quality import normalized_text


def resolve_artists(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """One row per real artist: ids that share a normalized name belong together, over any number of steps.

    Returns artist (the smallest id), artist_ids, names (as written), plays and
    listeners. A play that matched several records of an artist counts once.
    NULL and blank names link nothing; records without an id stay out.
    """
    named = songs.where("artist_id is not null").select("artist_id", "artist_name").distinct().checkpoint()
    spelt = named.select("artist_name").where("artist_name is not null").distinct()
    spelt = spelt.select("artist_name", normalized_text("artist_name").alias("name")).where("name != ''")
    keys = named.join(spelt, "artist_name")
    first = keys.groupBy("name").agg(F.min("artist_id").alias("b"))
    parts = connected(keys.join(first, "name").select(F.col("artist_id").alias("a"), "b"))
    artists = named.join(parts, named["artist_id"] == parts["node"], "left").withColumn("artist", F.coalesce("part", "artist_id"))
    listed = artists.groupBy("artist").agg(F.sort_array(F.collect_set("artist_id")).alias("artist_ids"), F.sort_array(F.collect_set("artist_name")).alias("names"))
    ids = artists.select("artist_id", "artist").distinct()
    plays = songplays.join(ids, "artist_id").select("artist", "start_time", "user_id", "level", "session_id", "location", "user_agent").distinct()
    by_listener = plays.groupBy("artist", "user_id").agg(F.count("*").alias("n"))
    counts = by_listener.groupBy("artist").agg(F.sum("n").alias("plays"), F.count("user_id").alias("listeners"))
    return listed.join(counts, "artist", "left").select("artist", "artist_ids", "names", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("plays", "listeners")])
