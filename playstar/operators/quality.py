"""Data-quality checks of the delivered log and catalogue, and catalogue matching.

Checks that compare plays with the catalogue first count plays per
(song, artist), so a popular track becomes one row before any join.
"""

from __future__ import annotations

import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions import timeparts as tp
from playstar.operators.activity import NEXT_SONG

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _plays(events: DataFrame) -> DataFrame:
    return events.where(F.col("page") == F.lit(NEXT_SONG))


def _catalogue_keys(songs: DataFrame) -> DataFrame:
    return songs.select("title", "artist_name").where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull()
    ).distinct()


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays whose (song, artist) has no catalogue record, counted per (artist, song)."""
    counts = _plays(events).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    keys = _catalogue_keys(songs)
    cond = (counts["song"] == keys["title"]) & (counts["artist"] == keys["artist_name"])
    return counts.join(keys, cond, "left_anti").select("artist", "song", "plays")


def match_rate_by_day(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per day: plays, plays matching a catalogue record byte for byte, and their share."""
    counts = (
        _plays(events).where(F.col("ts").isNotNull())
        .groupBy(tp.calendar_day(F.col("ts")).alias("day"), "song", "artist")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    keys = _catalogue_keys(songs).withColumn("__hit", F.lit(True))
    cond = (counts["song"] == keys["title"]) & (counts["artist"] == keys["artist_name"])
    joined = counts.join(keys, cond, "left")
    return (
        joined.groupBy("day")
        .agg(F.sum("__n").alias("plays"), F.sum(F.when(F.col("__hit"), F.col("__n")).otherwise(0)).alias("matched"))
        .select(
            "day", F.col("plays").cast("bigint"), F.col("matched").cast("bigint"),
            (F.col("matched") / F.col("plays")).cast("double").alias("rate"),
        )
    )


def normalize_text_batch(s: pd.Series) -> pd.Series:
    """NFC, then full case folding, then trimmed and with white-space runs as one space."""
    out = s.str.normalize("NFC").str.casefold().str.split().str.join(" ")
    return out.where(s.notna(), None)


@F.pandas_udf(T.StringType())
def normalized_text(s: pd.Series) -> pd.Series:
    return normalize_text_batch(s)


def normalized_song_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(event, catalogue record) pairs per song id, matching title and artist after normalization.

    Normalization runs on distinct texts only: plays are counted per exact
    (song, artist) first, and the catalogue keys are distinct per record, so
    the Python step sees each spelling once.
    """
    counts = _plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull()).groupBy(
        "song", "artist"
    ).agg(F.count(F.lit(1)).alias("__n"))
    ev = counts.select(
        normalized_text("song").alias("__song"), normalized_text("artist").alias("__artist"), "__n"
    ).groupBy("__song", "__artist").agg(F.sum("__n").alias("__n"))
    spellings = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).groupBy(
        "song_id", "title", "artist_name"
    ).agg(F.count(F.lit(1)).alias("__records"))
    cat = spellings.select(
        "song_id", normalized_text("title").alias("__song"), normalized_text("artist_name").alias("__artist"), "__records"
    )
    joined = ev.join(cat, ["__song", "__artist"])
    return joined.groupBy("song_id").agg(F.sum(F.col("__n") * F.col("__records")).cast("bigint").alias("plays"))


def duplicate_log_rows(play_log: DataFrame) -> DataFrame:
    """Per log file with copies: rows, distinct rows and extra rows (all 19 columns, NULLs equal)."""
    copies = play_log.groupBy(*play_log.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_file = copies.groupBy("log_file").agg(
        F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_file.where(F.col("rows") > F.col("distinct_rows")).select(
        "log_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")
    )


def file_date(path: Column) -> Column:
    """The YYYY-MM-DD date written in a log file's name."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def late_events(play_log: DataFrame) -> DataFrame:
    """Per log file: rows whose UTC event date precedes the file's date, and the largest delay in days."""
    e = play_log.where(F.col("ts").isNotNull()).select(
        "log_file", tp.calendar_day(tp.epoch_ms_to_timestamp(F.col("ts"))).alias("__day")
    ).withColumn("file_date", file_date(F.col("log_file")))
    late = e.where(F.col("__day") < F.col("file_date"))
    return late.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max(F.datediff("file_date", "__day")).cast("int").alias("max_days_late")
    )


def artist_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids listed under two or more names, with the sorted names and the record count."""
    named = catalog.where(F.col("artist_id").isNotNull() & F.col("artist_name").isNotNull())
    names = named.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("__n"))
    return (
        names.groupBy("artist_id")
        .agg(F.count(F.lit(1)).alias("__names"), F.sort_array(F.collect_list("artist_name")).alias("names"),
             F.sum("__n").cast("bigint").alias("records"))
        .where(F.col("__names") >= 2)
        .select("artist_id", "names", "records")
    )


def duplicate_song_titles(catalog: DataFrame) -> DataFrame:
    """(title, artist name) pairs listed under two or more song ids, ids sorted."""
    named = catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("song_id").isNotNull())
    ids = named.select("title", "artist_name", "song_id").distinct()
    return (
        ids.groupBy("title", "artist_name")
        .agg(F.count(F.lit(1)).alias("__ids"), F.sort_array(F.collect_list("song_id")).alias("song_ids"))
        .where(F.col("__ids") >= 2)
        .select("title", "artist_name", "song_ids")
    )


def song_id_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records are not all equal: distinct versions and record count."""
    versions = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        versions.groupBy("song_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("__n").cast("bigint").alias("records"))
        .where(F.col("versions") > 1)
    )


def orphan_fact_keys(songplays: DataFrame, users: DataFrame, songs: DataFrame, artists: DataFrame, times: DataFrame) -> DataFrame:
    """Per dimension, fact rows whose non-NULL key has no equal key in it (all four rows always present).

    All four keys are counted in one pass over the fact, as text beside their
    dimension's name, so the fact is built once.
    """
    checks = [
        ("users", "user_id", users),
        ("songs", "song_id", songs),
        ("artists", "artist_id", artists),
        ("times", "start_time", times),
    ]
    used = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key")) for name, key, _ in checks])
    plays = songplays.select(F.inline(used)).where("key is not null").groupBy("dimension", "key").agg(F.count("*").alias("plays"))
    known = [dim.select(F.lit(name).alias("dimension"), F.col(key).cast("string").alias("key")) for name, key, dim in checks]
    known = reduce(DataFrame.unionByName, known).where("key is not null").distinct()
    orphans = plays.join(known, ["dimension", "key"], "left_anti").groupBy("dimension").agg(F.sum("plays").alias("orphans"))
    names = songplays.sparkSession.createDataFrame([(name,) for name, _, _ in checks], "dimension string")
    return names.join(orphans, "dimension", "left").select("dimension", F.coalesce("orphans", F.lit(0)).cast("bigint").alias("orphans"))


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, blank texts, zeros and an estimate of the distinct values.

    One pass keeps a few counters and a sketch of at most 16 KB per column,
    whatever the number of rows. An empty table gives zeros.
    """
    aggs = []
    for i, field in enumerate(df.schema.fields):
        value, text = F.col(field.name), isinstance(field.dataType, T.StringType)
        number = isinstance(field.dataType, T.NumericType)
        aggs += [
            F.count_if(value.isNull()).alias(f"nulls{i}"),
            (F.count_if(value.rlike(r"\A[ \t\r\n]*\z")) if text else F.lit(0).cast("bigint")).alias(f"blanks{i}"),
            (F.count_if(value == 0) if number else F.lit(0).cast("bigint")).alias(f"zeros{i}"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)), F.lit(0)).cast("bigint").alias(f"distinct{i}"),
        ]
    totals = df.agg(F.count("*").alias("rows"), *aggs)
    each = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls{i}").alias("nulls"), F.col(f"blanks{i}").alias("blanks"), F.col(f"zeros{i}").alias("zeros"), F.col(f"distinct{i}").alias("distinct_values"))
        for i, c in enumerate(df.columns)
    ]
    return totals.select("rows", F.explode(F.array(*each)).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "rows", "c.nulls", "c.blanks", "c.zeros", "c.distinct_values"
    )
