"""The star schema: one fact table of songplays and four dimensions.

Every builder is a pure DataFrame-to-DataFrame function over the staging
tables. Dimensions keep one row per distinct combination of their columns
(NULLs compare equal), exactly as a ``SELECT DISTINCT`` would; their first
column is not unique when the source has several versions of a listener or an
artist, and reports that join on it multiply accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.functions import timeparts as tp
from playstar.operators.keys import BUCKET, number_buckets, with_bucket
from playstar.schemas import SONGPLAY_KEY

# Plays of one title and artist name that are joined with the catalogue in one part.
PLAYS_PER_PART = 50_000
# Plays that one task of this join has on average, if there are more than a few.
PLAYS_PER_TASK = 200_000

MATCH_COLUMNS = [
    "ts", "userId", "sessionId", "itemInSession", "level", "song", "artist",
    "song_id", "artist_id", "duration",
]


def match_events_to_songs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Every (event, catalogue record) pair with equal title and artist name, byte for byte.

    An inner equi-join: NULL keys match nothing, and repeated records on either
    side multiply the pairs. Adaptive execution splits the partition of a very
    popular track over many tasks.
    """
    e = events.select("ts", "userId", "sessionId", "itemInSession", "level", "song", "artist")
    s = songs.select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id", "duration",
    )
    return e.join(s, ["song", "artist"]).select(*MATCH_COLUMNS)


def tasks_and_hits(events: DataFrame, most: int = PLAYS_PER_PART) -> tuple[int, list]:
    """How many tasks should share the events, and (hashed, parts) for each song with more than `most` of them."""
    counts = events.groupBy(F.xxhash64("song", "artist").alias("hashed")).agg(F.count("*").alias("n"))
    hit = F.when(F.col("n") > most, F.struct("hashed", F.ceil(F.col("n") / most).cast("int")))
    found = counts.agg(F.sum("n").alias("n"), F.collect_list(hit).alias("hits")).first()  # never more hits than events / `most`
    return max(events.sparkSession.sparkContext.defaultParallelism, -(-(found["n"] or 0) // PLAYS_PER_TASK)), found["hits"]


def in_parts(events: DataFrame, songs: DataFrame, most: int = PLAYS_PER_PART, counted: tuple[int, list] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on song and artist with a further join column `part`, each dealt out by these three.

    A song with more than `most` events is dealt into parts of about that size,
    and its catalogue records are repeated in each of them, so no task holds all
    plays of a hit. Other songs have one part. The more events there are, the
    more tasks share them. `counted` is the result of ``tasks_and_hits``, if known.
    """
    tasks, found = counted or tasks_and_hits(events, most)
    part, every = F.lit(0), F.lit(0)
    e, s = events, songs
    if found:
        hits = F.broadcast(events.sparkSession.createDataFrame(found, "hashed bigint, parts int"))
        e, s = (side.withColumn("hashed", F.xxhash64("song", "artist")).join(hits, "hashed", "left") for side in (events, songs))
        part = F.coalesce(F.pmod(F.xxhash64(*events.columns), F.col("parts")).cast("int"), F.lit(0))
        every = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    e, s = e.select(*events.columns, part.alias("part")), s.select(*songs.columns, every.alias("part"))
    return e.repartition(tasks, "song", "artist", "part"), s.repartition(tasks, "song", "artist", "part")


def _bucketed_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The rows of ``songplay_rows`` with their bucket, all rows of a bucket in one partition."""
    e = events.where(F.col("song").isNotNull() & F.col("artist").isNotNull()).select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "song", "artist",
    )
    s = songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull()).select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), "song_id", "artist_id",
    )
    counted = tasks_and_hits(e)
    e, s = in_parts(e, s, counted=counted)
    # The catalogue's part of a partition is the table to look up in, so plays need no sort.
    matched = e.distinct().join(s.distinct().hint("shuffle_hash"), ["song", "artist", "part"]).select(*SONGPLAY_KEY)
    return with_bucket(matched, SONGPLAY_KEY).repartition(counted[0], BUCKET).distinct()


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Distinct eight-column songplay rows, before ids are assigned.

    Plays and catalogue are dealt out once, by song (see ``in_parts``), for both
    the removal of copies and the join. Near copies of an event (only
    itemInSession differs) therefore collapse before they are joined. The result
    is dealt out once more, as two names of a song can give the same row.
    """
    return _bucketed_rows(events, songs).select(*SONGPLAY_KEY)


def fact_songplays(events: DataFrame, songs: DataFrame, start: int = 0) -> DataFrame:
    """The songplays fact: distinct matched plays, each with a dense bigint id from `start`.

    The rows already lie in buckets, so numbering them shuffles nothing but counts.
    """
    return number_buckets(_bucketed_rows(events, songs), "songplay_id", SONGPLAY_KEY, start).select("songplay_id", *SONGPLAY_KEY)


def dim_users(events: DataFrame) -> DataFrame:
    """Distinct (user_id, names, gender, level) over events that carry a user id."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level",
        )
        .distinct()
    )


def dim_songs(songs: DataFrame) -> DataFrame:
    """Distinct song versions of the catalogue, no filter."""
    return songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(songs: DataFrame) -> DataFrame:
    """Distinct artist versions of the catalogue, no filter."""
    return songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_times(events: DataFrame) -> DataFrame:
    """Distinct event timestamps of all events with their calendar parts.

    Timestamps are deduplicated first and the parts derived afterwards, so the
    shuffle carries one column.
    """
    ts = events.select(F.col("ts").alias("start_time")).distinct()
    return ts.select("start_time", *tp.time_parts(F.col("start_time")))


def star_join(songplays: DataFrame, artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows joined to every artists row of their artist id and songs row of their song id."""
    a = artists.select(F.col("artist_id").alias("__a_id"), "name")
    s = songs.select(F.col("song_id").alias("__s_id"), "title", "year", "duration")
    p = songplays.select("start_time", "user_id", "session_id", "level", "location", "artist_id", "song_id")
    return (
        p.join(a, p["artist_id"] == a["__a_id"])
        .join(s, p["song_id"] == s["__s_id"])
        .select(
            "start_time", "user_id", "session_id", "level", "location", "artist_id", "name",
            "song_id", "title", "year", "duration",
        )
    )


def one_record_per_song(songs: DataFrame) -> DataFrame:
    """Of the catalogue records with one title and artist name, the one with the smallest song_id, then artist_id, NULL last."""
    order = F.struct(F.col("song_id").isNull(), "song_id", F.col("artist_id").isNull(), "artist_id")
    known = songs.where("title is not null and artist_name is not null")
    chosen = known.groupBy("title", "artist_name").agg(F.min_by(F.struct("song_id", "artist_id"), order).alias("record"))
    return chosen.select("title", "artist_name", "record.song_id", "record.artist_id")


def one_row_per_key(dimension: DataFrame) -> DataFrame:
    """A dimension with its first column as a true key: one whole row for each value that isn't NULL."""
    key = dimension.columns[0]
    rows = dimension.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(F.struct(*dimension.columns)).alias("row"))
    return rows.select("row.*")
