"""Table layouts of the listening warehouse.

Two staging tables hold what the loaders accept, typed as the warehouse
declares them. Five star tables (one fact, four dimensions) are derived from
them. Text widths are the declared byte widths of the warehouse columns; a
value wider than its column is rejected by the loaders rather than cut.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Staging column order of staging_events, with the declared type of each
# column: ("text", byte width), ("int",), ("decimal", precision, scale) or
# ("timestamp",).
EVENT_COLUMNS: list[tuple[str, tuple]] = [
    ("artist", ("text", 250)),
    ("auth", ("text", 10)),
    ("firstName", ("text", 50)),
    ("gender", ("text", 1)),
    ("itemInSession", ("int",)),
    ("lastName", ("text", 50)),
    ("length", ("decimal", 9, 5)),
    ("level", ("text", 10)),
    ("location", ("text", 50)),
    ("method", ("text", 10)),
    ("page", ("text", 20)),
    ("registration", ("decimal", 13, 0)),
    ("sessionId", ("int",)),
    ("song", ("text", 250)),
    ("status", ("int",)),
    ("ts", ("timestamp",)),
    ("userAgent", ("text", 150)),
    ("userId", ("int",)),
]

# Staging column order of staging_songs.
SONG_COLUMNS: list[tuple[str, tuple]] = [
    ("num_songs", ("int",)),
    ("artist_id", ("text", 18)),
    ("artist_latitude", ("decimal", 9, 6)),
    ("artist_longitude", ("decimal", 9, 6)),
    ("artist_location", ("text", 400)),
    ("artist_name", ("text", 400)),
    ("song_id", ("text", 18)),
    ("title", ("text", 400)),
    ("duration", ("decimal", 9, 5)),
    ("year", ("int",)),
]

EVENT_NAMES = [name for name, _ in EVENT_COLUMNS]
SONG_NAMES = [name for name, _ in SONG_COLUMNS]


def spark_type(kind: tuple) -> T.DataType:
    """Spark type that stores a declared warehouse type."""
    if kind[0] == "text":
        return T.StringType()
    if kind[0] == "int":
        return T.IntegerType()
    if kind[0] == "decimal":
        return T.DecimalType(kind[1], kind[2])
    if kind[0] == "timestamp":
        return T.TimestampNTZType()
    raise ValueError(f"unknown declared type {kind!r}")


def struct_of(columns: list[tuple[str, tuple]]) -> T.StructType:
    return T.StructType([T.StructField(n, spark_type(k), True) for n, k in columns])


STAGING_EVENTS = struct_of(EVENT_COLUMNS)
STAGING_SONGS = struct_of(SONG_COLUMNS)

SONGPLAYS = T.StructType(
    [
        T.StructField("songplay_id", T.LongType(), False),
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("song_id", T.StringType(), True),
        T.StructField("artist_id", T.StringType(), True),
        T.StructField("session_id", T.IntegerType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("user_agent", T.StringType(), True),
    ]
)
# The eight columns that identify a songplay; the id is assigned afterwards.
SONGPLAY_KEY = [f.name for f in SONGPLAYS.fields[1:]]

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType(), True),
        T.StructField("first_name", T.StringType(), True),
        T.StructField("last_name", T.StringType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
    ]
)
SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("artist_id", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("duration", T.DecimalType(9, 5), True),
    ]
)
ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("latitude", T.DecimalType(9, 6), True),
        T.StructField("longitude", T.DecimalType(9, 6), True),
    ]
)
TIMES = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("week", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("weekday", T.IntegerType(), True),
    ]
)

STAR_TABLES: dict[str, T.StructType] = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "times": TIMES,
}
STAGING_TABLES: dict[str, T.StructType] = {
    "staging_events": STAGING_EVENTS,
    "staging_songs": STAGING_SONGS,
}
