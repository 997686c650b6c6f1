"""Listener activity: active users, listening time, sessions, levels and churn.

All functions take staged events (rows of staging_events). Unless noted, they
work on *distinct* events (exact repeats once) that carry a listener id and a
timestamp, which ``clean_events`` produces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.functions import timeparts as tp
from playstar.functions.conversions import convert
from playstar.operators.sequences import carry_forward, hour_bucket, with_previous

NEXT_SONG = "NextSong"
CANCELLATION = "Cancellation Confirmation"
SESSION_GAP_MS = 30 * 60 * 1000


def _is_play() -> Column:
    return F.col("page") == F.lit(NEXT_SONG)


def with_user_and_time(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId").isNotNull() & F.col("ts").isNotNull())


def clean_events(events: DataFrame) -> DataFrame:
    """Distinct staged events with a listener id and a timestamp."""
    return with_user_and_time(events).distinct()


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per calendar day: distinct active listeners (any page) and plays (repeats counted)."""
    e = with_user_and_time(events)
    return e.groupBy(tp.calendar_day(F.col("ts")).alias("day")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_if(_is_play()).cast("bigint").alias("plays"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per calendar month: distinct active listeners and distinct listeners with a 'paid' event."""
    e = with_user_and_time(events)
    return e.groupBy(tp.year(F.col("ts")).alias("year"), tp.month(F.col("ts")).alias("month")).agg(
        F.count_distinct("userId").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
    )


def listening_time_by_user_day(events: DataFrame) -> DataFrame:
    """Plays and exact seconds listened per listener and day (distinct events)."""
    plays = clean_events(events).where(_is_play())
    return plays.groupBy(F.col("userId").alias("user_id"), tp.calendar_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0).cast("decimal(19,5)")).cast("decimal(19,5)").alias("seconds"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """Per logged (listener, session): first and last ts, actions, plays and distinct songs played."""
    e = clean_events(events).where(F.col("sessionId").isNotNull())
    return e.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is_play()).cast("bigint").alias("plays"),
        F.count_distinct(F.when(_is_play(), F.col("artist")), F.when(_is_play(), F.col("song"))).alias("songs"),
    )


def inactivity_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions split by more than `gap_ms` of inactivity, ignoring logged session numbers.

    A session starts at a listener's first event and at every event more than
    the gap after the previous one. Runs bucketed by hour (see ``sequences``),
    so one very active listener does not land in a single task.
    """
    e = clean_events(events).select("userId", "ts", "page")
    # Equal timestamps are one instant: deduplicate (user, ts) for the gap scan.
    instants = e.groupBy("userId", "ts").agg(
        F.count(F.lit(1)).alias("__events"), F.count_if(_is_play()).alias("__plays")
    )
    bucket = hour_bucket(F.col("ts"))
    prev = with_previous(instants, ["userId"], [F.col("ts")], ["ts"], bucket)
    gap = tp.timestamp_to_epoch_ms(F.col("ts")) - tp.timestamp_to_epoch_ms(F.col("prev_ts"))
    starts = prev.withColumn("__start", F.when(F.col("prev_ts").isNull() | (gap > gap_ms), F.col("ts")))
    tagged = carry_forward(starts, ["userId"], [F.col("ts")], F.col("__start"), "session_start", hour_bucket(F.col("ts")))
    return tagged.groupBy(F.col("userId").alias("user_id"), "session_start").agg(
        F.max("ts").alias("session_end"),
        F.sum("__events").cast("bigint").alias("events"),
        F.sum("__plays").cast("bigint").alias("plays"),
    )


def level_runs(events: DataFrame) -> DataFrame:
    """Runs of consecutive events with the same level per listener: (user_id, level, valid_from, prev_level).

    Events are ordered by ts, then level ascending ('free' before 'paid').
    prev_level is the level of the run before, NULL for a listener's first run.
    """
    e = clean_events(events).where(F.col("level").isNotNull()).select("userId", "ts", "level").distinct()
    prev = with_previous(e, ["userId"], [F.col("ts"), F.col("level")], ["level"], hour_bucket(F.col("ts")))
    starts = prev.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    return starts.select(F.col("userId").alias("user_id"), "level", F.col("ts").alias("valid_from"), "prev_level")


def user_level_history(events: DataFrame) -> DataFrame:
    """Slowly changing level history: one row per run with its validity interval.

    Runs are few per listener (one per level change), so the window that links
    each run to the next is over a small set.
    """
    runs = level_runs(events)
    w = Window.partitionBy("user_id").orderBy("valid_from", "level")
    nxt = F.lead("valid_from").over(w)
    return runs.select(
        "user_id", "level", "valid_from", nxt.alias("valid_to"), nxt.isNull().alias("is_current")
    )


def level_changes_by_month(events: DataFrame) -> DataFrame:
    """Upgrades (free to paid) and downgrades (paid to free) per month of the change."""
    changes = level_runs(events).where(F.col("prev_level").isNotNull())
    up = (F.col("prev_level") == "free") & (F.col("level") == "paid")
    down = (F.col("prev_level") == "paid") & (F.col("level") == "free")
    return changes.groupBy(
        tp.year(F.col("valid_from")).alias("year"), tp.month(F.col("valid_from")).alias("month")
    ).agg(F.count_if(up).cast("bigint").alias("upgrades"), F.count_if(down).cast("bigint").alias("downgrades"))


def current_users(events: DataFrame) -> DataFrame:
    """One row per listener from their latest event; ties by level, names, gender (largest, NULL smallest)."""
    e = clean_events(events)
    latest = F.max_by(
        F.struct("firstName", "lastName", "gender", "level", "ts"),
        F.struct("ts", "level", "firstName", "lastName", "gender"),
    )
    return (
        e.groupBy("userId")
        .agg(latest.alias("__u"))
        .select(
            F.col("userId").alias("user_id"), F.col("__u.firstName").alias("first_name"),
            F.col("__u.lastName").alias("last_name"), F.col("__u.gender").alias("gender"),
            F.col("__u.level").alias("level"), F.col("__u.ts").alias("last_seen"),
        )
    )


def first_play_per_user(events: DataFrame) -> DataFrame:
    """Each listener's first play; at equal ts the smallest (song, artist), NULL last."""
    plays = clean_events(events).where(_is_play())
    first = F.min_by(
        F.struct("ts", "song", "artist"),
        F.struct("ts", F.col("song").isNull(), "song", F.col("artist").isNull(), "artist"),
    )
    return plays.groupBy("userId").agg(first.alias("__f")).select(
        F.col("userId").alias("user_id"), F.col("__f.ts").alias("first_play_at"),
        F.col("__f.song").alias("song"), F.col("__f.artist").alias("artist"),
    )


def churned_users(play_log: DataFrame) -> DataFrame:
    """Listeners who cancelled: first cancellation time, level then (largest if several), plays before it.

    Reads the parsed log itself: staging has no room for the name of the
    cancellation page. A record needs a listener id and a time; no other column
    is checked. Records that repeat in several files count once. Plays are first
    counted per (listener, ts) so the join carries one row per instant; the
    cancellation side has one row per listener.
    """
    records = play_log.drop("log_file")
    user, _ = convert(F.col("userId"), records.schema["userId"].dataType, ("int",), digits_only=True)
    ts, _ = convert(F.col("ts"), records.schema["ts"].dataType, ("timestamp",))
    e = with_user_and_time(records.where(F.col("page").isin(CANCELLATION, NEXT_SONG)).distinct().withColumns({"userId": user, "ts": ts}))
    first_cancel = F.max_by(
        F.struct("ts", "level"), F.struct(-tp.timestamp_to_epoch_ms(F.col("ts")), F.col("level"))
    )
    cancels = (
        e.where(F.col("page") == CANCELLATION)
        .groupBy("userId")
        .agg(first_cancel.alias("__c"))
        .select("userId", F.col("__c.ts").alias("cancelled_at"), F.col("__c.level").alias("level"))
    )
    plays = e.where(_is_play()).groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("__n"))
    before = (
        cancels.join(plays, "userId", "left")
        .groupBy("userId", "cancelled_at", "level")
        .agg(F.coalesce(F.sum(F.when(F.col("ts") < F.col("cancelled_at"), F.col("__n"))), F.lit(0)).cast("bigint").alias("plays_before"))
    )
    return before.select(F.col("userId").alias("user_id"), "cancelled_at", "level", "plays_before")


def retention_by_registration_cohort(events: DataFrame) -> DataFrame:
    """Distinct active listeners per (registration month, months since it).

    Events are first reduced to distinct (listener, month) pairs, so the join
    with the one-row-per-listener cohort table is small.
    """
    e = clean_events(events)
    cohorts = (
        e.where(F.col("registration").isNotNull())
        .groupBy("userId")
        .agg(F.min("registration").alias("__reg"))
        .select("userId", tp.month_start(tp.epoch_ms_to_timestamp(F.col("__reg").cast("bigint"))).alias("cohort_month"))
        .where(F.col("cohort_month").isNotNull())
    )
    active = e.select("userId", tp.month_start(F.col("ts")).alias("__month")).distinct()
    months = (
        (F.year("__month") - F.year("cohort_month")) * 12 + (F.month("__month") - F.month("cohort_month"))
    ).cast("int")
    joined = active.join(cohorts, "userId").withColumn("months_after", months).where(F.col("months_after") >= 0)
    return joined.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_users"))


def back_to_back_repeats(events: DataFrame) -> DataFrame:
    """Per listener: plays in logged sessions, and plays repeating the previous play's (artist, song)."""
    plays = clean_events(events).where(_is_play() & F.col("sessionId").isNotNull())
    order = [F.col("ts"), F.col("itemInSession"), F.col("artist"), F.col("song")]
    prev = with_previous(
        plays.select("userId", "sessionId", "ts", "itemInSession", "artist", "song"),
        ["userId", "sessionId"], order, ["artist", "song"], hour_bucket(F.col("ts")),
    )
    repeat = (F.col("artist") == F.col("prev_artist")) & (F.col("song") == F.col("prev_song"))
    return prev.groupBy(F.col("userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.coalesce(repeat, F.lit(False))).cast("bigint").alias("repeats")
    )


def session_transitions(events: DataFrame) -> DataFrame:
    """Every (previous play, play) pair inside a logged session, ordered by ts then itemInSession."""
    plays = clean_events(events).where(
        _is_play() & F.col("sessionId").isNotNull() & F.col("artist").isNotNull() & F.col("song").isNotNull()
    )
    order = [F.col("ts"), F.col("itemInSession"), F.col("artist"), F.col("song")]
    prev = with_previous(
        plays.select("userId", "sessionId", "ts", "itemInSession", "artist", "song"),
        ["userId", "sessionId"], order, ["artist", "song"], hour_bucket(F.col("ts")),
    )
    return prev.where(F.col("prev_artist").isNotNull()).select(
        F.col("prev_artist").alias("from_artist"), F.col("prev_song").alias("from_song"),
        F.col("artist").alias("to_artist"), F.col("song").alias("to_song"),
    )


def listener_year_recap(events: DataFrame) -> DataFrame:
    """Per listener and calendar year: plays, seconds, favourite artist, new artists, longest daily streak and standing.

    ahead_of is the share of the year's other listeners with fewer plays. It
    comes from a table of play counts, so listeners are never sorted as a whole.
    """
    plays = clean_events(events.where(_is_play()))
    by_artist = plays.groupBy("userId", F.year("ts").alias("year"), "artist").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("length", F.lit(0).cast("decimal(9,5)"))).alias("seconds"), F.min("ts").alias("first")
    ).checkpoint()
    favourite = F.min(F.when(F.col("artist").isNotNull(), F.struct(-F.col("n"), "artist")))["artist"]
    totals = by_artist.groupBy("userId", "year").agg(F.sum("n").alias("plays"), F.sum("seconds").cast("decimal(19,5)").alias("seconds"), favourite.alias("top_artist"))
    met = by_artist.where("artist is not null").groupBy("userId", "artist").agg(F.min("year").alias("year"))
    new = met.groupBy("userId", "year").agg(F.count("*").alias("new_artists"))
    days = plays.select("userId", F.to_date("ts").alias("day")).distinct().withColumn("year", F.year("day"))
    in_year = Window.partitionBy("userId", "year").orderBy("day")  # 366 rows at most
    runs = days.withColumn("run", F.date_sub("day", F.row_number().over(in_year))).groupBy("userId", "year", "run").agg(F.count("*").alias("length"))
    streaks = runs.groupBy("userId", "year").agg(F.max("length").cast("int").alias("longest_streak"))
    counts = totals.groupBy("year", "plays").agg(F.count("*").alias("listeners"))
    by_plays = Window.partitionBy("year").orderBy("plays")
    fewer = F.coalesce(F.sum("listeners").over(by_plays.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("listeners").over(Window.partitionBy("year")) - 1
    standing = counts.select("year", "plays", F.when(others > 0, fewer / others).alias("ahead_of"))
    joined = totals.join(new, ["userId", "year"], "left").join(streaks, ["userId", "year"]).join(standing, ["year", "plays"])
    return joined.select(
        F.col("userId").alias("user_id"), "year", "plays", "seconds", "top_artist", F.coalesce("new_artists", F.lit(0)).alias("new_artists"), "longest_streak", "ahead_of"
    )
