"""Weekly song charts and the busiest moment of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.operators.activity import NEXT_SONG
from playstar.operators.keys import top_k_per_group
from playstar.schemas import EVENT_NAMES

EPOCH = "1970-01-01"
DAY, HOUR = 86_400_000_000, 3_600_000_000  # microseconds


def weekly_song_chart(songplays: DataFrame, length: int = 40) -> DataFrame:
    """The `length` most played songs of each week (Monday to Sunday) with their chart history.

    Ties go to the smaller song_id. last_position is the place in the week just
    before, NULL without one; peak_position and weeks_on_chart count this chart
    and all earlier ones. Plays without a time or a song don't count.
    """
    day = F.to_date("start_time")
    weeks = songplays.where("start_time is not null and song_id is not null").select(F.date_sub(day, F.weekday(day)).alias("week_start"), "song_id")
    counts = weeks.groupBy("week_start", "song_id").agg(F.count("*").alias("plays"))
    chart = top_k_per_group(counts, ["week_start"], [F.desc("plays"), F.asc("song_id")], length, "position", "song_id")
    history = Window.partitionBy("song_id").orderBy("week_start")
    week_before = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "position", "song_id", "plays",
        F.when(week_before, F.lag("position").over(history)).alias("last_position"),
        F.min("position").over(history).alias("peak_position"),
        F.row_number().over(history).alias("weeks_on_chart"),
    )


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), ts)


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per day, the most songs playing at one moment, and the first such moment.

    A song plays from its event's time for its length. Events that differ only
    in itemInSession are one. Starts and ends are summed per moment, then swept
    hour by hour; each hour starts from the sum of all before it, so no task
    sees more than an hour. A staged length stays below a day, so a song
    passes midnight once at most.
    """
    plays = events.where((F.col("page") == NEXT_SONG) & F.col("ts").isNotNull() & (F.col("length") > 0))
    songs = plays.select([c for c in EVENT_NAMES if c != "itemInSession"]).distinct().select(
        _micros(F.col("ts")).alias("start"), (_micros(F.col("ts")) + (F.col("length") * 1_000_000).cast("bigint")).alias("end")
    )
    midnight = F.col("end") - F.pmod("end", F.lit(DAY))
    # A song that runs on past midnight marks that moment, though nothing changes then.
    marks = F.array(*[F.struct(at.alias("at"), F.lit(n).cast("bigint").alias("change")) for at, n in ((F.col("start"), 1), (F.col("end"), -1), (F.greatest("start", midnight), 0))])
    moments = songs.select(F.explode(marks).alias("m")).groupBy("m.at").agg(F.sum("m.change").alias("change"))
    moments = moments.withColumn("hour", F.floor(F.col("at") / HOUR)).repartition("hour")
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row an hour
    before = hours.select("hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    playing = moments.withColumn("inside", F.sum("change").over(within)).join(before, "hour").select("at", (F.col("before") + F.col("inside")).alias("streams"))
    peak = F.max(F.struct("streams", (-F.col("at")).alias("at")))
    day = F.date_add(F.lit(EPOCH).cast("date"), F.floor(F.col("at") / DAY).cast("int"))
    return playing.where("streams > 0").groupBy(day.alias("day")).agg(peak.alias("peak")).select(
        "day", F.col("peak.streams").alias("peak_streams"),
        F.timestamp_add("MICROSECOND", -F.col("peak.at"), F.lit(EPOCH).cast("timestamp_ntz")).alias("peak_at"),
    )
