"""Listening data for outside readers, without anything that tells who a listener is."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.operators.reports import location_state

#: So many listeners share each published combination of traits.
LEAST_GROUP = 5


def listener_traits(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """(user_id, gender, state) per listener of songplays: the gender in users, the state most of their plays name.

    Of states named equally often, the first in byte order counts.
    """
    states = songplays.select("user_id", location_state(F.col("location")).alias("state")).groupBy("user_id", "state").agg(F.count("*").alias("n"))
    usual = F.min_by("state", F.when(F.col("state").isNotNull(), F.struct(-F.col("n"), "state")))
    return states.groupBy("user_id").agg(usual.alias("state")).join(users.select("user_id", "gender"), "user_id", "left").select("user_id", "gender", "state")


def _shared(listeners: DataFrame, traits: list[str], least: int) -> tuple[DataFrame, DataFrame]:
    """The listeners whose traits at least `least` of them share (NULL is a value), and the others."""
    # One row per combination of traits, whatever the number of listeners.
    counts = listeners.groupBy(*[F.col(t).alias(f"its_{t}") for t in traits]).agg(F.count("*").alias("sharing"))
    alike = [F.col(t).eqNullSafe(F.col(f"its_{t}")) for t in traits]
    counted = listeners.join(counts, alike).withColumn("enough", F.col("sharing") >= least)
    return tuple(counted.where(side).select(listeners.columns) for side in ("enough", "not enough"))


def blurred(listeners: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """listeners(user_id, gender, state) with only those traits that at least `least` of them share.

    Listeners with a rare pair lose the state, then the gender if that is rare
    among them too. Those left without both are dropped if they are fewer than `least`.
    """
    whole, rare = _shared(listeners, ["gender", "state"], least)
    by_gender, rest = _shared(rare.withColumn("state", F.lit(None).cast("string")), ["gender"], least)
    nameless, _ = _shared(rest.withColumn("gender", F.lit(None).cast("string")), ["gender"], least)
    return whole.unionByName(by_gender).unionByName(nameless)


def anonymous_plays(songplays: DataFrame, users: DataFrame, secret: str | None = None, least: int = LEAST_GROUP) -> DataFrame:
    """(listener, gender, state, song_id, plays) per listener and song of songplays; users holds a gender per user_id.

    `listener` is a keyed hash of the id. Without the secret nobody can compute
    it; with the same secret a listener keeps it from one publication to the
    next. Without a secret given, a new one is drawn and forgotten. Plays without
    a listener or song are left out.
    """
    spark = songplays.sparkSession
    # As a row of data, the secret shows in no query plan and so in no event log.
    key = spark.createDataFrame([(secret or secrets.token_hex(32),)], "secret string").scalar()
    known = songplays.where("user_id is not null and song_id is not null")
    listeners = blurred(listener_traits(known, users).checkpoint(), least)
    inner = F.sha2(F.concat(key, F.lit(":"), F.col("user_id").cast("string")), 256)
    plays = known.groupBy("user_id", "song_id").agg(F.count("*").alias("plays"))
    return plays.join(listeners, "user_id").select(F.sha2(F.concat(key, inner), 256).alias("listener"), "gender", "state", "song_id", "plays")
