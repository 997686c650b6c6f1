"""Subscription income divided among artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def artist_payout_shares(songplays: DataFrame) -> DataFrame:
    """Each artist's part of a month's income: by all paid plays (pool_share), and by each listener's own (listener_share).

    For listener_share every paying listener of the month brings in the same
    amount, which goes to the artists by that listener's plays. Each play must
    name one artist only, as in a keyed star. Plays without a time, listener or
    artist don't count.
    """
    paid = songplays.where("level = 'paid' and start_time is not null and user_id is not null and artist_id is not null")
    month = F.trunc(F.to_date("start_time"), "month")
    plays = paid.groupBy(month.alias("month"), "user_id", "artist_id").agg(F.count("*").alias("n")).checkpoint()
    listeners = plays.groupBy("month", "user_id").agg(F.sum("n").alias("own"))
    months = listeners.groupBy("month").agg(F.sum("own").alias("all"), F.count("*").alias("listeners"))
    shares = plays.join(listeners, ["month", "user_id"]).groupBy("month", "artist_id").agg(F.sum("n").alias("plays"), F.sum(F.col("n") / F.col("own")).alias("parts"))
    return shares.join(months, "month").select(
        "month", "artist_id", "plays", (F.col("plays") / F.col("all")).alias("pool_share"), (F.col("parts") / F.col("listeners")).alias("listener_share")
    )
