"""Estimates for very large fact tables: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the registers of a listener sketch: about 0.8 % error (one standard error).
LISTENER_PRECISION = 14
QUANTILES = [0.5, 0.9, 0.99]
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_listeners_per_song(songplays: DataFrame, precision: int = LISTENER_PRECISION) -> DataFrame:
    """Estimated distinct listeners per song id, one HyperLogLog sketch per song merged across tasks.

    The sketch of a song with few listeners is a short list, and only that of a
    song with thousands takes its full 8 to 16 KB.
    """
    sketch = F.hll_sketch_agg("user_id", precision)
    return (
        songplays.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("listeners"))
    )


def approx_quantiles(values: DataFrame, column: str, out: str, quantiles: list[float] = QUANTILES) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks), one row per quantile."""
    est = values.agg(F.percentile_approx(column, quantiles, QUANTILE_ACCURACY).alias("__q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("__q").alias("value"))
    return est.select(F.explode(pairs).alias("__p")).select(
        F.col("__p.quantile").alias("quantile"), F.col("__p.value").cast("bigint").alias(out)
    )


def heavy_hitter_songs(songplays: DataFrame, share: float = 0.01) -> DataFrame:
    """Song ids holding at least `share` of all fact rows, with their play counts.

    Counts are exact: a grouped count with map-side combine is a single pass
    whose shuffle carries one row per song and task, which is as cheap as a
    sketch here and leaves no band of uncertain songs.
    """
    each = songplays.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays_estimate")).checkpoint()  # one row per song, read twice
    total = each.agg(F.sum("plays_estimate").alias("__total"))
    counts = each.where(F.col("song_id").isNotNull())
    # The total is a single row, so broadcasting it is bounded.
    one = "__one"
    joined = counts.withColumn(one, F.lit(1)).join(F.broadcast(total.withColumn(one, F.lit(1))), one)
    return joined.where(F.col("plays_estimate") >= F.col("__total") * F.lit(share)).select("song_id", "plays_estimate")


def sample_rows(df: DataFrame, fraction: float, seed: int, key_columns: list[str]) -> DataFrame:
    """Bernoulli sample: each row kept with probability `fraction`, decided by a seeded hash of its key.

    The decision depends only on the row and the seed, not on partitioning, so
    the same seed gives the same sample on any cluster layout.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), *key_columns), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))
