"""Dense surrogate keys without a global sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps. Instead rows are spread over a
fixed number of hash buckets of their own content; each bucket is numbered by
its own window task, and a running sum over the per-bucket counts (one small
row per non-empty bucket, so its size is bounded by the bucket count) gives each
bucket its offset. The result is dense (start .. start + n - 1), unique and a
pure function of the row contents, so a retried task reproduces its ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the buckets: the offset table has at most this many rows
# (about 1 MB to broadcast), and the numbering can use up to this many tasks.
DEFAULT_BUCKETS = 1 << 16
BUCKET = "__bucket"


def _order_columns(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def with_bucket(df: DataFrame, order: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the bucket that a row is numbered in, a hash of its `order` columns."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*order), F.lit(buckets)))


def with_dense_id(df: DataFrame, id_col: str, order: list[str], start: Column | int = 0, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add `id_col` numbering the rows start, start + 1, ... with no gaps.

    `order` must identify a row (it is also the hash of the bucket), so equal
    inputs always get equal ids. `start` may be a column of a one-row frame
    value, such as a stored table's next free id, given as a literal.
    """
    # One shuffle: rows of a bucket meet in one partition; the window and the
    # per-bucket counts are both computed from that partitioning.
    return number_buckets(with_bucket(df, order, buckets).repartition(BUCKET), id_col, order, start)


def number_buckets(hashed: DataFrame, id_col: str, order: list[str], start: Column | int = 0) -> DataFrame:
    """The ids of ``with_dense_id`` for rows that have their bucket and are partitioned by it."""
    numbered = hashed.withColumn(
        "__rn", F.row_number().over(Window.partitionBy(BUCKET).orderBy(*_order_columns(order)))
    )
    counts = hashed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    # The offset table has one row per non-empty bucket (<= `buckets` rows),
    # so the single-partition running sum and the broadcast are bounded.
    offsets = counts.select(
        BUCKET,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets), BUCKET).withColumn(
        id_col, (start_col + F.col("__offset") + F.col("__rn") - 1).cast("bigint")
    )
    return out.drop(BUCKET, "__rn", "__offset")


def with_position(df: DataFrame, position: str, order: list[Column]) -> DataFrame:
    """Add a 1-based position in the global `order`, computed without a single-task window.

    The frame is range-partitioned and sorted by Spark's distributed sort, then
    checkpointed to the session's reliable checkpoint folder so that partition
    contents and order are fixed. A row's position is its partition's offset
    (running sum of per-partition counts: one row per partition) plus its
    index inside the partition, as ``zipWithIndex`` does for RDDs.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    pid, mid = "__pid", "__mid"
    tagged = ordered.withColumn(pid, F.spark_partition_id()).withColumn(mid, F.monotonically_increasing_id())
    index = F.col(mid) - F.shiftleft(F.col(pid).cast("bigint"), 33)
    tagged = tagged.withColumn("__idx", index)
    counts = tagged.groupBy(pid).agg((F.max("__idx") + 1).alias("__n"))
    offsets = counts.select(
        pid,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    out = tagged.join(F.broadcast(offsets), pid).withColumn(
        position, (F.col("__offset") + F.col("__idx") + 1).cast("bigint")
    )
    return out.drop(pid, mid, "__idx", "__offset")


# Sub-groups a group is split into before its top rows are picked.
TOP_K_SPLITS = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str,
                    split_by: str, splits: int = TOP_K_SPLITS) -> DataFrame:
    """The first k rows of each group in `order`, ranked 1..k, without sorting a whole group in one task.

    Each group is first cut into `splits` sub-groups by a hash of `split_by`
    and only each sub-group's first k rows are kept; the group's first k rows
    are among those, so the final window per group sorts at most splits * k
    rows. `order` must be a total order within a group.
    """
    part = "__split"
    spread = df.withColumn(part, F.pmod(F.xxhash64(F.col(split_by)), F.lit(splits)))
    local = Window.partitionBy(*group, part).orderBy(*order)
    kept = spread.withColumn("__local", F.row_number().over(local)).where(F.col("__local") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return kept.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k).drop(part, "__local")
