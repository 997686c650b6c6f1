"""Mixing sources to target weights with permuted blocks of documents.

Every source gets a target number of words. Its documents are permuted and cut
into blocks of words. A tree of exact multivariate hypergeometric draws splits
the sources' block quotas among the output shards, so each shard is a fair
sample of the mix and the quotas still hold exactly. A source whose target
exceeds its size is read again in a second permutation. All of it is Spark SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstar.llm.texts import WORD, bound, stored

#: A source's documents are permuted over so many buckets, so that no task sorts a whole source.
BUCKETS = 512
PASSES = (0, 1)


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target): share times all words dealt out by weight, no source above `most` times its size.

    Weights repeat over the sources in code-point order, NULL last. What a
    source at its cap can't take goes to the others by weight. The ordered
    windows hold one row per source, not the corpus.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    position = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    caps = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position).alias("weight"),
        (F.col("source_size") * float(most)).alias("cap"),
    )
    # If this source and all after it in cap order stay below their caps, they share one level of words per weight.
    wanted = F.sum("source_size").over(Window.partitionBy()) * float(share)
    filled = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = caps.withColumn("level", (wanted - filled) / open_weight).withColumn("turn", F.row_number().over(by_cap))
    first_open = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct("turn", "level"))).over(Window.partitionBy())
    return levels.withColumn("common", first_open["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")
    )


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many marked items are among the drawn ones, by inverting the distribution at a uniform number.

    Probabilities follow from each other by exact ratios, from 12 standard
    deviations below the mean to as many above; the rest is below 1e-30.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = 12 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 12
    low = F.greatest(F.lit(0).cast("long"), drawn + marked - total, F.floor(mean - reach))
    high = F.least(drawn, marked, F.ceil(mean + reach))
    zero = F.lit(0.0)
    given = F.struct(
        marked.alias("marked"), drawn.alias("drawn"), (total - marked - drawn).alias("rest"),
        low.alias("low"), high.alias("high"), uniform.alias("uniform"),
    )

    def search(g: Column) -> Column:
        def next_log(s: Column, k: Column) -> Column:
            ratio = F.log((g["marked"] - k + 1.0) * (g["drawn"] - k + 1.0)) - F.log(k * (g["rest"] + k + 0.0))
            return F.when(k == g["low"], zero).otherwise(s["log"] + ratio)

        def add(s: Column, k: Column) -> Column:
            return bound(next_log(s, k), lambda x: F.struct(x.alias("log"), (s["sum"] + F.exp(x)).alias("sum")))

        def find(wanted: Column) -> Callable[[Column, Column], Column]:
            def step(s: Column, k: Column) -> Column:
                return bound(add(s, k), lambda n: F.struct(
                    n["log"].alias("log"), n["sum"].alias("sum"), F.when(n["sum"] < wanted, k + 1).otherwise(s["hit"]).alias("hit")
                ))

            return step

        counts = F.sequence(g["low"], g["high"])
        whole = F.aggregate(counts, F.struct(zero.alias("log"), zero.alias("sum")), add, lambda s: s["sum"])
        start = F.struct(zero.alias("log"), zero.alias("sum"), g["low"].alias("hit"))
        return bound(g["uniform"] * whole, lambda w: F.least(g["high"], F.aggregate(counts, start, find(w), lambda s: s["hit"])))

    return bound(given, search)


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split arrays of block quotas among 2**levels shards: one row (shard, quotas) per shard.

    quotas holds one row with an array, an entry per source and pass. At each
    node of the tree the left half of the shards gets half of the node's
    blocks; one draw after the other settles how many come from each entry.
    """
    nodes = quotas.select(F.lit(0).cast("long").alias("shard"), "quotas")
    for _ in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda s, q: s + q)

        def draw(s: Column, q: Column) -> Column:
            uniform = F.pmod(F.xxhash64(F.lit(seed), s["shard"], s["total"], F.size(s["left"])), F.lit(1 << 50)) / float(1 << 50)
            return bound(hypergeometric(s["total"], q, s["open"], uniform), lambda taken: F.struct(
                (s["total"] - q).alias("total"), (s["open"] - taken).alias("open"), s["shard"].alias("shard"), F.concat(s["left"], F.array(taken)).alias("left")
            ))

        start = F.struct(total.alias("total"), F.floor(total / 2).alias("open"), F.col("shard").alias("shard"), F.expr("cast(array() as array<bigint>)").alias("left"))
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), F.zip_with("quotas", "left", lambda q, x: q - x).alias("quotas")),
        )
        # The shuffle between levels keeps the draws of one level from being copied into the next one's expressions.
        nodes = nodes.withColumn("left", F.aggregate("quotas", start, draw, lambda s: s["left"])).repartition("shard").select(F.explode(halves).alias("half")).select("half.*")
    return nodes


def _offsets(sizes: DataFrame, order: str) -> DataFrame:
    """Adds the words before each document in its source's permuted order, as a column named like the order."""
    bucketed = sizes.withColumn("bucket", F.pmod(order, F.lit(BUCKETS)))
    sums = bucketed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("source", "bucket").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return (
        bucketed.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
        .withColumn(order, F.col("base") + F.col("inside"))
        .drop("bucket", "inside", "of", "at", "base")
    )


def mix(docs: DataFrame, weights: list[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, block_words: int = 2048, levels: int = 3, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words of its source), taken (words, repeats counted) and picks, an
    array of (pass, shard, words) with an entry for each time that the document
    is used. Only the last document of a source's pass can be taken in part
    (its first words). most is at most 2. Rows with a NULL doc_id or source take
    part like others, a NULL or empty text has no words and is never taken, and
    an empty table gives an empty result. The same rows, seed and settings give
    the same mix.
    """
    if not 0 < most <= len(PASSES):
        raise ValueError("a document can be used at most twice")
    orders = [F.xxhash64(F.lit(seed), F.lit(p), "doc_id", "size").alias(f"pass{p}") for p in PASSES]
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    goals = stored(source_targets(sizes, list(weights), share, most), "mix-targets")
    wanted = [F.least(F.round("target"), F.col("source_size")).cast("long"), F.greatest(F.round("target") - F.col("source_size"), F.lit(0)).cast("long")]
    entries = goals.select("source", F.posexplode(F.array(*wanted)).alias("pass", "words")).withColumn("blocks", F.ceil(F.col("words") / block_words))
    listed = entries.groupBy().agg(F.sort_array(F.collect_list(F.struct(F.col("source").isNull().alias("last"), "source", "pass", "blocks"))).alias("all"))
    split = split_quotas(listed.select(F.transform("all", lambda e: e["blocks"]).alias("quotas")), levels, seed)
    # For each source and pass, the number of blocks that the shards up to each one hold.
    shares = split.groupBy().agg(F.sort_array(F.collect_list(F.struct("shard", "quotas"))).alias("shards"))
    dealt = listed.crossJoin(shares).select(F.posexplode("all").alias("i", "e"), "shards").select(  # one row each
        F.col("e.source").alias("source"),
        F.col("e.pass").alias("pass"),
        F.aggregate("shards", F.expr("cast(array(0) as array<bigint>)"), lambda s, x: F.concat(s, F.array(F.element_at(s, -1) + F.element_at(x["quotas"], F.col("i") + 1)))).alias("ends"),
    )
    by_source = dealt.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("pass", "ends"))).alias("ends")).join(
        goals.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).select("of", "source_size", "target", F.array(*wanted).alias("wanted"), F.col("ends.ends").alias("ends"))
    placed = sizes.select("*", *orders)
    for p in PASSES:
        placed = _offsets(placed, f"pass{p}")

    def pick(p: int) -> Column:
        block = F.floor(F.col(f"pass{p}") / block_words)
        words = F.greatest(F.least(F.col("size"), F.col("wanted")[p] - F.col(f"pass{p}")), F.lit(0)).cast("long")
        shard = F.size(F.filter(F.col("ends")[p], lambda e: e <= block)) - 1
        return F.struct(F.lit(p).alias("pass"), shard.alias("shard"), words.alias("words"))

    picks = F.filter(F.array(*[pick(p) for p in PASSES]), lambda x: x["words"] > 0)
    return placed.join(by_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.aggregate(picks, F.lit(0).cast("long"), lambda s, x: s + x["words"]).alias("taken"), picks.alias("picks")
    )


def mixed_texts(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: a row for each use of a document, with its shard and its random order in the shard.

    Columns are those of docs, then mix_shard, mix_pass and mix_order, which
    replace input columns of these names. A document taken in part keeps its
    first words with their white space. Each shard is spread over up to 64
    partitions by mix_order, and each partition is sorted by shard and
    mix_order. doc_id must be unique for texts to be told apart; rows that
    repeat a doc_id are used as often as any of them is picked.
    """
    kept = [c for c in docs.columns if c not in ("mix_shard", "mix_pass", "mix_order")]
    rows = docs.select(F.col("doc_id").alias("of"), F.struct(*kept).alias("row"))
    picks = mix(docs, **settings).select(F.col("doc_id").alias("doc"), "size", F.explode("picks").alias("pick")).distinct()
    joined = rows.join(picks, F.col("of").eqNullSafe(F.col("doc")))
    pieces = F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(pieces, 1, F.col("pick.words").cast("int")), "")
    text = F.when(F.col("pick.words") < F.col("size"), first).otherwise(F.col("row.text"))
    return joined.select(
        *[(text if c == "text" else F.col("row")[c]).alias(c) for c in kept],
        F.col("pick.shard").alias("mix_shard"),
        F.col("pick.pass").alias("mix_pass"),
        F.xxhash64(F.lit(settings.get("seed", 17)), "of", "pick.pass").alias("mix_order"),
    ).repartition("mix_shard", F.pmod("mix_order", F.lit(64))).sortWithinPartitions("mix_shard", "mix_order")
