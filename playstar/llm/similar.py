"""Near-duplicate documents: an exact Jaccard join on word shingles by prefix filtering under several orders.

If two sets overlap enough, they share a member among the first few of each
set, in whatever order all members are ranked. Candidates come from one such
order; a pair must then pass the same test under further orders before the
whole sets are compared. Every order puts members that are frequent in the
corpus last, so that passages shared by many documents make no candidates.
Frequencies come from a counting table of fixed size over all documents: any
counts give a correct order, good ones a fast one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.components import connected
from playstar.llm.texts import RollingHash, arrow_batches, mixed, stored, text_slices

#: Counters of the frequency table, and the parts in which tasks pass it on.
COUNTERS, PARTS = 1 << 20, 16
#: Bits of the map that tells which sets are worth a shuffle.
MARKS = 1 << 26
ORDERS = (11, 23, 37)
#: Sets that share a member in up to so many documents are all paired; larger groups go a longer way round.
SMALL_GROUP = 8
#: One in so many members makes pairs in its large group. Near copies share dozens, so a few already connect them.
FEW = 8


def shingles(hashes: RollingHash, text: bytes | None, width: int) -> np.ndarray:
    """Distinct hashes of each run of `width` words, A-Z in lower case; of all words together if they are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words) + b" "
    prefix = hashes.prefix(np.frombuffer(joined, np.uint8))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.append(0, ends[:-1])
    width = min(width, len(words))
    return np.unique(hashes.spans(prefix, starts[: len(words) - width + 1], ends[width - 1 :]))


def signature(members: np.ndarray) -> int:
    """One number for a set; equal for equal sets."""
    return int(mixed(members, 0x5EED).sum(dtype=np.uint64).view(np.int64)) if len(members) else 0


class Prefixes:
    """The members of a set that a partner must share one of, under each order."""

    def __init__(self, rarity: np.ndarray, percent: int) -> None:
        self.rarity, self.percent = rarity, percent

    def of(self, members: np.ndarray, order: int) -> np.ndarray:
        length = len(members) + (-self.percent * len(members)) // 100 + 1
        rank = (mixed(members, order) >> np.uint64(6)) | (self.rarity[members & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(58))
        return members if length >= len(members) else members[np.argpartition(rank, length - 1)[:length]]


def summaries(docs: DataFrame, width: int) -> DataFrame:
    """A row (doc_id, n_shingles, signature) per document, and the tasks' counting tables as rows (part, counts)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes, table = RollingHash(), np.zeros(COUNTERS, np.int64)
        for part, texts in text_slices(batches):
            sets = [shingles(hashes, t, width) for t in texts]
            if sets:
                table += np.bincount(np.concatenate(sets) & np.uint64(COUNTERS - 1), minlength=COUNTERS)
            n = len(sets)
            yield {"doc_id": part.column("doc_id"), "n_shingles": [len(s) for s in sets], "signature": [signature(s) for s in sets], "part": [None] * n, "counts": [None] * n}
        for i, piece in enumerate(np.split(table, PARTS) if table.any() else []):
            yield {"doc_id": [None], "n_shingles": [None], "signature": [None], "part": [i], "counts": [piece.astype(np.int32).tobytes()]}

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return arrow_batches(rows, work, T.StructType([rows.schema["doc_id"]]).add("n_shingles", "long").add("signature", "long").add("part", "integer").add("counts", "binary"))


def rarity_classes(tables: DataFrame) -> np.ndarray:
    """The frequency class of each counter, 0 for those within chance of the mean. The driver gets one table, whatever the number of tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        yield {"part": list(total), "counts": [t.tobytes() for t in total.values()]}

    table = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for r in arrow_batches(tables.repartition(PARTS, "part"), add, T.StructType.fromDDL("part int, counts binary")).collect():
        table[r["part"]] = np.frombuffer(r["counts"], np.int64)
    usual = table.mean()
    return np.log2(np.maximum(table.ravel() - usual - 5 * np.sqrt(usual), 1)).astype(np.uint8)


def postings(docs: DataFrame, prefixes: Prefixes, width: int) -> DataFrame:
    """(member, set, size) for each member in the prefix of each distinct set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes, seen = RollingHash(), set()
        for _, texts in text_slices(batches):
            members, names, sizes = [np.zeros(0, np.uint64)], [], []
            for text in texts:
                own = shingles(hashes, text, width)
                name = signature(own)
                if not len(own) or name in seen:
                    continue
                if len(seen) > 500_000:
                    seen.clear()  # later copies only repeat rows
                seen.add(name)
                members.append(prefixes.of(own, ORDERS[0]))
                names.append(name)
                sizes.append(len(own))
            counts = [len(m) for m in members[1:]]
            yield {"member": np.concatenate(members).view(np.int64), "set": np.repeat(np.array(names, np.int64), counts), "size": np.repeat(np.array(sizes, np.int64), counts)}

    return arrow_batches(docs.select(F.col("text").cast("string").alias("text")), work, T.StructType.fromDDL("member long, set long, size long"))


def paired(sorted_postings: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) from postings sorted by member, with members of larger groups as rows (member, a, size).

    In a group of up to SMALL_GROUP sets each meets each. In a larger group,
    sets meet the group's first one and the next one, for one in FEW of the
    members only. The order within a group is another for each member, so a large
    family of near copies grows together; what is missed is found from the rows.
    Only the last few rows are carried from batch to batch.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tail = [np.zeros(0, np.int64)] * 3
        head: tuple | None = None  # the first row of the group that the last batch ended in, once it is large
        for batch in batches:
            member, name, size = (np.concatenate([t, batch.column(i).to_numpy()]) for i, t in enumerate(tail))
            keep = np.append(True, (np.diff(member) != 0) | (np.diff(name) != 0))[: len(member)]
            member, name, size = member[keep], name[keep], size[keep]
            yield from emit(member, name, size, head)
            start = np.searchsorted(member, member[-1])
            if len(member) - start > SMALL_GROUP:
                if head is None or head[0] != member[-1]:
                    head = (member[start], name[start], size[start])
                tail = [x[-1:] for x in (member, name, size)]
            else:
                if head is not None and head[0] != member[-1]:
                    head = None
                tail = [x[start:] for x in (member, name, size)]

    def emit(member: np.ndarray, name: np.ndarray, size: np.ndarray, head: tuple | None) -> Iterator[dict]:
        edges = np.flatnonzero(np.append(True, np.diff(member) != 0))
        counts = np.diff(np.append(edges, len(member)))
        group = np.repeat(np.arange(len(edges)), counts)
        first, large = edges[group], (counts > SMALL_GROUP)[group]
        center, center_size = name[first], size[first]
        if head is not None:
            old = member == head[0]
            large, center, center_size = large | old, np.where(old, head[1], center), np.where(old, head[2], center_size)
        some = large & (mixed(member.view(np.uint64), 3) % np.uint64(FEW) == 0)
        pairs = [(center, name, center_size, size, some)]
        for step in range(1, SMALL_GROUP):
            near = some[step:] | ~large[step:] if step == 1 else ~large[step:]
            pairs.append((name[:-step], name[step:], size[:-step], size[step:], (member[:-step] == member[step:]) & near))
        a, b = (np.concatenate([p[i][p[4] & (100 * np.minimum(p[2], p[3]) >= percent * np.maximum(p[2], p[3])) & (p[0] != p[1])] for p in pairs]) for i in (0, 1))
        a, b = np.minimum(a, b), np.maximum(a, b)
        both = np.unique(np.stack([a, b], 1), axis=0)
        rows = len(both) + int(large.sum())
        yield {"a": np.append(both[:, 0], name[large]), "b": pa.array(np.append(both[:, 1], name[large]), mask=np.arange(rows) >= len(both)), "member": np.append(both[:, 0], member[large]), "size": np.append(both[:, 0], size[large])}

    return arrow_batches(sorted_postings, work, T.StructType.fromDDL("a long, b long, member long, size long"))


def packed(members: np.ndarray) -> bytes:
    """The low 48 bits of each member: enough to compare two sets, and a quarter less to shuffle."""
    return members.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpacked(members: bytes) -> np.ndarray:
    wide = np.zeros((len(members) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(members, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def marked(names: DataFrame) -> np.ndarray:
    """A bitmap with the bit (set modulo MARKS) on for each of names(set). The driver gets one bitmap, whatever the number of names."""
    place = F.pmod("set", F.lit(MARKS)) + 1  # Spark's bitmaps count from one
    parts = names.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((MARKS >> 15, 1 << 12), np.uint8)
    for r in parts.toLocalIterator():
        table[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return table.ravel()


def distinct_sets(batches: Iterator[pa.RecordBatch], width: int, marks: np.ndarray) -> Iterator[dict[int, np.ndarray]]:
    """The marked sets of each slice of texts by name, without those that the task had before."""
    hashes, seen = RollingHash(), set()
    for _, texts in text_slices(batches):
        own = {signature(s): s for t in texts if len(s := shingles(hashes, t, width))}
        own = {name: s for name, s in own.items() if name not in seen and marks[name % MARKS >> 3] >> (name % 8) & 1}
        if len(seen) > 500_000:
            seen.clear()  # later copies only repeat rows
        seen.update(own)
        yield own


def sets_of(docs: DataFrame, width: int, names: DataFrame) -> DataFrame:
    """(set, members) for each distinct set of names(set), members packed, and for a few other sets.

    Sets take as much room as the texts. Most have no candidate partner; a bitmap
    of the names keeps these from being shuffled. It never misses a name.
    Rows lie partitioned by set, so joins on it need no further shuffle.
    """
    marks = marked(names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for own in distinct_sets(batches, width, marks):
            yield {"set": list(own), "members": [packed(s) for s in own.values()]}

    rows = arrow_batches(docs.select(F.col("text").cast("string").alias("text")), work, T.StructType.fromDDL("set long, members binary"))
    return rows.dropDuplicates(["set"])


def partnered(docs: DataFrame, width: int, apart: DataFrame, percent: int) -> DataFrame:
    """apart(set, size, part) without the sets that have more members of their own than a link allows.

    Every second member, by hash, is enough to tell for most sets, so no more are
    counted. Sets that stay are looked at in full later.
    """
    marks = marked(apart)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for own in distinct_sets(batches, width, marks):
            some = [s[s & np.uint64(1) == 0].view(np.int64) for s in own.values()]
            yield {"member": np.concatenate([np.zeros(0, np.int64), *some]), "set": np.repeat(np.array(list(own), np.int64), [len(s) for s in some])}

    rows = arrow_batches(docs.select(F.col("text").cast("string").alias("text")), work, T.StructType.fromDDL("member long, set long"))
    single = rows.groupBy("member").agg(F.min("set").alias("of"), F.max("set").alias("last")).where("of = last")
    own = single.groupBy("of").agg(F.count("*").alias("own"))
    allowed = F.expr(f"size - ceil({percent} * size / 100)")
    return apart.join(own, F.col("set") == F.col("of"), "left").where(F.coalesce("own", F.lit(0)) <= allowed).select("set", "size", "part")


def verified(pairs: DataFrame, sets: DataFrame, prefixes: Prefixes, percent: int) -> DataFrame:
    """The pairs that share a prefix member under every order and whose sets overlap by `percent` of their union."""
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                kept = [linked(unpacked(x), unpacked(y)) for x, y in zip(part.column("left").to_pylist(), part.column("right").to_pylist(), strict=True)]
                yield {c: part.column(c).filter(pa.array(kept, pa.bool_())) for c in ("a", "b")}

    def linked(x: np.ndarray, y: np.ndarray) -> bool:
        for order in ORDERS[1:]:
            if not len(np.intersect1d(prefixes.of(x, order), prefixes.of(y, order), assume_unique=True)):
                return False
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    return arrow_batches(pairs.select("a", "b").join(left, "a").join(right, "b"), work, T.StructType.fromDDL("a long, b long"))


def divided(rows: DataFrame) -> DataFrame:
    """The members whose sets lie in more than one part."""
    return rows.groupBy("member").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("member")


def rarest(sets: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """(member, set, size, part, turn): the prefix of each of sets(set, members), described by apart(set, size, part), when members rank by their exact number of sets.

    Near copies of one text differ in members that hardly any other set has. A
    set with more of these than a link allows has no prefix member in common
    with any other and drops out here. Members of a single set come first in the
    order, so only their number is needed and they go no further than the count.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            own = [unpacked(m).view(np.int64) for m in batch.column("members").to_pylist()]
            yield {"member": np.concatenate([np.zeros(0, np.int64), *own]), "set": np.repeat(batch.column("set").to_numpy(), [len(m) for m in own])}

    rows = arrow_batches(sets.select("set", "members"), work, T.StructType.fromDDL("member long, set long")).repartition("member")  # one shuffle for count and join
    shared = rows.join(rows.groupBy("member").agg(F.count("*").alias("n")).where("n > 1"), "member")
    by_set = Window.partitionBy("set")
    ranked = shared.select("member", "set", F.row_number().over(by_set.orderBy("n", F.xxhash64("member"))).alias("place"), F.count("*").over(by_set).alias("n_shared"))
    turn = F.col("size") - F.col("n_shared") + F.col("place")
    return ranked.join(apart, "set").withColumn("turn", turn).where(F.expr(f"turn <= size - ceil({percent} * size / 100) + 1")).select("member", "set", "size", "part", "turn")


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs(doc_id, text).

    Documents link if their sets of `width`-word shingles overlap by `percent`
    of their union or more. component_id is the lowest doc_id that links reach,
    the document's own included. Fewer words than `width` make one shingle. A
    NULL or empty text links with nothing. Sets are told apart by 64-bit hashes,
    shingles of two compared sets by 48 bits.
    Rows that repeat a doc_id are joined like others; in a component without any
    doc_id, component_id is NULL.
    """
    found = stored(summaries(docs, width), "shingle-sets")
    each = found.where("part is null").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("signature")).alias("set"))
    prefixes = Prefixes(rarity_classes(found.where("part is not null").select("part", "counts")), percent)
    candidates = stored(paired(postings(docs, prefixes, width).repartition("member").sortWithinPartitions("member", F.xxhash64("member", "set")), percent), "set-candidates")
    pairs = candidates.where("b is not null").select("a", "b").distinct()
    crowded = candidates.where("b is null").select("member", F.col("a").alias("set"), "size")
    sets = sets_of(docs, width, pairs.select(F.explode(F.array("a", "b")).alias("set")))
    links = stored(verified(pairs, sets, prefixes, percent), "set-links")
    parts = connected(links)
    # Sets of a large group that are still apart are compared with each other; members of one part need not be.
    placed = crowded.join(parts, F.col("set") == F.col("node"), "left").select("member", "set", "size", F.coalesce("part", "set").alias("part"))
    apart = stored(placed.join(divided(placed), "member", "left_semi").select("set", "size", "part").distinct(), "sets-apart")
    if not apart.isEmpty():
        apart = stored(partnered(docs, width, apart, percent), "sets-apart")
        sets = stored(sets_of(docs, width, apart).join(apart, "set", "left_semi"), "sets-apart-members")
        ranked = stored(rarest(sets, apart, percent), "rarest-members")
        # A pair's first common member stands early in both sets, the earlier the larger the smaller one is.
        least = ranked.groupBy("member").agg(F.min("size").alias("least"))
        early = ranked.join(least, "member").where(f"turn + ceil({percent} * (size + greatest(least, ceil({percent} * size / 100))) / {100 + percent}) <= size + 1").drop("least")
        rows = early.join(divided(early), "member", "left_semi")
        x, y = (rows.select("member", F.col("set").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("size", "part", "turn")]) for k in "ab")
        shared = f"ceil({percent} * (size_a + size_b) / {100 + percent})"
        near = F.expr(f"part_a != part_b and a < b and turn_a + {shared} <= size_a + 1 and turn_b + {shared} <= size_b + 1")
        rest = x.join(y, "member").where(near).select("a", "b").distinct()
        more = stored(verified(rest.join(pairs, ["a", "b"], "left_anti"), sets, prefixes, percent), "set-links")
        if not more.isEmpty():
            parts = connected(links.unionAll(more))
    # A part is named after its lowest doc_id; sets outside of any part stand alone.
    whole = each.join(parts, F.col("set") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("part", "set").alias("part"))
    names = whole.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n")).where("n > 1").select(F.col("part").alias("of"), "lowest")
    return whole.join(names, F.col("part") == F.col("of"), "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
