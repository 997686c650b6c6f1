"""Line dedup: lines that equal an earlier line are removed, longer ones also if they equal it up to one edit.

Two lines are one edit apart exactly if they share a text after each loses at
most one character. All these shortened variants of a line are hashed and equal
hashes joined. One edit leaves a line's first or second half whole, so only
lines that share a half with another line need their variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import RollingHash, arrow_batches, bound, map_texts, mixed, stored, text_slices


def line_symbols(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text's characters with A-Z in lower case, and where each line starts and ends, white space around it aside."""
    codes = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    breaks = np.flatnonzero(codes == 10)
    start, end = np.append(0, breaks + 1), np.append(breaks, len(codes))
    solid = np.flatnonzero((codes != 32) & ((codes < 9) | (codes > 13)))
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end) - 1
    some = last >= first
    return codes, np.where(some, solid[np.where(some, first, 0)] if len(solid) else 0, start), np.where(some, (solid[np.where(some, last, 0)] if len(solid) else 0) + 1, start)


def hashed_lines(docs: DataFrame, least: int) -> DataFrame:
    """(doc_id, line, hash, halves) for each line with a word. Lines one edit apart share one of the halves; lines under `least` characters have none."""
    hashes = RollingHash()

    def lines(text: bytes | None) -> list[dict]:
        codes, start, end = line_symbols(text or b"")
        filled = np.flatnonzero(end > start)
        if not len(filled):
            return []
        prefix, a, b = hashes.prefix(codes), start[filled], end[filled]
        whole, long = hashes.spans(prefix, a, b).view(np.int64).tolist(), b - a >= least
        a, b = a[long], b[long]
        halves = []
        for half in ((b - a - 1) // 2, (b - a - 2) // 2):  # as for the shorter line of a pair
            salt = half.astype(np.uint64) * np.uint64(2)
            halves += [mixed(hashes.spans(prefix, a, a + half) ^ salt), mixed(hashes.spans(prefix, b - half, b) ^ (salt + np.uint64(1)))]
        shared = iter(np.stack(halves, 1).view(np.int64).tolist())
        return [{"line": i, "hash": h, "halves": next(shared) if x else None} for i, h, x in zip(filled.tolist(), whole, long.tolist(), strict=True)]

    rows = map_texts(docs, ["doc_id"], lambda texts: {"lines": [lines(t) for t in texts]}, "lines array<struct<line:int,hash:long,halves:array<long>>>")
    return rows.select("doc_id", F.explode("lines").alias("x")).select("doc_id", "x.*")


def variants(suspects: DataFrame) -> DataFrame:
    """(hash, first, content, removed_at, variant): each line of suspects(text, lines) without each of its characters in turn."""
    hashes = RollingHash()
    schema = T.StructType.fromDDL("hash long, content string, variants array<long>")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, texts in text_slices(batches):
            out: dict[str, list] = {"hash": [], "content": [], "variants": []}
            for text, lines in zip(texts, part.column("lines").to_pylist(), strict=True):
                codes, start, end = line_symbols(text or b"")
                prefix = hashes.prefix(codes)
                for line in lines:
                    if line["line"] >= len(start):
                        continue  # a repeated doc_id with another text
                    a, b = int(start[line["line"]]), int(end[line["line"]])
                    at = np.arange(a, b)
                    joined = (prefix[at] - prefix[a]) * hashes.inverse[a] + (prefix[b] - prefix[at + 1]) * hashes.inverse[a + 1]
                    if hashes.spans(prefix, np.array([a]), np.array([b])).view(np.int64)[0] == line["hash"]:
                        out["hash"].append(line["hash"])
                        out["content"].append(codes[a:b].astype("<u4").tobytes().decode("utf-32-le"))
                        out["variants"].append(mixed(joined).view(np.int64))
            yield out

    return arrow_batches(suspects.select(F.col("text").cast("string").alias("text"), "lines"), work, schema)


def near_repeats(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(hash) of each line whose first place comes after that of another line one edit away."""
    halves = firsts.select("hash", F.explode(F.array_distinct("halves")).alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high").select("half")
    suspects = halves.join(shared, "half", "left_semi").select("hash").distinct()
    places = firsts.join(suspects, "hash", "left_semi").groupBy(F.col("first.doc_id").alias("at_doc")).agg(F.collect_list(F.struct(F.col("first.line").alias("line"), "hash")).alias("lines"))
    places = stored(places, "suspect-lines")  # the texts are shuffled apart from the halves
    found = stored(variants(docs.join(places, F.col("doc_id").eqNullSafe(F.col("at_doc")))).dropDuplicates(["hash"]), "line-variants")
    # Each line itself stands beside its variants; all that share a text meet in one shuffle of hashes.
    each = found.select("hash", F.posexplode("variants").alias("removed_at", "variant")).unionAll(found.select("hash", F.lit(-1), "hash")).repartition("variant")
    alike = Window.partitionBy("variant", "removed_at")
    whole = F.max(F.when(F.col("removed_at") < 0, F.col("hash"))).over(Window.partitionBy("variant"))
    met = each.select("*", F.min("hash").over(alike).alias("low"), F.max("hash").over(alike).alias("high")).withColumn("whole", whole)
    met = stored(met.where("removed_at >= 0 and (low != high or whole is not null)"), "met-lines")
    order = firsts.select("hash", "first")
    met = met.join(order, "hash")
    # Lines that lose a character at the same place differ in that character alone: each is one edit from the earliest.
    earliest = met.where("low != high").groupBy("variant", "removed_at").agg(F.min(F.struct("first", "hash")).alias("e"))
    changed = met.join(earliest, ["variant", "removed_at"]).where("hash != e.hash").select(F.col("hash").alias("later"), F.col("e.hash").alias("earlier"))
    # A variant that is itself a line: one character more or less.
    longer = met.join(order.toDF("whole", "whole_first"), "whole")
    after = F.col("first") > F.col("whole_first")
    longer = longer.select(F.when(after, F.col("hash")).otherwise(F.col("whole")).alias("later"), F.when(after, F.col("whole")).otherwise(F.col("hash")).alias("earlier"))
    contents = found.select("hash", "content")
    pairs = changed.unionByName(longer).distinct()
    pairs = pairs.join(contents.toDF("later", "later_content"), "later").join(contents.toDF("earlier", "earlier_content"), "earlier")
    return pairs.where(F.levenshtein("later_content", "earlier_content", 1).between(0, 1)).select(F.col("later").alias("hash")).distinct()


def dedup_lines(docs: DataFrame, least: int = 30) -> DataFrame:
    """The documents without lines that repeat an earlier line, exactly or with one character changed, added or missing.

    Exact copies go whatever their length. Only lines of at least `least`
    characters are also matched with one edit, which changes what shorter ones say.

    Returns all columns of docs(doc_id, text, ...), text with the remaining
    lines, then n_lines_removed and emptied (words were there, none is left),
    which replace input columns of these names. Earlier means a lower doc_id,
    then a higher place in the text. Letter case (A-Z) and white space around a
    line don't count; lines without a word always stay. A NULL text stays NULL.
    Rows that repeat a doc_id count as one document, so their equal lines all
    stay.
    """
    lines = stored(hashed_lines(docs, least), "lines")
    place = F.struct("doc_id", "line")
    firsts = stored(lines.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("halves").alias("halves")), "line-firsts")
    near = stored(near_repeats(docs, firsts), "near-lines").withColumn("near", F.lit(True))
    judged = firsts.join(near, "hash", "left").where(F.col("near") | (F.col("first") != F.col("last"))).select("hash", "first", "near")
    gone = lines.select("doc_id", "line", "hash").join(judged, "hash").where(F.col("near") | (place != F.col("first")))
    gone = stored(gone.groupBy(F.col("doc_id").alias("gone_doc")).agg(F.collect_set("line").alias("gone")), "repeated-lines")
    names = [c for c in docs.columns if c not in ("n_lines_removed", "emptied")]
    rows = docs.select(F.col("doc_id").alias("doc"), F.struct(*names).alias("row")).join(gone, F.col("doc").eqNullSafe(F.col("gone_doc")), "left")

    def kept(parts: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "gone")
        return F.array_join(F.transform(places, lambda i: F.get(parts, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(bound(F.split("row.text", "\n", -1), kept))
    cut = rows.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in names], F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_lines_removed"))
    return cut.withColumn("emptied", (F.col("n_lines_removed") > 0) & ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
