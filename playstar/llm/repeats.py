"""Repeated passages: bytes inside a long string that also starts elsewhere in the corpus are removed.

The method is that of longest-previous-factor arrays. With all places ordered by
the text that follows them, and equal ones by place, the previous smaller place
stands right before a later copy and shares the wanted length with it. A next
smaller place can't share more. The order is cut off at the wanted length, and
any order that keeps equal strings together will do, so hashes stand for strings.

To order few places only, each string is first filed under its rarest-looking
part, an anchor that depends on the string's content alone. All strings filed
under one anchor make up a segment. Equal segments settle all their strings at
once; only the first of them goes on, and only if its anchor has other content
too. Those segments are compared in blocks of strings, then string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import RollingHash, arrow_batches, mixed, stored, text_slices

ANCHOR = 64
#: Strings of a segment that are filed together, counted from the anchor.
BLOCK = 16
#: Strings of a text that are hashed at a time, so that memory doesn't grow with its length.
CHUNK = 1 << 20
#: Low bits of a sort key that hold a place in a chunk.
PLACE = np.uint64((1 << 21) - 1)


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values, in linear time."""
    padded = np.append(x, np.full(-len(x) % width, np.iinfo(x.dtype).max, x.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, 1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def segments_of(hashes: RollingHash, text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start, end and place of the anchor in the segment, for each segment of a text."""
    parts = [tuple(np.zeros(0, np.int64) for _ in range(5))]
    for origin in range(0, len(text) - length + 1, CHUNK):
        prefix = hashes.prefix(np.frombuffer(text, np.uint8)[origin : origin + CHUNK + length - 1])
        at = np.arange(len(prefix) - ANCHOR)
        grams = hashes.spans(prefix, at, at + ANCHOR)
        anchor = sliding_minimum((grams & ~PLACE) | at.astype(np.uint64), length - ANCHOR + 1) & PLACE
        first = np.flatnonzero(np.append(True, np.diff(anchor) != 0))
        end = np.append(first[1:], len(anchor)) - 1 + length
        anchor = anchor[first].astype(np.int64)
        parts.append((grams[anchor].view(np.int64), hashes.spans(prefix, first, end).view(np.int64), first + origin, end + origin, anchor - first))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


def blocks_of(hashes: RollingHash, text: bytes, pieces: list[dict], length: int) -> Iterator[tuple]:
    """Common part, content, start, end and edges of each block of open segments.

    All strings of a block hold its common part. The edges are the number of the
    first string in the block, then the bytes before and after the common part.
    """
    pieces = sorted(pieces, key=lambda p: p["start"])
    for _, some in groupby(pieces, lambda p: p["start"] // CHUNK):
        start, end, lead = np.array([(p["start"], p["end"], p["lead"]) for p in some], np.int64).T
        origin = start[0]
        part = text[origin : end.max()]
        prefix, start, end = hashes.prefix(np.frombuffer(part, np.uint8)), start - origin, end - origin
        anchor, last = start + lead, end - length
        low = (start - anchor) // BLOCK
        counts = (last - anchor) // BLOCK - low + 1
        piece = np.repeat(np.arange(len(start)), counts)
        base = anchor[piece] + BLOCK * (low[piece] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
        first, final = np.maximum(base, start[piece]), np.minimum(base + BLOCK - 1, last[piece])
        common = hashes.spans(prefix, base + BLOCK - 1, base + length).view(np.int64)
        content = hashes.spans(prefix, first, final + length).view(np.int64)
        for c, whole, x, a, b in zip(*(v.tolist() for v in (common, content, base, first, final)), strict=True):
            yield c, whole, a + int(origin), b + length + int(origin), bytes([a - x]) + part[a : x + BLOCK - 1] + part[x + length : b + length]


def strings_of(hashes: RollingHash, common: np.ndarray, edges: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each string of the blocks, the block it is from and its number among the block's strings."""
    sizes = np.array([len(e) for e in edges], np.int64)
    counts = sizes - BLOCK + 1
    flat = np.frombuffer(b"".join(edges), np.uint8)
    block = np.repeat(np.arange(len(edges)), counts)
    number = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
    opening = (np.cumsum(sizes) - sizes)[block]
    at = opening + 1 + number  # what a string has beside the common part stands together
    own = hashes.spans(hashes.prefix(flat), at, at + BLOCK - 1)
    inside = flat[opening].astype(np.uint64) + number.astype(np.uint64)
    return mixed(own + mixed(common.view(np.uint64)[block] + inside)).view(np.int64), block, number


def earlier_matches(rows: DataFrame, keys: list[str], place: list[str], keep_first: bool) -> DataFrame:
    """Rows whose keys equal those of an earlier place, and open rows; the keys after the first one are dropped.

    Without keep_first the earliest of equal rows is returned too. Open rows are
    the earliest of their equals where the first key also stands with others.
    """
    names = [c for c in rows.columns if c not in keys[1:]]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: dict | None = None  # the first row of the current equals, and the last row so far
        again = False  # the last row equals the one before it
        leads = True  # the current equals are the first ones of their first key
        for batch in chain(batches, [None]):
            if batch is None:
                if held is None:
                    return
                new = {c: ~v[-1:] if c in keys else v[-1:] for c, v in held.items()}  # equals nothing
            elif not batch.num_rows:
                continue
            else:
                new = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in rows_columns}
                if held is None:
                    held, new = {c: v[[0, 0]] for c, v in new.items()}, {c: v[1:] for c, v in new.items()}
            x = {c: np.concatenate([held[c], new[c]]) for c in new}
            near = x[keys[0]][2:] == x[keys[0]][1:-1]
            same = np.concatenate([[False, again], np.logical_and.reduce([x[k][2:] == x[k][1:-1] for k in keys])])
            leading = np.concatenate([[leads, leads], ~near])
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
            previous, following = same[1:-1], same[2:]
            gone = np.flatnonzero(previous if keep_first else previous | following) + 1
            opened = first[1:-1][~following & (near | ~leading[first[1:-1]])]
            chosen = np.concatenate([gone, opened])
            yield {c: x[c][chosen] for c in names} | {"open": np.arange(len(chosen)) >= len(gone)}
            held, again, leads = {c: v[[first[-1], -1]] for c, v in x.items()}, bool(same[-1]), bool(leading[first[-1]])

    rows_columns = rows.columns
    ordered = rows.repartition(keys[0]).sortWithinPartitions(*keys, *place)
    return arrow_batches(ordered, work, T.StructType([rows.schema[c] for c in names]).add("open", "boolean"))


def cut_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Bytes left of each row of docs(doc_id, text) when repeated strings of `length` bytes are removed.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining bytes) and removed, the runs as (start, end)
    in UTF-8 bytes. All places of a repeated string go, those that overlap
    included; with keep_first all but the first, in the order of whole-number
    doc_ids (NULL first) and of places in a text. Strings are judged on the texts
    as given and never reach over a text's end. A NULL text counts as empty. Rows
    that repeat both doc_id and text are copies of each other; with keep_first
    they count as one document and are cut alike.
    """
    # Copies of a text share a number; a text with copies is repeated from end to end if it is long enough.
    named = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text", F.length("text")).alias("row"))
    who = ["row"]
    if keep_first:
        named, who = named.withColumn("doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))), ["doc", "row"]
    copies = named.groupBy("row").agg(F.count("*").alias("copies"), F.min(who[0]).alias("first_copy")).where("copies > 1")
    texts, place = named.select(*who, "text"), [*who, "start"]
    ids = ", ".join(f"{c} long" for c in who)

    def segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes, seen = RollingHash(), set()
        names = (*who, "anchor", "content", "start", "end", "lead")
        for part, found in text_slices(batches):
            out = [[np.zeros(0, np.int64)] for _ in names]
            for *own, text in zip(*(part.column(c).to_pylist() for c in who), found, strict=True):
                if text and tuple(own) not in seen:
                    pieces = segments_of(hashes, text, length)
                    for column, values in zip(out, (*(np.full(len(pieces[0]), i) for i in own), *pieces), strict=True):
                        column.append(values)
                    seen.add(tuple(own))
            yield dict(zip(names, map(np.concatenate, out), strict=True))

    segments = arrow_batches(texts, segment_rows, T.StructType.fromDDL(f"{ids}, anchor long, content long, start long, end long, lead long"))
    judged = stored(earlier_matches(segments, ["anchor", "content"], place, keep_first).drop("anchor"), "segments")
    wanted = judged.where("open").groupBy(*who).agg(F.collect_list(F.struct("start", "end", "lead")).alias("pieces"))

    def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes, names = RollingHash(), (*who, "common", "content", "start", "end", "edges")
        for part, found in text_slices(batches):
            for *own, text, pieces in zip(*(part.column(c).to_pylist() for c in who), found, part.column("pieces").to_pylist(), strict=True):
                yield dict(zip(names, map(list, zip(*((*own, *b) for b in blocks_of(hashes, text, pieces, length)), strict=True)), strict=True))

    opened = texts.join(wanted, who).dropDuplicates(who)
    blocks = arrow_batches(opened, block_rows, T.StructType.fromDDL(f"{ids}, common long, content long, start long, end long, edges binary"))
    closer = stored(earlier_matches(blocks, ["common", "content"], place, keep_first), "blocks")

    def string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        hashes = RollingHash()
        for batch in batches:
            if batch.num_rows:
                string, block, number = strings_of(hashes, batch.column("common").to_numpy(), batch.column("edges").to_pylist())
                yield {c: batch.column(c).to_numpy()[block] for c in who} | {"string": string, "start": batch.column("start").to_numpy()[block] + number}

    strings = arrow_batches(closer.where("open").select(*who, "start", "common", "edges"), string_rows, T.StructType.fromDDL(f"{ids}, string long, start long"))
    shared = earlier_matches(strings, ["string"], place, keep_first).withColumn("end", F.col("start") + length)
    runs = judged.where("not open").select(*place, "end").unionByName(closer.where("not open").select(*place, "end")).unionByName(shared.select(*place, "end"))
    spans = runs.groupBy(*who).agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    whole = F.col("doc") != F.col("first_copy") if keep_first else F.col("first_copy").isNotNull()
    rows = named.join(copies, "row", "left").join(spans, who, "left").select("doc_id", "text", F.coalesce(whole, F.lit(False)).alias("whole"), "runs")
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<struct<start:long,end:long>>").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, found in text_slices(batches):
            out: list[tuple] = []
            for text, whole, runs in zip(found, part.column("whole").to_pylist(), part.column("runs").to_pylist(), strict=True):
                text = text or b""
                change = np.zeros(len(text) + 1, np.int32)
                if whole and len(text) >= length:
                    change[[0, -1]] = 1, -1
                elif runs:
                    np.add.at(change, [r["start"] for r in runs], 1)
                    np.add.at(change, [r["end"] for r in runs], -1)
                gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append((len(text), len(text) - len(kept), len(edges), hashlib.sha256(kept).hexdigest(), [{"start": a, "end": b} for a, b in edges.tolist()]))
            columns = zip(*out, strict=True) if out else [[]] * 5
            yield {"doc_id": part.column("doc_id")} | dict(zip(schema.names[1:], map(list, columns), strict=True))

    return arrow_batches(rows, cut, schema)
