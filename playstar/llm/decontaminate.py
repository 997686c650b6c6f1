"""Benchmark decontamination: find benchmark passages in documents despite small edits.

If a passage of m characters occurs with at most e edits, at least
m + 1 - q (e + 1) of its q-grams occur unchanged, on diagonals at most e apart
(the q-gram lemma). Shared q-grams are counted in diagonal bands that overlap by
half; bands that reach the bound are verified by an alignment inside the band.
Short passages get a smaller q, so that the bound tells them from chance matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.texts import RollingHash, map_texts

#: Lengths of q-grams to choose from; few, as each one in use takes a pass over every text.
SIZES = (8, 6, 5, 4, 3, 2, 1)
#: Unchanged q-grams that a passage of 40 characters or more should leave at the least.
SHARED = 20


def gram_size(length: int, edits: int) -> int:
    """The largest q for which a passage with so many edits still keeps enough q-grams."""
    most = (length + 1 - min(SHARED, length // 2)) // (edits + 1)
    return next(q for q in SIZES if q <= max(1, most))


def symbols(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Characters with A-Z in lower case and each run of white space as one space; and the place of each in the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    codes = np.where(space, 32, codes).astype(np.uint32)
    kept = np.flatnonzero(~(space & np.concatenate([[True], space[:-1]]))) if len(codes) else np.zeros(0, int)
    return codes[kept], kept


def band_edits(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> int:
    """Fewest edits that turn the passage into a part of the text, on diagonals low to low + width - 1.

    Cell k of row i stands for text place i + low + k. The text before and after
    the match is free.
    """
    steps, far = np.arange(width), len(passage) + 1
    row = np.where((low + steps >= 0) & (low + steps <= len(text)), 0, far)
    padded = np.concatenate([np.zeros(max(0, -low) + 1, np.uint32), text, np.zeros(max(0, low + width + len(passage) - len(text)) + 1, np.uint32)])
    shift = max(0, -low) + 1
    for i, symbol in enumerate(passage):
        place = i + low + shift
        inside = (i + 1 + low + steps >= 0) & (i + 1 + low + steps <= len(text))
        across = row + (padded[max(place, 0) : max(place, 0) + width] != symbol)
        down = np.append(row[1:], far) + 1
        row = np.where(inside, np.minimum(across, down), far)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


class PassageIndex:
    """q-grams of benchmark passages (item_id, symbols, edits) that share one q, to be looked up in texts."""

    def __init__(self, q: int, items: list[tuple[int, np.ndarray, int]]) -> None:
        self.q, self.items = q, items
        hashes = RollingHash()
        codes = [self.grams(hashes, hashes.prefix(x)) for _, x, _ in items]
        self.codes, self.owner = np.concatenate(codes), np.repeat(np.arange(len(items)), [len(c) for c in codes])
        self.place = np.concatenate([np.arange(len(c)) for c in codes])
        order = np.argsort(self.codes, kind="stable")
        self.codes, self.owner, self.place = self.codes[order], self.owner[order], self.place[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.codes & np.uint64((1 << 20) - 1)] = True
        self.edits = np.array([e for _, _, e in items], int)
        self.bound = np.array([len(x) + 1 - q * (e + 1) for _, x, e in items], int)

    def grams(self, hashes: RollingHash, prefix: np.ndarray) -> np.ndarray:
        at = np.arange(max(len(prefix) - self.q, 0))
        return hashes.spans(prefix, at, at + self.q)

    def search(self, hashes: RollingHash, prefix: np.ndarray, x: np.ndarray, origin: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of each passage that the text holds; places are those of its first and last shared q-gram."""
        codes = self.grams(hashes, prefix)
        at = np.flatnonzero(self.maybe[codes & np.uint64((1 << 20) - 1)])
        first, last = (np.searchsorted(self.codes, codes[at], side) for side in ("left", "right"))
        counts = last - first
        if not counts.any():
            return
        hit = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        place, owner = np.repeat(at, counts), self.owner[hit]
        step = self.edits[owner] + 1
        diagonal = place - self.place[hit] + (1 << 40)
        done: set[int] = set()
        for half in (0, 1):
            band = (diagonal + half * step) // (2 * step)
            keys = owner * (1 << 45) + band
            order = np.argsort(keys, kind="stable")
            edges = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
            sizes = np.diff(np.append(edges, len(order)))
            full = sizes >= self.bound[owner[order[edges]]]
            for a, size in zip(edges[full], sizes[full], strict=True):
                own = order[a : a + size]
                item = owner[own[0]]
                if item in done or len(np.unique(self.place[hit[own]])) < self.bound[item]:
                    continue
                item_id, passage, edits = self.items[item]
                low = int(band[own[0]]) * 2 * (edits + 1) - half * (edits + 1) - (1 << 40)
                if (needed := band_edits(passage, x, low, 2 * (edits + 1))) <= edits:
                    done.add(item)
                    yield item_id, int(origin[place[own].min()]), int(origin[min(place[own].max() + self.q, len(x)) - 1]) + 1, needed


def passage_indexes(items: list[tuple[int, str]], edit_share: float, least: int) -> list[PassageIndex]:
    """A block of benchmark passages, indexed by the q that suits each."""
    by_size: dict[int, list] = {}
    for item_id, text in items:
        x, _ = symbols(text.strip())
        if len(x) >= least:
            edits = int(edit_share * len(x))
            by_size.setdefault(gram_size(len(x), edits), []).append((item_id, x, edits))
    return [PassageIndex(q, some) for q, some in by_size.items()]


def search_text(indexes: list[PassageIndex], hashes: RollingHash, text: str) -> Iterator[tuple[int, int, int, int]]:
    x, origin = symbols(text)
    prefix = hashes.prefix(x)
    for index in indexes:
        yield from index.search(hashes, prefix, x, origin)


def find_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.08, least: int = 40, block: int = 20_000) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for each benchmark passage in each row of docs(doc_id, text).

    benchmark(item_id, text) is held against all documents in blocks of `block`
    passages, so what a task holds is bounded. A passage counts as found with
    edits up to edit_share of its length, letter case and white space aside; its
    first place is reported. Passages under `least` characters can't be told
    from ordinary text and are passed over, as are NULL ones. A NULL or empty
    text holds none. Rows that repeat are searched alike.
    """
    given = benchmark.where(F.length("text") >= least).select("item_id", "text").distinct()
    found, items = [], []

    def search(indexes: list[PassageIndex]) -> DataFrame:
        hashes = RollingHash()
        names = ("item_id", "start", "end", "edits")

        def compute(texts: list) -> dict:
            return {"found": [[dict(zip(names, f, strict=True)) for f in search_text(indexes, hashes, t.decode())] if t else [] for t in texts]}

        return map_texts(docs, ["doc_id"], compute, "found array<struct<item_id:long,start:int,end:int,edits:int>>")

    for row in given.toLocalIterator():
        items.append((row["item_id"], row["text"]))
        if len(items) == block:
            found.append(search(passage_indexes(items, edit_share, least)))
            items = []
    if items or not found:
        found.append(search(passage_indexes(items, edit_share, least)))
    whole = found[0]
    for more in found[1:]:
        whole = whole.unionAll(more)
    return whole.select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*")


def without_passages(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. Rows with a NULL doc_id are judged as one document."""
    leaked = find_passages(docs, benchmark, **settings).select(F.col("doc_id").alias("leaked_doc")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["leaked_doc"]), "left_anti")
