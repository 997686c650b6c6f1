"""Spelling variants: each word's close neighbours and the common form it most likely stands for.

Words one edit apart differ by at most one letter more and one letter less. The
words are filed in a trie whose levels are the counts of successive letter
groups. A search walks down this trie depth first with a budget of one surplus
and one deficit, and compares the words in the leaves that it can reach. The
first levels deal the trie's subtrees out to tasks; every word visits the few
subtrees that its budget allows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import arrow_batches, stored, text_slices

#: Letters in a word: Latin ones up to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Letter groups by level, common letters alone. The rest is dealt out by code point to four more groups.
ALONE = "entiarsohldu"
DEALT = 4
LEVELS = len(ALONE) + 4
#: Counts are kept modulo this, so that a word of any length fits the tables. Words in the leaves are compared anyway.
COUNTS = 16
#: Words that a task files in one trie, and search states that it widens at once.
FILED = 40_000
STATES = 200_000
#: Longer words are compared one by one.
WIDTH = 32
FORM_RATIO = 10

GROUP_OF = np.array([ALONE.find(chr(c)) if chr(c) in ALONE else len(ALONE) + c % 4 for c in range(256)])


def count_words(docs: DataFrame, least: int = 7) -> DataFrame:
    """(word, n) over all texts: runs of letters with A-Z in lower case, `least` letters or more.

    Each task adds up its own words first and passes them on whenever it holds many.
    """
    runs = re.compile(f"[{LETTERS}]{{{least},}}")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                held.update(runs.findall((text or b"").lower().decode()))
            if len(held) > 500_000:
                yield {"word": list(held), "n": list(held.values())}
                held.clear()
        yield {"word": list(held), "n": list(held.values())}

    rows = arrow_batches(docs.select(F.col("text").cast("string").alias("text")), work, T.StructType.fromDDL("word string, n long"))
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def subtrees(words: DataFrame) -> DataFrame:
    """Rows (subtree, part, filed, spent, word, n): each word filed once, and once for each subtree it has to search.

    spent tells how much of the budget the way to a subtree took: 0 nothing, 1
    the surplus, 2 both. A deficit only comes after a surplus, so that each pair
    is met from one side. Subtrees with more than FILED words are cut into parts
    and searched part by part.
    """
    counts = [F.char_length("word") - F.char_length(F.translate("word", letter, "")) for letter in ALONE[:DEALT]]
    ways = [({}, 0)] + [({i: 1}, 1) for i in range(DEALT)] + [({i: 1, j: -1}, 2) for i, j in combinations(range(DEALT), 2)]

    def subtree(change: dict[int, int]):
        return F.xxhash64(*[c + change.get(i, 0) for i, c in enumerate(counts)])

    filed = words.select(subtree({}).alias("subtree"), "word", "n")
    sizes = filed.groupBy("subtree").agg(F.ceil(F.count("*") / FILED).cast("int").alias("parts"))
    searches = words.select(F.explode(F.array(*[F.struct(subtree(w).alias("subtree"), F.lit(s).alias("spent")) for w, s in ways])).alias("to"), "word", "n")
    both = filed.select("subtree", F.lit(True).alias("filed"), F.lit(0).alias("spent"), "word", "n").unionAll(
        searches.select("to.subtree", F.lit(False), "to.spent", "word", "n")
    ).join(sizes, "subtree")
    own = F.array(F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    part = F.explode(F.when(F.col("filed"), own).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    return both.select("subtree", part.alias("part"), "filed", "spent", "word", "n")


class Words:
    """Words as arrays: counts by level, letters in fixed width, and both ends for a quick comparison."""

    def __init__(self, words: list[str], end: int) -> None:
        self.words = words
        self.size = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
        owner = np.repeat(np.arange(len(words)), self.size)
        self.counts = np.bincount(owner * LEVELS + GROUP_OF[letters], minlength=len(words) * LEVELS).reshape(-1, LEVELS) % COUNTS
        self.letters = np.zeros((len(words), WIDTH + 1), np.uint8)
        first = np.cumsum(self.size) - self.size
        at = np.arange(len(letters)) - first[owner]
        self.letters[owner[at < WIDTH], at[at < WIDTH]] = letters[at < WIDTH]
        weights = 256 ** np.arange(end)
        self.head = letters[first[:, None] + np.arange(end)] @ weights
        self.tail = letters[(first + self.size)[:, None] - 1 - np.arange(end)] @ weights


def one_edit(a: str, b: str) -> bool:
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a != b and (a[at + 1 :] == b[at + 1 :] or a[at:] == b[at + 1 :])


def compare(a: Words, b: Words, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which pairs (a[i], b[j]) are one replaced letter apart, or one that only b has."""
    longer = b.size[j] - a.size[i]
    # One edit leaves the first or the last few letters alone.
    fit = np.flatnonzero(((longer == 0) | (longer == 1)) & ((a.head[i] == b.head[j]) | (a.tail[i] == b.tail[j])))
    i, j, longer = i[fit], j[fit], longer[fit]
    x, y = a.letters[i], b.letters[j]
    differ = x != y
    replaced = differ.sum(1) == 1
    shifted = x[:, :-1] != y[:, 1:]
    last = np.where(shifted.any(1), WIDTH - 1 - shifted[:, ::-1].argmax(1), -1)
    inserted = last < differ.argmax(1)
    good = np.where(longer == 0, replaced, inserted)
    for k in np.flatnonzero(b.size[j] > WIDTH):
        good[k] = one_edit(a.words[i[k]], b.words[j[k]])
    return fit[good]


def search(filed: Words, home: np.ndarray, asking: Words, to: np.ndarray, spent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking, filed) one edit apart. home and to are the subtrees, numbered from 0."""
    levels = range(DEALT, LEVELS)
    order = np.lexsort([*(filed.counts[:, k] for k in reversed(levels)), home])
    node, tables = home[order], []
    tops = int(max(home.max(), to.max())) + 1
    for level in levels:
        count = filed.counts[order, level]
        new = np.append(True, (node[1:] != node[:-1]) | (count[1:] != count[:-1]))
        child = np.cumsum(new) - 1
        table = np.full((tops, COUNTS), -1, np.int32)
        table[node, count] = child
        tables.append(table)
        node, tops = child, int(child[-1]) + 1
    first = np.searchsorted(node, np.arange(tops + 1))  # the words of each leaf, by order
    found_i, found_j = [], []
    waiting = [(0, np.arange(len(to))[k : k + STATES], to[k : k + STATES], spent[k : k + STATES]) for k in range(0, len(to), STATES)]
    while waiting:
        depth, i, at, used = waiting.pop()
        if depth == len(tables):
            sizes = first[at + 1] - first[at]
            for some in np.array_split(np.arange(len(i)), int(sizes.sum()) // (4 * STATES) + 1):
                many = sizes[some]
                a = np.repeat(i[some], many)
                j = order[np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first[at[some]], many)]
                # Words with equal counts in all groups meet twice; the lower one asks.
                same = np.repeat(used[some] == 0, many) & (asking.size[a] == filed.size[j])
                hit = compare(asking, filed, a, j)
                hit = hit[~same[hit] | np.array([asking.words[x] < filed.words[y] for x, y in zip(a[hit], j[hit], strict=True)], bool)]
                found_i.append(a[hit])
                found_j.append(j[hit])
            continue
        count = asking.counts[i, DEALT + depth]
        steps = []
        for change, may, then in ((0, used >= 0, 0), (1, used == 0, 1), (-1, used == 1, 1)):
            below = np.where(may, tables[depth][at, (count + change) % COUNTS], -1)
            go = np.flatnonzero(below >= 0)
            steps.append((i[go], below[go], used[go] + then))
        i, at, used = (np.concatenate(x) for x in zip(*steps, strict=True))
        waiting += [(depth + 1, i[k : k + STATES], at[k : k + STATES], used[k : k + STATES]) for k in range(0, len(i), STATES)]
    return np.concatenate(found_i or [np.zeros(0, int)]), np.concatenate(found_j or [np.zeros(0, int)])


def near_words(words: DataFrame, least: int) -> DataFrame:
    """(word, n_near, form, form_n): how many words(word, n) are one edit away, and the most frequent of them."""
    end = max(1, min(4, least // 2))

    def neighbours(rows: pa.Table) -> dict:
        """What the words of some whole subtrees have near them there."""
        tree = np.unique(np.stack([rows.column("subtree").to_numpy(), rows.column("part").to_numpy()]), axis=1, return_inverse=True)[1].reshape(-1)
        filed, text, n = rows.column("filed").to_numpy(), np.array(rows.column("word").to_pylist(), object), rows.column("n").to_numpy()
        f, q = np.flatnonzero(filed), np.flatnonzero(~filed)
        if not len(f) or not len(q):
            return {}
        i, j = search(Words(text[f].tolist(), end), tree[f], Words(text[q].tolist(), end), tree[q], rows.column("spent").to_numpy()[q])
        word, near = np.concatenate([q[i], f[j]]), np.concatenate([f[j], q[i]])
        if not len(word):
            return {}
        names, rank = np.unique(text[near], return_inverse=True)
        order = np.lexsort([rank, -n[near], word])
        start = np.flatnonzero(np.append(True, np.diff(word[order]) != 0))
        best = order[start]
        return {"word": text[word[best]], "n_near": np.diff(np.append(start, len(order))), "form": names[rank[best]], "form_n": n[near[best]]}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            tree = np.stack([batch.column("subtree").to_numpy(), batch.column("part").to_numpy()])
            ends = np.flatnonzero((tree[:, 1:] != tree[:, :-1]).any(0)) + 1
            if held and len(batch):
                last = held[-1]
                if (last.column("subtree")[-1], last.column("part")[-1]) != (batch.column("subtree")[0], batch.column("part")[0]):
                    ends = np.append(0, ends)
            if len(ends) and sum(map(len, held)) + len(batch) >= FILED * 4:
                cut = int(ends[-1])
                if out := neighbours(pa.Table.from_batches([*held, batch.slice(0, cut)])):
                    yield out
                held, batch = [], batch.slice(cut)
            if len(batch):
                held.append(batch)
        if held and (out := neighbours(pa.Table.from_batches(held))):
            yield out

    dealt = subtrees(words).repartition("subtree", "part").sortWithinPartitions("subtree", "part")
    found = arrow_batches(dealt, work, T.StructType.fromDDL("word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms(word, form) that starts at each word ends. Every step halves the chains."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "spelling-chains")
    while True:
        on = chains.toDF("root", "next")
        if chains.join(on, "root", "left_semi").isEmpty():
            return chains
        chains = stored(chains.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-chains")


def spelling_variants(docs: DataFrame, least: int = 7, often: int = 2) -> DataFrame:
    """Every word of at least `least` letters that the texts hold `often` times or more, with its common form.

    Columns: word, form (the most frequent word one edit away, ties to the lower
    one, if it is FORM_RATIO times as frequent; else NULL), root (where following
    forms ends; the word itself without a form), n (occurrences), n_near (words
    one edit away) and form_n. Words are runs of Latin letters with A-Z in lower
    case. NULL and empty texts have no words; other columns are ignored.
    """
    words = stored(count_words(docs, least).where(F.col("n") >= often), "word-counts")
    near = words.join(near_words(words, least), "word", "left")
    common = F.col("form_n") >= FORM_RATIO * F.col("n")
    judged = stored(near.select("word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
