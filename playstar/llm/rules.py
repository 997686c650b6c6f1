"""Quality rules: counts that every text must pass, and its distance from known languages.

A text fails if it is too short or repeats itself. Beyond that, its histograms
of character classes and of common words are held against references that are
averaged over the corpus, by Jensen-Shannon distance. Short texts have too
noisy histograms and are not judged by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import arrow_batches, map_texts, stored

#: Frequent function words of each language; their shares tell languages and word lists from running text.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with this be by at from or an",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au il plus ou re",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}
WORDS = {w.encode(): i for i, w in enumerate(sorted({w for line in COMMON_WORDS.values() for w in line.split()}))}
#: Bytes by class: space, lower case, upper case, digit, comma and full stop, other marks, symbols, line break, beyond ASCII.
CLASSES = np.full(256, 5, np.uint8)
CLASSES[[32, 9, 11, 12, 13]], CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = 0, 1, 2, 3
CLASSES[[44, 46]], CLASSES[list(b"#*$%&|<>")], CLASSES[10], CLASSES[128:] = 4, 6, 7, 8
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<float>, common array<float>"


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more, the first one included."""
    if len(codes) < 4:
        return 0
    high = np.int64(codes.max()) + 1
    pairs = np.unique(codes[:-1] * high + codes[1:], return_inverse=True)[1]  # small numbers again, so no product overflows
    _, which, times = np.unique(pairs[:-1] * high + codes[2:], return_inverse=True, return_counts=True)
    again = times[which] > 1
    covered = np.zeros(len(codes), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def count(text: bytes | None) -> tuple:
    """The counts of COUNTS for a text; a NULL text counts as an empty one."""
    text = text or b""
    by_byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = text.split()
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [x for x in text.split(b"\n") if x.strip()]
    common = np.zeros(len(WORDS) + 1)
    times = np.bincount(codes) if words else codes
    for w in numbers.keys() & WORDS.keys():
        common[WORDS[w]] = times[numbers[w]]
    common[-1] = len(words) - common.sum()
    spaces = by_byte[32] + by_byte[9:14].sum()
    characters = len(text) - by_byte[128:192].sum()  # bytes that continue a character don't count
    return (
        len(words), int(characters - spaces), int(by_byte[list(b"#*$%&|<>")].sum()), len(lines) - len(set(lines)), repeated_words(codes),
        np.bincount(CLASSES, by_byte, 9) / max(len(text), 1), common / max(len(words), 1),
    )


def distances(p: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of p from the same row of reference."""
    middle = (p + reference) / 2
    log = np.log2(np.maximum(middle, 1e-30))

    def half(q: np.ndarray) -> np.ndarray:
        return (q * (np.log2(np.maximum(q, 1e-30)) - log)).sum(1) / 2

    return np.sqrt(np.clip(half(p) + half(reference), 0, 1))


def judge_texts(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, guard_words: int = 80, most_class_distance: float = 0.2, most_word_distance: float = 0.95, least_common: float = 0.05) -> DataFrame:
    """Counts and verdict for each row of docs(doc_id, text, lang).

    Returns doc_id, the counts, base_failed (fewer than least_words words, or
    over most_repeated percent of them in repeated windows), class_distance and
    word_distance (from the text's language) and kept. A word_distance of 1 is
    that of a text without any common word; it is 0 in languages whose texts have
    a smaller share of the listed words than least_common. Texts under
    guard_words words are kept unless base_failed. References are averages over all texts of
    a language that pass the base rules; with none, the distances are 0. A NULL
    text counts as empty, texts with a NULL language are held against each
    other, repeated rows are judged alike.
    """

    def compute(texts: list) -> dict:
        columns = zip(*map(count, texts), strict=True)
        return dict(zip([c.split()[0] for c in COUNTS.split(", ")], map(list, columns), strict=True))

    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = stored(map_texts(docs, ["doc_id", "lang"], compute, COUNTS).withColumn("base_failed", failed), "rule-counts")
    sizes = {"classes": 9, "common": len(WORDS) + 1}
    means = [F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(f"usual_{c}") for c, n in sizes.items()]
    references = rows.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(*means)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            known = np.flatnonzero(batch.column("usual_classes").is_valid().to_numpy(zero_copy_only=False))
            given = {c: batch.column(c) for c in kept_columns}
            for c, name in zip(sizes, ("class_distance", "word_distance"), strict=True):
                given[name] = np.zeros(batch.num_rows)
                if len(known):
                    p, q = (np.array(batch.column(x).take(pa.array(known)).to_pylist(), float) for x in (c, f"usual_{c}"))
                    far = distances(p, q)
                    if c == "common":  # 1 for a text with none of the words
                        none = np.zeros_like(q)
                        none[:, -1] = 1
                        used = q[:, -1] <= 1 - least_common
                        far = np.where(used, far / np.where(used, distances(none, q), 1), 0)
                    given[name][known] = far
            yield given

    kept_columns = [c for c in rows.columns if c not in ("classes", "common", "lang")]
    schema = T.StructType([rows.schema[c] for c in kept_columns]).add("class_distance", "double").add("word_distance", "double")
    strange = (F.col("n_words") >= guard_words) & ((F.col("class_distance") > most_class_distance) | (F.col("word_distance") > most_word_distance))
    compared = rows.join(references, F.col("lang").eqNullSafe(F.col("of")), "left").drop("lang", "of")
    return arrow_batches(compared, judge, schema).withColumn("kept", ~F.col("base_failed") & ~strange)
