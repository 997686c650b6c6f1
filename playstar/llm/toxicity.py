"""Toxicity by multiple-instance learning: a document is toxic if any of its sentences is.

Labels are known for documents only. Each sentence gets a logistic score from
its words, and a noisy-or joins the sentence scores to a document's, so the
training on document labels also teaches which sentences offend.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import exp, expm1, log1p

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstar.llm.texts import map_texts

#: A sentence runs up to its end marks or a line break.
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
TOKEN = re.compile(r"\w+")


def sentences(text: str) -> Iterator[tuple[int, int, list[str]]]:
    """Start, end and lower-case words of each sentence that has a word."""
    for m in SENTENCE.finditer(text):
        if words := TOKEN.findall(m[0].lower()):
            yield m.start(), m.end(), words


def features(word: str) -> set[str]:
    """A word and its stems, so that inflected forms share what is learnt: the first 4, 5 and 6 letters."""
    return {f"={word}"} | {word[:n] for n in (4, 5, 6) if len(word) >= n}


class WordWeights(dict):
    """The summed weights of each word's features, worked out when a word is first met."""

    ROOM = 200_000

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= self.ROOM:  # rare words would fill the memory
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features(word))
        return total


class NoisyOr:
    """Feature weights and a bias; a sentence's probability is the logistic of their sum."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        self.weights, self.bias = weights, bias

    def judge(self, text: str, above: float, words: WordWeights) -> tuple[float, list[dict]]:
        """The document's probability and the sentences whose own probability reaches `above`."""
        clean, found = 0.0, []
        for start, end, tokens in sentences(text):
            odds = exp(min(self.bias + sum(map(words.__getitem__, tokens)), 30.0))
            clean += log1p(odds)  # minus the log of the chance that the sentence is harmless
            if odds >= above * (1 + odds):
                found.append({"start": start, "end": end, "score": odds / (1 + odds)})
        return -expm1(-clean), found


def train(bags: list[tuple[int, list[list[str]]]], vocabulary: int = 3000, least: int = 5, steps: int = 300, rate: float = 0.1, penalty: float = 1e-4) -> NoisyOr:
    """Fit feature weights to documents given as (label, the words of each sentence).

    The vocabulary is the words and stems that toxic documents hold most clearly
    too often, among those in `least` documents or more. Weights start at zero and
    follow the gradient of the noisy-or likelihood (Adam steps).
    """
    labels = np.array([y for y, _ in bags], float)
    if not 0 < labels.sum() < len(labels):
        return NoisyOr({}, 20.0 if len(labels) and labels.all() else -20.0)
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    share, least = labels.mean(), max(2, min(least, len(bags) // 200))
    spread_over = Counter(w for _, bag in bags for w in set().union(*bag))
    rare = {w for w, n in spread_over.items() if n < least}  # only their stems can be common enough
    for y, bag in bags:
        counts[y].update({f for w in set().union(*bag) for f in features(w) if f[0] != "=" or w not in rare})
    both = {f: counts[0][f] + n for f, n in counts[1].items()}
    spread = {f: (counts[1][f] - n * share) / np.sqrt(n * share * (1 - share)) for f, n in both.items() if n >= least}
    chosen = {f: i for i, f in enumerate(sorted((f for f in spread if spread[f] > 2), key=lambda f: (-spread[f], f))[:vocabulary])}
    indexes = {w: found for w in spread_over if (found := [chosen[f] for f in features(w) if f in chosen])}
    doc, sentence, word, plain = [], [], [], np.zeros(len(bags))
    for d, (_, bag) in enumerate(bags):
        for words in bag:
            if known := [i for w in words for i in indexes.get(w, ())]:
                sentence += [len(doc)] * len(known)
                word += known
                doc.append(d)
            else:
                plain[d] += 1  # only the bias
    doc, sentence, word = np.array(doc, int), np.array(sentence, int), np.array(word, int)
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = np.log(share / max(np.mean([len(b) for _, b in bags]), 1))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], len(doc))
        total = np.bincount(doc, np.logaddexp(0, z), len(bags)) + plain * np.logaddexp(0, theta[-1])
        slope = np.where(labels == 1, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0) / len(bags)
        by_sentence = slope[doc] / (1 + np.exp(-np.maximum(z, -500)))
        gradient = np.append(np.bincount(word, by_sentence[sentence], len(chosen)) + penalty * theta[:-1], by_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-theta[-1])))
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return NoisyOr({w: float(theta[i]) for w, i in chosen.items() if abs(theta[i]) > 1e-3}, float(theta[-1]))


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 5000, longest: int = 50_000, above: float = 0.5, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, score and offending for each row of docs(doc_id, text), learnt from labels(doc_id, label).

    The model is fitted on at most `sample` labelled documents, chosen by a hash
    of doc_id, less those over `longest` characters, which bounds what the driver
    holds; every document is scored whole. offending lists the sentences
    whose own score reaches `above`, as (start, end, score) in characters. A
    NULL or empty text has no sentence and scores 0. Labels other than 0 and 1
    are passed over. If all labels agree, so do all scores. Repeated rows and
    rows with a NULL doc_id are scored like others.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("of")).agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("of"), "of").limit(sample)  # bounded, so it can be sent to all tasks
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("of")).where(F.coalesce(F.length("text"), F.lit(0)) <= longest)
    bags = map_texts(rows, ["label"], lambda texts: {"bag": [[w for _, _, w in sentences(t.decode())] if t else [] for t in texts]}, "bag array<array<string>>")
    same: dict[str, str] = {}  # one copy of each word, so the sample stays small on the driver
    model = train([(r["label"], [[same.setdefault(w, w) for w in words] for words in r["bag"]]) for r in bags.toLocalIterator()])

    words = WordWeights(model.weights)

    def judge(texts: list) -> dict:
        judged = [model.judge(t.decode() if t else "", above, words) for t in texts]
        return {"score": [s for s, _ in judged], "offending": [f for _, f in judged]}

    return map_texts(docs, list(keep), judge, "score double, offending array<struct<start:int,end:int,score:double>>")
