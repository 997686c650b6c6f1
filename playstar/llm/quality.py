"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics. Both classes get a
mean and a shrunken covariance from sums over all labelled documents. A score
is the difference of the classes' log densities, from Mahalanobis distances
solved with Cholesky factors that are computed once and sent with the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.llm.texts import arrow_batches, map_texts, stored

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
STATISTICS = [
    "words", "word_length", "upper", "digits", "symbols", "exclamations", "stops", "other_marks",
    "distinct_words", "distinct_lines", "line_length", "spaces", "distinct_pairs",
]


def _odds(part: float, whole: float) -> float:
    """Smoothed log odds of a share."""
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def document_statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a text; a NULL text counts as an empty one."""
    text = text or b""
    codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = len(text), text.split(), [x for x in text.split(b"\n") if x.strip()]
    n, spaces = len(words), int(codes[32] + codes[9:14].sum())
    marks, symbols = int(codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum()), int(codes[SYMBOLS].sum())
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        float(np.log1p(n)),
        float(np.log1p((size - spaces) / max(n, 1))),
        _odds(int(codes[65:91].sum()), size),
        _odds(int(codes[48:58].sum()), size),
        _odds(symbols, size),
        _odds(int(codes[33] + codes[63]), size),
        _odds(int(codes[44] + codes[46]), size),
        _odds(max(0, marks - symbols), size),
        float(np.log1p(len(set(words))) - 0.9 * np.log1p(n)),
        _odds(len(set(lines)), max(len(lines), 1)),
        float(np.log1p(n / max(len(lines), 1))),
        _odds(spaces, size),
        float(np.log1p(pairs) - np.log1p(max(n - 1, 0))),
    ]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    return map_texts(docs, keep, lambda texts: {"statistics": [document_statistics(t) for t in texts]}, "statistics array<double>")


def class_moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, sum and sum of outer products of the statistics of each label, over all rows of (label, statistics).

    Tasks add up their own rows; Spark adds the tasks' sums. What reaches the
    driver is two small matrices, whatever the number of rows.
    """
    size = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist(), float).reshape(-1, size)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            for label in (0, 1):
                own = x[y == label]
                total[label] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield {"label": np.repeat([0, 1], total.shape[1]), "at": np.tile(np.arange(total.shape[1]), 2), "value": total.ravel()}

    schema = T.StructType.fromDDL("label int, at int, value double")
    rows = arrow_batches(labelled.select("label", "statistics"), sums, schema).groupBy("label", "at").agg(F.sum("value").alias("value")).collect()
    flat = np.zeros((2, 1 + size + size * size))
    for r in rows:
        flat[r["label"], r["at"]] = r["value"]
    return {k: (flat[k, 0], flat[k, 1 : 1 + size], flat[k, 1 + size :].reshape(size, size)) for k in (0, 1)}


class QuadraticDiscriminant:
    """Two Gaussians with shrunken covariances.

    A class covariance S becomes (1 - a) S + a P, with P the pooled covariance,
    and then (1 - b) of that plus b times its mean variance on the diagonal.
    """

    def __init__(self, moments: dict, pooled_share: float = 0.2, diagonal_share: float = 0.05) -> None:
        self.ready = all(moments[k][0] >= 2 for k in (0, 1))
        if not self.ready:
            return
        covariances = {k: q / n - np.outer(s / n, s / n) for k, (n, s, q) in moments.items()}
        whole = sum(moments[k][0] for k in (0, 1))
        pooled = sum(moments[k][0] * covariances[k] for k in (0, 1)) / whole
        scale = np.sqrt(np.maximum(np.diag(pooled), 1e-9))
        self.parts = []
        for k in (0, 1):
            c = ((1 - pooled_share) * covariances[k] + pooled_share * pooled) / np.outer(scale, scale)
            c = (1 - diagonal_share) * c + diagonal_share * max(np.trace(c) / len(c), 1e-6) * np.eye(len(c))
            factor = np.linalg.cholesky(c + 1e-9 * np.eye(len(c)))
            self.parts.append((moments[k][1] / moments[k][0], np.linalg.inv(factor), -np.log(np.diag(factor)).sum() + np.log(moments[k][0] / whole)))
        self.scale = scale

    def scores(self, x: np.ndarray) -> np.ndarray:
        """0 to 1, over 0.5 where class 1 is likelier. Never rounds to 0 or 1, so far documents still rank."""
        if not self.ready:
            return np.full(len(x), 0.5)
        logs = [c - 0.5 * ((((x - mean) / self.scale) @ inverse.T) ** 2).sum(1) for mean, inverse, c in self.parts]
        margin = (logs[1] - logs[0]) / x.shape[1]
        return 0.5 + 0.5 * margin / (1 + np.abs(margin))


def score_quality(docs: DataFrame, labels: DataFrame, pooled_share: float = 0.2, diagonal_share: float = 0.05) -> DataFrame:
    """(doc_id, score) for each row of docs(doc_id, text), learnt from labels(doc_id, label).

    Labels other than 0 and 1 and labels of unknown documents are passed over; a
    repeated label row counts once. Without two documents of each label every
    score is 0.5. A NULL text is scored as an empty one. Repeated rows and rows
    with a NULL doc_id are scored like others.
    """
    known = labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("of"), F.col("label").cast("int").alias("label")).distinct()
    rows = stored(with_statistics(docs, ["doc_id"]), "quality-statistics")
    model = QuadraticDiscriminant(class_moments(rows.join(known, F.col("doc_id") == F.col("of"))), pooled_share, diagonal_share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist(), float).reshape(-1, len(STATISTICS))
            yield {"doc_id": batch.column("doc_id"), "score": model.scores(x)}

    return arrow_batches(rows, score, T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())]))
