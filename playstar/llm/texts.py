"""Shared helpers for operators that work on whole document texts.

Texts reach Python as Arrow batches of UTF-8 bytes. Batches are cut into small
slices, so that a task's memory depends on its longest texts and not on the
partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from playstar.config import stored

#: Spark pattern of a word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SLICE_ROWS = 1000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """body over a value that is computed once, not once for each place that names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def hashed_fold(key: str, folds: int) -> Column:
    """crc32 of the key's text modulo folds; NULL for a NULL key."""
    return F.crc32(F.col(key).cast("string")) % F.lit(folds)


def arrow_batches(rows: DataFrame, work: Callable, schema: T.StructType) -> DataFrame:
    """mapInArrow where work turns an iterator of batches into dicts of columns."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of each batch with the texts as UTF-8 bytes (None for a NULL text)."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield part, part.column(column).cast(pa.large_binary()).to_pylist()


def map_texts(docs: DataFrame, keep: list[str], compute: Callable[[list], dict], schema: str) -> DataFrame:
    """Columns computed from each text beside the kept columns, one row per input row."""
    rows = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    added = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    full = T.StructType([rows.schema[c] for c in keep] + added.fields)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for part, texts in text_slices(batches, "_text"):
            yield {c: part.column(c) for c in keep} | compute(texts)

    return arrow_batches(rows, work, full)


class RollingHash:
    """64-bit hashes of any span of a symbol array, after one linear pass.

    The hash of a span is a polynomial in an odd base modulo 2**64, shifted to
    start at power zero and then mixed, so equal spans hash alike wherever they
    stand. Powers grow with the longest array seen.
    """

    BASE = 0x9E3779B97F4A7C15
    INVERSE = pow(BASE, -1, 1 << 64)

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def prefix(self, symbols: np.ndarray) -> np.ndarray:
        n = len(symbols)
        if len(self.power) <= n:
            size = max(2 * len(self.power), n + 1, 1 << 12)
            self.power, self.inverse = (
                np.cumprod(np.where(np.arange(size), np.uint64(b), np.uint64(1)), dtype=np.uint64)
                for b in (self.BASE, self.INVERSE)
            )
        out = np.zeros(n + 1, np.uint64)
        np.cumsum(mixed(symbols.astype(np.uint64) + np.uint64(1)) * self.power[:n], out=out[1:])
        return out

    def spans(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((prefix[end] - prefix[start]) * self.inverse[start])


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values; each salt gives another one."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


