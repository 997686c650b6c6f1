"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["play_log", "song_catalog", "log_lines", "song_files", "log_paths"]


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, limit: int = 5) -> None:
    a, b = rows_multiset(spark_rows), rows_multiset(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:limit]
        only_b = list((b - a).elements())[:limit]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in sql: {only_b}"
        )
