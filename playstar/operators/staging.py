"""Typed staging of loaded records.

``stage_events`` and ``stage_songs`` turn parsed records into rows of the
staging tables. A record whose every value fits its declared column is staged;
any other record is rejected, keeping its original values plus the name of the
first column (in staging order) that did not fit. Repeated records stay
repeated: staging is a faithful copy, deduplication happens in the star.

Every rule is a Spark SQL expression evaluated once per row in a single
narrow projection; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstar.functions.conversions import convert, first_failing
from playstar.schemas import EVENT_COLUMNS, SONG_COLUMNS

FAILED_COLUMN = "failed_column"
# Listener ids must be plain decimal digits.
DIGITS_ONLY = {"userId"}


def column_checks(df: DataFrame, columns: list[tuple[str, tuple]]) -> list[tuple[str, Column, Column]]:
    """(name, typed value, misfit flag) for each declared column, read from same-named input columns."""
    out = []
    for name, kind in columns:
        value, bad = convert(F.col(name), df.schema[name].dataType, kind, digits_only=name in DIGITS_ONLY)
        out.append((name, value, bad))
    return out


PACKED = "__staged"


def typed_col(name: str) -> Column:
    """The typed value of `name` in an annotated frame."""
    return F.col(f"{PACKED}.{name}")


def failed_col() -> Column:
    """The first failing column name of an annotated frame (NULL when every value fits)."""
    return F.col(f"{PACKED}.{FAILED_COLUMN}")


def annotate(df: DataFrame, columns: list[tuple[str, tuple]]) -> DataFrame:
    """Input rows plus one struct column holding their typed values and the first failing column name.

    Packing the conversions into a single struct keeps the optimizer from
    tracking eighteen aliased expressions through every later filter and
    aggregate, which otherwise makes planning slow on wide staging plans.
    """
    checks = column_checks(df, columns)
    packed = F.struct(
        *[value.alias(name) for name, value, _ in checks],
        first_failing([(name, bad) for name, _, bad in checks]).alias(FAILED_COLUMN),
    )
    return df.select("*", packed.alias(PACKED))


def split_annotated(
    annotated: DataFrame, columns: list[tuple[str, tuple]], original: list[str], keep: list[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected rows) of an annotated frame."""
    staged = annotated.where(failed_col().isNull()).select(*keep, *[typed_col(n).alias(n) for n, _ in columns])
    rejected = annotated.where(failed_col().isNotNull()).select(*original, failed_col().alias(FAILED_COLUMN))
    return staged, rejected


def stage(df: DataFrame, columns: list[tuple[str, tuple]], keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    annotated = annotate(df, columns)
    return split_annotated(annotated, columns, df.columns, keep)


def stage_events(play_log: DataFrame, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parsed log records to (staging_events rows, rejected records).

    userId is decimal text ('' is NULL); ts is epoch milliseconds and becomes
    the UTC wall-clock timestamp; length and registration round half up. Text
    must fit its byte width and is otherwise kept byte for byte.
    """
    return stage(play_log, EVENT_COLUMNS, keep)


def stage_songs(song_catalog: DataFrame, keep: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Parsed catalogue records to (staging_songs rows, rejected records)."""
    return stage(song_catalog, SONG_COLUMNS, keep)


def staged_events(play_log: DataFrame) -> DataFrame:
    return stage_events(play_log)[0]


def staged_songs(song_catalog: DataFrame) -> DataFrame:
    return stage_songs(song_catalog)[0]


def width_violations(df: DataFrame, columns: list[tuple[str, tuple]]) -> DataFrame:
    """Per staging column, how many rows break its rule; every column checked on every row.

    One pass: a single global aggregate of 18 conditional counts, then a
    stack() to one row per column.
    """
    checks = column_checks(df, columns)
    aggs = [F.count_if(bad).alias(f"v{i}") for i, (_, _, bad) in enumerate(checks)]
    totals = df.agg(F.count(F.lit(1)).alias("rows_checked"), *aggs)
    stack_args = ", ".join(f"'{name}', v{i}" for i, (name, _, _) in enumerate(checks))
    return totals.select(
        F.expr(f"stack({len(checks)}, {stack_args}) as (column_name, violations)"),
        "rows_checked",
    ).select("column_name", F.col("violations").cast("bigint"), F.col("rows_checked").cast("bigint"))
