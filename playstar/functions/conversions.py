"""Conversion of loaded values to declared warehouse types.

Each converter returns a pair of columns: the typed value and a boolean that is
true when a non-NULL input does not fit the declared type. NULL input is always
accepted and gives NULL. All of it is built from Spark SQL expressions, so the
checks run inside whole-stage code generation.

Two kinds of input are handled, chosen by the input column's Spark type:

* parsed JSON values that kept their JSON type (bigint, double or string);
* raw text as extracted from JSON, where '' means NULL for non-text columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.timeparts import epoch_ms_to_timestamp

INTEGRAL_TEXT = r"^-?[0-9]+\z"
DIGITS_TEXT = r"^[0-9]+\z"
NUMERIC_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _text_number(col: Column, pattern: str, target: str) -> tuple[Column, Column]:
    """Text to a number type: '' is NULL, text must match pattern and fit."""
    blank = col == F.lit("")
    shaped = col.rlike(pattern)
    value = F.when(~blank & shaped, col.try_cast(target))
    bad = col.isNotNull() & ~blank & value.isNull()
    return value, bad


def convert(col: Column, dtype: T.DataType, kind: tuple, digits_only: bool = False) -> tuple[Column, Column]:
    value, bad = _convert(col, dtype, kind, digits_only)
    return value, F.coalesce(bad, F.lit(False))


def _convert(col: Column, dtype: T.DataType, kind: tuple, digits_only: bool) -> tuple[Column, Column]:
    """Typed value and misfit flag of `col` (of Spark type `dtype`) for a declared `kind`.

    kind is ("text", bytes), ("int",), ("decimal", p, s) or ("timestamp",).
    Decimals round half up. digits_only demands unsigned decimal-digit text
    (the rule for listener ids).
    """
    is_text = isinstance(dtype, T.StringType)
    if kind[0] == "text":
        value = col if is_text else col.cast("string")
        return value, F.octet_length(value) > F.lit(kind[1])
    if kind[0] == "int":
        if is_text:
            return _text_number(col, DIGITS_TEXT if digits_only else INTEGRAL_TEXT, "int")
        value = col.try_cast("int")
        bad = col.isNotNull() & value.isNull()
        if digits_only:
            bad = bad | (col < 0)
        return value, bad
    if kind[0] == "decimal":
        target = f"decimal({kind[1]},{kind[2]})"
        if is_text:
            return _text_number(col, NUMERIC_TEXT, target)
        value = col.try_cast(target)
        return value, col.isNotNull() & value.isNull()
    if kind[0] == "timestamp":
        if is_text:
            ms, bad_ms = _text_number(col, INTEGRAL_TEXT, "bigint")
        else:
            ms, bad_ms = col.try_cast("bigint"), F.lit(False)
        value = epoch_ms_to_timestamp(ms)
        return value, bad_ms | (ms.isNotNull() & value.isNull())
    raise ValueError(f"unknown declared type {kind!r}")


def first_failing(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first column, in the given order, whose misfit flag is true."""
    return F.coalesce(*[F.when(bad, F.lit(name)) for name, bad in checks], F.lit(None).cast("string"))
