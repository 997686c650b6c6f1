"""Analysts' rules for blank fields and incomplete records, applied while staging.

A rule names a table, a column, a fault and what to do about it. Each column
travels with its faults through the rules in order, so that a later rule sees
what an earlier one set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.functions.conversions import convert, first_failing
from playstar.operators.staging import DIGITS_ONLY
from playstar.schemas import spark_type

FAULTS = ("missing", "blank", "zero", "unfit")
REASON = "rejected_by"


def rules_for(field_rules: DataFrame, table: str) -> list[dict]:
    """The rules of one table in their order. They are settings, a few rows, and so read on the driver."""
    return [r.asDict() for r in field_rules.where(F.col("table_name") == table).orderBy("rule_no").collect()]


def _state(value: Column, dtype: T.DataType, kind: tuple, name: str) -> Column:
    """A value in its staging type together with its faults."""
    typed, unfit = convert(value, dtype, kind, digits_only=name in DIGITS_ONLY)
    text, no = isinstance(dtype, T.StringType), F.lit(False)
    return F.struct(
        typed.cast(spark_type(kind)).alias("value"),
        value.isNull().alias("missing"),
        F.coalesce(value.rlike(r"\A[ \t\r\n]*\z") if text else no, no).alias("blank"),
        F.coalesce(value == 0 if isinstance(dtype, T.NumericType) else no, no).alias("zero"),
        unfit.alias("unfit"),
    )


def _given(text: str | None, kind: tuple, name: str) -> Column:
    """The state of a value that a rule sets: its text is converted first, then judged as what it became."""
    value = F.lit(text).cast("string")
    typed, unfit = convert(value, T.StringType(), kind, digits_only=name in DIGITS_ONLY)
    typed = typed.cast(spark_type(kind))
    now = _state(typed, spark_type(kind), kind, "") if kind[0] != "timestamp" else F.struct(
        typed.alias("value"), typed.isNull().alias("missing"), F.lit(False).alias("blank"), F.lit(False).alias("zero"), F.lit(False).alias("unfit")
    )
    return F.struct(now["value"].alias("value"), (now["missing"] & ~unfit).alias("missing"), now["blank"].alias("blank"), now["zero"].alias("zero"), unfit.alias("unfit"))


def stage_by_rules(df: DataFrame, columns: list[tuple[str, tuple]], rules: list[dict]) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected records) of parsed records after the rules.

    A rejected record keeps its delivered values, with the rule or the first
    column that rejects it in rejected_by. A rule that names an unknown column,
    fault or action does nothing.
    """
    kinds = dict(columns)
    kinds |= {f.name: ("text", 2**31 - 1) for f in df.schema.fields if f.name not in kinds and isinstance(f.dataType, T.StringType)}
    states = [_state(F.col(c), df.schema[c].dataType, kind, c).alias(c) for c, kind in kinds.items()]
    rows = df.select(F.struct(*df.columns).alias("delivered"), F.lit(None).cast("string").alias(REASON), *states)
    for rule in rules:
        name, fault = rule["column_name"], rule["fault"]
        if name not in kinds or fault not in FAULTS:
            continue
        hit = F.col(name)[fault]
        if rule["action"] == "reject":
            rows = rows.withColumn(REASON, F.coalesce(REASON, F.when(hit, F.lit(f"rule {rule['rule_no']}"))))
        elif rule["action"] == "set":
            rows = rows.withColumn(name, F.when(hit, _given(rule["value"], kinds[name], name)).otherwise(F.col(name)))
    rows = rows.withColumn(REASON, F.coalesce(REASON, first_failing([(c, F.col(c)["unfit"]) for c, _ in columns])))
    staged = rows.where(F.col(REASON).isNull()).select(*[F.col(c)["value"].alias(c) for c, _ in columns])
    return staged, rows.where(F.col(REASON).isNotNull()).select("delivered.*", REASON)
