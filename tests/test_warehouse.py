"""Catalog lifecycle of the warehouse tables: create, reject a second create, drop, drop again."""

from __future__ import annotations

import pytest

from playstar.plans import warehouse as wh_plan
from playstar.schemas import STAGING_TABLES, STAR_TABLES


def test_create_and_drop_tables(spark, tmp_path):
    wh = wh_plan.Warehouse(spark, "lifecycle", str(tmp_path / "wh"))
    wh.create_tables()
    for name, schema in {**STAGING_TABLES, **STAR_TABLES}.items():
        table = wh.read(name)
        assert table.count() == 0
        assert [(f.name, f.dataType) for f in table.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
    with pytest.raises(Exception):
        wh.create("songplays")
    wh.drop_tables()
    assert not any(wh.exists(t) for t in wh_plan.ALL_TABLES)
    wh.drop_tables()


def test_append_matches_columns_by_position(spark, tmp_path):
    wh = wh_plan.Warehouse(spark, "positional", str(tmp_path / "wh"))
    wh.create("users")
    # Columns named differently but in table order are inserted by position.
    rows = spark.createDataFrame([(1, "A", "B", "F", "free")], "a int, b string, c string, d string, e string")
    wh.append("users", rows)
    wh.append("users", rows)
    assert [tuple(r) for r in wh.read("users").collect()] == [(1, "A", "B", "F", "free")] * 2
