"""Published plays and tested recommendations against plain versions over small made-up tables."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter, defaultdict

from playstar.operators import publishing
from playstar.schemas import SONGPLAY_KEY

START = dt.datetime(2024, 1, 1)


def fact(spark, rows):
    """songplays from (user_id, song_id, location, day)."""
    full = [(None if d is None else START + dt.timedelta(days=d), u, "free", s, "A", 1, place, "x") for u, s, place, d in rows]
    types = ["timestamp_ntz", "int", "string", "string", "string", "int", "string", "string"]
    return spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(SONGPLAY_KEY, types, strict=True)))


def test_rare_traits_are_not_published(spark):
    genders, rows = {}, []

    def listeners(first, n, gender, place):
        for u in range(first, first + n):
            genders[u] = gender
            rows.extend([(u, "S1", place, 1), (u, "S1", place, 2), (u, f"S{u}", place, 3)])

    listeners(0, 5, "F", "Reno, NV")  # enough share both
    listeners(10, 4, "M", "Reno, NV")  # too few; with the next, enough share the gender
    listeners(20, 1, "M", None)
    listeners(30, 3, "F", "Austin, TX")  # too few by gender as well
    listeners(40, 2, None, "Austin, TX")
    rows += [(None, "S1", "Reno, NV", 1), (0, None, "Reno, NV", 1), (1, "S9", "Austin, TX", 4)]
    users = spark.createDataFrame([(u, g) for u, g in genders.items() if g], "user_id int, gender string")
    got = publishing.anonymous_plays(fact(spark, rows), users, secret="k")
    assert "'k'" not in got._jdf.queryExecution().toString()
    got = got.collect()
    traits = {r["listener"]: (r["gender"], r["state"]) for r in got}
    assert Counter(traits.values()) == {("F", "NV"): 5, ("M", None): 5, (None, None): 5}
    plays = defaultdict(Counter)
    for u, s, _, _ in rows:
        if u is not None and s is not None:
            plays[u][s] += 1
    assert Counter((r["song_id"], r["plays"]) for r in got) == Counter(x for p in plays.values() for x in p.items())
    ids = {hashlib.sha256(str(u).encode()).hexdigest() for u in genders}
    assert len(traits) == len(genders) and not ids & set(traits)
    again = publishing.anonymous_plays(fact(spark, rows), users, secret="k").collect()
    other = publishing.anonymous_plays(fact(spark, rows), users).collect()
    assert {r["listener"] for r in again} == set(traits) and not {r["listener"] for r in other} & set(traits)


def test_a_small_rest_is_left_out(spark):
    rows = [(u, "S", "Reno, NV" if u < 5 else "Austin, TX", 1) for u in range(9)]
    users = spark.createDataFrame([(u, "F") for u in range(9)], "user_id int, gender string")
    assert publishing.anonymous_plays(fact(spark, rows), users).count() == 5


def test_usual_state_ties_go_to_the_first(spark):
    rows = [(1, "S", "Austin, TX", 1), (1, "S", "Reno, NV", 2), (1, "S", None, 3), (1, "T", None, 4), (1, "U", None, 5), (2, "S", None, 1)]
    users = spark.createDataFrame([(1, "F")], "user_id int, gender string")
    got = publishing.listener_traits(fact(spark, rows), users).collect()
    assert {tuple(r) for r in got} == {(1, "F", "NV"), (2, None, None)}
