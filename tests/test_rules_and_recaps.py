"""Field rules, payouts and yearly recaps against plain versions; the rows are made up for this test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from playstar.operators import activity, field_rules, payouts, staging, star
from playstar.schemas import EVENT_COLUMNS, SONG_COLUMNS, STAGING_EVENTS
from playstar.sources.tables import read_table

RULES = "rule_no bigint, table_name string, column_name string, fault string, action string, value string"


def test_without_rules_staging_is_unchanged(spark, sf001):
    for table, columns, stage in (("play_log", EVENT_COLUMNS, staging.stage_events), ("song_catalog", SONG_COLUMNS, staging.stage_songs)):
        rows = read_table(spark, sf001, table)
        for ruled, plain in zip(field_rules.stage_by_rules(rows, columns, []), stage(rows), strict=True):
            assert Counter(map(tuple, ruled.collect())) == Counter(map(tuple, plain.collect()))


def test_rules_build_on_each_other(spark, sf001):
    rules = spark.createDataFrame([
        (3, "play_log", "location", "missing", "set", "Unknown"), (1, "play_log", "location", "unfit", "set", None), (2, "play_log", "location", "blank", "set", None),
        (4, "play_log", "userId", "unfit", "set", "7"), (5, "play_log", "status", "zero", "set", "abc"), (6, "play_log", "status", "missing", "set", "0"),
        (7, "play_log", "ts", "missing", "reject", None), (8, "song_catalog", "page", "blank", "reject", None), (9, "play_log", "nothing", "blank", "reject", None),
        (10, "play_log", "page", "odd fault", "reject", None), (11, "play_log", "gender", "blank", "drop", None), (12, "play_log", "log_file", "blank", "reject", None),
    ], RULES)
    log = read_table(spark, sf001, "play_log").where("song is not null and length(page) < 20 and octet_length(userAgent) < 150 and octet_length(song) < 250 and ts is not null").limit(1)
    cases = [
        ({"location": "x" * 60}, {"location": "Unknown"}), ({"location": " \t"}, {"location": "Unknown"}), ({"location": "here"}, {"location": "here"}),
        ({"userId": "abc"}, {"userId": 7}), ({"userId": ""}, {"userId": None}), ({"status": None}, {"status": 0}),
        ({"status": 0}, "status"), ({"ts": None}, "rule 7"), ({"page": "y" * 21}, "page"), ({"log_file": " "}, "rule 12"),
    ]
    for given, want in cases:
        row = log.withColumns({"location": F.lit("z"), "userId": F.lit("1"), "status": F.lit(200).cast("bigint")} | {c: F.lit(v).cast(log.schema[c].dataType) for c, v in given.items()})
        staged, rejected = field_rules.stage_by_rules(row, EVENT_COLUMNS, field_rules.rules_for(rules, "play_log"))
        if isinstance(want, str):
            assert staged.count() == 0 and rejected.first()["rejected_by"] == want
        else:
            assert {c: staged.first()[c] for c in want} == want and rejected.count() == 0


def test_payout_shares_equal_plain_sums(spark, sf001):
    songs = star.one_record_per_song(staging.staged_songs(read_table(spark, sf001, "song_catalog")))
    plays = star.songplay_rows(staging.staged_events(read_table(spark, sf001, "play_log")), songs).checkpoint()
    own = defaultdict(Counter)
    for p in plays.collect():
        if p.level == "paid" and None not in (p.start_time, p.user_id, p.artist_id):
            own[p.start_time.date().replace(day=1), p.user_id][p.artist_id] += 1
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for (month, _), counts in own.items():
        same = [c for (m, _), c in own.items() if m == month]
        for artist, n in counts.items():
            row = want[month, artist]
            row[0] += n
            row[1] += n / sum(c.total() for c in same)
            row[2] += n / counts.total() / len(same)
    got = {(r.month, r.artist_id): r for r in payouts.artist_payout_shares(plays).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].plays == n and abs(got[k].pool_share - a) < 1e-9 and abs(got[k].listener_share - b) < 1e-9 for k, (n, a, b) in want.items())


def test_year_recap_equals_plain_version(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1, 2, 3]), dt.datetime(2024, 12, 1) + dt.timedelta(hours=rng.randrange(1600)), rng.choice(["a", "b", "ç", None]), rng.choice([None, Decimal("1.50001")])) for _ in range(90)]
    rows += [(4, dt.datetime(2026, 2, 1), None, None)]
    odd = [(None, rows[0][1], "a", None), (1, None, "a", None)]
    events = [tuple({"userId": u, "ts": t, "artist": a, "length": s, "page": "NextSong"}.get(c) for c in STAGING_EVENTS.fieldNames()) for u, t, a, s in [*rows, rows[0], *odd]]
    plays = set(rows)
    by_year, want = defaultdict(list), {}
    for p in plays:
        by_year[p[0], p[1].year].append(p)
    for (user, year), own in by_year.items():
        artists = Counter(p[2] for p in own if p[2])
        days = {p[1].date() for p in own}
        streak = max(next(k for k in range(1, 400) if d + dt.timedelta(days=k) not in days) for d in days)
        others = [len(x) for (u, y), x in by_year.items() if y == year and u != user]
        new = sum(min(p[1] for p in plays if p[0] == user and p[2] == a).year == year for a in artists)
        want[user, year] = (
            len(own), sum((p[3] or Decimal(0) for p in own), Decimal(0)), min(artists, key=lambda a: (-artists[a], a)) if artists else None,
            new, streak, sum(n < len(own) for n in others) / len(others) if others else None,
        )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in activity.listener_year_recap(spark.createDataFrame(events, STAGING_EVENTS)).collect()}
    assert got == want
