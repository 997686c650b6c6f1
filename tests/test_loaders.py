"""Raw JSON loading: every bad record is quarantined with its reason; odd layouts still load.

The records are made up for this test.
"""

from __future__ import annotations

from playstar.operators import loaders
from playstar.schemas import EVENT_NAMES

PATHS = [f"$['{n}']" for n in EVENT_NAMES]

BAD = [
    ("{bad", "not_json", None),
    ('{"userId":1}{"userId":2}', "not_one_object", None),
    ("[1,2]", "not_one_object", None),
    ('{"userId":"abc"}', "bad_value", "userId"),
    ('{"userId":2147483648}', "bad_value", "userId"),
    ('{"length":12345.6}', "bad_value", "length"),
    ('{"gender":"XY"}', "bad_value", "gender"),
    ('{"ts":"yesterday"}', "bad_value", "ts"),
    ('{"sessionId":2147483648}', "bad_value", "sessionId"),
    ('{"page":"Cancellation Confirmation"}', "bad_value", "page"),
]


def test_every_bad_record_is_quarantined(spark):
    rows = [("f.json", i + 1, text) for i, (text, _, _) in enumerate(BAD)] + [("f.json", 99, "   ")]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    staged, quarantine = loaders.load_events(lines, PATHS)
    assert staged.count() == 0
    got = {r.line_no: (r.reason, r.column_name, r.line) for r in quarantine.collect()}
    assert got == {i + 1: (reason, col, text) for i, (text, reason, col) in enumerate(BAD)}
    status = loaders.file_load_status(lines, PATHS).collect()
    assert [(r.records, r.bad_records, r.loads, r.first_bad_line) for r in status] == [(len(BAD), len(BAD), False, 1)]


def test_good_values_convert(spark):
    text = '{"userId": 7, "itemInSession": "3", "length": "1.5e2", "registration": 1.5E12, "ts": "1700000000000", "gender": ""}'
    lines = spark.createDataFrame([("f.json", 1, "  " + text + "  ")], "file_path string, line_no bigint, line string")
    staged, quarantine = loaders.load_events(lines, PATHS)
    assert quarantine.count() == 0
    row = staged.first()
    assert (row.userId, row.itemInSession, str(row.length), str(row.registration), row.gender) == (7, 3, "150.00000", "1500000000000", "")


def test_song_files(spark):
    files = spark.createDataFrame(
        [
            ("a.json", '{\n  "song_id": "SO1",\n  "year": "1999",\n  "duration": 12.345678\n}\n'),
            ("b.json", "   "),
            ("c.json", '{"song_id": "SO2"}{"song_id": "SO3"}'),
            ("d.json", '{"song_id": "SO4", "artist_id": "AR0123456789012345678"}'),
            ("e.json", '{"song_id": "SO5", "duration'),
        ],
        "file_path string, content string",
    )
    staged, quarantine = loaders.load_songs(files)
    assert [(r.song_id, r.year, str(r.duration)) for r in staged.collect()] == [("SO1", 1999, "12.34568")]
    got = {r.file_path: (r.reason, r.column_name) for r in quarantine.collect()}
    assert got == {
        "b.json": ("empty", None),
        "c.json": ("not_one_object", None),
        "d.json": ("bad_value", "artist_id"),
        "e.json": ("not_json", None),
    }


def test_nested_jsonpaths_rename(spark):
    lines = spark.createDataFrame([("f.json", 1, '{"who": {"id": "5"}, "t": [1700000000000]}')], "file_path string, line_no bigint, line string")
    paths = ["$['x']"] * len(EVENT_NAMES)
    paths[EVENT_NAMES.index("userId")] = "$.who.id"
    paths[EVENT_NAMES.index("ts")] = "$['t'][0]"
    staged, _ = loaders.load_events(lines, paths)
    row = staged.first()
    assert row.userId == 5 and row.ts.year == 2023


def test_no_record_stops_a_load(spark):
    deep = '{"song": ' + "[" * 900 + "]" * 900 + ', "level": "free"}'
    texts = ['{"song": "\\ud83d"}', '{"song": "\\ude00\\ud83d"}', '{"song": "\\ud83d\\ude00 \\\\ud83d"}', deep, '{"x": ' + "[" * 200_000, '{"\\udfff": 1}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string")
    values = {r.line_no: r.song for r in loaders.json_path_values(lines, PATHS).collect()}
    assert values == {2: "\U0001f600 \\ud83d", 3: "[" * 900 + "]" * 900}
    staged, quarantine = loaders.load_events(lines, PATHS)
    assert [r.song for r in staged.collect()] == [values[2]]
    assert {r.line_no: r.reason for r in quarantine.collect()} == {0: "not_json", 1: "not_json", 3: "bad_value", 4: "not_json", 5: "not_json"}
