"""Small files come back whole from few packed ones."""

from __future__ import annotations

import glob
import os
import random
from collections import Counter

import pytest

from playstar.operators import loaders
from playstar.plans import packing


def write(folder, files):
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())


def test_packs_hold_each_small_file_once(spark, tmp_path):
    first = {"a/b/one.json": '{"song_id": "S1",\r\n "title": "t"}\n\n', "empty.json": "", "a/cut off é%20.json": "{", "a/long.json": "x" * 500}
    first |= {f"b/{i}.json": f'{{"song_id": "S{i}"}}' for i in range(60)}
    second = {"a/b/one.json": '{"song_id": "S2"}'}
    write(tmp_path / "1", first)
    write(tmp_path / "2", second)
    packed = packing.PackedFiles(spark, str(tmp_path / "packed"), pack_bytes=400)
    assert packed.read().count() == 0
    assert packed.pack(str(tmp_path / "1"), 1)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/packed/**", recursive=True) if os.path.isfile(f)}
    assert packed.pack(str(tmp_path / "2"), 2) and not packed.pack(str(tmp_path / "2"), 2) and not packed.pack(str(tmp_path / "1"), 1)
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp_path}/packed/**", recursive=True) if os.path.isfile(f)}
    assert before.items() <= after.items()
    got = packed.read().collect()
    assert {(r["delivery"], r["file_path"], r["content"]) for r in got} == {(1, *x) for x in first.items()} | {(2, *x) for x in second.items()}
    assert len(got) == len(first) + len(second)
    size, members = Counter(), Counter()
    for r in got:
        size[r["packed_file"]] += len(r["content"].encode())
        members[r["packed_file"]] += 1
    assert all(members[f] == 1 or n < 800 for f, n in size.items())
    assert len([f for f in size if any(r["packed_file"] == f and r["delivery"] == 1 for r in got)]) <= 1 + sum(len(x.encode()) for x in first.values()) / 400
    rows = spark.createDataFrame([*first.items(), *second.items()], "file_path string, content string")
    for a, b in zip(loaders.load_songs(packed.read()), loaders.load_songs(rows), strict=True):
        assert Counter(a.collect()) == Counter(b.collect())


@pytest.mark.parametrize("seed", range(3))
def test_few_packs_whatever_the_sizes(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 50, 99, 100, 101, 350]) for _ in range(300)]
    files = spark.createDataFrame([(f"f{i}", n) for i, n in enumerate(sizes)], "file_path string, length long")
    rows = packing.assigned(files, 100).collect()
    packs = Counter(r["pack"] for r in rows)
    content = Counter()
    for r in rows:
        content[r["pack"]] += r["length"]
    assert len(rows) == 300 and len(packs) <= 1 + sum(sizes) / 100
    assert all(n < 200 or packs[p] == 1 for p, n in content.items())
