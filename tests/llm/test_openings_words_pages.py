"""Conversation trie, spelling variants and main text of pages on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from playstar.llm import conversations, pages, spelling

# ---------------------------------------------------------------- conversations

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def trie(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Brute force: every conversation's every opening."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in turns.items():
        for k in range(len(said) + 1):
            members[tuple(said[:k])].append(conv)
        ends[tuple(said)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in members if x}
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
            sum(x not in parents for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("few", [0, 7, 5000])
def test_trie_equals_brute_force(spark, few):
    rng = random.Random(4)
    said = {c: [(rng.choice("ua"), rng.choice(["hi", "", "né", "why not"])) for _ in range(rng.choice([1, 2, 3, 9]))] for c in range(60)}
    said |= {c: said[1] for c in range(100, 140)}  # many copies
    said[200] = said[1] + [("u", "more")] * 40  # far longer than the rest
    rows = [(c, t, r or None, x or None, "clash", 1) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    rows += [(300, None, None, None, None, None), (300, 5, "a", "", None, None), (None, 1, "u", "nobody's", None, None)]
    said[300], said[301] = [("", ""), ("a", "")], []
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    got = conversations.shared_openings(spark.createDataFrame(rows, TURNS), ids, few).collect()
    assert Counter(map(tuple, got)) == Counter(trie(said))


def test_trie_of_nothing_is_empty(spark):
    assert conversations.shared_openings(spark.createDataFrame([], TURNS)).count() == 0


# ---------------------------------------------------------------- spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[k + (len(a) == len(b)) :] == b[k + 1 :] and a[:k] == b[:k] for k in range(len(b)))


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "STATES", 50)
    rng = random.Random(5)
    stems = ["".join(rng.choice("etnéabßz") for _ in range(rng.choice([7, 8, 12]))) for _ in range(15)] + ["a" * 40, "ab" * 20]
    words = Counter()
    for _ in range(500):
        w = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 1, 2])):
            w[rng.randrange(len(w))] = rng.choice(["", "e", "x", "é"])
        words["".join(w)] += rng.choice([1, 2, 30])
    words |= Counter({"letters": 3000, "leters" + "s": 200, "leterss" + "s": 11, "short": 9, "onceonly": 1})
    texts = [(k, " ".join([w.upper() if w.isascii() else w] * n), "x") for k, (w, n) in enumerate(words.items())]
    docs = spark.createDataFrame([*texts, (1, None, "x"), (None, "", "x"), (3, "1234567 ,.;", "x")], "doc_id long, text string, word string")
    held = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in held if one_apart(w, x)] for w in held}
    form = {w: min(near[w], key=lambda x: (-held[x], x)) for w in held if near[w]}
    form = {w: x for w, x in form.items() if held[x] >= 10 * held[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    want = {(w, form.get(w), root(w), n, len(near[w]), held.get(form.get(w))) for w, n in held.items()}
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_large_subtrees_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILED", 3)
    words = [("banana" + x + y, 5) for x in "bcdfg" for y in "bcdfg"]
    got = spelling.near_words(spark.createDataFrame(words, "word string, n long"), 7).collect()
    assert {r["word"]: r["n_near"] for r in got} == {w: 8 for w, _ in words}


# ---------------------------------------------------------------- pages

LONG = "This sentence is part of the story and has a fair number of words. " * 4


def test_main_text_of_an_article_leaves_out_what_is_around_it():
    html = f"""<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body class="has-sidebar">
      <header><h1>Site name</h1></header><nav><ul><li><a href=1>Menu</a></ul></nav><div class="cookie-notice"><p>{LONG}</div>
      <article><header><h1>A &amp; B</h1><span>by someone</span></header><p>One<br>two&nbsp; three.<p>{LONG}</p><div class=ad>Buy</div>
      <form><p>Mail</p></form><p>Short end.</p><section id="comments"><p>{LONG}</p></section></article>
      <aside>Else</aside><div class="sidebar-left">Side</div><footer>Foot</footer>"""
    assert pages.main_text(html) == "\n\n".join(["A & B", "One two three.", LONG.strip(), "Short end."])


def test_main_text_without_helpful_markup():
    links = "".join(f"<div><a href={i}>Other page {i}</a></div>" for i in range(9))
    html = f"<body><div>{links}</div><div><h2>Title</h2><div><p>{LONG}</p><p>Short.</p><p>{LONG}</div></div><div>{links}</div>"
    assert pages.main_text(html) == "\n\n".join(["Title", LONG.strip(), "Short.", LONG.strip()])


@pytest.mark.parametrize("html, text", [("", ""), ("<p>", ""), ("<![odd[ x ]]><p>a", "a"), ("</div></p>a<b", "a<b"), ("<b><p>x</i></b> y", "x y")])
def test_main_text_of_broken_pages(html, text):
    assert pages.main_text(html) == text


def test_pages_keep_every_row(spark):
    rows = [(1, "u", "<p>é &lt;</p>", "x"), (1, "u", "<p>é &lt;</p>", "x"), (2, None, None, "x"), (None, "v", "", "x"), (3, "w", "<div>" * 5000 + "deep", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = Counter(map(tuple, pages.extract_main_text(df).collect()))
    assert got == Counter([(1, "u", "é <", 3)] * 2 + [(2, None, "", 0), (None, "v", "", 0), (3, "w", "deep", 4)])
    assert pages.extract_main_text(df.limit(0)).count() == 0
