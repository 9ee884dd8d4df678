"""Operators that compare documents or vectors with each other, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from switchboard.llm.benchmark_leaks import Leaks, benchmark_leaks, fewest_edits, plain, without_benchmark_leaks
from switchboard.llm.embedding_links import embedding_links
from switchboard.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from switchboard.llm.repeated_passages import WINDOW, without_repeated_passages
from switchboard.llm.shared import Scratch, connected_components

DOCS = "doc_id bigint, text string, id string, component int"  # the last two clash with names used inside


def classes(nodes, linked):
    """Smallest node reachable from each node."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            if lowest[a] != low or lowest[b] != low:
                lowest[a] = lowest[b] = low
                changed = True
    return lowest


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, copies, edited copies in a chain, and odd ones."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    out = [" ".join(pick.choices(words, k=pick.randrange(1, 120))) for _ in range(60)]
    for _ in range(60):
        old = pick.choice(out).split(" ")
        for _ in range(pick.randrange(0, 4)):
            old[pick.randrange(len(old))] = pick.choice(words)
        out.append(" ".join(old))
    return [*out, None, "", " \t\n ", "one", "ONE", "one two", "a a a a " * 30, "a a a a " * 30, "É é x"]


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), Scratch(spark), "t")
    want = classes({n for e in edges for n in e}, edges)
    assert {r.node: r.component for r in got.collect()} == want


def test_near_duplicates_match_brute_force(spark, texts):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in
           near_duplicate_classes(spark.createDataFrame(rows, DOCS)).collect()}
    sets = {}
    for k, text, *_ in rows:
        w = [x for x in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = classes(sets, linked)
    assert got == {k: (len(s), low[k], low[k] == k) for k, s in sets.items()}


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicate_classes(spark.createDataFrame([], DOCS)).collect() == []
    rows = [(None, "a b c", "x", 1), (3, "a b c", "x", 1), (3, "a b c", "x", 1), (None, "d e", "x", 1), (9, None, None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "id", "component"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "d e"), (3, "a b c"), (9, "")]


def test_repeated_ids_lose_no_text(spark):
    rows = [(1, "a b"), (2, "a b"), (2, "c d"), (2, "c d"), (1, "A  B"), (4, "c d"), (None, "e f"), (None, "e f"), (5, ""), (5, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = sorted(" ".join(r.text.lower().split()) for r in kept)
    assert texts == ["", "", "a b", "c d", "e f"]
    assert {r.doc_id for r in kept if r.text == "c d"} == {2}
    named = [("b", "a b"), ("a", "a b"), ("c", "x y")]
    got = near_duplicate_classes(spark.createDataFrame(named, "doc_id string, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {("b", "a", False), ("a", "a", True), ("c", "c", True)}


def test_texts_that_match_nothing_are_not_shuffled(spark):
    """Where no side is small enough to broadcast, most texts still stay out of the join that compares them."""
    rows = [(k, f"only document {k} has these few words") for k in range(50)] + [(k, "one text in two rows") for k in (50, 51)]
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id bigint, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = without_near_duplicates(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id for r in kept.collect()} == {None, *range(51)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan


def test_embedding_links_match_brute_force(spark):
    random_ = np.random.default_rng(2)
    base = random_.normal(size=(40, 12))
    near = base[random_.integers(0, 40, 60)] + random_.normal(size=(60, 12)) * 0.2
    x = np.vstack([base, near, base[:5], 3 * base[:2]])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    link = unit @ unit.T >= 0.95
    np.fill_diagonal(link, False)
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(k, v) for k, v in enumerate([*x.tolist(), *odd])]
    for block in (32768, 10):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
               embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), block=block).collect()}
        low = classes(range(len(rows)), zip(*(i.tolist() for i in np.nonzero(link))))
        assert got == {k: (int(link[k].sum()) if k < len(x) else 0, low[k], low[k] == k) for k in range(len(rows))}
    assert embedding_links(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0


def test_repeated_passages_match_brute_force(spark, texts):
    shared = " ".join(f"s{k}" for k in range(35))
    rows = [(k, t) for k, t in enumerate([*texts, f"x {shared} y", f"{shared} z", shared, shared + " " + shared])]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in
           without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen, want = set(), {}
    for k, text in rows:
        w = [x for x in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if x]
        gone = set()
        for i in range(len(w) - WINDOW + 1):
            window = tuple(w[i:i + WINDOW])
            gone |= set(range(i, i + WINDOW)) if window in seen else set()
            seen.add(window)
        want[k] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert got == want


def test_repeated_rows_count_as_one_document(spark):
    text = " ".join(f"s{k}" for k in range(30))
    rows = [(1, text), (1, text), (None, text)]
    got = without_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 30), (1, 0), (1, 0)]
    assert without_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_edits_match_the_usual_table():
    pick = random.Random(1)
    for _ in range(200):
        a, b = ("".join(pick.choices("abc", k=pick.randrange(1, 12))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for c in b:  # the pattern may begin and end anywhere in the text
            new = [0]
            for k, p in enumerate(a):
                new.append(min(new[-1] + 1, row[k + 1] + 1, row[k] + (p != c)))
            row = new
            best = min(best, row[-1])
        bits = {c: sum(1 << k for k, p in enumerate(a) if p == c) for c in set(a)}
        assert fewest_edits(bits, len(a), b, len(a)) == best


def test_long_items_without_spaces_are_searched_for():
    leaks = Leaks([(1, "水在标准大气压下的沸点是多少度"), (2, "水的沸点"), (3, "boiling point"), (4, "")])
    found = leaks.search("问题：水在标准大气压下的沸点是多少度？ The boiling point.")
    assert {leaks.names[k]: edits for k, edits in found.items()} == {1: 0}


def test_benchmark_leaks(spark):
    item = "What is the tallest mountain on the small island, and who climbed it first in winter?"  # made up for this test
    docs = [(1, f"Intro text. {item.upper()} The end."), (2, item.replace("small", "smull").replace("first", "frst")),
            (3, "The mountain on the island is tall."), (4, None), (5, ""), (None, item), (6, item[:40])]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    bench = spark.createDataFrame([(10, item), (11, None), (12, "the"), (13, "")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(frame, bench).collect()}
    assert got == {(1, 10, 0), (2, 10, 2), (None, 10, 0)}
    assert {r.doc_id for r in without_benchmark_leaks(frame, bench).collect()} == {3, 4, 5, 6}
    assert benchmark_leaks(frame, bench.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([("a", "What is Pi?"), ("b", "what is pizza"), ("c", None)], "doc_id string, text string")
    bench = spark.createDataFrame([("q1", "what is pi"), (None, "Pi"), (None, "what"), ("q2", "?")], "item_id string, text string")
    assert benchmark_leaks(docs, bench).count() == 0
    got = benchmark_leaks(docs, bench, phrases=True).collect()
    assert sorted((r.doc_id, r.item_id or "", r.edits) for r in got) == [("a", "", 0), ("a", "", 0), ("a", "q1", 0), ("b", "", 0)]
    assert {r.doc_id for r in without_benchmark_leaks(docs, bench, phrases=True).collect()} == {"c"}


def test_leaks_match_a_plain_search():
    """Random items and texts over few letters: every item within its edits is found, and no other."""
    pick = random.Random(3)
    for _ in range(40):
        items = [(k, "".join(pick.choices("ab ", k=40)).strip().replace("  ", " a") + " x y z w") for k in range(4)]
        text = " ".join("".join(c for c in t if pick.random() > 0.04) for _, t in pick.sample(items, 2))
        leaks, want = Leaks([(k, plain(t)) for k, t in items]), {}
        for k, item in items:
            item, row = plain(item), None
            row = list(range(len(item) + 1))
            best = row[-1]
            for c in f" {plain(text)} ":
                new = [0]
                for i, p in enumerate(item):
                    new.append(min(new[-1] + 1, row[i + 1] + 1, row[i] + (p != c)))
                row, best = new, min(best, new[-1])
            if best <= len(item) // 16:
                want[k] = best
        assert leaks.search(text) == want
