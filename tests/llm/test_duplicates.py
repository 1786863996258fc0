"""Exact copies, near duplicates and fingerprints against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from circlekit.llm import exact_copies, fingerprints, near_duplicates
from circlekit.operators.components import component_ids

SCHEMA = "doc_id long, text string, digest string, keep_id string"


def expected_copies(rows):
    fold = str.maketrans(exact_copies.UPPER, exact_copies.UPPER.lower())
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[(text or "").translate(fold)].append(doc)
    return {(doc, max(g), len(g), doc == max(g)) for g in groups.values() for doc in g}


@pytest.mark.parametrize("support", [0.001, 0.3])
def test_exact_copies(frame, support):
    texts = ["Same", "same", "sAmE", None, "", "Ärger", "ärger", "a " * 5000, "A " * 5000, "once"]
    rows = [(i, texts[i % len(texts)] if i % 2 else "very frequent", "x", "y") for i in range(60)]
    docs = frame(rows, SCHEMA)
    got = exact_copies.mark_exact_copies(docs, support=support)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()} == expected_copies(rows)
    kept = exact_copies.drop_exact_copies(docs, support=support)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, _, k in expected_copies(rows) if k)


def test_exact_copies_of_repeated_rows_and_empty_tables(frame):
    docs = frame([(1, "a", "", "")] * 5 + [(None, "a", "", ""), (None, None, "", "")], SCHEMA)
    marked = exact_copies.mark_exact_copies(docs).collect()
    assert len(marked) == 7 and sum(r.kept for r in marked) == 2
    assert exact_copies.drop_exact_copies(docs).count() == 2
    assert exact_copies.mark_exact_copies(docs.limit(0)).count() == 0


def made_up_documents(n: int) -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    docs: list[tuple[int, str | None]] = []
    while len(docs) < n:
        words = [word() for _ in range(rng.choice([3, 30, 90]))]
        for _ in range(rng.choice([1, 1, 2, 6])):
            docs.append((len(docs), " ".join(words)))
            words = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(len(words))] = word()
    return docs + [(n + 50, None), (n + 51, ""), (n + 52, " \n "), (n + 53, "one"), (n + 54, "ONE")]


def brute_links(docs, threshold=0.8):
    sets = {}
    for doc, text in docs:
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    links = Counter()
    ids = list(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and both >= threshold * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
    return links


@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_find_every_link(frame, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = made_up_documents(150)
    got = near_duplicates.link_near_duplicates(frame(docs, "doc_id long, text string")).collect()
    links = brute_links(docs)
    assert {r.id: r.links for r in got} == {doc: links[doc] for doc, _ in docs}
    assert all(r.group_id <= r.copy_of <= r.id for r in got)
    assert all((r.links > 0) == (sum(o.group_id == r.group_id for o in got) > 1) for r in got)


def test_near_duplicates_with_null_ids(frame):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words[1:], "end"]), " ".join(words[::-1])
    rows = [(None, text), (4, text), (3, text), (None, near), (None, other), (None, other + " end"), (9, "alone")]
    got = near_duplicates.link_near_duplicates(frame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.id or 0, r.group_id or 0, r.copy_of or 0, r.links) for r in got)) == [
        (0, 0, 0, 1), (0, 0, 0, 1), (0, 3, 0, 3), (0, 3, 3, 3), (3, 3, 3, 3), (4, 3, 3, 3), (9, 9, 9, 0)]


def test_near_duplicates_of_an_empty_table(frame):
    assert near_duplicates.link_near_duplicates(frame([], "doc_id long, text string")).count() == 0


def test_pairs_at_the_threshold_rarely_fail_the_early_test():
    needed = near_duplicates.least_matches(0.8, 1e-4)
    draws = np.random.default_rng(1).random((20_000, near_duplicates.VALUES)) < 0.8
    for k, least in needed.items():
        assert (draws[:, :k].sum(axis=1) < least).mean() < 1e-2
    assert needed[near_duplicates.VALUES] > 0.4 * near_duplicates.VALUES


def test_components_of_a_long_chain(frame):
    edges = [(i, i + 1) for i in range(100)] + [(500, 501), (600, 600), (None, 3)]
    got = {r.node: r.component for r in component_ids(frame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(101)} | {500: 500, 501: 500, 600: 600}


def test_fingerprints_add_up():
    mark = fingerprints.fingerprint_text
    assert mark("one\ntwo\ntwo") == mark("two\none\ntwo") != mark("one\ntwo")
    assert mark(None) == mark("") != mark("\n")
    assert fingerprints.add(mark("one\ntwo"), mark("two")) == mark("one\ntwo\ntwo")
    assert fingerprints.remove(mark("one\ntwo\nthree"), mark("two")) == mark("three\none")
    long_ = "x" * 2_500_000 + "\nend"
    assert fingerprints.remove(mark(long_), mark("end")) == mark("x" * 2_500_000)


def test_likeness_of_texts_that_repeat_a_run_very_often(frame):
    mark = fingerprints.fingerprint
    rules = frame([("-" * 40_000, "-" * 60_000)], "a string, b string")
    near = rules.select(fingerprints.likeness(mark("a"), mark("b")), F.lit(1)).first()[0]
    assert near == pytest.approx(2 * 4 * 6 / (4**2 + 6**2), abs=0.01)


def test_likeness_follows_shared_text(frame):
    rng = random.Random(2)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(n))
    a, b = text(300), text(300)
    rows = [("same", a, a), ("half", a, a[: len(a) // 2] + b[len(b) // 2 :]), ("other", a, b), ("null", None, "")]
    mark = fingerprints.fingerprint
    got = frame(rows, "name string, a string, b string").select(
        "name", fingerprints.likeness(mark("a"), mark("b")).alias("near"), F.lit(1))
    near = {r.name: r.near for r in got.collect()}
    assert near["same"] == near["null"] == 1
    assert 0.25 < near["half"] < 0.75 and near["other"] < 0.3
