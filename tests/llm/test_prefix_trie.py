"""The prefix trie against a plain one.  All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from circlekit.llm import prefix_trie as pt


def plain_trie(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Nodes found by walking every prefix of every conversation."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [n for n in below if not any(len(o) == len(n) + 1 and o[:len(n)] == n for o in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(node))))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def as_rows(chats):
    return [(conv, i, role, text, "x") for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, position string"


@pytest.mark.parametrize("part, ids", [(4096, 4096), (2, 3)])
def test_equals_plain_trie(frame, monkeypatch, part, ids):
    monkeypatch.setattr(pt, "PART", part)
    monkeypatch.setattr(pt, "ID_RANGE", ids)
    rng = random.Random(part)
    said = ["hello", "hello there", "two  words", "a\tb\nc", "", " x"]
    chats = {rng.randrange(10**6): [(rng.choice(["user", "bot"]), rng.choice(said)) for _ in range(rng.randrange(1, 7))]
             for _ in range(150)}
    chats |= {7_000_000 + i: [("user", "hello"), ("bot", "a common chat")] for i in range(80)}  # a third are copies
    chats |= {8_000_000: [("user", "on and on")] * 60, 8_000_001: [("user", "on and on")] * 59}
    found = pt.build_trie(pt.number_turns(pt.digest_turns(frame(as_rows(chats), SCHEMA))))
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(chats)


def test_nulls_repeats_and_no_rows(frame):
    rows = [(1, 5, "user", "b", None), (1, None, None, None, None), (2, 0, "", "", None), (2, 1, "user", "b", None),
            (None, 1, "user", "lost", None), (3, 1, "user", "b", None), (3, 1, "user", "b", None)]
    found = pt.build_trie(pt.number_turns(pt.digest_turns(frame(rows, SCHEMA))))
    chats = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("user", "b"), ("user", "b")]}
    assert {tuple(row) for row in found.collect()} == plain_trie(chats)
    assert pt.build_trie(pt.number_turns(pt.digest_turns(frame([], SCHEMA)))).collect() == []
