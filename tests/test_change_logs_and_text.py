"""Dated changes and text files against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from circlekit import jobs
from circlekit.operators import adjacency, pairs, review_patterns
from circlekit.sources import tables, text_files

START = datetime(2020, 1, 30)
LOG = "change_id long, changed_at timestamp, review_id string, user_id string, business_id string, stars double"


@pytest.fixture(scope="module")
def review_log():
    rng = random.Random(1)
    rows = []
    for i in range(300):
        review = rng.randrange(40)
        rows.append((i, START + timedelta(days=rng.randrange(0, 120, 3)), f"r{review}", f"u{review % 7}",
                     f"b{review % 3}", rng.choice([None, 1.0, 3.0, 3.0, 5.0])))
    return rows + [(1000 + r[0], *r[1:]) for r in rows[:30]]


def brute_history(rows):
    by_review, out = defaultdict(dict), set()
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        by_review[row[2]][row[1]] = row
    for review, changes in by_review.items():
        held = None
        for when, row in changes.items():
            values = row[3:] if row[5] is not None else None
            if held and held[0] != values:
                out.add((review, *held[0], held[1], when))
                held = None
            if values and not held:
                held = (values, when)
        if held:
            out.add((review, *held[0], held[1], None))
    return out


def test_text_files_become_tables(spark, workdir):
    files = {
        "friends": ["1\t2,3,x", "2\t\t1,3", "3", " ", "y\t1", "\t4"],
        "profiles": ["1,A,B,Elm St", "2,C,D,Oak St,City,,", "3,E,F,,,", "q,A,B,C"],
        "businesses": ["b1::1 Elm St::List(Food)", "b2::x::", "::a::b"],
        "reviews": ["r1::u1::b1::4.0", "r2::u1::b1:: 5 ::more", "r3::::b1::4", "r4::u::b::six", "r5::u"],
        "reviewers": ["u1::Ann::http", "u2::Bob"],
    }
    for file, lines in files.items():
        with open(f"{workdir}/{file}.txt", "w") as f:
            f.write("\n".join(lines))
    lines = text_files.read_text_files(spark, {file: f"{workdir}/{file}.txt" for file in files})
    reasons = {r.line: r.reason for r in text_files.split_lines(lines).collect()}
    assert reasons == {
        "1\t2,3,x": None, "2\t\t1,3": None, "3": None, "y\t1": "bad_id", "\t4": "bad_id",
        "1,A,B,Elm St": None, "2,C,D,Oak St,City,,": None, "3,E,F,,,": "short", "q,A,B,C": "bad_id",
        "b1::1 Elm St::List(Food)": None, "b2::x::": "short", "::a::b": "bad_id",
        "r1::u1::b1::4.0": None, "r2::u1::b1:: 5 ::more": None, "r3::::b1::4": "bad_id", "r4::u::b::six": "bad_stars",
        "r5::u": "short", "u1::Ann::http": None, "u2::Bob": "short"}
    text_files.store_text_files(lines, f"{workdir}/tables")
    assert {r.user_id: r.friends for r in tables.friend_lists(spark, f"{workdir}/tables").collect()} == {1: "2,3", 2: "1,3", 3: ""}
    top = jobs.top_reviewed_businesses(spark, f"{workdir}/tables").collect()
    assert [(r.business_id, r.number_rated) for r in top] == [("b1", 2)]
    assert jobs.top_friend_pair_profiles_report(spark, f"{workdir}/tables").collect() == [(1, "1\tA\tB\tElm St\tC\tD\tOak St")]
    assert spark.read.parquet(f"{workdir}/tables/quarantine.parquet").count() == 10


def test_a_member_who_lists_only_itself_stays(spark):
    lists = spark.createDataFrame([(5, "5"), (8, "8,8"), (9, "5,9")], "user_id long, friends string")
    assert {r.user_id: r.friends for r in adjacency.read_adjacency(lists).collect()} == {5: [], 8: [], 9: [5]}


@pytest.mark.parametrize("name, batch, table", [
    ("streaming_review_counts", None, "reviews"), ("streaming_top_reviewed_businesses", "top_reviewed_businesses", "reviews"),
    ("incremental_mutual_friend_counts", "mutual_friend_counts", "friend_lists")])
def test_streams_read_tables_stored_as_folders(spark, small_dir, workdir, name, batch, table):
    for source in ("reviews", "friend_lists", "businesses"):
        spark.read.parquet(f"{small_dir}/{source}.parquet").repartition(3).write.parquet(f"{workdir}/{source}.parquet")
    assert os.path.isdir(f"{workdir}/{table}.parquet")
    got = getattr(jobs, name)(spark, workdir)
    same = getattr(jobs, batch or name)(spark, small_dir).select(
        *[c for c in got.columns if batch is None or c in getattr(jobs, batch)(spark, small_dir).columns])
    assert got.count() > 0
    assert sorted(map(str, got.select(same.columns).collect())) == sorted(map(str, same.collect()))


def test_reviewer_rings(spark):
    # Made-up ratings: many reviewers rate one popular business, few agree on another.
    rng = random.Random(10)
    rows = [(i, START + timedelta(days=rng.randrange(60), seconds=rng.randrange(2)), f"u{rng.randrange(45):02d}",
             "popular" if rng.random() < 0.4 else f"b{rng.randrange(25)}", rng.choice([1.0, 2.0, None])) for i in range(420)]
    rows += rows[:50]
    agreed = {}
    for _, t, u, b, stars in rows:
        for _, t2, u2, b2, stars2 in rows:
            if u < u2 and b == b2 and stars is not None and stars == stars2 and abs(t - t2) <= timedelta(days=7):
                agreed.setdefault((u, u2), set()).add(b)
    pairs = [pair for pair, found in agreed.items() if len(found) >= 2]
    ring = {u: u for pair in pairs for u in pair}
    for _ in ring:
        for a, b in pairs:
            ring[a] = ring[b] = min(ring[a], ring[b])
    expected = sorted((u, r, list(ring.values()).count(r), sum(u in pair for pair in pairs)) for u, r in ring.items())
    log = spark.createDataFrame(
        rows, "change_id long, changed_at timestamp, user_id string, business_id string, stars double").repartition(3)
    assert sorted(map(tuple, review_patterns.reviewer_rings(log).collect())) == expected
    assert 4 < len(expected) < 45
