"""Text reports from raw lines, sketches and named views against plain Python.

All members, businesses and reviews in these tests are made up.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from circlekit import jobs
from circlekit.plans import sql
from circlekit.sources import schemas


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def lines():
    """(file, line) of raw text files with usable and malformed lines."""
    rng = random.Random(11)
    found = []
    for _ in range(60):
        entries = [str(rng.randrange(14)) for _ in range(rng.randrange(9))] + rng.choice([[], ["x1", ""], [" 3"], ["4.0"]])
        found.append(("friends", f"{rng.randrange(14)}{rng.choice(['	', '		'])}{','.join(entries)}"))
    found += [("friends", "7"), ("friends", "abc	1,2"), ("friends", " "), ("friends", "	1")]
    for user in range(14):
        found.append(("profiles", f"{user},Name{user},Last,{user} Road,Town,,,,,"))
    found += [("profiles", "3,Other,Last,3 Road"), ("profiles", "4,,,"), ("profiles", "x,A,B,C"), ("profiles", "12,Name12,Last,12 Road")]
    for i in range(14):
        found.append(("businesses", f"b{i:02d}::{i} Street::List(A, B)::more"))
    found += [("businesses", "b03::Other Street::List()"), ("businesses", "b04::short"), ("businesses", "b05::5 Street::List(A, B)::x")]
    for i in range(400):
        stars = rng.choice(["4.0", " 5", "1", "6.0", "five", "", "4.0.0"])
        found.append(("reviews", f"r{i}::{rng.choice(['u1', 'u2', ''])}::b{min(rng.randrange(16), rng.randrange(16)):02d}::{stars}::x"))
    return found + found[:20]


@pytest.fixture(scope="module")
def text_folder(spark, lines, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    store(spark, folder, "source_lines", [(i, *line) for i, line in enumerate(lines)], "line_id long, file string, line string")
    return folder


def common_friends(lines) -> dict[tuple[int, int], int]:
    friends = defaultdict(set)
    for file, line in lines:
        found = re.fullmatch(r"([0-9]+)(?:\t+(.*))?", line)
        if file == "friends" and found:
            friends[int(found[1])] |= {int(t) for t in (found[2] or "").split(",") if re.fullmatch("[0-9]+", t)}
            friends[int(found[1])].discard(int(found[1]))
    return {(a, b): len(friends[a] & friends[b]) for a in list(friends) for b in friends[a]
            if a < b and a in friends.get(b, ())}


def test_mutual_friends_from_text(spark, lines, text_folder):
    expected = [f"{a},{b},{n}" for (a, b), n in sorted(common_friends(lines).items())]
    assert [r.line for r in jobs.mutual_friends_from_text(spark, text_folder).collect()] == expected
    assert len(expected) > 20


def test_top_friend_pairs_from_text(spark, lines, text_folder):
    people = defaultdict(set)
    for file, line in lines:
        fields = line.rstrip(",").split(",")
        if file == "profiles" and re.fullmatch("[0-9]+", fields[0]) and len(fields) >= 4:
            people[int(fields[0])].add("\t".join(fields[1:4]))
    top = sorted((-n, a, b) for (a, b), n in common_friends(lines).items() if n)[:10]
    rows = sorted((n, a, b, f"{-n}\t{one}\t{two}") for n, a, b in top for one in people[a] for two in people[b])
    got = [tuple(r) for r in jobs.top_friend_pairs_from_text(spark, text_folder).collect()]
    assert sorted(got) == [(i, row[-1]) for i, row in enumerate(rows, start=1)]


def test_top_businesses_from_text(spark, lines, text_folder):
    counts, listed = Counter(), set()
    for file, line in lines:
        fields = line.split("::")
        if file == "reviews" and fields[1] and fields[2] and re.fullmatch(r"[0-9]+(\.[0-9]+)?", fields[3].strip()):
            counts[fields[2]] += 1 <= float(fields[3]) <= 5
        if file == "businesses" and len(fields) >= 3:
            listed.add(tuple(fields[:3]))
    top = sorted((-counts[b[0]], *b) for b in listed if counts[b[0]])[:10]
    expected = [(i, f"{b},{address},{kinds},{-n}") for i, (n, b, address, kinds) in enumerate(top, start=1)]
    assert sorted(map(tuple, jobs.top_businesses_from_text(spark, text_folder).collect())) == expected


def test_report_with_zeros(spark, lines, workdir):
    rows = [(int(line.split("\t")[0]), line.split("\t")[-1]) for file, line in lines if re.match(r"[0-9]+\t", line)]
    store(spark, workdir, "friend_lists", rows, schemas.FRIEND_LISTS)
    got = [r[0] for r in jobs.mutual_friend_counts_with_zero_report(spark, workdir).collect()]
    assert got == [f"{a},{b},{n}" for (a, b), n in sorted(common_friends(lines).items())]


def test_rejected_profiles(spark, workdir):
    rows = [(i, *[None if i >> k & 1 else "x" for k in range(3)], *[None] * 6) for i in range(8)] * 2
    store(spark, workdir, "profiles", rows, schemas.PROFILES)
    columns = ["first_name", "last_name", "address"]
    expected = [(i, [c for k, c in enumerate(columns) if i >> k & 1]) for i in range(1, 8) for _ in range(2)]
    got = jobs.profile_rows_rejected(spark, workdir)
    assert got.columns == [*schemas.PROFILES.names, "missing"]
    assert sorted((r.user_id, r.missing) for r in got.collect()) == expected


def test_sketches_of_reviews(spark, workdir):
    rng = random.Random(12)
    rows = [(f"r{i}", f"u{rng.randrange(900)}", "big" if i % 4 else f"b{i % 150}", str(rng.randrange(1, 7))) for i in range(6000)]
    store(spark, workdir, "reviews", rows, schemas.REVIEWS)
    valid = [r for r in rows if r[3] != "6"]
    users, stars = defaultdict(set), defaultdict(list)
    for _, user, business, value in valid:
        users[business].add(user)
        stars[business].append(float(value))
    for row in jobs.approx_distinct_reviewers_per_business(spark, workdir).collect():
        assert abs(row.reviewers_estimate - len(users.pop(row.business_id))) <= 0.05 * row.reviewers_estimate
    assert not users
    for row in jobs.approx_median_stars_per_business(spark, workdir).collect():
        for value, share in ((row.median_stars, 0.5), (row.p90_stars, 0.9)):
            below = sum(s < value for s in stars[row.business_id]) / len(stars[row.business_id])
            upto = sum(s <= value for s in stars[row.business_id]) / len(stars[row.business_id])
            assert below - 0.01 <= share <= upto + 0.01
    hitters = {r.business_id: r.review_count_estimate for r in jobs.heavy_hitter_businesses(spark, workdir).collect()}
    assert hitters == {b: len(s) for b, s in stars.items() if len(s) >= 0.01 * len(valid)} and "big" in hitters


def test_named_views(spark):
    sql.register_views(friend_lists=spark.createDataFrame([(1, "2,3"), (2, "1,3"), (3, "1, 2")], schemas.FRIEND_LISTS))
    # The last list has an entry with a space, which is no id.
    assert [tuple(r) for r in sql.sql_mutual_friend_counts(spark).collect()] == [(1, 2, 1)]
