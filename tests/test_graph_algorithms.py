"""Iterative, approximate and similarity jobs against brute-force answers."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import brute
from circlekit import jobs
from circlekit.operators import pairs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def graph(request, data_root):
    base = f"{data_root}/{request.param}"
    if not os.path.isdir(base):
        pytest.skip(f"{base} not present")
    sets = brute.listed_sets(f"{base}/friend_lists.parquet")
    return base, sets, brute.confirmed(sets)


def test_connected_components(spark, graph):
    base, sets, adj = graph
    got = {r.user_id: (r.component_id, r.component_size)
           for r in jobs.connected_components(spark, base).collect()}
    assert got == brute.components(sets, adj)


def test_k_core_numbers(spark, graph):
    base, sets, adj = graph
    got = {r.user_id: r.core for r in jobs.k_core_numbers(spark, base).collect()}
    assert got == brute.core_numbers(sets, adj)


def test_hop_distance(spark, graph):
    base, sets, adj = graph
    got = {r.user_id: r.hops for r in jobs.hop_distance_from_user(spark, base).collect()}
    assert got == brute.hops(sets, adj, 7)


def test_pagerank_within_tolerance(spark, graph):
    base, _, adj = graph
    got = {r.user_id: r.rank for r in jobs.pagerank(spark, base).collect()}
    want = brute.pagerank(adj)
    assert set(got) == set(want)
    assert max(abs(got[u] - want[u]) / want[u] for u in want) < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_label_propagation_settles(spark, graph):
    base, sets, adj = graph
    rows = jobs.label_propagation_communities(spark, base).collect()
    assert {r.user_id for r in rows} == set(sets)
    sizes = {}
    for r in rows:
        sizes[r.community] = sizes.get(r.community, 0) + 1
    assert all(sizes[r.community] == r.community_size for r in rows)
    # Every member has a label that is as common among its friends as any other.
    label = {r.user_id: r.community for r in rows}
    for user in sets:
        friends = [label[f] for f in adj.get(user, ())]
        assert friends.count(label[user]) == max(map(friends.count, friends)) if friends else label[user] == user


def test_triangle_estimate(spark, graph):
    base, _, adj = graph
    row = jobs.approx_triangle_count(spark, base).first()
    exact = brute.triangles(adj)
    assert row.friendships == sum(len(v) for v in adj.values()) // 2
    assert abs(row.triangles_estimate - exact) <= 0.05 * exact


def test_bridging_members(spark, small_dir):
    rows = jobs.bridging_members(spark, small_dir).collect()
    want = brute.betweenness(brute.confirmed(brute.listed_sets(f"{small_dir}/friend_lists.parquet")))
    assert len(rows) == len(want)
    assert all(abs(r.betweenness - want[r.user_id]) <= 0.01 for r in rows)


def test_degree_quantiles_rank_bound(spark, graph):
    base, sets, adj = graph
    degrees = sorted(len(adj.get(u, ())) for u in sets)
    n = len(degrees)
    for r in jobs.approx_degree_quantiles(spark, base).collect():
        lo = sum(1 for d in degrees if d < r.degree)
        hi = sum(1 for d in degrees if d <= r.degree)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_two_hop_estimate(spark, graph):
    base, _, adj = graph
    got = {r.user_id: r.second_degree_estimate for r in jobs.approx_two_hop_reach(spark, base).collect()}
    want = brute.second_degree(adj)
    assert set(got) == set(want)
    close = sum(1 for u in want if abs(got[u] - want[u]) <= max(2, 0.05 * want[u]))
    assert close >= 0.99 * len(want)
    assert all(abs(got[u] - want[u]) <= max(2, 0.15 * want[u]) for u in want)


def test_similar_users_exact(spark, graph):
    base, sets, _ = graph
    got = {(r.user_a, r.user_b): r.jaccard for r in jobs.similar_users_by_friends(spark, base).collect()}
    want = brute.similar_pairs(sets)
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-9 for p in want)


def test_bitmaps_tell_different_sets_apart(spark):
    # Made-up sets of 20 ids: one in four shares 16 of them with the set before it.
    rng = random.Random(3)
    sets = {}
    for i in range(80):
        kept = sets[i - 1][:16] if i % 4 == 1 else []
        sets[i] = kept + rng.sample(range(1000 * (i + 1), 1000 * (i + 2)), 20 - len(kept))
    rows = spark.createDataFrame([(i, x) for i, ids in sets.items() for x in ids], "i int, x bigint")
    maps = rows.groupBy("i").agg(F.array(*[F.bit_xor(pairs.bitmap_word(F.col("x"), w)) for w in range(pairs.WORDS)]).alias("bits"))
    near = pairs.may_overlap(F.col("a.bits"), F.col("b.bits"), F.lit(20), F.lit(20), 0.5)
    left = {(r.a, r.b) for r in maps.alias("a").join(maps.alias("b"), F.col("a.i") < F.col("b.i")).where(near).select(
        F.col("a.i").alias("a"), F.col("b.i").alias("b")).collect()}
    assert left == {(i - 1, i) for i in range(80) if i % 4 == 1}
