"""Clusters of vectors against a plain version of the same rounds.  All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from circlekit.llm import queries
from circlekit.llm import vector_clusters as vc


def plain_clusters(vectors: np.ndarray, start: np.ndarray, rounds: int):
    centroids = start.copy()
    for last in range(rounds + 1):
        squared = ((vectors[:, None, :] - centroids[None]) ** 2).sum(2)
        cluster = squared.argmin(1)
        if last == rounds:
            return cluster, squared[np.arange(len(vectors)), cluster], centroids
        for i in range(len(centroids)):
            if (cluster == i).any():
                centroids[i] = vectors[cluster == i].sum(0) // (cluster == i).sum()


@pytest.mark.parametrize("seed, spread", [(0, 3), (1, 40), (2, 400), (3, 2_000_000)])
def test_equals_plain_rounds(frame, seed, spread):
    rng = np.random.default_rng(seed)
    middles = rng.integers(-spread * 4, spread * 4 + 1, (6, 5))
    vectors = middles[rng.integers(0, 6, 300)] + rng.integers(-spread, spread + 1, (300, 5))
    vectors[:90] = vectors[0]  # a third of the vectors are equal
    start = np.vstack([vectors[:1], vectors[:1], vectors[100:106]])  # two equal centroids, one stays empty
    rows = frame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "id long, vector array<long>, cluster int")
    found = vc.cluster_vectors(rows, start, rounds=6)
    cluster, squared, centroids = plain_clusters(vectors, start, 6)
    assert (found.centroids == centroids).all()
    assert sorted(map(tuple, found.members.collect())) == list(zip(range(300), cluster.tolist(), squared.tolist()))


def test_bounds_hold_and_are_tighter_than_the_full_move():
    rng = np.random.default_rng(5)
    before = rng.integers(-100, 100, (8, 3))
    after = before + rng.integers(-20, 21, (8, 3))
    after[3] = before[3]
    radius = rng.uniform(1, 60, 8)
    move = vc.bound_move(before, after, radius)
    tighter = 0
    for i in range(8):
        directions = rng.normal(size=(4000, 3))
        directions *= (radius[i] * rng.uniform(0, 1, 4000) ** (1 / 3) / np.linalg.norm(directions, axis=1))[:, None]
        inside = before[i] + directions
        nearer = [np.linalg.norm(inside - before[j], axis=1) - np.linalg.norm(inside - after[j], axis=1)
                  for j in range(8) if j != i]
        assert np.max(nearer) <= move.loosen_lower[i] + 1e-9
        tighter += move.loosen_lower[i] < 0.95 * np.delete(move.raise_upper, i).max()
    assert tighter >= 4


def test_few_vectors_are_scanned_once_clusters_settle():
    rng = np.random.default_rng(6)
    middles = np.array([[0, 0], [1000, 0], [0, 1000], [1000, 1000]])
    vectors = np.repeat(middles, 200, axis=0) + rng.integers(-50, 51, (800, 2))
    cluster, upper, lower = vc.scan(vectors, middles + 9)
    radius = np.array([upper[cluster == i].max() for i in range(4)])
    move = vc.bound_move(middles + 9, middles, radius)
    scanned = []
    original = vc.scan
    vc.scan = lambda v, c: scanned.append(len(v)) or original(v, c)
    try:
        vc.reassign(vectors, middles, move, cluster, upper, lower)
    finally:
        vc.scan = original
    assert sum(scanned) == 0


def test_odd_tables(frame):
    schema = "id long, vector array<long>"
    none = vc.cluster_vectors(frame([], schema), np.zeros((0, 2)), rounds=2)
    assert none.members.collect() == []
    rows = frame([(None, [1, 1]), (7, [1, 1]), (7, [1, 1]), (8, [9, 9])], schema)
    start = vc.first_by(rows, F.col("id"), 2)
    assert start.tolist() == [[1, 1], [1, 1]]
    found = vc.cluster_vectors(rows, start, rounds=1)
    assert sorted(map(tuple, found.members.fillna(0).collect())) == [(0, 1, 0), (7, 1, 0), (7, 1, 0), (8, 0, 72)]
    one = vc.cluster_vectors(rows, np.array([[0, 0]]), rounds=3)
    assert one.centroids.tolist() == [[3, 3]]
    with pytest.raises(ValueError, match="too large"):
        vc.scan(np.array([[1 << 31, 0]]), np.zeros((1, 2), np.int64))


def test_query_equals_plain_rounds(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    rows.sort(key=lambda row: hashlib.sha256(f"2:{row['vec_id']}".encode()).hexdigest())
    vectors = np.floor(np.array([row["embedding"] for row in rows], np.float64) * 256).astype(np.int64)
    cluster, squared, centroids = plain_clusters(vectors, vectors[:40], 5)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    inertia = np.bincount(cluster, squared, 40).astype(int).tolist()
    expected = [(row["vec_id"], c, d, inertia[c], sum(inertia), digests[c])
                for row, c, d in zip(rows, cluster.tolist(), squared.tolist())]
    assert sorted(map(tuple, queries.embedding_clusters(spark, small_dir).collect())) == sorted(expected)
