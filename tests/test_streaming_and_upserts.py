"""Streams over several arriving files, restarts, replays and upserts.

The arriving files are slices of the sample tables written by the test, so
each stream sees several micro-batches; every final table must equal the
batch answer over all rows.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from circlekit.operators import adjacency, directory, mutual, reviews
from circlekit.sources import schemas, sinks, tables
from circlekit.streaming import activity_streams, graph_streams, review_streams


def _slices(df, folder: str, parts: int, key: str) -> list[str]:
    """Write ``df`` as ``parts`` files named part-00..; returns their paths."""
    paths = []
    sliced = df.withColumn("_s", F.abs(F.xxhash64(key)) % parts)
    for i in range(parts):
        path = f"{folder}/slice-{i:02d}"
        sliced.where(F.col("_s") == i).drop("_s").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, src: str, dest: str) -> None:
    """Copy one slice's data file into the watched folder."""
    os.makedirs(dest, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dest, os.path.basename(src) + ".parquet"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_review_counts_survive_restart(spark, small_dir, workdir):
    raw = tables.reviews(spark, small_dir)
    slices = _slices(raw, f"{workdir}/slices", 4, "review_id")
    watched = f"{workdir}/incoming"
    args = dict(table=f"{workdir}/t", quarantine=f"{workdir}/q", checkpoint=f"{workdir}/c")
    for s in slices[:2]:
        _arrive(spark, s, watched)
    review_streams.run_review_counts(spark, watched, **args)
    # Stop, more files arrive, the job restarts from its checkpoint.
    for s in slices[2:]:
        _arrive(spark, s, watched)
    review_streams.run_review_counts(spark, watched, **args)
    got = review_streams.read_review_counts(spark, args["table"])
    want = reviews.review_counts_per_business(raw)
    cols = ("business_id", "review_count", "reviewer_count")
    assert _rows(got, *cols) == _rows(want, *cols)
    quarantined = spark.read.parquet(args["quarantine"]).count()
    assert quarantined == reviews.review_quarantine(raw).count()


def test_replayed_batch_counts_once(spark, workdir):
    table = f"{workdir}/t"
    # Made-up totals: batch 1 changes b1 only and runs again after a failure.
    for version, rows in ((0, [("b1", 1), ("b2", 1)]), (1, [("b1", 2)]), (1, [("b1", 2)])):
        sinks.publish_snapshot(spark.createDataFrame(rows, "id string, n long"), table, version)
    os.makedirs(sinks.snapshot_path(table, 2))  # an aborted write leaves no _SUCCESS
    assert _rows(sinks.read_latest(spark, table, "id string, n long", "id"), "id", "n") == [("b1", 2), ("b2", 1)]
    assert _rows(sinks.read_parts(spark, table, "id string, n long"), "version", "id") == [
        (0, "b1"), (0, "b2"), (1, "b1")]


def test_location_ratings_emitted_once(spark, small_dir, workdir):
    raw = tables.reviews(spark, small_dir)
    biz = tables.businesses(spark, small_dir)
    slices = _slices(raw.unionByName(raw), f"{workdir}/slices", 3, "review_id")
    watched = f"{workdir}/incoming"
    for s in slices:
        _arrive(spark, s, watched)
    out = f"{workdir}/out"
    review_streams.run_location_ratings(spark, watched, biz, out, f"{workdir}/c")
    review_streams.run_location_ratings(spark, watched, biz, out, f"{workdir}/c")
    got = spark.read.schema(review_streams.LOCATION_ROWS).parquet(out)
    want = (
        reviews.ratings_in_location_with_names(raw, biz, tables.reviewers(spark, small_dir))
        .select("user_id", "business_id", "stars")
    )
    assert _rows(got, "user_id", "business_id", "stars") == _rows(want, "user_id", "business_id", "stars")


def test_top_reviewed_stream(spark, small_dir, workdir):
    raw = tables.reviews(spark, small_dir)
    biz = tables.businesses(spark, small_dir)
    watched = f"{workdir}/incoming"
    for s in _slices(raw, f"{workdir}/slices", 3, "review_id"):
        _arrive(spark, s, watched)
    review_streams.run_top_reviewed(spark, watched, biz, f"{workdir}/t", f"{workdir}/c", k=10)
    got = review_streams.read_top_reviewed(spark, f"{workdir}/t").collect()
    want = reviews.top_reviewed_businesses(raw, biz, k=10).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_incremental_mutual_counts(spark, small_dir, workdir):
    lines = tables.friend_lists(spark, small_dir)
    watched = f"{workdir}/incoming"
    slices = _slices(lines, f"{workdir}/slices", 3, "friends")
    args = dict(table=f"{workdir}/t", checkpoint=f"{workdir}/c")
    _arrive(spark, slices[0], watched)
    graph_streams.run_incremental_mutual_counts(spark, watched, **args)
    for s in slices[1:]:
        _arrive(spark, s, watched)
    graph_streams.run_incremental_mutual_counts(spark, watched, **args)
    got = graph_streams.read_mutual_counts(spark, args["table"])
    want = mutual.mutual_friend_counts(lines)
    cols = ("user_a", "user_b", "mutual_count")
    assert _rows(got, *cols) == _rows(want, *cols)


def test_mutual_counts_of_a_batch_after_a_replayed_one(spark, small_dir, workdir):
    lines = tables.friend_lists(spark, small_dir)
    edges = adjacency.friend_edges(lines)
    half = F.pmod(F.xxhash64("user_id", "friend_id"), F.lit(2))
    for batch in (0, 0, 1):
        graph_streams._mutual_batch(edges.where(half == batch), batch, f"{workdir}/t")
    cols = ("user_a", "user_b", "mutual_count")
    got = graph_streams.read_mutual_counts(spark, f"{workdir}/t")
    assert _rows(got, *cols) == _rows(mutual.mutual_friend_counts(lines), *cols)


def test_business_without_reviews_disappears(spark, workdir):
    # Made-up changes: the only review of b1 is withdrawn, then an older change arrives.
    rows = [[(1, "2020-01-01", "r1", "b1", 4.0), (2, "2020-01-01", "r2", "b2", 2.0)],
            [(4, "2020-01-03", "r1", "b1", None)], [(3, "2020-01-02", "r1", "b1", 5.0)]]
    watched = f"{workdir}/incoming"
    for i, changes in enumerate(rows):
        batch = spark.createDataFrame(changes, "change_id long, day string, review_id string, business_id string, stars double")
        batch.withColumn("changed_at", F.to_timestamp("day")).coalesce(1).write.parquet(f"{workdir}/slices/{i}")
        _arrive(spark, f"{workdir}/slices/{i}", watched)
        review_streams.run_business_ratings(spark, watched, f"{workdir}/t", f"{workdir}/c")
    got = review_streams.read_business_ratings(spark, f"{workdir}/t")
    assert _rows(got, "business_id", "review_count", "average_stars") == [("b2", 1, 2.0)]


def test_replayed_batch_moves_ratings_once(spark, workdir):
    # Made-up changes: a review moves to another business with a new rating, and its batch runs twice.
    schema = "change_id long, day string, review_id string, business_id string, stars double"
    first, second = (spark.createDataFrame(rows, schema).withColumn("changed_at", F.to_timestamp("day")) for rows in (
        [(1, "2020-01-01", "r1", "b1", 4.0), (2, "2020-01-01", "r2", "b1", 2.0), (3, "2020-01-02", "r3", "b3", 1.0)],
        [(4, "2020-01-03", "r1", "b2", 5.0), (5, "2020-01-02", "r1", "b1", 1.0), (6, "2020-01-04", "r3", "b3", None)]))
    for number, changes in ((0, first), (1, second), (1, second)):
        review_streams._ratings_batch(changes, number, f"{workdir}/t")
    got = review_streams.read_business_ratings(spark, f"{workdir}/t")
    assert _rows(got, "business_id", "review_count", "average_stars") == [("b1", 1, 2.0), ("b2", 1, 5.0)]


def plain_sessions(rows) -> list[tuple]:
    """(user, start, end, number of events) from (event, time, user) rows."""
    found: list[tuple] = []
    for user, at in sorted((u, t) for _, t, u in {r for r in rows if r[1] is not None and r[2] is not None}):
        if found and found[-1][0] == user and at - found[-1][2] < timedelta(hours=24):
            found[-1] = (user, found[-1][1], at, found[-1][3] + 1)
        else:
            found.append((user, at, at, 1))
    return found


def test_sessions_whatever_the_order(spark, workdir):
    # Made-up events; some come twice, some lack a user or a time, and pauses of just 24 hours occur.
    rng = random.Random(8)
    rows = [(i, datetime(2024, 1, 1) + timedelta(hours=rng.randrange(24 * 60)) if i % 50 else None,
             rng.choice([1, 1, 1, 2, 3, 4, None])) for i in range(300)]
    rows += rng.sample(rows, 60) + [(0, datetime(2024, 2, 1), 9), (0, datetime(2024, 2, 2), 9)]
    rng.shuffle(rows)
    watched, args = f"{workdir}/incoming", (f"{workdir}/t", f"{workdir}/c")
    for i in range(4):
        part = spark.createDataFrame(rows[i::4], "event_id long, ts timestamp_ntz, user_id long")
        part.coalesce(1).write.parquet(f"{workdir}/slices/{i}")
        _arrive(spark, f"{workdir}/slices/{i}", watched)
        if i % 2:  # the job restarts in between
            activity_streams.run_activity_sessions(spark, watched, *args)
    columns = ("user_id", "started_at", "ended_at", "event_count")
    assert _rows(activity_streams.read_activity_sessions(spark, args[0]), *columns) == plain_sessions(rows)
    table = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long")
    assert _rows(activity_streams.activity_sessions(table), *columns) == plain_sessions(rows)


def test_directory_merge_is_idempotent_and_order_free(spark, small_dir, workdir):
    biz = tables.businesses(spark, small_dir)
    a = biz.where(F.abs(F.xxhash64("business_id", "full_address")) % 2 == 0)
    b = biz.where(F.abs(F.xxhash64("business_id", "full_address")) % 2 == 1)
    one, two = f"{workdir}/one", f"{workdir}/two"
    directory.merge_directory_batch(spark, one, a, 0)
    directory.merge_directory_batch(spark, one, b, 1)
    directory.merge_directory_batch(spark, one, b, 2)
    directory.merge_directory_batch(spark, two, b, 0)
    directory.merge_directory_batch(spark, two, a, 1)
    cols = ("business_id", "addresses", "category_lists")

    def rows(df):
        return sorted((r.business_id, tuple(r.addresses), tuple(r.category_lists)) for r in df.collect())

    assert rows(directory.read_directory(spark, one)) == rows(directory.read_directory(spark, two))
    assert rows(directory.read_directory(spark, one)) == rows(directory.directory_records(biz))
    assert cols == tuple(directory.read_directory(spark, one).columns)


def test_failed_merge_leaves_table(spark, workdir):
    table = f"{workdir}/dir"
    # Made-up directory rows.
    first = spark.createDataFrame([("b1", "1 Elm St", "List(Food)")], schemas.BUSINESSES)
    directory.merge_directory_batch(spark, table, first, 0)
    os.makedirs(sinks.snapshot_path(table, 1))  # an aborted write leaves no _SUCCESS
    assert sinks.latest_snapshot(spark, table) == (0, 0)
    directory.merge_directory_batch(spark, table, first, 1)
    broken = first.withColumn("full_address", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        directory.merge_directory_batch(spark, table, broken, 1)
    assert sinks.latest_snapshot(spark, table) == (1, 1)
    assert directory.read_directory(spark, table).count() == 1


def test_review_upsert_applies_corrections(spark, workdir):
    table = f"{workdir}/reviews"
    # Made-up reviews; r2 is corrected by the second batch, r3 is malformed.
    first = spark.createDataFrame(
        [("r1", "u1", "b1", "4.0"), ("r2", "u2", "b1", "2.0")], schemas.REVIEWS
    )
    second = spark.createDataFrame(
        [("r2", "u2", "b1", "5"), ("r3", "u3", "b2", "five")], schemas.REVIEWS
    )
    directory.merge_reviews_batch(spark, table, first, 0)
    directory.merge_reviews_batch(spark, table, second, 1)
    directory.merge_reviews_batch(spark, table, second, 1)
    got = _rows(directory.read_review_table(spark, table), "review_id", "stars")
    assert got == [("r1", 4.0), ("r2", 5.0)]
