"""Mutual friends of friend pairs: counts, lists, rankings and profile reports.

The mutual friends of a pair (a, b) are the ids in both listed sets:

1. each pair picks the endpoint with the smaller set (``lo``) and the other
   one (``hi``);
2. the pair takes ``lo``'s list along, as one array, to where ``hi``'s list is;
3. the two arrays are intersected there, which settles the pair in place.

Step 2 copies only the shorter list of each pair, so the total work is
bounded by the sum over pairs of the smaller degree -- O(m^1.5) for m
friendships -- instead of the sum of squared degrees that shipping both
whole lists costs.  The list of a very popular member is never intersected as one
array: pairs whose ``hi`` is one are checked id by id, by a join on
(hi, m), which no single member dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from circlekit.operators import adjacency
from circlekit.operators.profiles import usable_profiles


#: The list of a member with more friends than this is never compared as one array.
POPULAR = 5_000


def _shared_lists(pairs: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids listed by both members of each pair, in two forms.

    First (user_a, user_b, shared), an array that may be empty, for pairs
    without a popular member; then (user_a, user_b, m), a row per id, for the others.
    """
    deg = adjacency.degrees(edges, "d")
    da = deg.select(F.col("user_id").alias("user_a"), F.col("d").alias("da"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("d").alias("db"))
    a_smaller = (F.col("da") < F.col("db")) | (
        (F.col("da") == F.col("db")) & (F.col("user_a") <= F.col("user_b"))
    )
    oriented = pairs.join(da, "user_a").join(db, "user_b").select(
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("lo"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("hi"),
        F.greatest("da", "db").alias("most"),
    )
    pair = [F.least("lo", "hi").alias("user_a"), F.greatest("lo", "hi").alias("user_b")]
    sized = edges.join(deg, "user_id")
    lists = sized.where(F.col("d") <= POPULAR).groupBy("user_id").agg(F.collect_list("friend_id").alias("friends"))
    usual = (
        oriented.where(F.col("most") <= POPULAR).select("lo", "hi")
        .join(lists.select(F.col("user_id").alias("lo"), F.col("friends").alias("of_lo")), "lo")
        .join(lists.select(F.col("user_id").alias("hi"), F.col("friends").alias("of_hi")), "hi")
        .select(*pair, F.array_intersect("of_lo", "of_hi").alias("shared"))
    )
    listed = lambda side, rows: rows.select(F.col("user_id").alias(side), F.col("friend_id").alias("m"))
    popular = (
        oriented.where(F.col("most") > POPULAR).select("lo", "hi").join(listed("lo", sized), "lo")
        .join(listed("hi", sized.where(F.col("d") > POPULAR)), ["hi", "m"], "left_semi")
        .select(*pair, "m")
    )
    return usual, popular


def common_neighbors(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_a, user_b, m) for every id m listed by both members of a pair.

    ``pairs`` holds distinct (user_a, user_b) with user_a < user_b; ``edges`` holds
    distinct directed (user_id, friend_id) rows defining each member's set.
    """
    usual, popular = _shared_lists(pairs, edges)
    return usual.select("user_a", "user_b", F.explode("shared").alias("m")).unionByName(popular)


def common_neighbor_counts(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """(user_a, user_b, mutual_count) for pairs sharing at least one id."""
    usual, popular = _shared_lists(pairs, edges)
    counted = popular.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("mutual_count"))
    return usual.select("user_a", "user_b", F.size("shared").cast("bigint").alias("mutual_count")).where(
        "mutual_count > 0").unionByName(counted)


def _compared_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids listed by both members of each friend pair, in two forms.

    ``lists`` has the ``friends`` each ``user_id`` lists, and in ``fresh`` whether its pairs
    are wanted; a pair is compared if those of either member are.

    First (user_a, user_b, listed, shared), an array that may be empty, for pairs
    without a popular member; then (user_a, user_b, listed, m, both) for the others, a row
    per id ``m`` of one member, with ``both`` null unless the other lists it too.  ``listed`` is the
    sum of the lengths of both lists.

    Every member asks those it lists for their lists.  Who has the shorter one sends it, if it
    lists the asker as well.  So lists are gathered once, and the pairs, their
    lengths and their order need no further joins.
    """
    asked = lists.select(F.col("user_id").alias("hi"), F.size("friends").alias("most"),
                         F.col("fresh").alias("fresh_hi"), F.explode("friends").alias("lo"))
    of = lambda side: lists.select(F.col("user_id").alias(side), F.col("friends").alias(f"of_{side}"), "fresh")
    shorter = F.struct(F.size("of_lo"), F.col("lo")) < F.struct(F.col("most"), F.col("hi"))
    wanted = shorter & (F.col("fresh") | F.col("fresh_hi")) & F.array_contains("of_lo", F.col("hi"))
    sent = lambda asking: asking.join(of("lo"), "lo").where(wanted).select(
        "lo", "hi", "of_lo", (F.size("of_lo") + F.col("most")).alias("listed"))
    pair = [F.least("lo", "hi").alias("user_a"), F.greatest("lo", "hi").alias("user_b"), "listed"]
    usual = (
        sent(asked.where(F.col("most") <= POPULAR)).join(of("hi").where(F.size("of_hi") <= POPULAR), "hi")
        .select(*pair, F.array_intersect("of_lo", "of_hi").alias("shared"))
    )
    of_popular = lists.where(F.size("friends") > POPULAR).select(
        F.col("user_id").alias("hi"), F.explode("friends").alias("m"), F.lit(True).alias("both"))
    popular = (
        sent(asked.where(F.col("most") > POPULAR)).select("lo", "hi", "listed", F.explode("of_lo").alias("m"))
        .join(of_popular, ["hi", "m"], "left").select(*pair, "m", "both")
    )
    return usual, popular


def _all_lists(friend_lists: DataFrame) -> DataFrame:
    return adjacency.read_adjacency(friend_lists).withColumn("fresh", F.lit(True))


def compared_counts(lists: DataFrame) -> DataFrame:
    """(user_a, user_b, listed, mutual_count) of the friend pairs in ``lists``, zeros included.

    ``lists`` has ``user_id``, the distinct ``friends`` it lists and ``fresh``; pairs
    without a fresh member are left out.
    """
    usual, popular = _compared_lists(lists)
    return usual.withColumn("mutual_count", F.size("shared").cast("bigint")).drop("shared").unionByName(
        popular.groupBy("user_a", "user_b", "listed").agg(F.count("both").alias("mutual_count")))


def mutual_friend_counts(friend_lists: DataFrame, include_zero: bool = False) -> DataFrame:
    """Mutual friend count of every friend pair (zero-count pairs on request)."""
    counts = compared_counts(_all_lists(friend_lists)).drop("listed")
    return counts if include_zero else counts.where("mutual_count > 0")


def mutual_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """The ascending mutual friends of every pair that shares someone.

    Each list is bounded by the smaller member's set, never by a hub's.
    """
    usual, popular = _compared_lists(_all_lists(friend_lists))
    gathered = popular.where("both").groupBy("user_a", "user_b", "listed").agg(F.collect_list("m").alias("shared"))
    return usual.where(F.size("shared") > 0).unionByName(gathered).select(
        "user_a",
        "user_b",
        F.array_sort("shared").alias("mutual_friends"),
        F.size("shared").cast("bigint").alias("mutual_count"),
    )


def rank_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """Global top-k with a ``rank`` column 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each partition keeps
    its own k best rows and only those reach the final merge, so nothing
    close to the full table is ever sorted in one place.  The rank window then
    runs over at most k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def pair_order() -> list:
    """Mutual count descending, then the pair ascending."""
    return [F.col("mutual_count").desc(), F.col("user_a").asc(), F.col("user_b").asc()]


def top_friend_pairs(friend_lists: DataFrame, k: int = 10) -> DataFrame:
    """The k friend pairs with the most mutual friends (ties by user_a, user_b)."""
    ranked = rank_top(mutual_friend_counts(friend_lists), pair_order(), k)
    return ranked.select("rank", "user_a", "user_b", "mutual_count")


def _profile_side(profiles: DataFrame, side: str, fields: list[str]) -> DataFrame:
    cols = [F.col("user_id").alias(f"user_{side}")] + [
        F.col(f).alias(f"{f}_{side}") for f in fields
    ]
    return usable_profiles(profiles).select("user_id", *fields).distinct().select(*cols)


def top_friend_pair_profiles(
    friend_lists: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """The top-k pairs with both members' names and addresses.

    The limit comes first and the profile joins after, so a pair whose member
    lacks a usable profile is dropped, not replaced.  The k-row side is
    broadcast: its size is bounded by k, whatever the data size.
    """
    fields = ["first_name", "last_name", "address"]
    top = F.broadcast(top_friend_pairs(friend_lists, k))
    out = top.join(_profile_side(profiles, "a", fields), "user_a").join(
        _profile_side(profiles, "b", fields), "user_b"
    )
    return out.select(
        "user_a",
        "user_b",
        "mutual_count",
        "first_name_a",
        "last_name_a",
        "address_a",
        "first_name_b",
        "last_name_b",
        "address_b",
    ).orderBy(*pair_order())


def friend_pair_profiles(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every pair sharing someone, with both members' names (full report)."""
    fields = ["first_name", "last_name"]
    counts = mutual_friend_counts(friend_lists)
    out = counts.join(_profile_side(profiles, "a", fields), "user_a").join(
        _profile_side(profiles, "b", fields), "user_b"
    )
    return out.select(
        "user_a", "user_b", "mutual_count", "first_name_a", "last_name_a",
        "first_name_b", "last_name_b",
    )


def mutual_count_histogram(friend_lists: DataFrame) -> DataFrame:
    """How many friend pairs share each number of mutual friends, zero included."""
    return (
        mutual_friend_counts(friend_lists, include_zero=True)
        .groupBy("mutual_count")
        .agg(F.count(F.lit(1)).alias("pair_count"))
    )


def best_friend_per_user(friend_lists: DataFrame) -> DataFrame:
    """Per member, the confirmed friend sharing the most friends (ties: smallest id).

    The pick is a partial aggregate (min of a struct), so a popular member's
    candidates are reduced map-side rather than sorted in one task.
    """
    counts = mutual_friend_counts(friend_lists)
    both = counts.select(
        F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id"), "mutual_count"
    ).unionByName(
        counts.select(
            F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"), "mutual_count"
        )
    )
    best = both.groupBy("user_id").agg(
        F.min(F.struct((-F.col("mutual_count")).alias("neg"), F.col("friend_id"))).alias("b")
    )
    return best.select(
        "user_id", F.col("b.friend_id").alias("friend_id"), (-F.col("b.neg")).alias("mutual_count")
    )


def jaccard_friend_similarity(friend_lists: DataFrame) -> DataFrame:
    """Intersection over union of the two listed sets, for every friend pair."""
    union = F.col("listed") - F.col("mutual_count")
    return compared_counts(_all_lists(friend_lists)).select(
        "user_a",
        "user_b",
        "mutual_count",
        union.alias("union_count"),
        (F.col("mutual_count") / union).alias("jaccard"),
    )
