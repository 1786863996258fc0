"""Cleaning the adjacency lines into edges, friend sets and friend pairs.

A member's *listed set* is the union over all of its lines of the
comma-separated ids, without empty tokens, repeats or its own id.  A
*friendship* (or friend pair) is confirmed when each member lists the other.

Everything here is edge-centric: one row per (member, friend).  Only
:func:`read_adjacency` and :func:`symmetrized_adjacency` gather a whole friend
list into one value; elsewhere a member with millions of friends is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlekit.functions.cleaning import friend_tokens, is_decimal_token
from circlekit.sources.sinks import write_table


def _tokens(friend_lists: DataFrame) -> DataFrame:
    return friend_lists.select(
        "user_id", F.explode(friend_tokens(F.col("friends"))).alias("token")
    )


def listed_edges(friend_lists: DataFrame) -> DataFrame:
    """(user_id, friend_id) for every valid token of every line, repeats kept.

    Repeats are left for the consumer's aggregation to absorb map-side, which
    is cheaper than a separate distinct.
    """
    return (
        _tokens(friend_lists)
        .where(is_decimal_token(F.col("token")))
        .select("user_id", F.col("token").try_cast("bigint").alias("friend_id"))
        .where(F.col("friend_id") != F.col("user_id"))
    )


def rejected_tokens(friend_lists: DataFrame) -> DataFrame:
    """Entries of members' lists that are not decimal 64-bit integers, and how often they occur.

    These are the tokens that :func:`read_adjacency` and all other jobs leave out.
    """
    return (
        _tokens(friend_lists)
        .where((F.col("token") != "") & ~is_decimal_token(F.col("token")))
        .groupBy("user_id", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    )


def friend_edges(friend_lists: DataFrame) -> DataFrame:
    """One row per distinct listed (user_id, friend_id); direction is kept."""
    return listed_edges(friend_lists).distinct()


def member_ids(friend_lists: DataFrame) -> DataFrame:
    """Distinct ids that have at least one line."""
    return friend_lists.select("user_id").distinct()


def read_adjacency(friend_lists: DataFrame) -> DataFrame:
    """One clean, ascending friend set per member that has a line.

    Null, empty or all-invalid lines and the member's own id contribute
    nothing; a member left without a friend gets an empty array.  ``collect_set`` aggregates partially on the map
    side, so repeated lines and ids are merged before the shuffle.
    """
    tokens = _tokens(friend_lists).select(
        "user_id",
        F.when(is_decimal_token(F.col("token")), F.col("token").try_cast("bigint")).alias("f"),
    ).withColumn("f", F.nullif("f", "user_id"))
    return tokens.groupBy("user_id").agg(
        F.array_sort(F.collect_set("f")).alias("friends")
    )


def friend_pairs(friend_lists: DataFrame) -> DataFrame:
    """Each confirmed friendship once, as ``user_a < user_b``.

    A listing of the undirected pair {a, b} comes from a or from b.  Grouping
    the raw listings by the ordered pair and comparing the smallest and the
    largest lister tells whether both sides listed it, in one shuffle whose
    partial aggregation already collapses repeated lines.
    """
    e = listed_edges(friend_lists)
    return (
        e.groupBy(
            F.least("user_id", "friend_id").alias("user_a"),
            F.greatest("user_id", "friend_id").alias("user_b"),
        )
        .agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("user_a", "user_b")
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """(user_id, friend_id) in both directions for undirected pairs."""
    return pairs.select(
        F.col("user_a").alias("user_id"), F.col("user_b").alias("friend_id")
    ).unionByName(
        pairs.select(F.col("user_b").alias("user_id"), F.col("user_a").alias("friend_id"))
    )


def confirmed_edges(friend_lists: DataFrame) -> DataFrame:
    """Confirmed friendships as directed rows, both directions."""
    return both_directions(friend_pairs(friend_lists))


def degrees(edges: DataFrame, name: str = "degree") -> DataFrame:
    """Number of rows per user_id of distinct directed edges."""
    return edges.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def friend_degrees(friend_lists: DataFrame) -> DataFrame:
    """Per member with a line: size of its listed set and its confirmed degree."""
    listed = degrees(friend_edges(friend_lists), "listed_count")
    confirmed = degrees(confirmed_edges(friend_lists), "degree")
    return (
        member_ids(friend_lists)
        .join(listed, "user_id", "left")
        .join(confirmed, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("listed_count", F.lit(0)).cast("bigint").alias("listed_count"),
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
        )
    )


def member_degrees(friend_lists: DataFrame) -> DataFrame:
    """Confirmed degree of every member with a line, zeros included."""
    return friend_degrees(friend_lists).select("user_id", "degree")


def degree_distribution(friend_lists: DataFrame) -> DataFrame:
    return (
        member_degrees(friend_lists)
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("member_count"))
    )


def one_sided_friendships(friend_lists: DataFrame) -> DataFrame:
    """Listings the listed member does not return, with whether it has a line.

    The anti-join keys on the (member, friend) pair, so a popular member's
    listings are spread over all partitions rather than one.
    """
    e = friend_edges(friend_lists)
    back = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    one_sided = e.join(back, ["user_id", "friend_id"], "left_anti")
    has_line = member_ids(friend_lists).select(
        F.col("user_id").alias("friend_id"), F.lit(True).alias("friend_has_line")
    )
    return one_sided.join(has_line, "friend_id", "left").select(
        "user_id",
        "friend_id",
        F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line"),
    )


def friendless_users(friend_lists: DataFrame) -> DataFrame:
    """Members with a line whose cleaned set is empty."""
    with_friend = listed_edges(friend_lists).select("user_id")
    return member_ids(friend_lists).join(with_friend, "user_id", "left_anti")


def users_without_line(friend_lists: DataFrame) -> DataFrame:
    """Listed ids that have no line, with how many distinct members list them."""
    listed_by = (
        friend_edges(friend_lists)
        .groupBy(F.col("friend_id").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("listed_by"))
    )
    return listed_by.join(member_ids(friend_lists), "user_id", "left_anti")


def multi_line_users(friend_lists: DataFrame) -> DataFrame:
    """Members spread over two or more lines, with line and friend counts."""
    lines = (
        friend_lists.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            (
                F.count_distinct("friends")
                + F.max(F.col("friends").isNull().cast("int"))
            ).alias("distinct_line_count"),
        )
        .where(F.col("line_count") >= 2)
    )
    friends = degrees(friend_edges(friend_lists), "friend_count")
    return lines.join(friends, "user_id", "left").select(
        "user_id",
        "line_count",
        F.col("distinct_line_count").cast("bigint").alias("distinct_line_count"),
        F.coalesce("friend_count", F.lit(0)).cast("bigint").alias("friend_count"),
    )


def symmetrized_adjacency(friend_lists: DataFrame) -> DataFrame:
    """Friend sets when a listing from either side makes a friendship.

    Every member with a line or listed by someone gets a row; the relation
    is symmetric by construction (each listing is emitted both ways).
    """
    e = listed_edges(friend_lists)
    both = e.unionByName(
        e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    )
    lonely = member_ids(friend_lists).select(
        "user_id", F.lit(None).cast("bigint").alias("friend_id")
    )
    return (
        both.unionByName(lonely)
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("friend_id")).alias("friends"))
    )


def write_adjacency(friend_lists: DataFrame, path: str, symmetric: bool = False) -> None:
    """Store the clean (or the symmetrised) adjacency as a new table keyed by user_id.

    The table is a pure function of the lines, so the same lines, in any order
    or split, store the same rows.
    """
    table = symmetrized_adjacency(friend_lists) if symmetric else read_adjacency(friend_lists)
    write_table(table, path, key=["user_id"])
