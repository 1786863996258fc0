"""Patterns in a log of dated ratings: arranged reviews, and turns in a business's ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.operators.components import component_ids
from circlekit.operators.pairs import pairs_within
from circlekit.session import checkpoint_dir


def partners(review_log: DataFrame, days: int = 7) -> DataFrame:
    """(user_a, user_b) of reviewers who agree on two businesses or more."""
    return agreements(review_log, days).select("user_a", "user_b").distinct()


def agreements(review_log: DataFrame, days: int = 7) -> DataFrame:
    """On what partners agree, one row per pair of them, business and stars.

    ``at_a`` and ``at_b`` are the moments of the two ratings closest in time, the earliest
    of equally close ones, and ``seconds_apart`` lies between them.

    Partners agree on two businesses or more.  They agree on a business if both gave it the same stars at most ``days`` apart;
    every rating ever given counts.

    The many reviewers of a popular business who agree on nothing else are never
    paired.  Who agrees on two businesses agrees on one that is not the most popular
    either of them rated, so candidates come from the others only.  Ratings
    meet in the periods of ``days`` in which they or the ones before them lie.
    """
    span = days * 86_400_000_000
    ratings = review_log.where("stars is not null").select(
        "user_id", "business_id", "stars", F.unix_micros("changed_at").alias("at")).distinct()
    popularity = ratings.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    rated = ratings.select("user_id", "business_id").distinct().join(popularity, "business_id")
    most_popular = rated.groupBy("user_id").agg(F.max(F.struct("n", "business_id")).alias("most"))
    others = ratings.join(most_popular, "user_id").where("business_id <> most.business_id")
    period = F.floor(F.col("at") / span)
    meetings = others.select(
        F.struct("user_id", "at").alias("rating"), "business_id", "stars", F.explode(F.array(period, period + 1)).alias("period"),
    ).select(F.struct("business_id", "stars", "period").alias("meeting"), "rating")
    candidates = (
        pairs_within(meetings, "meeting", "rating", "a", "b")
        .where((F.col("a.user_id") != F.col("b.user_id")) & (F.abs(F.col("a.at") - F.col("b.at")) <= span))
        .select(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).distinct()
    )
    return _agreeing(candidates, ratings, span)


def _agreeing(candidates: DataFrame, ratings: DataFrame, span: int) -> DataFrame:
    """What candidates who agree on two businesses agree on; the ratings of the less active one are looked up."""
    active = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sized = candidates
    for side in "ab":
        sized = sized.join(active.select(F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"n_{side}")),
                           f"user_{side}")
    fewer = F.col("n_a") <= F.col("n_b")
    sides = sized.select("user_a", "user_b", fewer.alias("a_is_few"),
                         F.when(fewer, F.col("user_a")).otherwise(F.col("user_b")).alias("few"),
                         F.when(fewer, F.col("user_b")).otherwise(F.col("user_a")).alias("many"))
    few = ratings.select(F.col("user_id").alias("few"), "business_id", "stars", F.col("at").alias("few_at"))
    many = ratings.select(F.col("user_id").alias("many"), "business_id", "stars", F.col("at").alias("many_at"))
    apart = F.abs(F.col("few_at") - F.col("many_at")).alias("apart")
    at_a = F.when(F.col("a_is_few"), F.col("few_at")).otherwise(F.col("many_at")).alias("at_a")
    at_b = F.when(F.col("a_is_few"), F.col("many_at")).otherwise(F.col("few_at")).alias("at_b")
    pair = Window.partitionBy("user_a", "user_b")
    return (
        sides.join(few, "few").join(many, ["many", "business_id", "stars"]).where(apart <= span)
        .groupBy("user_a", "user_b", "business_id", "stars").agg(F.min(F.struct(apart, at_a, at_b)).alias("closest"))
        .withColumn("several", F.min("business_id").over(pair) != F.max("business_id").over(pair)).where("several")
        .select("user_a", "user_b", "business_id", "stars", F.timestamp_micros("closest.at_a").alias("at_a"),
                F.timestamp_micros("closest.at_b").alias("at_b"), (F.col("closest.apart") / 1_000_000).alias("seconds_apart"))
    )


def reviewer_rings(review_log: DataFrame) -> DataFrame:
    """Groups of reviewers joined by chains of partners, a sign of arranged reviews.

    One row per reviewer with a partner: the group's smallest id and size, and how
    many partners the reviewer has.
    """
    pairs = partners(review_log).checkpoint()
    numbers = pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("partner_count"))
    rings = component_ids(pairs, "user_a", "user_b")
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "component").join(numbers.withColumnRenamed("user_id", "node"), "node").select(
        F.col("node").alias("user_id"), F.col("component").alias("ring_id"), "ring_size", "partner_count")


def review_ring_evidence(review_log: DataFrame) -> DataFrame:
    """What ties each reviewer ring together: every agreement of two partners, with the ring they are in."""
    checkpoint_dir(review_log.sparkSession)
    found = agreements(review_log).checkpoint()
    rings = component_ids(found.select("user_a", "user_b").distinct(), "user_a", "user_b")
    return found.join(rings.select(F.col("node").alias("user_a"), F.col("component").alias("ring_id")), "user_a").select(
        "ring_id", "user_a", "user_b", "business_id", "stars", "at_a", "at_b", "seconds_apart")


def business_rating_turns(review_log: DataFrame, least: int = 10) -> DataFrame:
    """Where each business's reviews divide best into an earlier and a later part.

    A review counts with its last rating from the moment it was posted; withdrawn ones
    don't count.  The best division leaves the least squared differences from
    the means of both sides; each has ``least`` reviews or more, and of equally good ones the
    earliest counts.  Businesses without such a division have no row.

    Reviews are first added up by moment and by day, so that only days are summed in
    order over a whole business, however popular it is.
    """
    last = F.max(F.struct("changed_at", "change_id", "business_id", "stars"))
    moments = (
        review_log.groupBy("review_id").agg(F.min("changed_at").alias("posted"), last.alias("last"))
        .where("last.stars is not null")
        .groupBy("last.business_id", "posted").agg(F.count(F.lit(1)).alias("n"), F.sum("last.stars").alias("stars"))
        .withColumn("day", F.floor(F.unix_seconds("posted") / 86400))
    )
    business = Window.partitionBy("business_id")
    days = moments.groupBy("business_id", "day").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars"))
    earlier = _before(business.orderBy("day"))
    days = days.select("business_id", "day", *[total for name in ("n", "stars") for total in (
        earlier(name).alias(f"{name}_days"), F.sum(name).over(business).alias(f"{name}_all"))])
    today = _before(Window.partitionBy("business_id", "day").orderBy("posted"))
    sides = moments.join(days, ["business_id", "day"]).select(
        "business_id", "posted", "n_all", "stars_all",
        *[(F.col(f"{name}_days") + today(name)).alias(name) for name in ("n", "stars")],
    ).withColumn("n_after", F.col("n_all") - F.col("n"))
    # Least squared differences within the sides are the greatest between them.
    # Rounding makes sums equal that are so but for the order of calculation.
    apart = F.col("stars") - F.col("n") * F.col("stars_all") / F.col("n_all")
    between = F.round(apart * apart / (F.col("n") * F.col("n_after")), 12)
    best = sides.where((F.col("n") >= least) & (F.col("n_after") >= least)).groupBy("business_id").agg(
        F.min(F.struct((-between).alias("worst"), "posted", "n", "stars", "n_after", "stars_all")).alias("best"))
    return best.select(
        "business_id", F.col("best.posted").alias("turned_at"),
        F.col("best.n").alias("reviews_before"), (F.col("best.stars") / F.col("best.n")).alias("average_before"),
        F.col("best.n_after").alias("reviews_after"),
        ((F.col("best.stars_all") - F.col("best.stars")) / F.col("best.n_after")).alias("average_after"),
    )


def _before(order):
    """Sum of a column over the rows before the current one, 0 for the first."""
    rows = order.rowsBetween(Window.unboundedPreceding, -1)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(rows), F.lit(0))

    return total
