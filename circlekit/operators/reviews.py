"""Business-review jobs: counts, rankings, location filters and statistics.

Conventions shared by every job:

* A review row is *valid* when user_id and business_id are non-empty and the
  trimmed stars text is a number from 1 to 5 (``functions.cleaning``).
* Counts are taken per business (or reviewer) *before* any join to the
  directory, so the join sees one row per id instead of one per review; one
  business holding a tenth of all reviews is then a single pre-aggregated
  row, not a hot partition.
* Distinct counts are planned by Spark as a first aggregation on
  (key, value) -- spread over all partitions -- followed by a partial count
  per key, which is skew-safe as well.
* Top-k lists use ``orderBy().limit()`` (per-partition top-k, then a k-row
  merge) and broadcast only the k-row side of the joins that follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.functions.cleaning import (
    address_state,
    address_zipcode,
    category_names,
    review_reason,
    star_value,
)
from circlekit.operators.mutual import rank_top
from circlekit.operators.pairs import pairs_within

DEFAULT_LOCATION = "Palo Alto"


def business_order() -> list:
    """Ranking of business rows: count first, then the row's values, nulls first."""
    return [
        F.col("number_rated").desc(),
        F.col("business_id").asc_nulls_first(),
        F.col("full_address").asc_nulls_first(),
        F.col("categories").asc_nulls_first(),
    ]


def _reason(df: DataFrame) -> Column:
    return review_reason(F.col("user_id"), F.col("business_id"), F.col("stars"))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Well-formed review rows with stars as a double; repeats are kept."""
    return reviews.where(_reason(reviews).isNull()).select(
        "review_id", "user_id", "business_id", star_value(F.col("stars")).alias("stars")
    )


def read_reviews(reviews: DataFrame) -> DataFrame:
    return valid_reviews(reviews)


def review_quarantine(reviews: DataFrame) -> DataFrame:
    """Malformed review rows, unchanged, with the first failing check."""
    return (
        reviews.select("review_id", "user_id", "business_id", "stars", _reason(reviews).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_reviews(reviews: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Store the valid reviews, and the malformed rows with their reason apart, in two new folders."""
    valid_reviews(reviews).write.parquet(valid_path)
    review_quarantine(reviews).write.parquet(quarantine_path)


def read_businesses(businesses: DataFrame) -> DataFrame:
    """Distinct directory rows; an id with differing rows keeps each of them."""
    return businesses.select("business_id", "full_address", "categories").distinct()


def read_reviewers(reviewers: DataFrame) -> DataFrame:
    return reviewers.select("user_id", "name", "url").distinct()


def review_counts_per_business(reviews: DataFrame) -> DataFrame:
    """Valid review rows and distinct reviewers per business id."""
    return valid_reviews(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
    )


def business_review_stats(reviews: DataFrame) -> DataFrame:
    return valid_reviews(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("user_id").alias("reviewer_count"),
        F.avg("stars").alias("avg_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
    )


def business_star_histogram(reviews: DataFrame) -> DataFrame:
    return valid_reviews(reviews).groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("review_count")
    )


def _business_counts(reviews: DataFrame, count: str) -> DataFrame:
    v = valid_reviews(reviews)
    if count == "rows":
        agg = F.count(F.lit(1))
    elif count == "users":
        agg = F.count_distinct("user_id")
    else:
        raise ValueError("count must be 'rows' or 'users'")
    return v.groupBy("business_id").agg(agg.alias("number_rated"))


def top_reviewed_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, count: str = "rows"
) -> DataFrame:
    """The k most-reviewed directory rows, counted before the join and the limit.

    ``count="users"`` counts distinct reviewers instead of review rows.  An id
    with several distinct directory rows yields one row each, with the full
    count; ids missing from the directory drop out.
    """
    counts = _business_counts(reviews, count)
    rows = counts.join(read_businesses(businesses), "business_id")
    return (
        rows.orderBy(*business_order())
        .limit(k)
        .select("business_id", "full_address", "categories", "number_rated")
    )


def top_businesses_by_reviewers(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    return top_reviewed_businesses(reviews, businesses, k, count="users")


def top_rated_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, min_reviews: int = 20
) -> DataFrame:
    """Listed businesses with the best average among those with enough reviews."""
    stats = (
        valid_reviews(reviews)
        .groupBy("business_id")
        .agg(F.avg("stars").alias("avg_stars"), F.count(F.lit(1)).alias("review_count"))
        .where(F.col("review_count") >= min_reviews)
    )
    listed = stats.join(businesses.select("business_id"), "business_id", "left_semi")
    order = [F.col("avg_stars").desc(), F.col("review_count").desc(), F.col("business_id").asc()]
    return rank_top(listed, order, k).select("rank", "business_id", "avg_stars", "review_count")


def _per_business_totals(reviews: DataFrame) -> DataFrame:
    return valid_reviews(reviews).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s")
    )


def category_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, valid reviews and average stars per category name."""
    cats = (
        businesses.where(F.col("categories").isNotNull())
        .select("business_id", F.explode(category_names(F.col("categories"))).alias("category"))
        .distinct()
    )
    joined = cats.join(_per_business_totals(reviews), "business_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("review_count"),
        (F.sum("s") / F.sum("n")).alias("avg_stars"),
    )


def review_counts_by_zip(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses and valid reviews per (state, zipcode) parsed from addresses."""
    places = (
        businesses.select(
            "business_id",
            address_state(F.col("full_address")).alias("state"),
            address_zipcode(F.col("full_address")).alias("zipcode"),
        )
        .where(F.col("state").isNotNull())
        .distinct()
    )
    joined = places.join(_per_business_totals(reviews), "business_id", "left")
    return joined.groupBy("state", "zipcode").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("review_count"),
    )


def ratings_by_place_and_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses, reviews and mean rating by state, zip code and category, with all subtotals.

    A null sets no condition, so the row of three nulls covers all businesses.  A
    business can have several areas and categories but counts once in each row.
    That rules out Spark's own cube, which would count it once per area.  Reviews are added up per
    business first, so a popular business is one row when combinations are counted.
    """
    state, zipcode = address_state(F.col("full_address")), address_zipcode(F.col("full_address"))
    kinds = businesses.groupBy("business_id").agg(
        F.collect_set(F.when(state.isNotNull(), F.struct(state.alias("state"), zipcode.alias("zipcode")))).alias("areas"),
        F.flatten(F.collect_set(category_names(F.col("categories")))).alias("categories"),
    )
    no = F.lit(None).cast("string")
    place = lambda state, zipcode: F.struct(state.alias("state"), zipcode.alias("zipcode"))
    places = F.flatten(F.transform("areas", lambda a: F.array(
        place(a["state"], a["zipcode"]), place(a["state"], no), place(no, a["zipcode"]))))
    kinds = kinds.select(
        "business_id", F.explode(F.array_distinct(F.concat(places, F.array(place(no, no))))).alias("place"), "categories",
    ).select("business_id", "place.*", F.explode(F.array_distinct(F.concat("categories", F.array(no)))).alias("category"))
    return kinds.join(_per_business_totals(reviews), "business_id", "left").groupBy("state", "zipcode", "category").agg(
        F.count(F.lit(1)).alias("business_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("review_count"),
        (F.sum("s") / F.sum("n")).alias("average_stars"),
    )


def businesses_in_location(businesses: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    """Distinct directory rows whose address contains ``location`` (case-sensitive)."""
    return read_businesses(businesses).where(F.col("full_address").contains(location))


def matching_business_ids(businesses: DataFrame, location: str = DEFAULT_LOCATION) -> DataFrame:
    return (
        businesses.where(F.col("full_address").contains(location)).select("business_id").distinct()
    )


def _reviews_in_location(reviews: DataFrame, businesses: DataFrame, location: str) -> DataFrame:
    # Semi-join: the filter is pushed into the directory scan, and the
    # (usually small) id list is broadcast when its measured size allows.
    return valid_reviews(reviews).join(
        matching_business_ids(businesses, location), "business_id", "left_semi"
    )


def ratings_in_location(
    reviews: DataFrame, businesses: DataFrame, location: str = DEFAULT_LOCATION
) -> DataFrame:
    """(user_id, stars) of each distinct (reviewer, stars, business) in the location.

    Repeated reviews of one business collapse, while the same rating of two
    businesses stays as two rows, so the output can hold equal rows.
    """
    return (
        _reviews_in_location(reviews, businesses, location)
        .select("user_id", "stars", "business_id")
        .distinct()
        .select("user_id", "stars")
    )


def reviewer_names(reviewers: DataFrame) -> DataFrame:
    """Smallest non-null name per reviewer id."""
    return reviewers.groupBy("user_id").agg(F.min("name").alias("name"))


def ratings_in_location_with_names(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame, location: str = DEFAULT_LOCATION
) -> DataFrame:
    rated = (
        _reviews_in_location(reviews, businesses, location)
        .select("user_id", "business_id", "stars")
        .distinct()
    )
    return rated.join(reviewer_names(reviewers), "user_id", "left").select(
        "user_id", "business_id", "stars", "name"
    )


def rating_distribution_in_location(
    reviews: DataFrame, businesses: DataFrame, location: str = DEFAULT_LOCATION
) -> DataFrame:
    return (
        _reviews_in_location(reviews, businesses, location)
        .groupBy("stars")
        .agg(F.count(F.lit(1)).alias("review_count"), F.count_distinct("user_id").alias("reviewer_count"))
    )


def top_businesses_in_location(
    reviews: DataFrame, businesses: DataFrame, k: int = 10, location: str = DEFAULT_LOCATION
) -> DataFrame:
    counts = _business_counts(reviews, "rows")
    rows = businesses_in_location(businesses, location).join(counts, "business_id")
    return rows.orderBy(*business_order()).limit(k).select(
        "business_id", "full_address", "categories", "number_rated"
    )


def reviewer_activity(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    stats = valid_reviews(reviews).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count_distinct("business_id").alias("business_count"),
        F.avg("stars").alias("avg_stars"),
    )
    known = reviewers.select("user_id").distinct().withColumn("known", F.lit(True))
    return stats.join(known, "user_id", "left").select(
        "user_id", "review_count", "business_count", "avg_stars",
        F.coalesce("known", F.lit(False)).alias("known"),
    )


def top_reviewers(reviews: DataFrame, reviewers: DataFrame, k: int = 10) -> DataFrame:
    counts = valid_reviews(reviews).groupBy("user_id").agg(F.count(F.lit(1)).alias("review_count"))
    top = rank_top(counts, [F.col("review_count").desc(), F.col("user_id").asc()], k)
    known = reviewers.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
    return (
        top.join(reviewer_names(known), "user_id", "left")
        .select("rank", "user_id", "name", "review_count")
    )


def reviewer_mean_deviation(reviews: DataFrame) -> DataFrame:
    """Average of (stars - the business's mean) over each reviewer's rows."""
    v = valid_reviews(reviews)
    means = v.groupBy("business_id").agg(F.avg("stars").alias("mean"))
    return (
        v.join(means, "business_id")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.avg(F.col("stars") - F.col("mean")).alias("mean_deviation"),
        )
    )


def repeat_reviews_same_business(reviews: DataFrame) -> DataFrame:
    return (
        valid_reviews(reviews)
        .groupBy("user_id", "business_id")
        .agg(
            F.count_distinct("review_id").alias("review_count"),
            F.count_distinct("stars").alias("distinct_stars"),
        )
        .where(F.col("review_count") >= 2)
    )


def business_co_review_pairs(reviews: DataFrame, k: int = 100, seed_businesses: int = 200) -> DataFrame:
    """The k business pairs with the most reviewers in common, exactly.

    Counting every pair a reviewer's businesses form is quadratic in the
    busiest reviewer's activity.  The job bounds it with a threshold instead:

    1. exact shared counts among the ``seed_businesses`` with most reviewers
       give real pairs, so their k-th best count ``t`` is a lower bound on
       the k-th best count overall;
    2. a pair sharing ``t`` reviewers needs ``t`` reviewers on each side, so
       only businesses with at least ``t`` reviewers can reach the top k, and
       only reviews of those businesses are paired.

    Both steps compute exact counts, so the result is the exact top k.
    """
    rated = valid_reviews(reviews).select("user_id", "business_id").distinct()
    reach = rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))

    def pair_counts(subset: DataFrame) -> DataFrame:
        return (
            pairs_within(subset, "user_id", "business_id", "business_a", "business_b")
            .groupBy("business_a", "business_b")
            .agg(F.count(F.lit(1)).alias("shared_reviewers"))
        )

    order = [
        F.col("shared_reviewers").desc(),
        F.col("business_a").asc(),
        F.col("business_b").asc(),
    ]
    seeds = reach.orderBy(F.col("reviewers").desc(), F.col("business_id")).limit(seed_businesses)
    seed_rows = rated.join(F.broadcast(seeds.select("business_id")), "business_id")
    kth = (
        pair_counts(seed_rows)
        .orderBy(*order)
        .limit(k)
        .agg(F.count(F.lit(1)).alias("n"), F.min("shared_reviewers").alias("t"))
        .first()
    )
    threshold = int(kth["t"]) if kth["n"] == k else 1
    eligible = reach.where(F.col("reviewers") >= threshold).select("business_id")
    pruned = rated.join(eligible, "business_id", "left_semi")
    ranked = rank_top(pair_counts(pruned).where(F.col("shared_reviewers") >= threshold), order, k)
    return ranked.select("rank", "business_a", "business_b", "shared_reviewers")


def business_recommendations(
    reviews: DataFrame, k: int = 10, liked_from: float = 4.0, fans_per_task: int = 20_000
) -> DataFrame:
    """Up to k unrated businesses for each reviewer, and the liked one that led to each.

    Two businesses are as similar as the Jaccard similarity of the sets of
    reviewers who like them; a business scores its greatest similarity to one
    that the reviewer likes.

    Of the businesses similar to a liked one, a reviewer with r rated
    businesses needs only the first k + r: at most r of those are rated, so k
    unrated ones come before any later business.  That bound is exact and keeps
    the join from listing every similar business for every fan.  Fans of a
    popular business are dealt over several keys.
    """
    rated = valid_reviews(reviews).groupBy("user_id", "business_id").agg(
        (F.max("stars") >= liked_from).alias("liked"))
    likes = rated.where("liked").select("user_id", "business_id")
    fans = likes.groupBy("business_id").agg(F.count(F.lit(1)).alias("fans"))
    shared = pairs_within(likes, "user_id", "business_id", "a", "b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("both"))
    similar = (
        shared.join(fans.select(F.col("business_id").alias("a"), F.col("fans").alias("fans_a")), "a")
        .join(fans.select(F.col("business_id").alias("b"), F.col("fans").alias("fans_b")), "b")
        .withColumn("score", F.col("both") / (F.col("fans_a") + F.col("fans_b") - F.col("both")))
        .select("score", F.explode(F.array(
            F.struct(F.col("a").alias("liked_id"), F.col("b").alias("business_id"), F.col("fans_a").alias("fans")),
            F.struct(F.col("b").alias("liked_id"), F.col("a").alias("business_id"), F.col("fans_b").alias("fans")),
        )).alias("way")).select("score", "way.*")
    )
    order = [F.col("score").desc(), F.col("business_id")]
    parts = F.ceil(F.col("fans") / fans_per_task).cast("int")
    nearest = (
        similar.withColumn("place", F.row_number().over(Window.partitionBy("liked_id").orderBy(*order)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("fans")
    )
    reach = rated.groupBy("user_id").agg((F.count(F.lit(1)) + k).alias("reach"))
    wanted = likes.join(fans, "business_id").join(reach, "user_id").select(
        "user_id", F.col("business_id").alias("liked_id"), "reach",
        F.pmod(F.xxhash64("user_id"), parts).cast("int").alias("part"))
    best = (
        wanted.join(nearest, ["liked_id", "part"]).where("place <= reach")
        .groupBy("user_id", "business_id").agg(F.min(F.struct((-F.col("score")).alias("minus_score"), "liked_id")).alias("best"))
        .join(rated, ["user_id", "business_id"], "left_anti")
        .select("user_id", "business_id", (-F.col("best.minus_score")).alias("score"),
                F.col("best.liked_id").alias("because_business_id"))
    )
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("bigint")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_id", "rank", "business_id", "score", "because_business_id")
