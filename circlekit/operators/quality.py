"""Data-quality reports over reviews and the business directory.

These jobs keep every row in view: nothing is dropped to make a report
cheaper.  Anti-joins against the directories run on the id key, after the
review side has been reduced to one row per id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlekit.functions.cleaning import REVIEW_REASONS, review_reason
from circlekit.operators.reviews import valid_reviews


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more rows, and whether their copies disagree."""
    content = F.struct("user_id", "business_id", "stars")
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(content).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )


def _counts_by(reviews: DataFrame, key: str) -> DataFrame:
    return valid_reviews(reviews).groupBy(key).agg(F.count(F.lit(1)).alias("review_count"))


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids named by valid reviews but absent from the directory."""
    return _counts_by(reviews, "business_id").join(
        businesses.select("business_id"), "business_id", "left_anti"
    )


def unknown_reviewer_reviews(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Reviewer ids in valid reviews that the reviewer directory lacks."""
    return _counts_by(reviews, "user_id").join(reviewers.select("user_id"), "user_id", "left_anti")


def unreviewed_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    reviewed = valid_reviews(reviews).select("business_id")
    return businesses.select("business_id").distinct().join(reviewed, "business_id", "left_anti")


def distinct_businesses(businesses: DataFrame) -> DataFrame:
    """One row per id with its row count and number of distinct variants."""
    return businesses.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct("full_address", "categories")).alias("variant_count"),
    )


def conflicting_business_rows(businesses: DataFrame) -> DataFrame:
    """Every distinct row of the ids whose directory rows disagree."""
    rows = businesses.select("business_id", "full_address", "categories").distinct()
    variants = rows.groupBy("business_id").agg(F.count(F.lit(1)).alias("variant_count"))
    return rows.join(variants.where(F.col("variant_count") >= 2), "business_id").select(
        "business_id", "full_address", "categories", "variant_count"
    )


def review_data_quality_summary(
    reviews: DataFrame, businesses: DataFrame, reviewers: DataFrame
) -> DataFrame:
    """One row per check with its count; every check is present, zeros included.

    Reviews are first reduced to distinct rows with their number of copies, and
    all checks that need no directory are sums over those.
    """
    reason = review_reason(F.col("user_id"), F.col("business_id"), F.col("stars"))
    copies = F.col("copies")
    distinct = reviews.groupBy("review_id", "user_id", "business_id", "stars").agg(F.count(F.lit(1)).alias("copies"))
    per_id = distinct.withColumn("reason", reason).groupBy("review_id").agg(
        F.sum(copies).alias("total"),
        *[F.sum(F.when(F.col("reason") == name, copies)).alias(name) for name in REVIEW_REASONS],
        F.sum(F.when(F.col("reason").isNull(), copies)).alias("valid"),
        F.sum(copies - 1).alias("exact_repeat"),
        (F.count(F.lit(1)) >= 2).cast("int").alias("conflicting_review_id"),
    )
    checks = ["total", *REVIEW_REASONS, "valid", "exact_repeat", "conflicting_review_id"]
    sums = per_id.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in checks])
    rows = F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).alias("row_count")) for c in checks])
    # Valid rows are first reduced to one count per id, then anti-joined.
    unmatched = {
        "unknown_business": orphan_reviews(reviews, businesses),
        "unknown_reviewer": unknown_reviewer_reviews(reviews, reviewers),
    }
    return reduce(DataFrame.unionByName, [sums.select(F.inline(rows))] + [
        counts.agg(F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("row_count"))
        .select(F.lit(check).alias("check"), "row_count")
        for check, counts in unmatched.items()
    ])
