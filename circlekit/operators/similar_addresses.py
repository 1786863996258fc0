"""Businesses whose addresses differ only slightly.

Addresses are compared by their runs of three characters.  Two that reach the
wanted share of common runs have one in common among their few rarest ones (see
"prefix filtering" in Bayardo, Ma and Srikant, "Scaling up all pairs similarity
search", WWW 2007), so only addresses that share such a rare run are compared,
and none is missed.  Bitmaps of their runs tell most of these apart at once; only the
rest are compared run by run.  Each distinct text is compared once, however many businesses
share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circlekit.operators.pairs import WORDS, bitmap_word, may_overlap, pairs_within

RUN = 3


def runs(text: Column) -> Column:
    """Distinct runs of ``RUN`` consecutive characters; ``text`` has at least as many."""
    starts = F.sequence(F.lit(1), F.char_length(text) - (RUN - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(RUN))))


def candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """``text_a`` < ``text_b`` and the sum of their ``sizes`` of all pairs that may reach ``threshold``."""
    cut = texts.select("text", runs(F.col("text")).alias("runs")).select(
        "text", F.size("runs").alias("size"), F.explode("runs").alias("run"))
    frequency = cut.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    own = Window.partitionBy("text")
    place = F.row_number().over(own.orderBy("n", "run"))
    bits = F.array(*[F.bit_xor(bitmap_word(F.col("run"), i)).over(own) for i in range(WORDS)])
    # The small amount keeps a rounding error from shortening the list.
    needed = F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1
    rare = cut.join(frequency, "run").withColumn("bits", bits).withColumn("place", place).where(F.col("place") <= needed)
    rare = rare.select("run", F.struct("text", "size", "bits").alias("item"))
    return (
        pairs_within(rare, "run", "item", "a", "b")
        .where(F.least("a.size", "b.size") >= F.greatest("a.size", "b.size") * threshold - 1e-9)
        .where(may_overlap(F.col("a.bits"), F.col("b.bits"), F.col("a.size"), F.col("b.size"), threshold))
        # As an aggregate, ``sizes`` keeps Spark from comparing the texts before equal pairs are merged.
        .groupBy(F.col("a.text").alias("text_a"), F.col("b.text").alias("text_b"))
        .agg(F.max(F.col("a.size") + F.col("b.size")).alias("sizes"))
    )


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """``text_a`` < ``text_b`` and ``similarity`` of distinct ``text`` values that reach ``threshold``."""
    candidates = candidate_pairs(texts, threshold)
    common = F.size(F.array_intersect(runs(F.col("text_a")), runs(F.col("text_b"))))
    return candidates.withColumn("common", common).select(
        "text_a", "text_b", (F.col("common") / (F.col("sizes") - F.col("common"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)


def similar_business_addresses(businesses: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of business ids with addresses that are alike but for spaces and case, and slightly different.

    Each pair has its most similar addresses, unchanged.  Businesses without an address,
    or with one of fewer than three characters, are like no other.
    """
    text = F.lower(F.replace("full_address", F.lit(" "), F.lit("")))
    addresses = businesses.select("business_id", "full_address", text.alias("text")).distinct().where(
        F.char_length("text") >= RUN)
    texts = addresses.select("text").distinct()
    alike = similar_texts(texts, threshold).unionByName(
        texts.select(F.col("text").alias("text_a"), F.col("text").alias("text_b"), F.lit(1.0).alias("similarity")))
    side = lambda name: addresses.select(
        F.col("text").alias(f"text_{name}"), F.struct("business_id", "full_address").alias(name))
    found = alike.join(side("a"), "text_a").join(side("b"), "text_b").where("a.business_id <> b.business_id")
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return (
        found.groupBy(first["business_id"].alias("business_a"), second["business_id"].alias("business_b"))
        .agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), first["full_address"].alias("address_a"),
                            second["full_address"].alias("address_b"))).alias("best"))
        .select("business_a", "business_b", (-F.col("best.unlike")).alias("similarity"), "best.address_a", "best.address_b")
    )
