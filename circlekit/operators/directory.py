"""Keyed tables maintained by upserts: the merged business directory and a
review table that takes corrected copies of reviews.

Each ``merge_*`` call applies one batch to the table's latest committed
snapshot and publishes the result as snapshot ``version`` (see
``sources.sinks``).  Replaying a version rewrites the same rows, and a run
that fails before its write commits leaves the previous snapshot in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from circlekit.operators.reviews import valid_reviews
from circlekit.sources import sinks

DIRECTORY = StructType(
    [
        StructField("business_id", StringType()),
        StructField("addresses", ArrayType(StringType())),
        StructField("category_lists", ArrayType(StringType())),
    ]
)

REVIEW_TABLE = "review_id string, user_id string, business_id string, stars double"


def directory_records(businesses: DataFrame) -> DataFrame:
    """One record per business id with its ascending distinct addresses and category texts."""
    return businesses.groupBy("business_id").agg(
        F.array_sort(F.collect_set("full_address")).alias("addresses"),
        F.array_sort(F.collect_set("categories")).alias("category_lists"),
    )


def merge_directory(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Union of the variants already merged and those of a new batch, per id.

    Set union is idempotent and order-free, so re-merging a batch or merging
    batches in another order gives the same table.
    """
    both = current.unionByName(directory_records(batch))
    return both.groupBy("business_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("addresses")))).alias("addresses"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("category_lists")))).alias(
            "category_lists"
        ),
    )


def merge_directory_batch(spark: SparkSession, table: str, batch: DataFrame, version: int) -> None:
    """Apply ``batch`` to the directory table at ``table`` as snapshot ``version``."""
    current = sinks.read_snapshot(spark, table, DIRECTORY, before=version)
    sinks.publish_snapshot(merge_directory(current, batch), table, version)


def read_directory(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_snapshot(spark, table, DIRECTORY)


def _one_per_review(rows: DataFrame) -> DataFrame:
    """Collapse a batch to one row per review_id, deterministically.

    Among copies of one review in the same batch the greatest
    (user_id, business_id, stars) wins, so the choice does not depend on row
    order or partitioning.
    """
    w = Window.partitionBy("review_id").orderBy(
        F.col("user_id").desc(), F.col("business_id").desc(), F.col("stars").desc()
    )
    return rows.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")


def merge_reviews_batch(spark: SparkSession, table: str, batch: DataFrame, version: int) -> None:
    """Upsert a batch of raw review rows into the table keyed by review_id, as snapshot ``version``.

    Malformed rows are ignored (they belong to the quarantine); a valid
    incoming row replaces the stored row with the same review_id.  Only the
    batch's own rows are written.
    """
    incoming = _one_per_review(valid_reviews(batch)).select("review_id", "user_id", "business_id", "stars")
    sinks.publish_snapshot(incoming, table, version)


def read_review_table(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_latest(spark, table, REVIEW_TABLE, "review_id")
