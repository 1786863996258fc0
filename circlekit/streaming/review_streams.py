"""Incremental review jobs on Structured Streaming.

Reviews arrive as Parquet files in a folder.  Every job reads them with
``readStream`` and the declared schema, and keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off: Spark replays
an unfinished micro-batch with the same batch id and the same rows.

* ``location_ratings`` is a stream-static semi-join followed by a streaming
  ``dropDuplicates``; Spark's state store remembers the triples already
  emitted and the file sink's commit log makes each output file appear once.
* ``review_counts`` and ``top_reviewed`` keep their totals
  in Spark's streaming state, spread over all shuffle partitions.  A micro-batch
  yields the totals that it changed, and ``foreachBatch`` only publishes them,
  numbered by the batch, so a replayed batch gives the same table.
* ``business_ratings`` keeps the latest change of every review in a table of its
  own: a micro-batch joins it with its changes, all reviews at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from circlekit.functions.cleaning import review_reason
from circlekit.operators.reviews import (
    business_order,
    matching_business_ids,
    read_businesses,
    valid_reviews,
)
from circlekit.sources import schemas, sinks

COUNTS = "business_id string, review_count bigint, reviewer_count bigint"
LOCATION_ROWS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("business_id", StringType()),
        StructField("stars", DoubleType()),
    ]
)
TOP = StructType(
    [
        StructField("business_id", StringType()),
        StructField("full_address", StringType()),
        StructField("categories", StringType()),
        StructField("number_rated", LongType()),
    ]
)
#: The latest change of each review, and the business and stars that it replaced.
REVIEWS = ("review_id string, changed_at timestamp, change_id bigint, business_id string, stars double, "
           "old_business_id string, old_stars double")
RATINGS = "business_id string, review_count bigint, total_stars double"


def review_stream(
    spark: SparkSession, source: str, files: str = "*", files_per_batch: int = 1,
    schema: StructType = schemas.REVIEWS,
) -> DataFrame:
    """Raw review rows as an unbounded stream over the Parquet files in folder
    ``source`` whose names match the glob ``files``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", files)
        .parquet(source)
    )


def _run(writer, available_now: bool):
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --- Palo Alto ratings, emitted once each ------------------------------------


def location_ratings(stream: DataFrame, businesses: DataFrame, location: str) -> DataFrame:
    """Distinct (user_id, business_id, stars) of valid reviews of matching businesses."""
    matching = matching_business_ids(businesses, location)
    rated = valid_reviews(stream).join(matching, "business_id", "left_semi")
    return rated.select("user_id", "business_id", "stars").dropDuplicates(
        ["user_id", "business_id", "stars"]
    )


def run_location_ratings(
    spark: SparkSession,
    source: str,
    businesses: DataFrame,
    output: str,
    checkpoint: str,
    location: str = "Palo Alto",
    files: str = "*",
    files_per_batch: int = 1,
    available_now: bool = True,
):
    out = location_ratings(
        review_stream(spark, source, files, files_per_batch), businesses, location
    )
    writer = (
        out.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


# --- per-business review and reviewer counts ----------------------------------


def review_totals(stream: DataFrame) -> DataFrame:
    """Valid reviews and distinct reviewers per business, over all that has arrived.

    A reviewer counts with the first review of a business; Spark remembers the pairs.
    """
    valid = valid_reviews(stream)
    reviewers = valid.select("business_id", "user_id").dropDuplicates()
    return (
        valid.select("business_id", F.lit(1).alias("reviews"), F.lit(0).alias("reviewers"))
        .unionByName(reviewers.select("business_id", F.lit(0).alias("reviews"), F.lit(1).alias("reviewers")))
        .groupBy("business_id").agg(F.sum("reviews").alias("review_count"), F.sum("reviewers").alias("reviewer_count"))
    )


def rejected_reviews(stream: DataFrame) -> DataFrame:
    """Malformed rows, each with the reason."""
    reason = review_reason(F.col("user_id"), F.col("business_id"), F.col("stars"))
    return stream.withColumn("reason", reason).where("reason is not null")


def run_review_counts(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files: str = "*",
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Keep per-business counts current; a second query writes invalid rows to ``quarantine``."""
    stream = review_stream(spark, source, files, files_per_batch)
    _run(rejected_reviews(stream).writeStream.format("parquet").option("path", quarantine)
         .option("checkpointLocation", f"{checkpoint}/quarantine"), available_now)
    return _run(_publish(review_totals(stream), f"{table}/counts", f"{checkpoint}/counts"), available_now)


def _publish(totals: DataFrame, table: str, checkpoint: str):
    """Publish the totals that each batch changes."""
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda df, i: sinks.publish_snapshot(df, table, i)).option("checkpointLocation", checkpoint)


def read_review_counts(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_latest(spark, f"{table}/counts", COUNTS, "business_id")


# --- the published top ten ------------------------------------------------------


def _top_batch(
    batch: DataFrame, batch_id: int, table: str, businesses: DataFrame, k: int
) -> None:
    """Publish the top k after a batch of changed totals.

    Totals only grow, so a business that is neither in the last top k nor in the
    batch cannot enter: no other totals are needed.
    """
    before = sinks.read_snapshot(batch.sparkSession, f"{table}/top", TOP, before=batch_id)
    changed = batch.select("business_id", F.col("number_rated").cast("bigint").alias("number_rated"))
    top = (
        changed.join(read_businesses(businesses), "business_id").select(TOP.names)
        .unionByName(before.join(changed, "business_id", "left_anti").select(TOP.names))
        .orderBy(*business_order())
        .limit(k)
    )
    sinks.publish_snapshot(top.coalesce(1), f"{table}/top", batch_id)


def run_top_reviewed(
    spark: SparkSession,
    source: str,
    businesses: DataFrame,
    table: str,
    checkpoint: str,
    k: int = 10,
    files: str = "*",
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Streaming count per business (Spark state), republishing the top k each batch.

    The aggregation runs in update mode, so a batch carries only the
    businesses whose totals changed; they meet the last published top k.
    """
    counts = (
        valid_reviews(review_stream(spark, source, files, files_per_batch))
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("number_rated"))
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: _top_batch(df, i, table, businesses, k))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_top_reviewed(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_snapshot(spark, f"{table}/top", TOP)


# --- current ratings from a log of changes -----------------------------------------


def _ratings_batch(changes: DataFrame, batch_id: int, table: str) -> None:
    """Store the latest change of every review in the batch, and publish the ratings that this moves.

    Both tables are read as they were before the batch, so a replay gives the same rows.
    """
    spark = changes.sparkSession
    latest = lambda rows, name: rows.groupBy("review_id").agg(
        F.max(F.struct("changed_at", "change_id", "business_id", "stars")).alias(name))
    known = sinks.read_parts(spark, f"{table}/reviews", REVIEWS, before=batch_id)
    moved = latest(changes, "new").join(latest(known, "old"), "review_id", "left").where("old is null or new > old")
    sinks.publish_snapshot(moved.select(
        "review_id", "new.*", F.col("old.business_id").alias("old_business_id"), F.col("old.stars").alias("old_stars"),
    ), f"{table}/reviews", batch_id)
    # An altered review leaves its business with the old rating and comes back with the new one.
    sides = F.array(
        F.struct(F.col("old_business_id").alias("business_id"), F.lit(-1).alias("sign"), F.col("old_stars").alias("stars")),
        F.struct("business_id", F.lit(1).alias("sign"), "stars"))
    moves = sinks.read_snapshot(spark, f"{table}/reviews", REVIEWS, before=batch_id + 1).select(
        F.explode(sides).alias("side")).select("side.*").where("stars is not null").select(
        "business_id", F.col("sign").cast("bigint").alias("review_count"), (F.col("sign") * F.col("stars")).alias("total_stars"))
    before = sinks.read_latest(spark, f"{table}/ratings", RATINGS, "business_id", before=batch_id)
    totals = moves.unionByName(before.join(moves, "business_id", "left_semi")).groupBy("business_id").agg(
        F.sum("review_count").alias("review_count"), F.sum("total_stars").alias("total_stars"))
    sinks.publish_snapshot(totals, f"{table}/ratings", batch_id)


def run_business_ratings(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files: str = "*",
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Keep every business's current rating while reviews are written, altered and withdrawn.

    The stream is a log of changes in any order.  Each review's latest change
    counts, so a late one has no effect and none is too late to count.
    """
    changes = review_stream(spark, source, files, files_per_batch, schemas.REVIEW_LOG)
    writer = changes.writeStream.foreachBatch(lambda df, i: _ratings_batch(df, i, table))
    return _run(writer.option("checkpointLocation", checkpoint), available_now)


def read_business_ratings(spark: SparkSession, table: str) -> DataFrame:
    """Businesses with at least one review that is not withdrawn."""
    rated = sinks.read_latest(spark, f"{table}/ratings", RATINGS, "business_id").where("review_count > 0")
    return rated.select("business_id", "review_count", (F.col("total_stars") / F.col("review_count")).alias("average_stars"))
