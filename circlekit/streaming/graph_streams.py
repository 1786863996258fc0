"""Mutual friend counts kept current while adjacency lines keep arriving.

Lines arrive as Parquet files.  Spark's streaming state remembers the listings
seen so far, so a micro-batch brings each listing once, whatever is repeated.
Every batch (``foreachBatch``) then

1. stores its new listings;
2. takes the members whose listed sets thereby grew, and their confirmed
   friends: only these pairs' counts can have changed, including pairs that the
   batch completed;
3. counts those pairs anew from the full lists of both members and publishes them.

A batch replayed after a restart publishes the same rows again, and one copy counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlekit.operators import adjacency
from circlekit.operators.mutual import compared_counts
from circlekit.sources import schemas, sinks

EDGES = "user_id bigint, friend_id bigint"
COUNTS = "user_a bigint, user_b bigint, mutual_count bigint"


def adjacency_stream(
    spark: SparkSession, source: str, files: str = "*", files_per_batch: int = 1
) -> DataFrame:
    """Adjacency lines as a stream over the Parquet files in folder ``source``
    whose names match the glob ``files``."""
    return (
        spark.readStream.schema(schemas.FRIEND_LISTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", files)
        .parquet(source)
    )


def _mutual_batch(fresh: DataFrame, batch_id: int, table: str) -> None:
    """Publish the counts that the new listings ``fresh`` change."""
    spark = fresh.sparkSession
    sinks.publish_snapshot(fresh, f"{table}/edges", batch_id)
    stored = sinks.read_parts(spark, f"{table}/edges", EDGES, before=batch_id + 1)
    lists = stored.groupBy("user_id").agg(
        F.sort_array(F.collect_set("friend_id")).alias("friends"), (F.max("version") == batch_id).alias("fresh"))
    counts = compared_counts(lists).where("mutual_count > 0").drop("listed")
    sinks.publish_snapshot(counts, f"{table}/counts", batch_id)


def run_incremental_mutual_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files: str = "*",
    files_per_batch: int = 1,
    available_now: bool = True,
):
    stream = adjacency.listed_edges(adjacency_stream(spark, source, files, files_per_batch)).dropDuplicates()
    writer = stream.writeStream.foreachBatch(
        lambda df, i: _mutual_batch(df, i, table)
    ).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_mutual_counts(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_latest(spark, f"{table}/counts", COUNTS, "user_a user_b")
