"""Sessions of user activity, kept current while events arrive in any order.

A session is a longest series of a user's events without a pause of ``PAUSE`` or
more.  Windows that close after a watermark would lose late events, so sessions
stay open for ever: a late event can lengthen one or join two into one.

Spark's streaming state drops repeated events.  What a micro-batch brings is
merged with the stored sessions of the same users, not with their events, and
only those users' sessions are published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from circlekit.sources import sinks

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint"
SESSIONS = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, event_count bigint"
PAUSE = "24 hours"


def spans(events: DataFrame) -> DataFrame:
    """Events as short sessions, at most one per user and day.

    Events of one day are less than a day apart, so they are in one session.  This
    leaves few rows of a user with very many events.
    """
    return events.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("event_count"),
    ).drop("day")


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join parts of sessions of the same user that less than ``PAUSE`` lies between."""
    before = Window.partitionBy("user_id").orderBy("started_at", "ended_at")
    so_far = before.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.expr(f"interval {PAUSE}")
    starts = F.coalesce(F.col("started_at") >= F.max("ended_at").over(so_far) + pause, F.lit(True))
    return (
        parts.withColumn("starts", starts.cast("int"))
        .withColumn("session", F.sum("starts").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
             F.sum("event_count").alias("event_count"))
        .drop("session")
    )


def activity_sessions(events: DataFrame) -> DataFrame:
    """Sessions of a table of events; rows without user or time are ignored, repeated ones count once."""
    return merge_sessions(spans(events.select("event_id", "ts", "user_id").dropna(subset=["ts", "user_id"]).distinct()))


def _merge_batch(events: DataFrame, batch_id: int, table: str) -> None:
    new = spans(events).persist()
    stored = sinks.read_latest(events.sparkSession, table, SESSIONS, "user_id", before=batch_id)
    known = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
    sinks.publish_snapshot(merge_sessions(known.unionByName(new)), table, batch_id)
    new.unpersist()


def run_activity_sessions(
    spark: SparkSession, source: str, table: str, checkpoint: str, files: str = "*", files_per_batch: int = 1,
    available_now: bool = True,
):
    """Follow the Parquet files of events in ``source`` and keep the sessions at ``table`` current."""
    events = (
        spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", files).parquet(source)
        .dropna(subset=["ts", "user_id"]).dropDuplicates()
    )
    writer = events.writeStream.foreachBatch(lambda df, i: _merge_batch(df, i, table)).option(
        "checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_activity_sessions(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_latest(spark, table, SESSIONS, "user_id")
