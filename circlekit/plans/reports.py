"""Text reports of the core questions, in the line formats users expect.

* mutual counts: ``user_a,user_b<TAB>mutual_count`` sorted by pair;
* mutual counts with zeros: ``user_a,user_b,mutual_count`` in one file;
* top pairs with profiles: tab-separated count, names and addresses of
  user_a then user_b, best first;
* top reviewed businesses: comma-separated rows in one file, in rank order;
* ratings in a location: ``user_id,stars`` in one file.

Sorting uses Spark's range-partitioned sort, so part files are in order
without funnelling the data through one task; only reports that ask for a
single file are coalesced, and those are either small (top k) or asked for
by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circlekit.sources.sinks import write_delimited


def write_mutual_counts(counts: DataFrame, path: str) -> None:
    lines = counts.select(
        F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string")).alias("pair"),
        "mutual_count",
        "user_a",
        "user_b",
    )
    write_delimited(
        lines.orderBy("user_a", "user_b").select("pair", "mutual_count"), path, sep="\t"
    )


def write_mutual_counts_with_zero(counts: DataFrame, path: str) -> None:
    write_delimited(
        counts.select("user_a", "user_b", "mutual_count"),
        path,
        sep=",",
        single_file=True,
        order_by=["user_a", "user_b"],
    )


def write_top_pair_profiles(top: DataFrame, path: str) -> None:
    people = [f"{field}_{side}" for side in "ab" for field in ("first_name", "last_name", "address")]
    ordered = top.orderBy(
        F.col("mutual_count").desc(), "user_a", "user_b", F.concat_ws("\t", *people)
    ).select("mutual_count", *people)
    write_delimited(ordered.coalesce(1), path, sep="\t")


def write_top_reviewed(top: DataFrame, path: str) -> None:
    ordered = top.orderBy(
        F.col("number_rated").desc(),
        F.col("business_id").asc_nulls_first(),
        F.col("full_address").asc_nulls_first(),
        F.col("categories").asc_nulls_first(),
    )
    write_delimited(ordered.coalesce(1), path, sep=",")


def write_ratings(ratings: DataFrame, path: str) -> None:
    write_delimited(ratings.select("user_id", "stars"), path, sep=",", single_file=True)
